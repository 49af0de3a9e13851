"""Jobs that build and maintain the catalogue and the bronze, silver and gold layers."""
