"""Reports on the weather at each place over time."""
