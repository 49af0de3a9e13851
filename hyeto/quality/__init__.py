"""Data quality checks for API polling and for each layer."""
