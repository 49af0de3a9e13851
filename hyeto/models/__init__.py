"""Rain forecasting and climate clustering models."""
