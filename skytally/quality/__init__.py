"""Data quality checks for source rows that would silently distort the metrics."""
