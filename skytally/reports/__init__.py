"""Commercial and operational reports."""
