"""Airline route analytics on Spark: source feeds, wide tables, a metrics mart and reports."""

__version__ = "0.1.0"
