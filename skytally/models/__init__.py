"""Predictive and planning models built from historical flight data."""
