"""Taxi trip analytics on Spark: builds marts and forecasts from monthly files and a live feed."""

__version__ = "0.1.0"
