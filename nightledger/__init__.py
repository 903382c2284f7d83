"""Occupancy history, forecasts and rate analytics for holiday rentals, built on PySpark."""

__version__ = "0.1.0"
