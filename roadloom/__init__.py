"""Prepare road-sensor readings, positions and weather for traffic forecasting with PySpark."""

__version__ = "0.1.0"
