"""Feature tables for forecasting models."""
