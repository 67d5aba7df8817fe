"""Traffic forecasting, estimation and clustering models trained with Spark."""
