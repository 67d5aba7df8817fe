"""Data quality checks for readings, positions and weather."""
