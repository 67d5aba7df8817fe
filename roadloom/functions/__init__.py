"""Column expressions: time arithmetic, traffic measures, distances and text formats."""
