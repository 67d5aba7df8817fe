"""Jobs that analyse spatial relationships between sensors."""
