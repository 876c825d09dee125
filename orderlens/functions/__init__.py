"""Column expressions of the order model."""
