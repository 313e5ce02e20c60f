"""Column expressions for timestamps, numbers, CSV parsing and place names."""
