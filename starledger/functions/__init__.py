"""Column expressions for exact arithmetic, month keys, business labels and CSV parsing."""
