"""Column expressions for timestamps, numeric parsing, CSV fields and severity bands."""
