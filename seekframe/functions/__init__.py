"""Column expressions for vectors, text, filters and JSON rows."""
