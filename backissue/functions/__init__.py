"""Column expressions for strict JSON parsing, timestamps and text."""
