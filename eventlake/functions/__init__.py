"""Column expressions for JSON values, timestamps and text."""
