"""Column expressions for vector arithmetic, text field parsing and CSV quoting."""
