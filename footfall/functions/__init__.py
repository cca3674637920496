"""Column expressions for time arithmetic and for parsing and encoding click lines."""
