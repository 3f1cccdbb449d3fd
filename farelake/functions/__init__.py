"""Column expressions for CSV parsing, wall-clock timestamps and amounts."""
