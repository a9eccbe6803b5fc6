"""Column expressions for text parsing, calendar arithmetic and error metrics."""
