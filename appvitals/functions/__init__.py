"""Column expressions for metrics, date arithmetic, text formatting and statistics."""
