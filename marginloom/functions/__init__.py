"""Column expressions for exact monetary arithmetic, date arithmetic and business metrics."""
