"""Column expressions for names, dates and amounts, and helpers for column names."""
