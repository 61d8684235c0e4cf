"""Column expressions: exact percentages, rounding, text and date parsing."""
