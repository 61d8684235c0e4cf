"""Reusable DataFrame operators: series, ranking, quality checks, sketches."""
