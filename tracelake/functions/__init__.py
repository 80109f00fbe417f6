"""Column expressions, time helpers and percentile aggregation."""
