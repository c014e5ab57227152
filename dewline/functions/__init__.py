"""Column expressions for measures, timestamp arithmetic and output formatting."""
