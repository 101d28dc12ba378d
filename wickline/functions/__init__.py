"""Column expressions for exact arithmetic, statistics, dates, display formatting and JSON payloads."""
