"""Column expressions: dates, money, names and planar geometry."""
