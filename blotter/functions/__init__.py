"""Column expressions: parsing and tagging raw cells, and statistics on aggregates."""
