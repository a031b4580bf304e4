"""Column expressions: time arithmetic, aggregations, log parsing and charging quantities."""
