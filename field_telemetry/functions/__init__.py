"""Column expressions: agronomic ratings, ids, time and JSON field access."""
