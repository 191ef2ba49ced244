"""Column expressions. All use built-in Spark functions, so rows are never serialized to Python."""
