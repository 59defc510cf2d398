"""Column expressions for money, time, text and JSON, using only built-in Spark functions."""
