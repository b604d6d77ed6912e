"""Column expressions shared by the plans, using only Spark built-in functions."""
