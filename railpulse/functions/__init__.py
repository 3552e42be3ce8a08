"""Column expressions: parsing, conversions and labels built from Spark's built-in functions."""
