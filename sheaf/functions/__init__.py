"""Column expressions shared by the analyses; each runs inside Spark's generated code."""
