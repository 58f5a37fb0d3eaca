"""The analyses: DataFrames in, DataFrames out, built from Spark's own operators."""
