"""sheaf: batch analytics over text, exam scores, sales, a Q&A forum and loans, on Spark.

Every analysis is a plain function over DataFrames and Columns built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and plans
partial (map-side) aggregation before each shuffle.

Layout:
  functions/  Column expressions (text cleaning, tokens, dates, loan status)
  sources/    readers and writers (tables, text lines, key/value, SequenceFile, JDBC)
  operators/  the analyses, DataFrame in and DataFrame out
  plans/      ready-made reports over a folder of tables, and job entry points with paths
  streaming/  the incremental versions of the counting reports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
