"""Ready-made reports over a folder of Parquet tables, and job entry points taking paths.

Each report is a function ``(spark, tables_dir) -> DataFrame`` that reads the tables it
needs from ``tables_dir`` and returns one lazy plan. Next to most reports sits an SQL
statement of the same result (a module constant ending in ``_SQL``) for an independent
engine; the tests compare the two.
"""
