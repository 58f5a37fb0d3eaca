"""Typed binary key/value records (SequenceFiles) for hand-offs between stages.

Keys are text; a value is either one number or text, or a map of named typed fields, so a
record can carry typed columns next to its key. Spark reads and writes these files as RDDs
only, so these two functions are the one place where rows pass through Python objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_sequence_file(df: DataFrame, path: str, key: str, fields: list[str] | None = None, value: str | None = None) -> None:
    """Write ``(key, value)`` records: ``value`` names one column, ``fields`` a map of columns."""
    cols = [key] + ([value] if value else list(fields or []))
    rdd = df.select(*cols).rdd
    if value:
        pairs = rdd.map(lambda r: (r[0], r[1]))
    else:
        names = list(fields or [])
        pairs = rdd.map(lambda r: (r[0], {n: r[i + 1] for i, n in enumerate(names)}))
    pairs.saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, schema: StructType, key: str, value: str | None = None) -> DataFrame:
    """Read records written by :func:`write_sequence_file` back into typed columns."""
    rdd = spark.sparkContext.sequenceFile(path)
    names = [f.name for f in schema.fields]
    if value:
        rows = rdd.map(lambda kv: (kv[0], kv[1]))
    else:
        rest = [n for n in names if n != key]
        rows = rdd.map(lambda kv: (kv[0], *[kv[1].get(n) for n in rest]))
        names = [key] + rest
    ordered = StructType([schema[n] for n in names])
    return spark.createDataFrame(rows, ordered).select(*[f.name for f in schema.fields])
