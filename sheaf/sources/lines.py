"""Text-line sources and sinks: lines, key/value lines, positional records, tagged inputs.

Lines files carry no header and no quoting; their schema is fixed in code and applied on
read, never inferred.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheaf.functions.text import strip_line_break


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``line``) per line of a file or of every file in a folder; CRLF accepted."""
    return spark.read.text(path).select(strip_line_break(F.col("value")).alias("line"))


def split_key_value(line: Column, sep: str = "\t") -> tuple[Column, Column]:
    """Split at the first ``sep``: (key, value); without a separator the value is empty."""
    parts = F.split(line, _quote(sep), 2)
    return parts.getItem(0), F.coalesce(F.get(parts, 1), F.lit(""))


def read_key_value(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """``key`` and ``value`` columns from lines split at the first separator."""
    lines = read_lines(spark, path)
    key, value = split_key_value(F.col("line"), sep)
    return lines.select(key.alias("key"), value.alias("value"))


def read_records(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Headerless, unquoted positional fields cast to ``schema``; extra fields are ignored.

    A malformed number fails the job (ANSI casts), like the strict readers it replaces.
    """
    lines = read_lines(spark, path)
    parts = F.split(F.col("line"), _quote(sep), -1)
    cols = [parts.getItem(i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return lines.select(*cols)


def read_tagged(spark: SparkSession, paths: Mapping[str, str], sep: str = "\t") -> DataFrame:
    """Key/value lines of several inputs, each row labelled ``tag`` by the argument it came from."""
    frames = [read_key_value(spark, p, sep).withColumn("tag", F.lit(tag)) for tag, p in paths.items()]
    return union_tagged_frames(frames)


def union_tagged(frames: Mapping[str, DataFrame]) -> DataFrame:
    """UNION ALL of several inputs with a literal ``tag`` column; duplicates are kept."""
    return union_tagged_frames([df.withColumn("tag", F.lit(tag)) for tag, df in frames.items()])


def union_tagged_frames(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def write_key_value(df: DataFrame, path: str, key: str | Column, value: str | Column, sep: str = "\t") -> None:
    """Write ``key<TAB>value`` lines, replacing earlier output."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    line = F.concat(F.coalesce(k.cast("string"), F.lit("")), F.lit(sep), F.coalesce(v.cast("string"), F.lit("")))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_keys(df: DataFrame, path: str, key: str | Column, trailing_tab: bool = False) -> None:
    """Write keys only, one per line (``id`` or ``id<TAB>``), replacing earlier output."""
    k = (F.col(key) if isinstance(key, str) else key).cast("string")
    line = F.concat(k, F.lit("\t")) if trailing_tab else k
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def _quote(sep: str) -> str:
    return re.escape(sep)


def split_composite_key(df: DataFrame, col: str, names: list[str], sep: str = ",") -> DataFrame:
    """Split a stored ``a,b`` key back into columns; the last field takes no separator.

    The split is at the last ``sep`` for two names, so a first part holding commas survives.
    """
    key = F.col(col)
    if len(names) == 2:
        esc = re.escape(sep)
        pattern = rf"^(.*){esc}([^{esc}]*)$"
        parts = [F.regexp_extract(key, pattern, 1), F.regexp_extract(key, pattern, 2)]
    else:
        arr = F.split(key, re.escape(sep), len(names))
        parts = [F.get(arr, i) for i in range(len(names))]
    rest = [c for c in df.columns if c != col]
    return df.select(*[p.alias(n) for p, n in zip(parts, names)], *rest)


def key_ordered(df: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Sort by key before a sink: numerically, or bytewise as text (``1, 10, 1000, 2``)."""
    return df.orderBy(F.col(key).cast("string") if as_text else F.col(key))
