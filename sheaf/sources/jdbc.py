"""Database tables as sources and sinks over JDBC.

The connection URL and credentials always come from the caller (run-time options), never
from code. Reads are split into parallel range scans on a numeric column; writes append,
so a rerun adds the rows again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Connections that a write opens against one database unless told otherwise.
MAX_CONNECTIONS = 16


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Parallel scan of ``columns`` of ``table`` (no condition, no order).

    With ``partition_column`` the table is split into ``num_partitions`` range scans between
    its minimum and maximum, read once from the database first.
    """
    props = dict(properties or {})
    query = f"(SELECT {', '.join(columns)} FROM {table}) src"
    if not partition_column:
        return spark.read.jdbc(url, query, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {table}) b", properties=props
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, query, properties=props)
    return spark.read.jdbc(
        url,
        query,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "append",
    column_types: str | None = None,
    rename: Mapping[str, str] | None = None,
) -> None:
    """Insert the rows of ``df`` into ``table``; ``rename`` maps columns to table columns."""
    out = df
    for src, dst in (rename or {}).items():
        out = out.withColumnRenamed(src, dst)
    props = dict(properties or {})
    props.setdefault("numPartitions", str(MAX_CONNECTIONS))
    if column_types:
        props["createTableColumnTypes"] = column_types
    out.write.jdbc(url, table, mode=mode, properties=props)

