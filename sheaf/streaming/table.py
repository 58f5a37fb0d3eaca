"""The results of a stream as plain Parquet, one partition per micro-batch.

A batch writes its rows to the partition ``batch=N`` and replaces what an earlier attempt
of the same batch left there, so a restart neither loses nor repeats rows, and a batch
costs its own rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"


def write_batch(rows: DataFrame, root: str, batch: int) -> None:
    """Write ``rows`` as batch ``batch``."""
    rows.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch}")


def start_table(spark: SparkSession, root: str, schema: StructType) -> None:
    """Make the table readable before its first batch, by an empty one."""
    write_batch(spark.createDataFrame([], schema), root, -1)


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of all batches, with their number in ``batch``."""
    return spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(root)


def read_table(spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key."""
    row = F.struct(*schema.names)
    newest = read_batches(spark, root, schema).groupBy(*keys).agg(F.max_by(row, BATCH).alias("_row"))
    return newest.select("_row.*")
