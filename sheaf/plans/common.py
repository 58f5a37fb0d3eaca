"""Input helpers shared by the job entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheaf.sources.lines import read_lines, read_records


def read_input(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet", sep: str = ",") -> DataFrame:
    """Read a job input: Parquet, raw ``lines``, or headerless positional ``records``."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "lines":
        return read_lines(spark, path)
    if fmt == "records":
        if schema is None:
            raise ValueError("records input needs a schema")
        return read_records(spark, path, schema, sep)
    raise ValueError(f"unknown input format {fmt!r}")
