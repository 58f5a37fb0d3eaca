"""Running totals and places within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.session import checkpoint_root


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], amount: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` up to each row, within its group of ``keys`` and in ``order``.

    Rows are dealt out by ranges of key and order together, so a group that holds a tenth of
    all rows is spread over a tenth of the tasks. Each task adds up its own rows, on top of
    what the group has in the ranges before. Ranges come from samples, so the dealt rows are
    written to the shared checkpoint folder before they are counted. ``order`` must put a
    group's rows in one order without ties, and keys must not be null.
    """
    checkpoint_root(df.sparkSession)
    part, value, before = f"{name}_part", f"{name}_value", f"{name}_before"
    dealt = df.withColumn(value, amount).repartitionByRange(*(F.col(k) for k in keys), *order)
    dealt = dealt.withColumn(part, F.spark_partition_id()).checkpoint()
    sums = dealt.groupBy(*keys, part).agg(F.sum(value).alias(before))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    upto = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = dealt.withColumn(name, F.sum(value).over(upto)).join(sums, [*keys, part])
    return own.select(*df.columns, (F.col(name) + F.col(before)).alias(name))


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with ``name``: each row's place from 1 within its group, as :func:`running_total` finds it."""
    return running_total(df, keys, order, F.lit(1), name)
