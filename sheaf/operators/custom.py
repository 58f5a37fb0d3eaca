"""Running caller code on rows and groups, for logic no built-in expression covers.

All three hand Arrow batches to pandas functions, so Python sees whole batches, never
single rows. Prefer built-in expressions where they can say the same thing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each batch; it may emit any number of rows per input row.

    The result is an ordinary DataFrame, so it chains before or after any aggregate.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    reduce: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    combine_schema: str | None = None,
    spread: int = 64,
) -> DataFrame:
    """Reduce each group of ``keys`` with ``reduce`` (pandas rows of one group in, rows out).

    ``combine`` is an optional combiner: it maps rows of one group to fewer rows of the same
    schema and must give the same final result however often it runs. With it, each batch is
    combined where it is read, then again in ``spread`` sub-groups per key after a shuffle,
    so a hot key reaches ``reduce`` as at most ``spread`` rows. Without it, ``reduce`` gets
    every row of a group in one task: use that only for groups of bounded size.
    """
    keys = list(keys)
    if combine is None:
        return df.groupBy(*keys).applyInPandas(reduce, schema)
    cschema = combine_schema or df.schema

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pd.concat([combine(g) for _, g in pdf.groupby(keys, dropna=False, sort=False)], ignore_index=True)

    partial = df.mapInPandas(per_batch, cschema)
    spread_col = "__spread"
    salted = partial.withColumn(spread_col, F.pmod(F.spark_partition_id(), F.lit(spread)))
    cols = [c for c in partial.columns]
    second = salted.groupBy(*keys, spread_col).applyInPandas(lambda g: combine(g[cols]), cschema)
    return second.groupBy(*keys).applyInPandas(reduce, schema)


def scan_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Any],
    scan: Callable[[pd.DataFrame, np.ndarray, Any], tuple[pd.DataFrame, Any]],
    schema: str,
) -> DataFrame:
    """Hand the rows to ``scan`` group by group, sorted by ``order`` within each group.

    ``scan(rows, begins, state) -> (rows_out, state)`` gets a whole batch, which may hold
    thousands of small groups or a part of a large one. ``begins`` is true for the first row of
    each group; the rows before the first such row go on with the last group of the batch
    before, for which ``state`` is what ``scan`` returned then (None at the start). So groups cost
    nothing by themselves, and memory stays one batch, however large a group. Null keys are
    equal. Rows of a group share one task (the shuffle is by ``keys``), as a secondary sort
    requires.
    """
    keys = list(keys)
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for rows in batches:
            if not len(rows):
                continue
            own = rows[keys]
            before = own.shift()
            begins = ~((own == before) | (own.isna() & before.isna())).all(axis=1).to_numpy()
            first = own.iloc[:1].reset_index(drop=True)
            begins[0] = last is None or not first.equals(last)
            last = own.iloc[-1:].reset_index(drop=True)
            out, state = scan(rows, begins, state)
            if out is not None and len(out):
                yield out

    return sorted_df.mapInPandas(run, schema)
