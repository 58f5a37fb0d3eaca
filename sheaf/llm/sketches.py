"""A counting Bloom filter over 64-bit keys, built in pieces by many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells per key, so that about one single key in twenty still looks repeated.
CELLS_PER_KEY = 8
#: The most cells, one bit of the finished sketch each: 128 MB on the driver and in every worker.
MAX_CELLS = 1 << 30
#: Cells that one row of the merged sketch covers.
BLOCK = 1 << 20


def _cells(keys: np.ndarray, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of every key."""
    keys = keys.view(np.uint64)
    return keys & np.uint64(mask), (keys >> np.uint64(32)) & np.uint64(mask)


def _count(batches: Iterator[pa.RecordBatch], mask: int) -> Iterator[pa.RecordBatch]:
    """The cells that a task's keys touch: block, and twice the place in it, plus one if touched again."""
    once = twice = np.zeros(0, np.uint64)
    for batch in batches:
        cells, counts = np.unique(np.concatenate(_cells(batch.column(0).to_numpy(), mask)), return_counts=True)
        twice = np.unique(np.concatenate((twice, cells[counts > 1], np.intersect1d(cells, once, assume_unique=True))))
        once = np.union1d(once, cells)
    marks = 2 * (once % np.uint64(BLOCK)) + np.isin(once, twice, assume_unique=True)
    blocks, starts = np.unique(once // np.uint64(BLOCK), return_index=True)
    parts = [p.astype("<u4").tobytes() for p in np.split(marks, starts[1:])] if len(blocks) else []
    yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array(parts, pa.binary())], names=["block", "marks"])


def _merge(partials: pa.Table) -> pa.Table:
    """The cells of one block that were touched more than once over all tasks, as bits."""
    counts = np.zeros(BLOCK, np.uint8)
    for marks in partials["marks"]:
        found = np.frombuffer(marks.as_buffer(), "<u4")
        counts[found // 2] = np.minimum(counts[found // 2] + 1 + found % 2, 2)
    return pa.table({"block": partials["block"][:1], "bits": [np.packbits(counts > 1, bitorder="little").tobytes()]})


def possibly_repeated(keys: DataFrame, key: str, max_cells: int = MAX_CELLS):
    """A function of a bigint column: false only for values that come once at most in ``keys[key]``.

    Tasks count their keys in sketches of their own, and these are merged block by block.
    The sketch grows with the number of keys up to ``max_cells`` (a power of two up to
    2^32). Beyond that, more single values look repeated, but no repeated one looks single.
    """
    wanted = CELLS_PER_KEY * keys.count()
    cells = min(max_cells, max(BLOCK, 1 << wanted.bit_length()))
    partial = keys.select(key).mapInArrow(lambda batches: _count(batches, cells - 1), "block int, marks binary")
    merged = partial.groupBy("block").applyInArrow(_merge, "block int, bits binary")
    bits = np.zeros(max(cells, BLOCK) // 8, np.uint8)
    for row in merged.toLocalIterator():
        bits[row["block"] * BLOCK // 8 :][: BLOCK // 8] = np.frombuffer(row["bits"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def repeated(values: pa.Array) -> pa.Array:
        found = [(shared.value[c >> np.uint64(3)] >> (c & np.uint64(7)).astype(np.uint8)) & 1 for c in _cells(values.to_numpy(), cells - 1)]
        return pa.array((found[0] & found[1]).astype(bool))

    return lambda column: repeated(column)
