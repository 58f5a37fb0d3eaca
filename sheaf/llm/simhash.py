"""Near-duplicate groups by SimHash.

A document's fingerprint has one bit per column of its shingles' 64-bit hashes. Documents
whose fingerprints differ in a few bits at most are linked, and everything reachable over
links is one group.

Pairs are found over the *distinct* fingerprints, so a text that repeats a million times
costs one row. Each fingerprint gets its row of the pivot table: its Hamming distances to
a set of fixed reference fingerprints. Two fingerprints within ``max_bits`` of each other
differ by at most ``max_bits`` in every one of these coordinates (triangle inequality),
so pairs with a larger coordinate difference are discarded, and what survives is verified
on the bits. The first coordinate is part of the join key; two equal blocks of bits, which
any pair within ``max_bits`` must have, are the rest of it, so no bucket grows with the
corpus the way a coordinate alone would.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sheaf.llm.components import connected_components
from sheaf.session import checkpoint_root

SHINGLE_SEED = 42
#: Number of reference fingerprints in the pivot table.
PIVOTS = 8
#: Width of the cells that the first pivot coordinate is cut into for the join key.
CELL = 8


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, unsigned; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of a text column, as a bigint with the same 64 bits."""

    @F.arrow_udf("bigint")
    def bits(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return bits(text.cast("binary"))


def pivot_fingerprints(count: int = PIVOTS) -> list[int]:
    """Reference fingerprints: the hashes of their own numbers, as signed 64-bit values."""
    return [int(np.uint64(xxh64_intdigest(str(i).encode(), SHINGLE_SEED)).view(np.int64)) for i in range(count)]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of column ``fp`` at 1 to ``max_bits`` differing bits."""
    if not 0 <= max_bits <= CELL // 2:
        raise ValueError(f"max_bits must be 0 to {CELL // 2}")
    # max_bits + 2 blocks of bits: a pair within max_bits leaves two of them untouched.
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    block = [
        F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << high - low) - 1))
        for low, high in zip(edges, edges[1:], strict=False)
    ]
    buckets = F.array(*(
        F.struct(F.lit(n).alias("blocks"), block[i].alias("one"), block[j].alias("other"))
        for n, (i, j) in enumerate(combinations(range(len(block)), 2))
    ))
    distances = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).alias(f"d{i}") for i, p in enumerate(pivot_fingerprints())]
    table = fingerprints.select("fp", *distances)
    names = [f"d{i}" for i in range(PIVOTS)]
    cell = lambda d: F.floor(d / CELL)
    left = table.select(F.col("fp").alias("a"), *(F.col(d).alias(f"a_{d}") for d in names), F.inline(buckets))
    left = left.withColumn("cell", cell(F.col("a_d0")))
    right = table.select(F.col("fp").alias("b"), *(F.col(d).alias(f"b_{d}") for d in names), F.inline(buckets))
    near = F.array_distinct(F.array(cell(F.col("b_d0") - max_bits), cell(F.col("b_d0") + max_bits)))
    right = right.withColumn("cell", F.explode(near))
    key = ["blocks", "one", "other", "cell"]
    met = F.lit(True)
    for name in key:
        met &= left[name] == right[name]
    met &= F.col("a") < F.col("b")
    for d in names:
        met &= F.abs(F.col(f"a_{d}") - F.col(f"b_{d}")) <= max_bits
    met &= F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, met).select("a", "b").distinct()


def _grouped(marks: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct ``fp`` of ``marks`` with the smallest ``first`` reachable from it."""
    distinct = marks.groupBy("fp").agg(F.min("first").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left")
    rooted = rooted.select("fp", "first", F.coalesce("component", "fp").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("group_first"))
    return rooted.join(firsts, "root").select("fp", "group_first")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits; a document without links has its own. Null and empty texts have the
    fingerprint zero and are linked like any other. Null ids count only where a group has
    no other (then ``component_id`` is null). Repeated rows come back as often as they
    came; an empty table gives an empty result. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marks = docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    groups = _grouped(marks.select("fp", F.col("doc_id").alias("first")), max_bits)
    return marks.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("group_first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id go first where the group has one with an id. Of rows that repeat id
    and text, one stays. All columns come back as they were.
    """
    checkpoint_root(docs.sparkSession)
    key, copy = ("_" * (1 + max(map(len, docs.columns))) + name for name in ("key", "copy"))
    row_key = F.xxhash64(F.col(id_col), F.col(text_col))
    first = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), row_key.alias("row_key"))
    marks = docs.select(first.alias("first"), simhash(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    kept = _grouped(marks, max_bits).select(F.col("group_first.row_key").alias(key)).distinct()
    keyed = docs.withColumn(key, row_key).join(kept, key, "left_semi")
    once = keyed.withColumn(copy, F.row_number().over(Window.partitionBy(key).orderBy(key)))
    return once.where(F.col(copy) == 1).select(*(F.col(f"`{c}`") for c in docs.columns))
