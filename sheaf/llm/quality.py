"""Document quality by boosted trees over statistics of the text."""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm import boosting
from sheaf.llm.common import fold

#: Labelled documents that the trees are fitted to, at most: those with the smallest hash
#: of their id. This bounds what the driver holds.
FIT_DOCUMENTS = 30_000
#: Of this many parts of the labelled ids, the first is never learned from.
FOLDS = 5
#: Documents scoring less are taken for label 0.
CUTOFF = 0.3

_BYTE_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b"#*$%&", b"|<>", b"!?", b".,;:",
    b"'\"()[]{}", b"/\\_=+-@~^`",
)
_IN_GROUP = np.stack([np.bincount(np.frombuffer(g, np.uint8), minlength=256) for g in _BYTE_GROUPS], axis=1)


def statistics(text: bytes) -> list[float]:
    """Numbers that describe how a text is made, not what it says."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * STATISTICS
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _IN_GROUP / len(text)
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [x for x in text.split(b"\n") if x.strip()]
    triples = max(n - 2, 1)
    return [
        float(np.log1p(n)), n / len(lines), lengths.mean(), lengths.std(), float(lengths.max()),
        len(counts) / n, max(counts.values()) / n, len(counts) / np.sqrt(n),
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(zip(words, words[1:], words[2:], strict=False))) / triples if n > 2 else 0.0,
        1 - len(set(lines)) / len(lines),
        sum(map(bytes.islower, words)) / n, sum(map(bytes.isupper, words)) / n, sum(map(bytes.isalpha, words)) / n,
        1 - float(shares.sum()), *shares.tolist(),
    ]


STATISTICS = 15 + len(_BYTE_GROUPS)


def text_statistics(text: Column) -> Column:
    """:func:`statistics` of a text column, as an array; null texts count as empty."""
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    return measured(text.cast("binary"))


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> boosting.Trees:
    """Trees fitted to the ``quality`` of up to ``documents`` labelled rows of ``docs``.

    Ids in the first of ``FOLDS`` parts are left out, null ids and labels too. An id with
    several labels counts as their majority (a tie as 1); an id that repeats in ``docs``
    counts once. Without any labelled document every text later scores 0.5.
    """
    known = labels.where((fold("doc_id", FOLDS) != 0) & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
    # Far larger hashes than those that will be taken needn't be sorted.
    most = int(-(2**63) + min(1.0, 2 * documents / max(known.count(), 1)) * (2**64 - 2**11))
    sample = known.where(F.xxhash64("doc_id") <= most).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = sample.select(F.col("doc_id").alias("_doc_id"), "quality")
    # The sample is at most ``documents`` rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_doc_id"))
    rows = rows.select("doc_id", "quality", text_statistics(F.col("text")).alias("statistics"))
    found = rows.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("statistics").alias("statistics"))
    table = found.orderBy("doc_id").toArrow()
    if not table.num_rows:
        return boosting.Trees(np.zeros((1, 0), np.int64), np.zeros((1, 0)), np.zeros((1, 1)), 0.0)
    matrix = np.array(table["statistics"].to_pylist(), np.float64)
    return boosting.fit(matrix, table["quality"].to_numpy().astype(np.float64))


def quality_score(text: Column, trees: boosting.Trees) -> Column:
    """The chance, 0 to 1, that a text would be labelled good."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t.as_py() or b"") for t in texts]).reshape(-1, STATISTICS)
        parts = [boosting.predict(trees, rows[i : i + 1024]) for i in range(0, len(rows), 1024)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text.cast("binary"))


def score_quality(docs: DataFrame, labels: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Null texts score as empty ones. Repeated rows get the same score each.
    """
    trees = fit_quality(docs, labels)
    scored = docs.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The rows of ``docs`` that are not taken for label 0, columns as they were."""
    trees = fit_quality(docs, labels)
    return docs.where(quality_score(F.col("text"), trees) >= cutoff)
