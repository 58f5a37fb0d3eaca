"""What each of several quality filters removes, alone and in every order.

Five filters are looked at, by letter:

    A  the text has too few words
    B  too few of its words are different
    C  too many of its characters are capital letters
    D  it holds a symbol that prose rarely has
    E  a document with a smaller id has the same text

Which filters a document fails is one number of five bits. How many documents have each
number settles every order of the filters, since counts only have to be added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.sketches import MAX_CELLS, possibly_repeated
from sheaf.session import checkpoint_root

FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"


def failed_by_text(text: bytes, min_words: int = 200, min_distinct: int = 50, max_capitals: int = 3) -> int:
    """Bits of the filters A to D that a text (UTF-8) fails; the last two limits are percentages."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, ascii_uppercase.encode()))
    characters = len(text) if text.isascii() else len(text.decode())
    return (
        (len(words) < min_words)
        | (100 * len(set(words)) < min_distinct * len(words)) << 1
        | (100 * capitals > max_capitals * characters) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def failed_filters(docs: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """(``doc_id``, ``part``, ``failed``) for every row of ``docs``.

    ``part`` is its ``lang``, and ``failed`` has bit 0 for filter A up to bit 4 for E. A
    sketch of all texts' hashes clears those that come only once. The others are grouped by
    their whole text, after equal texts of a task are reduced to one row, for the smallest
    id of each text; every other document with that text fails E. A null text is an empty
    one, a null language an empty string, and a null id counts as larger than any other. Rows
    that repeat an id with its text fail E together or not at all. Other columns are ignored,
    and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed = pa.array((failed_by_text(t.as_buffer().to_pybytes()) for t in batch.column(3)), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], failed], names=["doc_id", "part", "text_key", "failed"])

    measured = texts.select("doc_id", "part", "text_key", "text")
    measured = measured.mapInArrow(measure, "doc_id bigint, part string, text_key bigint, failed int").checkpoint()
    repeated = possibly_repeated(measured, "text_key", max_cells)
    firsts = texts.where(repeated(F.col("text_key"))).groupBy("text_key", "text").agg(F.min("doc_id").alias("first"))
    firsts = firsts.select(F.col("text_key").alias("first_key"), "first", F.lit(True).alias("is_first")).distinct()
    looked = measured.withColumn("repeated", repeated(F.col("text_key")))
    single = looked.where("not repeated").select("doc_id", "part", "failed")
    same = (F.col("text_key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("first"))
    copied = looked.where("repeated").join(firsts, same, "left")
    later = F.when(F.col("is_first"), 0).otherwise(1 << FILTERS.index("E"))
    return single.unionByName(copied.select("doc_id", "part", F.col("failed").bitwiseOR(later).alias("failed")))


def _effects() -> list[tuple]:
    """What each step of each order does to a document, by the filters that the document fails."""
    found = []
    for order in map("".join, permutations(FILTERS)):
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            earlier = sum(1 << FILTERS.index(x) for x in order[: step - 1])
            for failed in range(1 << len(FILTERS)):
                fails, gone = bool(failed & bit), bool(failed & earlier)
                # Of all 120 orders, each failed filter comes first in an equal share.
                first = 120 // failed.bit_count() if fails else 0
                found.append((failed, order, step, int(not fails and not gone), int(fails and not gone), int(fails and gone), int(failed == bit), first))
    return found


def audit_filters(docs: DataFrame, labels: DataFrame, max_cells: int = MAX_CELLS) -> DataFrame:
    """What every step of every order of the five filters does, per language of ``docs``.

    ``part`` (the language), ``filter_order``, ``step`` (from 1), and numbers of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its filter but were
    removed before), ``unique_fails`` (they fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here although labelled good, or labelled toxic), and ``shapley``
    (removed by this filter, summed over all orders). Each part has all 600 rows.

    See :func:`failed_filters` for nulls and repeated rows, which all count. Of several
    labels of a document, one that says good, or toxic, is enough.
    """
    said = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failed = failed_filters(docs, max_cells)
    counts = failed.join(said, F.col("doc_id") == F.col("labelled"), "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    effects = docs.sparkSession.createDataFrame(
        _effects(), "failed int, filter_order string, step int, kept int, removed int, redundant int, only int, firsts int")
    total = lambda effect, of, name: F.sum(F.col(effect) * F.col(of)).alias(name)
    return counts.join(F.broadcast(effects), "failed").groupBy("part", "filter_order", "step").agg(
        total("kept", "n", "kept"), total("removed", "n", "removed"), total("redundant", "n", "redundant"), total("only", "n", "unique_fails"),
        total("removed", "good", "good_lost"), total("removed", "toxic", "toxic_lost"), total("firsts", "n", "shapley"))


# The same audit of the tables documents and labels.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), fails AS (
    SELECT t.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic, MAP {
        'A': len(words) < 200,
        'B': 100 * len(list_distinct(words)) < 50 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': doc_id > min(doc_id) OVER (PARTITION BY text)
    } AS f
    FROM texts t LEFT JOIN labels l USING (doc_id)
), masks AS (
    SELECT part, f, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM fails GROUP BY part, f
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT part, n, good, toxic, filter_order, step, f[filter_order[step]] AS fails,
           len(list_filter(range(1, step), lambda i: f[filter_order[i]])) > 0 AS gone,
           len(list_filter(map_values(f), lambda v: v)) AS n_failed
    FROM masks, orders, (SELECT CAST(unnest(range(1, 6)) AS INT) AS step)
)
SELECT part, filter_order, step,
       CAST(coalesce(sum(n) FILTER (NOT fails AND NOT gone), 0) AS BIGINT) AS kept,
       CAST(coalesce(sum(n) FILTER (fails AND NOT gone), 0) AS BIGINT) AS removed,
       CAST(coalesce(sum(n) FILTER (fails AND gone), 0) AS BIGINT) AS redundant,
       CAST(coalesce(sum(n) FILTER (fails AND n_failed = 1), 0) AS BIGINT) AS unique_fails,
       CAST(coalesce(sum(good) FILTER (fails AND NOT gone), 0) AS BIGINT) AS good_lost,
       CAST(coalesce(sum(toxic) FILTER (fails AND NOT gone), 0) AS BIGINT) AS toxic_lost,
       CAST(coalesce(sum(n * 120 // nullif(n_failed, 0)) FILTER (fails), 0) AS BIGINT) AS shapley
FROM steps GROUP BY part, filter_order, step
"""
