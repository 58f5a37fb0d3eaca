"""Finding benchmark passages in training documents by winnowing.

Every run of ``GRAM`` words has a hash; of each ``WINDOW`` neighbouring hashes only the
smallest is kept, on both sides by the same rule. A shared span of ``GRAM + WINDOW - 1``
words therefore keeps at least one hash in common at the same place. Documents and
benchmark items meet on these hashes, and each meeting is extended word by word in both
directions. A mark carries just the words (as hashes) around its run that a passage with
the run can reach; longer shared spans are the union of the pieces that their marks find.
So rows stay small however long a document or an item is. Everything is built from SQL
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm.common import lower_ascii
from sheaf.session import broadcast_within

#: Words in a row that make an item's passage count as found.
PASSAGE = 10
GRAM = 5
WINDOW = PASSAGE - GRAM + 1
#: A passage that a kept run belongs to begins up to so many words before the run.
BEFORE = PASSAGE - GRAM
#: Fingerprint tables of the benchmark up to this many rows are sent to every executor.
BROADCAST_MARKS = 1_000_000
#: Contaminated rows up to this many are sent to every executor to be left out.
BROADCAST_ROWS = 1_000_000

# Words are of digits, letters a-z and everything beyond ASCII; all else stands between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_ANY_CASE_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A mark holds 33 bits of a hash above 31 bits of the place, so that the smallest mark of a
# window is its smallest hash, the first of equal ones.
PLACE_BITS = 31
PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _gram_marks(hashes: Column, words: int) -> Column:
    """The marks of all runs of ``words`` words, of word hashes."""
    def mark(i: Column) -> Column:
        return F.xxhash64(F.slice(hashes, i, F.lit(words)), F.lit(words)).bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))

    runs = F.sequence(F.lit(1), F.size(hashes) - words + 1)
    return F.when(F.size(hashes) >= words, F.transform(runs, mark)).otherwise(F.array().cast("array<bigint>"))


def _winnowed(hashes: Column) -> Column:
    """The marks that winnowing keeps; none for fewer than ``PASSAGE`` words."""
    def kept(marks: Column) -> Column:
        windows = F.sequence(F.lit(1), F.size(marks) - WINDOW + 1)
        lowest = F.transform(windows, lambda i: F.array_min(F.slice(marks, i, F.lit(WINDOW))))
        return F.when(F.size(marks) >= WINDOW, F.array_distinct(lowest)).otherwise(F.array().cast("array<bigint>"))

    return _let(_gram_marks(hashes, GRAM), kept)


def _words(text: Column, between: str = BETWEEN_WORDS) -> Column:
    """The words of ``text``; splitting costs a fraction of matching each word."""
    return F.array_remove(F.split(text, between), "")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _placed_marks(rows: DataFrame, *columns: str) -> DataFrame:
    """A row for each of the ``marks`` of ``rows``: its ``hash``, its place ``at`` (from 1),
    the ``hashes`` ``around`` it and how many of them ``lead`` up to it."""
    # The marks are a column of their own before they become rows: rows then aren't copied
    # with all their words for every mark. A row without marks gets a null one, which meets
    # nothing; leaving it out would make Spark compute the marks once more as a filter.
    placed = rows.select(*columns, "hashes", F.explode_outer("marks").alias("mark"))
    at = F.col("mark").bitwiseAND(F.lit(PLACE)).cast("int")
    lead = F.least(at - 1, F.lit(BEFORE))
    return placed.select(
        *columns, F.shiftright("mark", PLACE_BITS).alias("hash"), at.alias("at"), lead.alias("lead"),
        F.slice("hashes", at - lead, lead + PASSAGE).alias("around"),
    )


def passage_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``text_hash``, ``n_hit`` (words inside a passage) and ``items``
    (sorted ids, as strings) for each different document with a hit. An item of fewer than
    ``PASSAGE`` words counts where all of it occurs; one without words never does.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _hashes(_words(lower_ascii(F.col("text")))).alias("hashes"))
    items = items.where("size(hashes) > 0")
    short = sorted(r[0] for r in items.where(F.size("hashes") < PASSAGE).select(F.size("hashes")).distinct().collect())

    own = F.when(F.size("hashes") >= PASSAGE, _winnowed(F.col("hashes")))
    for n in short:
        own = own.when(F.size("hashes") == n, _gram_marks(F.col("hashes"), n))
    items = items.withColumn("marks", own).withColumn("least", F.least(F.size("hashes"), F.lit(PASSAGE)))
    marks = _placed_marks(items, "item_id", "least")
    marks = marks.withColumnsRenamed({"around": "item", "lead": "item_lead"}).drop("at")
    marks = broadcast_within(marks, BROADCAST_MARKS)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _hashes(_words(lower_ascii(F.col("text")))).alias("hashes"))
    own = F.concat(_winnowed(F.col("hashes")), *(_gram_marks(F.col("hashes"), n) for n in short))
    found = _placed_marks(texts.withColumn("marks", own), "doc_id", "text_hash")
    # Places around the item's run, counted from 0, where the document has another word or none.
    differ = "filter(sequence(0, size(item) - 1), i -> not (get(around, i - item_lead + lead) <=> item[i]))"
    met = found.join(marks, "hash").withColumn("differ", F.expr(differ))
    spans = met.where("not array_contains(differ, item_lead)").select(
        "doc_id", "text_hash", "item_id", "least", F.expr("at - item_lead").alias("shift"),
        F.expr("coalesce(array_max(filter(differ, i -> i < item_lead)) + 1, 0)").alias("start"),
        F.expr("coalesce(array_min(filter(differ, i -> i > item_lead)), size(item)) - 1").alias("end"),
    )
    spans = spans.where("end - start + 1 >= least")
    per_doc = spans.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.expr("struct(start + shift as start, end + shift as end)"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    covered = F.expr("""aggregate(spans, struct(0L as n, 0 as upto),
        (a, s) -> struct(a.n + greatest(0, s.end - greatest(a.upto, s.start - 1)) as n, greatest(a.upto, s.end) as upto),
        a -> a.n)""")
    return per_doc.select("doc_id", "text_hash", covered.alias("n_hit"), "items")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    Null texts have no words. Repeated rows and repeated ids each keep their own result;
    benchmark items without an id make words hit but are not listed. Without documents the
    result is empty; without benchmark items nothing is contaminated.
    """
    count = F.coalesce(F.array_size(_words(F.col("text"), BETWEEN_ANY_CASE_WORDS)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), count.alias("n_words"))
    hits = passage_hits(docs, benchmark).withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(hits, same, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, columns as they were."""
    # Longer than any name among the columns that come back.
    hit_id, hit_hash = ("_" * max(map(len, docs.columns)) + name for name in ("id", "hash"))
    hits = passage_hits(docs, benchmark).select(F.col("doc_id").alias(hit_id), F.col("text_hash").alias(hit_hash))
    hits = broadcast_within(hits, BROADCAST_ROWS)
    same = docs["doc_id"].eqNullSafe(F.col(hit_id)) & (F.xxhash64(docs["text"]) == F.col(hit_hash))
    return docs.join(hits, same, "left_anti")
