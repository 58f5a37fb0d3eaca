"""Word, vowel and phrase statistics over lines of prose and forum post bodies.

Long words and pairs of them come from one regex pass over each text, and every count is a
``groupBy`` whose partial aggregation runs before the shuffle, so a hot word or phrase costs
one row per task, not one row per occurrence.

Post bodies may come with a column ``copies``, the number of rows that hold the same post;
such a post counts once. Without that column every row is a post of its own.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.substrings import STOP_SUBSTRINGS, remove_substrings
from sheaf.functions.text import (
    clean_text,
    long_pairs_in,
    long_tokens_in,
    lower_then_clean,
    month_key,
    strip_line_break,
    tokenize,
)

MIN_WORD_LEN = 7
MIN_PAIR_LEN = 4
MIN_PHRASE_COUNT = 200
VOWELS = "aeiou"
#: Neighbouring lines of a file whose numbers a word gathers in one list first.
LINES_IN_PART = 4096


# ---- prose lines -------------------------------------------------------------------

def line_tokens(line: Column) -> Column:
    """Tokens of a prose line: CR removed, cleaned, lower-cased, split at single spaces."""
    return tokenize(clean_text(strip_line_break(line)))


def long_words(line: Column, min_len: int = MIN_WORD_LEN) -> Column:
    """Cleaned tokens of at least ``min_len`` characters of a prose line."""
    return long_tokens_in(clean_text(strip_line_break(line)), min_len)


def word_counts(lines: DataFrame, min_len: int = MIN_WORD_LEN, line_col: str = "line") -> DataFrame:
    """``word, count`` for cleaned tokens of at least ``min_len`` characters."""
    words = lines.select(F.explode(long_words(F.col(line_col), min_len)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_by_source(lines: DataFrame, min_len: int = MIN_WORD_LEN) -> DataFrame:
    """``source, word, count`` per prose file."""
    words = lines.select("source", F.explode(long_words(F.col("line"), min_len)).alias("word"))
    return words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words_per_source(lines: DataFrame, k: int = 10, min_len: int = MIN_WORD_LEN) -> DataFrame:
    """The ``k`` most frequent long words of each file (count desc, then word).

    ``row_number() <= k`` lets Spark keep only the first ``k`` rows per file in each task
    before the shuffle (a partial group limit), so a huge file never lands whole in one task.
    """
    counts = word_counts_by_source(lines, min_len)
    w = Window.partitionBy("source").orderBy(F.desc("count"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("source", F.col("rank").cast("int").alias("rank"), "word", "count")
    )


def vowel_counts(lines: DataFrame, letters: str = VOWELS, line_col: str = "line") -> DataFrame:
    """``vowel, count``: occurrences of each ASCII letter in either case; unseen letters omitted."""
    line = F.col(line_col)
    sums = [
        F.sum(F.length(line) - F.length(F.regexp_replace(line, f"[{c.lower()}{c.upper()}]", ""))).alias(c.lower())
        for c in letters
    ]
    totals = lines.agg(*sums)
    stacked = totals.unpivot([], [c.lower() for c in letters], "vowel", "count")
    return stacked.where(F.col("count") > 0).select("vowel", F.col("count").cast("bigint").alias("count"))


def token_length_histogram(lines: DataFrame) -> DataFrame:
    """``length, tokens``: how many cleaned tokens have each length (empty tokens included)."""
    lengths = lines.select(F.explode(F.transform(line_tokens(F.col("line")), lambda t: F.length(t))).alias("length"))
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("tokens")).select(
        F.col("length").cast("int"), "tokens"
    )


def _nonempty_tokens(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    toks = F.filter(line_tokens(F.col("line")), lambda t: t != "")
    return lines.select("source", *(keep or []), F.explode(toks).alias("token"))


def distinct_words_per_source(lines: DataFrame) -> DataFrame:
    """``source, distinct_words, tokens`` (empty tokens excluded); exact."""
    return _nonempty_tokens(lines).groupBy("source").agg(
        F.count_distinct("token").alias("distinct_words"), F.count(F.lit(1)).alias("tokens")
    )


def approx_distinct_words_per_source(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`distinct_words_per_source` with a HyperLogLog++ sketch for the vocabulary."""
    return _nonempty_tokens(lines).groupBy("source").agg(
        F.approx_count_distinct("token", rsd).alias("distinct_words"), F.count(F.lit(1)).alias("tokens")
    )


def concordance(lines: DataFrame) -> DataFrame:
    """``word, source, count, lines``: where each cleaned token occurs.

    ``lines`` holds the numbers of the file's lines with the word, ascending and each once.
    A word's lines gather in parts before they are shuffled, so the word travels once for a
    part, not for every line, and many tasks share the lines of a frequent word.
    """
    tokens = _nonempty_tokens(lines, keep=["line_no"])
    parts = tokens.groupBy("token", "source", F.floor(F.col("line_no") / LINES_IN_PART).alias("part")).agg(
        F.count("*").alias("n"), F.collect_set("line_no").alias("lines"))
    return parts.groupBy(F.col("token").alias("word"), "source").agg(
        F.sum("n").alias("count"), F.sort_array(F.flatten(F.collect_list("lines"))).alias("lines"))


# ---- forum post bodies -------------------------------------------------------------

def body_text(body: Column, stop_mode: str | None = None, stop_words=STOP_SUBSTRINGS) -> Column:
    """A post body lower-cased, stop substrings optionally deleted, non-letters deleted."""
    text = F.lower(body) if stop_mode is None else remove_substrings(body, stop_words, stop_mode)
    return lower_then_clean(text)


def body_pairs(body: Column, min_len: int = MIN_PAIR_LEN, stop_mode: str | None = None) -> Column:
    """Phrases of adjacent long tokens of a post body."""
    return long_pairs_in(body_text(body, stop_mode), min_len)


def _copies(bodies: DataFrame) -> Column:
    return (F.col("copies") if "copies" in bodies.columns else F.lit(1).cast("bigint")).alias("copies")


def _count_once(rows: DataFrame, *keys: str) -> DataFrame:
    """``count`` of ``rows`` per ``keys``, each post once however many ``copies`` it has."""
    counts = rows.groupBy(*keys, "copies").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(F.sum(F.expr("n div copies")).alias("count"))


def phrase_counts(
    bodies: DataFrame,
    min_len: int = MIN_PAIR_LEN,
    min_count: int = MIN_PHRASE_COUNT,
    stop_mode: str | None = None,
    body_col: str = "body",
) -> DataFrame:
    """``phrase, count`` of adjacent pairs of long tokens seen at least ``min_count`` times.

    The threshold applies after the final merge of the counts (a HAVING clause).
    """
    pairs = bodies.select(_copies(bodies), F.explode(body_pairs(F.col(body_col), min_len, stop_mode)).alias("phrase"))
    return frequent_only(_count_once(pairs, "phrase"), min_count)


def _count_tokens_of_length(text: Column, n: int) -> Column:
    """Tokens of exactly ``n`` characters in ``text`` (already right-trimmed of spaces)."""
    body = rf"[^ ]{{{n}}}" if n else ""
    return F.size(F.regexp_extract_all(text, F.lit(rf"(?<=^| ){body}(?= |\z)"), 0))


def phrase_audit_counts(bodies: DataFrame, min_len: int = MIN_PAIR_LEN, stop_mode: str = "single_pass") -> DataFrame:
    """``metric, value``: tokens of length 0 to 3 (``short_N``) and ``phrases_removed``.

    Counted per body with regex passes over the text and summed, so no token row or
    array lambda is needed: a body of n tokens has n - 1 adjacent pairs, and the removed
    ones are those that are not long pairs.
    """
    cleaned = bodies.select(_copies(bodies), body_text(F.col("body"), stop_mode).alias("c"))
    trimmed = F.rtrim(F.col("c"))
    spaces_only = (F.col("c") != "") & (trimmed == "")
    n_tokens = F.when(spaces_only, 0).otherwise(F.size(F.split(trimmed, " ", -1)))
    per_body = cleaned.select(
        "copies",
        *[F.when(spaces_only, 0).otherwise(_count_tokens_of_length(trimmed, n)).alias(f"short_{n}") for n in range(min_len)],
        (F.greatest(n_tokens - 1, F.lit(0)) - F.size(long_pairs_in(F.col("c"), min_len))).alias("phrases_removed"),
    )
    names = [f"short_{n}" for n in range(min_len)] + ["phrases_removed"]
    sums = per_body.groupBy("copies").agg(*[F.sum(c).alias(c) for c in names])
    totals = sums.agg(*[F.coalesce(F.sum(F.expr(f"{c} div copies")), F.lit(0)).cast("bigint").alias(c) for c in names])
    return totals.unpivot([], names, "metric", "value")


def rejected_phrases(bodies: DataFrame, prefix: str = "j", min_len: int = MIN_PAIR_LEN, stop_mode: str = "single_pass") -> DataFrame:
    """``post_id, pos, first, second`` of each pair failing the length test with a word starting ``prefix``.

    Only bodies holding a token that starts with ``prefix`` are tokenized; within them the
    positions of the qualifying pairs are picked from the token array, so only those
    pairs become rows. Copies of a post are dropped last, from those few rows.
    """
    tok = (
        bodies.select("post_id", body_text(F.col("body"), stop_mode).alias("c"))
        .where(F.col("c").rlike("(^| )" + re.escape(prefix)))
        .select("post_id", tokenize(F.col("c")).alias("t"))
    )
    n = F.size("t")

    def qualifies(i):
        a, b = F.element_at("t", i), F.element_at("t", i + 1)
        return ((F.length(a) < min_len) | (F.length(b) < min_len)) & (a.startswith(prefix) | b.startswith(prefix))

    positions = F.filter(F.sequence(F.lit(1), n - 1), qualifies)
    return (
        tok.where(n >= 2)
        .select("post_id", F.explode(positions).alias("pos"), "t")
        .select(
            "post_id",
            F.col("pos").cast("int").alias("pos"),
            F.element_at("t", F.col("pos")).alias("first"),
            F.element_at("t", F.col("pos") + 1).alias("second"),
        )
        .dropDuplicates(["post_id", "pos"])
    )


def phrase_trends_by_month(bodies: DataFrame, min_count: int = 20, min_len: int = MIN_PAIR_LEN) -> DataFrame:
    """``month, phrase, count`` for phrases seen at least ``min_count`` times in a month."""
    rows = bodies.where(F.col("created").isNotNull())
    pairs = rows.select(
        _copies(bodies),
        month_key(F.col("created")).alias("month"),
        F.explode(body_pairs(F.col("body"), min_len)).alias("phrase"),
    )
    return _count_once(pairs, "month", "phrase").where(F.col("count") >= min_count)


# The smallest support that Spark's frequent-items summary takes.
LEAST_SUPPORT = 1e-4


def frequent_phrases(bodies: DataFrame, support: float = 0.001, min_len: int = MIN_PAIR_LEN) -> DataFrame:
    """Heavy-hitter phrases: every phrase with at least ``support`` of all pair occurrences.

    A Misra-Gries summary (``freqItems``) proposes candidates in bounded memory. It runs at
    half the support, so every phrase above the support is among the candidates with room to
    spare for the merging of per-task summaries; the candidates, at most ``2/support`` of
    them, are broadcast and counted exactly in a second pass, which also yields the total
    number of pairs. ``bodies`` has each post once.
    """
    pairs = bodies.select(F.explode(body_pairs(F.col("body"), min_len)).alias("phrase"))
    if support < 2 * LEAST_SUPPORT:
        raise ValueError(f"support must be at least {2 * LEAST_SUPPORT}")
    candidates = pairs.stat.freqItems(["phrase"], support / 2).select(F.explode("phrase_freqItems").alias("cand"))
    tagged = pairs.join(F.broadcast(candidates), pairs["phrase"] == candidates["cand"], "left")
    grouped = tagged.groupBy("cand").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (
        grouped.withColumn("_total", total)
        .where(F.col("cand").isNotNull() & (F.col("count") >= F.col("_total") * support))
        .select(F.col("cand").alias("phrase"), "count")
    )


def frequent_only(counts: DataFrame, min_count: int = MIN_PHRASE_COUNT, col: str = "count") -> DataFrame:
    """Keep rows whose final (fully merged) count is at least ``min_count``."""
    return counts.where(F.col(col) >= min_count)


def vocabulary_growth(lines: DataFrame) -> DataFrame:
    """``source, line_no, new_words, distinct_words`` for every line of every file.

    ``new_words`` counts the cleaned, non-empty tokens first seen in the file on that line;
    ``distinct_words`` is the file's vocabulary up to and including it. First sightings are
    an aggregate per (file, word); the running total is a window over each file's lines.
    """
    first = (
        _nonempty_tokens(lines.select("source", "line_no", "line"), keep=["line_no"])
        .groupBy("source", "token")
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("source", "line_no")
        .agg(F.count(F.lit(1)).alias("new_words"))
    )
    per_line = lines.select("source", "line_no").join(first, ["source", "line_no"], "left")
    upto = Window.partitionBy("source").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_line.select(
        "source",
        "line_no",
        F.coalesce("new_words", F.lit(0)).cast("bigint").alias("new_words"),
        F.sum(F.coalesce("new_words", F.lit(0))).over(upto).cast("bigint").alias("distinct_words"),
    )
