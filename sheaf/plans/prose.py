"""Prose-line reports and jobs: word, vowel and token statistics."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import custom, text
from sheaf.sources.lines import read_lines, write_key_value
from sheaf.sources.tables import table


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "text_lines")


# Tokens of a line in SQL: CR removed, non-letters deleted, lower-cased, split at spaces;
# a line of spaces only has no token.
TOKENS_SQL = r"""
(SELECT line_id, source, CASE WHEN c <> '' AND rtrim(c, ' ') = '' THEN []::VARCHAR[]
                               ELSE string_split(rtrim(c, ' '), ' ') END AS toks
 FROM (SELECT line_id, source,
              lower(regexp_replace(regexp_replace(line, '\r$', ''), '[^A-Za-z \t\n\x0B\f\r]', '', 'g')) AS c
       FROM text_lines) x)
"""

WORDS_SQL = f"(SELECT source, unnest(toks) AS word FROM {TOKENS_SQL} t)"


def word_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every cleaned word of seven or more letters."""
    return text.word_counts(_lines(spark, tables_dir))


WORD_COUNT_SQL = f"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS count FROM {WORDS_SQL} w WHERE length(word) >= 7 GROUP BY word
"""


def vowel_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each vowel letter, either case."""
    return text.vowel_counts(_lines(spark, tables_dir))


VOWEL_COUNT_SQL = """
SELECT vowel, count FROM (
  SELECT v.vowel, CAST(SUM(length(line) - length(regexp_replace(line, '[' || v.vowel || upper(v.vowel) || ']', '', 'g'))) AS BIGINT) AS count
  FROM text_lines, (VALUES ('a'), ('e'), ('i'), ('o'), ('u')) v(vowel)
  GROUP BY v.vowel) s
WHERE count > 0
"""


def word_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-word counts per prose file."""
    return text.word_counts_by_source(_lines(spark, tables_dir))


WORD_COUNTS_BY_SOURCE_SQL = f"""
SELECT source, word, CAST(COUNT(*) AS BIGINT) AS count FROM {WORDS_SQL} w WHERE length(word) >= 7 GROUP BY source, word
"""


def top_words_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent long words of each prose file."""
    return text.top_words_per_source(_lines(spark, tables_dir))


TOP_WORDS_SQL = f"""
SELECT source, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY count DESC, word) AS rank
  FROM ({WORD_COUNTS_BY_SOURCE_SQL}) c) r
WHERE rank <= 10
"""


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each length after cleaning."""
    return text.token_length_histogram(_lines(spark, tables_dir))


TOKEN_LENGTH_SQL = f"""
SELECT CAST(length(word) AS INTEGER) AS length, CAST(COUNT(*) AS BIGINT) AS tokens FROM {WORDS_SQL} w GROUP BY 1
"""


def distinct_words_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size and token count of each prose file."""
    return text.distinct_words_per_source(_lines(spark, tables_dir))


DISTINCT_WORDS_SQL = f"""
SELECT source, CAST(COUNT(DISTINCT word) AS BIGINT) AS distinct_words, CAST(COUNT(*) AS BIGINT) AS tokens
FROM {WORDS_SQL} w WHERE word <> '' GROUP BY source
"""


def approx_distinct_words_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate vocabulary size (within a few per cent) of each prose file."""
    return text.approx_distinct_words_per_source(_lines(spark, tables_dir))


# ---- caller-code example -----------------------------------------------------------

def _long_words_of_lines(pdf: pd.DataFrame) -> pd.DataFrame:
    """Caller code: one output row per long word of each line (any number per line)."""
    import re

    not_letter = re.compile(r"[^A-Za-z \t\n\x0b\f\r]")
    sources, words = [], []
    for src, line in zip(pdf["source"], pdf["line"]):
        if line.endswith("\r"):
            line = line[:-1]
        for tok in not_letter.sub("", line).lower().split(" "):
            if len(tok) >= 7:
                sources.append(src)
                words.append(tok)
    return pd.DataFrame({"source": sources, "word": words})


def user_row_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-word counts per file, the words emitted by caller code before the aggregate."""
    words = custom.expand_rows(_lines(spark, tables_dir).select("source", "line"), _long_words_of_lines, "source string, word string")
    return words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))


USER_ROW_EXPANSION_SQL = WORD_COUNTS_BY_SOURCE_SQL


# ---- jobs with paths ---------------------------------------------------------------

def _prose(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.parquet(path) if fmt == "parquet" else read_lines(spark, path)


def run_word_count(spark: SparkSession, input_path: str, output_path: str, min_len: int = 7, fmt: str = "lines") -> None:
    """Read every line of every file in ``input_path``; write ``word<TAB>count`` lines."""
    write_key_value(text.word_counts(_prose(spark, input_path, fmt), min_len), output_path, "word", "count")


def run_vowel_count(spark: SparkSession, input_path: str, output_path: str, fmt: str = "lines") -> None:
    """Read every line of every file in ``input_path``; write ``vowel<TAB>count`` lines."""
    write_key_value(text.vowel_counts(_prose(spark, input_path, fmt)), output_path, "vowel", "count")


def vocabulary_growth_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative distinct words of each prose file by line, to see how fast it saturates."""
    return text.vocabulary_growth(_lines(spark, tables_dir))


VOCABULARY_GROWTH_SQL = f"""
WITH firsts AS (
  SELECT source, line_no, CAST(COUNT(*) AS BIGINT) AS n FROM (
    SELECT source, word, MIN(line_no) AS line_no
    FROM (SELECT source, line_no, unnest(toks) AS word FROM
          (SELECT l.source, l.line_no, t.toks FROM text_lines l JOIN {TOKENS_SQL} t ON t.line_id = l.line_id) y) w
    WHERE word <> '' GROUP BY source, word) f
  GROUP BY source, line_no)
SELECT l.source, l.line_no, CAST(COALESCE(f.n, 0) AS BIGINT) AS new_words,
       CAST(SUM(COALESCE(f.n, 0)) OVER (PARTITION BY l.source ORDER BY l.line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS distinct_words
FROM text_lines l LEFT JOIN firsts f ON f.source = l.source AND f.line_no = l.line_no
"""


def prose_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word of the prose files, the files and lines in which it occurs."""
    return text.concordance(_lines(spark, tables_dir))


CONCORDANCE_SQL = f"""
SELECT word, t.source, CAST(COUNT(*) AS BIGINT) AS count, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT line_id, source, unnest(toks) AS word FROM {TOKENS_SQL} x) t JOIN text_lines l ON l.line_id = t.line_id
WHERE word <> '' GROUP BY word, t.source
"""


def run_concordance(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the index in alphabetical order, replacing earlier output.

    Each file holds a range of words, so looking up a word opens one file and skips the row
    groups without it.
    """
    index = text.concordance(spark.read.parquet(input_path)).repartitionByRange("word", "source").sortWithinPartitions("word", "source")
    index.write.mode("overwrite").parquet(output_path)


def look_up(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """The rows of one word in an index that :func:`run_concordance` wrote."""
    return spark.read.parquet(index_path).where(F.col("word") == word.lower())
