"""The operators applied to a folder of Parquet tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm import (
    decontaminate, filter_audit, language, licences, mixture, pieces, quality, repeats, rules, scoring, simhash, tokens, warc,
)
from sheaf.sources.tables import table


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items."""
    found = decontaminate.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of every document, two epochs at most."""
    mixed = mixture.mix_sources(table(spark, tables_dir, "documents"), weights=(5, 2, 1), total_share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its WARC record has it, after writing and reading the archives."""
    records = warc.read_archives(warc.write_archives(table(spark, tables_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read from the files written."""
    files = tokens.write_token_files(table(spark, tables_dir, "documents"), end_id=2)
    return tokens.read_token_files(files).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), cutoff=0.3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(table(spark, tables_dir, "documents"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    found = rules.apply_rules(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of nine tenths of them."""
    return scoring.score_documents(table(spark, tables_dir, "documents"))


def licence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and templates of every document."""
    found = licences.scan_licences(table(spark, tables_dir, "documents"))
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases.start")).alias("first_word"), F.array_max(F.col("phrases.start")).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat(F.col("phrases.label"), F.col("spans.label"))).alias("labels"), "score",
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest of them, and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return repeats.collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and checksum of the text that they decode to."""
    found = pieces.encode_pieces(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove per language, in every order."""
    return filter_audit.audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
