"""Prepares a corpus for training: from raw documents to files of token ids.

Each stage is a function of (spark, docs, tables_dir) and works on all that the stage before
it kept. Between stages the documents are written as Parquet and read again, so a lost
executor costs one stage's work at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheaf.llm import decontaminate, mixture, quality, simhash, tokens
from sheaf.session import shared_dir
from sheaf.sources.tables import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.keep_good(docs, table(spark, tables_dir, "labels"), cutoff=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: 3-word shingles, at most 2 differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixture.mixed_documents(docs, weights=(5, 2, 1), total_share=1.5, max_epochs=2.0)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in files; where each document's ids are."""
    files = tokens.write_token_files(docs, end_id=2)
    return tokens.read_token_files(files).select("doc_id", "start", "n_tokens", "ids_crc32")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs, folder = table(spark, tables_dir, "documents"), shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
