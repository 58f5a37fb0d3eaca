"""Streaming reports: each runs its stream over the table's files until all have arrived
and returns the result table, which must equal the batch report over the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheaf.plans.forum import POSTS_SQL
from sheaf.session import shared_dir
from sheaf.sources.forum_dump import parse_dump_lines
from sheaf.sources.tables import table
from sheaf.streaming import jobs
from sheaf.streaming import table as vtable


def _files(tables_dir: str, name: str) -> str:
    """The table's path as a pattern, which streams a single file as well as a folder of them."""
    return f"{tables_dir}/{name}.parque[t]"


def _run(spark: SparkSession, tables_dir: str, name: str, build, keys: list[str]) -> DataFrame:
    schema = table(spark, tables_dir, name).schema
    source = jobs.stream_files(spark, _files(tables_dir, name), schema)
    updates = build(source)
    root = shared_dir(spark, f"stream-{name}")
    q = jobs.start_upsert(updates, f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return vtable.read_table(spark, f"{root}/table", updates.schema, keys)


def streaming_vote_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net vote totals per post, kept current as vote events arrive."""
    return _run(spark, tables_dir, "post_votes", jobs.vote_totals_updates, ["post_id"])


def streaming_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-word counts, kept current as prose lines arrive."""
    return _run(spark, tables_dir, "text_lines", jobs.word_count_updates, ["word"])


def streaming_questions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions per month from a stream of posts with late and repeated rows."""
    return _run(spark, tables_dir, "forum_posts", jobs.questions_by_month_updates, ["month"])


def streaming_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-loan payments, received sum and late count as payments arrive."""
    return _run(spark, tables_dir, "loan_payments", jobs.payment_totals_updates, ["loan_id"])


def streaming_first_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First answer of every answered question, kept current while posts arrive in any order."""
    threads = _run(spark, tables_dir, "forum_posts", jobs.first_answer_updates, ["question_id"])
    return threads.where("asked is not null and answered is not null")


STREAMING_FIRST_ANSWERS_SQL = f"""
SELECT q.post_id AS question_id, q.created AS asked, arg_min(a.post_id, (a.created, a.post_id)) AS answer_id, MIN(a.created) AS answered
FROM {POSTS_SQL} q JOIN {POSTS_SQL} a ON a.parent_id = q.post_id AND a.post_type = 2 AND a.created IS NOT NULL
WHERE q.post_type = 1 AND q.created IS NOT NULL GROUP BY 1, 2
"""


def streaming_forum_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts table ingested continuously from the raw dump (quarantine kept beside it)."""
    name = "forum_export_lines"
    schema = table(spark, tables_dir, name).schema
    source = jobs.stream_files(spark, _files(tables_dir, name), schema)
    root = shared_dir(spark, "stream-dump")
    jobs.start_dump_ingest(source, f"{root}/lines", f"{root}/checkpoint").awaitTermination()
    return jobs.dump_ingest_results(spark, f"{root}/lines", parse_dump_lines(source).schema)[0]


STREAMING_PAYMENT_TOTALS_SQL = """
SELECT loan_id, CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(received_amount) AS DECIMAL(28,2)) AS received,
       CAST(count_if(COALESCE(received_date > due_date, false)) AS BIGINT) AS late_payments
FROM (SELECT DISTINCT * FROM loan_payments) p GROUP BY loan_id
"""
