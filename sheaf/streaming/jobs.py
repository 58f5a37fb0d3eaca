"""Streaming jobs: running vote, word, month and payment totals, and the dump ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sheaf.functions.loans import is_late
from sheaf.functions.text import month_key
from sheaf.operators.text import long_words
from sheaf.sources.forum_dump import parse_dump_lines, resolve_parsed
from sheaf.streaming import table as vtable


def stream_files(
    spark: SparkSession, folder: str, schema: StructType, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_upsert(
    updates: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a stateful aggregate in update mode; each batch writes its changed keys."""
    return _start(updates, "update", table_root, checkpoint, available_now)


def _start(rows: DataFrame, mode: str, root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    vtable.start_table(rows.sparkSession, root, rows.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        vtable.write_batch(batch, root, batch_id)

    w = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ---- the running totals --------------------------------------------------------------

def vote_totals_updates(votes: DataFrame) -> DataFrame:
    """Running signed vote sum per post."""
    return votes.where(F.col("vote").isNotNull()).groupBy("post_id").agg(F.sum("vote").alias("votes"))


def word_count_updates(lines: DataFrame, min_len: int = 7) -> DataFrame:
    """Running count of each long word."""
    words = lines.select(F.explode(long_words(F.col("line"), min_len)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def questions_by_month_updates(posts: DataFrame) -> DataFrame:
    """Running questions per month; each post id counts once however often it arrives.

    Late rows keep their own month, so no watermark drops them; the state remembers every
    question id seen.
    """
    q = posts.where((F.col("post_type") == 1) & F.col("created").isNotNull()).dropDuplicates(["post_id"])
    return q.groupBy(month_key(F.col("created")).alias("month")).agg(F.count(F.lit(1)).alias("questions"))


def payment_totals_updates(payments: DataFrame) -> DataFrame:
    """Running per-loan payments, received sum and late count; each (loan_id, pay_no) once."""
    p = payments.dropDuplicates(["loan_id", "pay_no"])
    return p.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("received_amount").cast("decimal(28,2)").alias("received"),
        F.count_if(is_late(F.col("due_date"), F.col("received_date"))).alias("late_payments"),
    )


def first_answer_updates(posts: DataFrame) -> DataFrame:
    """``question_id, asked, answer_id, answered`` per thread; ``asked`` or the answer is null until it has arrived.

    A question and its answers update the same row, whichever comes first. Smallest values
    don't change when a post arrives again, so neither order, copies nor batches matter, and
    there is no watermark that could drop a late post. The state has one row per thread.
    """
    known = posts.where("created is not null and (post_type = 1 or (post_type = 2 and parent_id is not null))")
    answer = F.when(F.col("post_type") == 2, F.struct("created", "post_id"))
    per = known.groupBy(F.when(F.col("post_type") == 1, F.col("post_id")).otherwise(F.col("parent_id")).alias("question_id"))
    found = per.agg(F.min(F.when(F.col("post_type") == 1, F.col("created"))).alias("asked"), F.min(answer).alias("first"))
    return found.select("question_id", "asked", F.col("first.post_id").alias("answer_id"), F.col("first.created").alias("answered"))


# ---- the dump ingest -----------------------------------------------------------------

def start_dump_ingest(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving dump lines and append them, good and bad, to ``root``.

    The stream keeps no state: whether an id has several different texts is found when the
    results are read.
    """
    return _start(parse_dump_lines(lines), "append", root, checkpoint, available_now)


def dump_ingest_results(spark: SparkSession, root: str, parsed_schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(posts, quarantine) of all lines that the ingest has appended to ``root``."""
    return resolve_parsed(vtable.read_batches(spark, root, parsed_schema))
