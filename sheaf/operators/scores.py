"""Exam-score analyses: means, top schools, pass rates, maxima, ranks and audits.

Groups are keyed by the exact text of school and subject (case and trailing spaces
matter). Means are one sum divided by one count over all rows of a group, so they never
depend on how rows are split across tasks; Spark computes them with partial aggregation
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.fields import report_label

PASS_ABOVE = 50


def _mean(col: str = "score"):
    return (F.sum(col).cast("double") / F.count(col)).alias("mean_score")


def subject_averages(scores: DataFrame) -> DataFrame:
    """``subject, mean_score`` over rows with a subject and a score."""
    return (
        scores.where(F.col("subject").isNotNull() & F.col("score").isNotNull())
        .groupBy("subject")
        .agg(_mean())
    )


def school_subject_averages(scores: DataFrame) -> DataFrame:
    """``school, subject, mean_score`` over rows with school, subject and score."""
    return (
        scores.where(F.col("school").isNotNull() & F.col("subject").isNotNull() & F.col("score").isNotNull())
        .groupBy("school", "subject")
        .agg(_mean())
    )


def passing_scores(scores: DataFrame, above: int = PASS_ABOVE) -> DataFrame:
    """Rows whose score is greater than ``above`` (the threshold itself fails)."""
    return scores.where(F.col("score") > above)


def top_school_per_subject(averages: DataFrame) -> DataFrame:
    """Per subject the school with the largest mean; equal means go to the smallest name.

    The input is already one row per school and subject, so each subject's group is as
    large as its number of schools.
    """
    w = Window.partitionBy("subject").orderBy(F.desc("mean_score"), F.asc("school"))
    return (
        averages.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("subject", "school", "mean_score")
    )


def school_ranks(averages: DataFrame) -> DataFrame:
    """Every school ranked within its subject by mean (equal means share a rank)."""
    w = Window.partitionBy("subject").orderBy(F.desc("mean_score"))
    return averages.select("subject", "school", "mean_score", F.rank().over(w).cast("bigint").alias("rank"))


def top_school_passing(scores: DataFrame, above: int = PASS_ABOVE) -> DataFrame:
    """Top school per exact subject over passing rows, subject upper-cased after grouping."""
    top = top_school_per_subject(school_subject_averages(passing_scores(scores, above)))
    return uppercase_keys(top.withColumn("source_subject", F.col("subject"))).select(
        "source_subject", "subject", "school", "mean_score"
    )


def passing_averages(scores: DataFrame, above: int = PASS_ABOVE) -> DataFrame:
    """``school, subject, mean_score, passing`` over rows with score above the threshold."""
    kept = passing_scores(scores, above).where(F.col("school").isNotNull() & F.col("subject").isNotNull())
    return kept.groupBy("school", "subject").agg(_mean(), F.count("score").alias("passing"))


def low_score_audit(scores: DataFrame, above: int = PASS_ABOVE) -> DataFrame:
    """One row: ``low_scores`` (score at most ``above``) and ``missing_scores`` (null score)."""
    return scores.agg(
        F.count_if(F.col("score") <= above).alias("low_scores"),
        F.count_if(F.col("score").isNull()).alias("missing_scores"),
    )


def rejected_scores(scores: DataFrame, above: int = PASS_ABOVE) -> DataFrame:
    """The rows the passing filter drops, with ``reason`` ``missing`` or ``low``."""
    dropped = scores.where(F.col("score").isNull() | (F.col("score") <= above))
    return dropped.select(
        "student_id", "school", "subject", "score",
        F.when(F.col("score").isNull(), "missing").otherwise("low").alias("reason"),
    )


def max_score_per_subject(scores: DataFrame) -> DataFrame:
    """``subject, max_score``: no sort is needed for the first value of a descending order."""
    return (
        scores.where(F.col("subject").isNotNull() & F.col("score").isNotNull())
        .groupBy("subject")
        .agg(F.max("score").alias("max_score"))
    )


def scores_in_order(scores: DataFrame) -> DataFrame:
    """Every row by subject ascending, score descending, with its rank in the subject.

    The rank is 1 plus the number of rows of the subject with a strictly greater score. It
    is computed from per-(subject, score) counts, so no task ever holds a whole subject;
    the counts are joined back (AQE broadcasts them when their measured size is small).
    The final order is a range-partitioned sort.
    """
    rows = scores.where(F.col("subject").isNotNull() & F.col("score").isNotNull())
    counts = rows.groupBy("subject", "score").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("subject").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        "subject", "score", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("bigint").alias("rank_in_subject")
    )
    # order among equal scores is free; the extra sort keys let the range partitioner split
    # a (subject, score) group that is too large for one task
    return (
        rows.join(ranks, ["subject", "score"], "inner")
        .select("student_id", "school", "subject", "score", "rank_in_subject")
        .orderBy(F.asc("subject"), F.desc("score"), F.asc("student_id"), F.asc("school"))
    )


def pass_rates(scores: DataFrame, above: int = PASS_ABOVE) -> DataFrame:
    """``school, subject, n, passing, pass_rate`` over rows with school, subject and score."""
    rows = scores.where(F.col("school").isNotNull() & F.col("subject").isNotNull() & F.col("score").isNotNull())
    return (
        rows.groupBy("school", "subject")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("score") > above).alias("passing"))
        .withColumn("pass_rate", F.col("passing").cast("double") / F.col("n"))
    )


def subject_score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``subject, n, p50, p90`` from a mergeable quantile sketch (rank error 1/accuracy)."""
    rows = scores.where(F.col("subject").isNotNull() & F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return rows.groupBy("subject").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "subject", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def partial_averages(scores: DataFrame, chunk: str) -> DataFrame:
    """Per ``chunk`` and subject the partial ``total`` and ``n``, as a combiner emits them."""
    rows = scores.where(F.col("subject").isNotNull() & F.col("score").isNotNull())
    return rows.groupBy(chunk, "subject").agg(
        F.sum("score").cast("double").alias("total"), F.count(F.lit(1)).alias("n")
    )


def merge_averages(partials: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge ``(total, n)`` partials and divide once: never a mean of means."""
    keys = keys or ["subject"]
    return (
        partials.groupBy(*keys)
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .withColumn("mean_score", F.col("total") / F.col("n"))
    )


def handoff_key(averages: DataFrame) -> DataFrame:
    """Add the ``school,subject`` text key used by the hand-off between stages."""
    return averages.withColumn("key", F.concat_ws(",", "school", "subject"))


def top_school_lines(top: DataFrame) -> DataFrame:
    """``subject`` and the ``school - mean`` label of the published report."""
    return top.select("subject", report_label(F.col("school"), F.col("mean_score")).alias("label"))


def uppercase_keys(df: DataFrame, col: str = "subject") -> DataFrame:
    """Upper-case a key after aggregation, so groups that differ in case stay apart."""
    return df.withColumn(col, F.upper(col))


def score_bands(scores: DataFrame, width: int = 10) -> DataFrame:
    """``school, subject, band, rows``: rows per ``width``-point score band (band = lower bound)."""
    rows = scores.where(F.col("school").isNotNull() & F.col("subject").isNotNull() & F.col("score").isNotNull())
    band = (F.floor(F.col("score") / width) * width).cast("bigint")
    return rows.groupBy("school", "subject", band.alias("band")).agg(F.count(F.lit(1)).alias("rows"))
