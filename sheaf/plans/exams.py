"""Exam-score reports and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from sheaf.operators import custom, scores
from sheaf.plans.common import read_input
from sheaf.session import shared_dir
from sheaf.sources.lines import read_records, write_key_value
from sheaf.sources.sequence import read_sequence_file, write_sequence_file
from sheaf.sources.tables import table

# Positional layout of a headerless exam line: id,school,subject,score
EXAM_SCHEMA = StructType(
    [
        StructField("student_id", LongType()),
        StructField("school", StringType()),
        StructField("subject", StringType()),
        StructField("score", LongType()),
    ]
)

AVERAGE_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("school", StringType()),
        StructField("subject", StringType()),
        StructField("mean_score", DoubleType()),
    ]
)


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "exam_scores")


# ---- reports -----------------------------------------------------------------------

def subject_average_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of each exact subject text."""
    return scores.subject_averages(_scores(spark, tables_dir))


SUBJECT_AVERAGE_SQL = """
SELECT subject, CAST(SUM(score) AS DOUBLE) / COUNT(score) AS mean_score
FROM exam_scores WHERE subject IS NOT NULL AND score IS NOT NULL
GROUP BY subject
"""


def school_subject_average_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of each exact school and subject."""
    return scores.school_subject_averages(_scores(spark, tables_dir))


SCHOOL_SUBJECT_AVERAGE_SQL = """
SELECT school, subject, CAST(SUM(score) AS DOUBLE) / COUNT(score) AS mean_score
FROM exam_scores
WHERE school IS NOT NULL AND subject IS NOT NULL AND score IS NOT NULL
GROUP BY school, subject
"""


def top_school_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject the school with the highest mean (ties to the smallest name)."""
    return scores.top_school_per_subject(scores.school_subject_averages(_scores(spark, tables_dir)))


TOP_SCHOOL_SQL = f"""
SELECT subject, school, mean_score FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY mean_score DESC, school) AS rn
  FROM ({SCHOOL_SUBJECT_AVERAGE_SQL}) a
) r WHERE rn = 1
"""


def top_school_passing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top school per subject over scores above 50, subject upper-cased after grouping."""
    return scores.top_school_passing(_scores(spark, tables_dir))


TOP_SCHOOL_PASSING_SQL = """
SELECT subject AS source_subject, upper(subject) AS subject, school, mean_score FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY mean_score DESC, school) AS rn FROM (
    SELECT school, subject, CAST(SUM(score) AS DOUBLE) / COUNT(score) AS mean_score
    FROM exam_scores WHERE score > 50 AND school IS NOT NULL AND subject IS NOT NULL
    GROUP BY school, subject) a
) r WHERE rn = 1
"""


def passing_average_audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School and subject means over passing scores with the number of passing rows."""
    return scores.passing_averages(_scores(spark, tables_dir))


PASSING_AVERAGE_SQL = """
SELECT school, subject, CAST(SUM(score) AS DOUBLE) / COUNT(score) AS mean_score,
       CAST(COUNT(*) AS BIGINT) AS passing
FROM exam_scores WHERE score > 50 AND school IS NOT NULL AND subject IS NOT NULL
GROUP BY school, subject
"""


def low_score_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows the passing filter drops for a low score, and how many lack a score."""
    return scores.low_score_audit(_scores(spark, tables_dir))


LOW_SCORE_AUDIT_SQL = """
SELECT CAST(count_if(score <= 50) AS BIGINT) AS low_scores,
       CAST(count_if(score IS NULL) AS BIGINT) AS missing_scores
FROM exam_scores
"""


def rejected_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the passing filter drops, with the reason."""
    return scores.rejected_scores(_scores(spark, tables_dir))


REJECTED_SCORES_SQL = """
SELECT student_id, school, subject, score,
       CASE WHEN score IS NULL THEN 'missing' ELSE 'low' END AS reason
FROM exam_scores WHERE score IS NULL OR score <= 50
"""


def subject_max_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest score of each exact subject."""
    return scores.max_score_per_subject(_scores(spark, tables_dir))


SUBJECT_MAX_SCORE_SQL = """
SELECT subject, MAX(score) AS max_score FROM exam_scores
WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY subject
"""


def scores_secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row by subject, then score descending, with its rank in the subject."""
    return scores.scores_in_order(_scores(spark, tables_dir))


SCORES_SECONDARY_SORT_SQL = """
SELECT student_id, school, subject, score,
       CAST(rank() OVER (PARTITION BY subject ORDER BY score DESC) AS BIGINT) AS rank_in_subject
FROM exam_scores WHERE subject IS NOT NULL AND score IS NOT NULL
"""


def pass_rate_by_school_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows above 50 per school and subject."""
    return scores.pass_rates(_scores(spark, tables_dir))


PASS_RATE_SQL = """
SELECT school, subject, CAST(COUNT(*) AS BIGINT) AS n, CAST(count_if(score > 50) AS BIGINT) AS passing,
       CAST(count_if(score > 50) AS DOUBLE) / COUNT(*) AS pass_rate
FROM exam_scores WHERE school IS NOT NULL AND subject IS NOT NULL AND score IS NOT NULL
GROUP BY school, subject
"""


def school_rank_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table of schools within each subject by mean score."""
    return scores.school_ranks(scores.school_subject_averages(_scores(spark, tables_dir)))


SCHOOL_RANK_SQL = f"""
SELECT subject, school, mean_score,
       CAST(rank() OVER (PARTITION BY subject ORDER BY mean_score DESC) AS BIGINT) AS rank
FROM ({SCHOOL_SUBJECT_AVERAGE_SQL}) a
"""


def approx_subject_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per subject."""
    return scores.subject_score_quantiles(_scores(spark, tables_dir))


def exam_handoff_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School and subject averages written as SequenceFile records and read back."""
    path = shared_dir(spark, "exam-handoff")
    write_averages_binary(scores.school_subject_averages(_scores(spark, tables_dir)), path)
    return read_averages_binary(spark, path)


EXAM_HANDOFF_SQL = f"""
SELECT school || ',' || subject AS key, school, subject, mean_score FROM ({SCHOOL_SUBJECT_AVERAGE_SQL}) a
"""


def write_averages_binary(averages: DataFrame, path: str) -> None:
    """Hand-off records: ``Text`` key ``school,subject``, value a map of typed fields."""
    write_sequence_file(scores.handoff_key(averages), path, key="key", fields=["school", "subject", "mean_score"])


def read_averages_binary(spark: SparkSession, path: str) -> DataFrame:
    return read_sequence_file(spark, path, AVERAGE_SCHEMA, key="key")


# ---- caller-code examples ----------------------------------------------------------

def _sum_count(pdf):
    import pandas as pd

    return pd.DataFrame(
        {"subject": [pdf["subject"].iloc[0]], "total": [float(pdf["total"].sum())], "n": [int(pdf["n"].sum())]}
    )


def _mean_of_group(pdf):
    import pandas as pd

    total, n = float(pdf["total"].sum()), int(pdf["n"].sum())
    return pd.DataFrame({"subject": [pdf["subject"].iloc[0]], "total": [total], "n": [n], "mean_score": [total / n]})


def user_group_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject means by caller code: a type-keeping (total, n) combiner, then a final reduce."""
    rows = _scores(spark, tables_dir).where(F.col("subject").isNotNull() & F.col("score").isNotNull())
    start = rows.select("subject", F.col("score").cast("double").alias("total"), F.lit(1).cast("bigint").alias("n"))
    return custom.aggregate_groups(
        start,
        ["subject"],
        _mean_of_group,
        "subject string, total double, n bigint, mean_score double",
        combine=_sum_count,
        combine_schema="subject string, total double, n bigint",
    )


USER_GROUP_REDUCE_SQL = """
SELECT subject, CAST(SUM(score) AS DOUBLE) AS total, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(SUM(score) AS DOUBLE) / COUNT(*) AS mean_score
FROM exam_scores WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY subject
"""


# ---- jobs with paths ---------------------------------------------------------------

def run_subject_average(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Write ``subject<TAB>mean`` lines, replacing earlier output."""
    df = scores.subject_averages(read_input(spark, input_path, EXAM_SCHEMA, fmt))
    write_key_value(df, output_path, "subject", "mean_score")


def run_school_subject_average(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Write ``school,subject<TAB>mean`` lines as a hand-off for later jobs."""
    df = scores.handoff_key(scores.school_subject_averages(read_input(spark, input_path, EXAM_SCHEMA, fmt)))
    write_key_value(df, output_path, "key", "mean_score")


def run_top_school(
    spark: SparkSession, input_path: str, intermediate_path: str, output_path: str, handoff: str = "text", fmt: str = "parquet"
) -> None:
    """Two stages: averages handed over as text or binary records, then the top school per subject."""
    averages = scores.school_subject_averages(read_input(spark, input_path, EXAM_SCHEMA, fmt))
    if handoff == "binary":
        write_averages_binary(averages, intermediate_path)
        stage2 = read_averages_binary(spark, intermediate_path)
    else:
        # three fields between tabs: names may hold commas
        write_key_value(averages, intermediate_path, F.concat("school", F.lit("\t"), "subject"), "mean_score")
        stage2 = read_records(spark, intermediate_path, StructType.fromDDL("school string, subject string, mean_score double"), "\t")
    top = scores.top_school_per_subject(stage2)
    write_key_value(scores.top_school_lines(top), output_path, "subject", "label")


def run_top_school_passing(spark: SparkSession, input_path: str, output_path: str, above: int = 50, fmt: str = "parquet") -> None:
    """Write ``SUBJECT<TAB>school - mean`` lines over passing scores."""
    top = scores.top_school_passing(read_input(spark, input_path, EXAM_SCHEMA, fmt), above)
    write_key_value(scores.top_school_lines(top), output_path, "subject", "label")


def run_passing_average_audited(
    spark: SparkSession, input_path: str, output_path: str, rejected_path: str, above: int = 50, fmt: str = "parquet"
) -> dict:
    """Passing means, with the low-score counter observed and every dropped row logged."""
    from pyspark.sql import Observation

    rows = read_input(spark, input_path, EXAM_SCHEMA, fmt)
    obs = Observation("low_scores")
    observed = rows.observe(
        obs,
        F.count_if(F.col("score") <= above).alias("low_scores"),
        F.count_if(F.col("score").isNull()).alias("missing_scores"),
    )
    means = scores.passing_averages(observed, above).withColumn("key", F.concat_ws(",", "school", "subject"))
    write_key_value(means, output_path, "key", "mean_score")
    scores.rejected_scores(rows, above).write.mode("overwrite").parquet(rejected_path)
    return obs.get


def run_max_score(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Write ``subject<TAB>highest score`` lines."""
    write_key_value(scores.max_score_per_subject(read_input(spark, input_path, EXAM_SCHEMA, fmt)), output_path, "subject", "max_score")


def run_scores_secondary_sort(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Write every row, fields between tabs, in subject and descending score order."""
    scores.scores_in_order(read_input(spark, input_path, EXAM_SCHEMA, fmt)).write.mode("overwrite").csv(output_path, sep="\t")


def school_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per school and subject in ten-point score bands, to compare results beyond the mean."""
    return scores.score_bands(_scores(spark, tables_dir))


SCHOOL_SCORE_BANDS_SQL = """
SELECT school, subject, CAST(FLOOR(score / 10) * 10 AS BIGINT) AS band, CAST(COUNT(*) AS BIGINT) AS rows
FROM exam_scores WHERE school IS NOT NULL AND subject IS NOT NULL AND score IS NOT NULL
GROUP BY 1, 2, 3
"""
