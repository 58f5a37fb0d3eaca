"""Reports that compare exam subjects, and schools across subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheaf.operators import subjects as ops
from sheaf.plans.common import read_input
from sheaf.plans.exams import EXAM_SCHEMA
from sheaf.sources.tables import table


def subject_score_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely results in one subject go with results in another."""
    return ops.subject_correlations(table(spark, tables_dir, "exam_scores"))


CORRELATIONS_SQL = """
WITH b AS (SELECT student_id, subject, MAX(score) AS score FROM exam_scores WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2)
SELECT x.subject AS first_subject, y.subject AS second_subject, COUNT(*) AS students,
       CASE WHEN MIN(x.score) < MAX(x.score) AND MIN(y.score) < MAX(y.score) THEN round(corr(x.score, y.score), 6) END AS correlation
FROM b x JOIN b y ON x.student_id = y.student_id AND x.subject < y.subject GROUP BY 1, 2
"""


def school_league_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of each school, as it is and corrected for the ease of its students' subjects."""
    scores = table(spark, tables_dir, "exam_scores")
    return ops.adjusted_league(scores, ops.subject_ease(scores))


def run_adjusted_league(spark: SparkSession, input_path: str, league_path: str, ease_path: str, fmt: str = "parquet") -> None:
    """Write the adjusted league table and the ease of every subject, replacing earlier output."""
    scores = read_input(spark, input_path, EXAM_SCHEMA, fmt)
    ease = ops.subject_ease(scores)
    ease.write.mode("overwrite").parquet(ease_path)
    ops.adjusted_league(scores, ease).write.mode("overwrite").parquet(league_path)
