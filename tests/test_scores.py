"""Exam-score rules on small hand-made rows."""

from pyspark.sql import functions as F

from sheaf.operators import scores

S = "student_id long, school string, subject string, score long"


def _rows(spark, rows):
    return spark.createDataFrame(rows, S)


def test_subject_means(spark):
    df = _rows(spark, [(1, "q", "music", 61), (2, "r", "music", 72), (3, "q", "botany", 44), (4, "q", "botany", None)])
    assert {r[0]: r[1] for r in scores.subject_averages(df).collect()} == {"music": 66.5, "botany": 44.0}


def test_merge_partials_is_not_mean_of_means(spark):
    parts = spark.createDataFrame([("x", 12.5, 1), ("x", 40.0, 4), ("x", 7.5, 1)], "subject string, total double, n long")
    r = scores.merge_averages(parts).first()
    assert (r["total"], r["n"], r["mean_score"]) == (60.0, 6, 10.0)


def test_top_school_ties_go_to_smallest_name(spark):
    df = _rows(spark, [(1, "Zed", "art", 80), (2, "Abe", "art", 80), (3, "Mid", "art", 70), (4, "B", "art ", 10)])
    got = sorted(tuple(r) for r in scores.top_school_per_subject(scores.school_subject_averages(df)).collect())
    assert got == [("art", "Abe", 80.0), ("art ", "B", 10.0)]


def test_passing_filter_drops_fifty(spark):
    df = _rows(spark, [(1, "s", "art", 50), (2, "s", "art", 51), (3, "s", "Art", 90), (4, "s", "art", None)])
    top = sorted(tuple(r) for r in scores.top_school_passing(df).collect())
    assert top == [("Art", "ART", "s", 90.0), ("art", "ART", "s", 51.0)]
    audit = scores.low_score_audit(df).first()
    assert (audit["low_scores"], audit["missing_scores"]) == (1, 1)
    reasons = sorted(r["reason"] for r in scores.rejected_scores(df).collect())
    assert reasons == ["low", "missing"]


def test_kept_plus_rejected_is_everything(spark, sf001):
    df = spark.read.parquet(f"{sf001}/exam_scores.parquet")
    assert scores.passing_scores(df).count() + scores.rejected_scores(df).count() == df.count()


def test_rank_in_subject_and_order(spark):
    df = _rows(spark, [(1, "s", "b", 5), (2, "s", "b", 9), (3, "s", "b", 9), (4, "s", "a", 1), (5, "s", "b", 1)])
    got = [(r["subject"], r["score"], r["rank_in_subject"]) for r in scores.scores_in_order(df).collect()]
    assert got == [("a", 1, 1), ("b", 9, 1), ("b", 9, 1), ("b", 5, 3), ("b", 1, 4)]


def test_quantiles_hold_rank_bounds(spark, sf001):
    df = spark.read.parquet(f"{sf001}/exam_scores.parquet").where(F.col("subject").isNotNull() & F.col("score").isNotNull())
    exact = {}
    for r in df.select("subject", "score").collect():
        exact.setdefault(r[0], []).append(r[1])
    for r in scores.subject_score_quantiles(df).collect():
        vals = sorted(exact[r["subject"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            tol = max(1, 0.01 * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals and lo - tol <= q * n and q * n <= hi + tol


def test_results_do_not_depend_on_partitioning(spark, sf001):
    df = spark.read.parquet(f"{sf001}/exam_scores.parquet")
    a = sorted(tuple(r) for r in scores.school_subject_averages(df).collect())
    b = sorted(tuple(r) for r in scores.school_subject_averages(df.repartition(37)).collect())
    assert a == b
