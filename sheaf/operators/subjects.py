"""Exam subjects compared with each other, over the students who took several."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def subject_correlations(scores: DataFrame) -> DataFrame:
    """``first_subject, second_subject, students, correlation`` for every pair that a student took.

    A student's result in a subject is the best of its scores. Each student gives one row per
    pair of its subjects, added up as whole numbers before anything is shuffled. Correlations
    are rounded to six decimals, and null where one of the two results never differs.
    """
    best = scores.where("subject is not null and score is not null").groupBy("student_id", "subject").agg(F.max("score").alias("score"))
    taken = best.groupBy("student_id").agg(F.sort_array(F.collect_list(F.struct("subject", "score"))).alias("taken"))
    pairs = taken.select("taken", F.explode("taken").alias("a")).select("a", F.explode(F.filter("taken", lambda b: b["subject"] > F.col("a.subject"))).alias("b"))
    pairs = pairs.select(F.col("a.subject").alias("first_subject"), F.col("b.subject").alias("second_subject"), F.col("a.score").alias("x"), F.col("b.score").alias("y"))
    total = lambda column, name: F.sum(column).cast("decimal(19,0)").alias(name)
    x, y = F.col("x"), F.col("y")
    sums = pairs.groupBy("first_subject", "second_subject").agg(
        F.count("*").alias("students"), total(x, "x"), total(y, "y"), total(x * x, "xx"), total(y * y, "yy"), total(x * y, "xy"))
    n = F.col("students").cast("decimal(19,0)")
    spread = lambda a, b, ab: (n * F.col(ab) - F.col(a) * F.col(b)).cast("double")
    both = F.sqrt(spread("x", "x", "xx")) * F.sqrt(spread("y", "y", "yy"))
    return sums.select("first_subject", "second_subject", "students", F.when(both > 0, F.round(spread("x", "y", "xy") / both, 6)).alias("correlation"))


def subject_ease(scores: DataFrame) -> DataFrame:
    """``subject, ease``: how much higher the same students score in a subject than elsewhere.

    Students and subjects get numbers that together fit all scores with the least squared
    error. A student's number is the mean of what the subjects leave of its scores, which
    leaves one equation per subject; their coefficients are sums over students. Only this square
    table of subjects comes to the driver. Subjects are linked if a student has scores in
    both; over the rows of linked subjects, ease averages zero.
    """
    rows = scores.where("school is not null and subject is not null and score is not null")
    per = rows.groupBy("student_id", "subject").agg(F.count("*").alias("n"), F.sum("score").alias("s"))
    taken = per.groupBy("student_id").agg(F.collect_list(F.struct("subject", "n", "s")).alias("taken"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    one = taken.select("n", "s", "taken", F.explode("taken").alias("a"))
    pairs = one.select("n", "s", "a", F.explode("taken").alias("b"))
    same = F.col("a.subject") == F.col("b.subject")
    shared = pairs.groupBy(F.col("a.subject").alias("a"), F.col("b.subject").alias("b")).agg(
        F.sum(F.col("a.n") * F.col("b.n") / F.col("n")).alias("shared"),
        F.sum(F.when(same, F.col("a.n"))).alias("n"),
        F.sum(F.when(same, F.col("a.s") - F.col("a.n") * F.col("s") / F.col("n"))).alias("above"),
    ).collect()
    names = sorted({r["a"] for r in shared})
    at = {name: i for i, name in enumerate(names)}
    matrix, above, n = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    for r in shared:
        i, j = at[r["a"]], at[r["b"]]
        matrix[i, j] -= r["shared"]
        if i == j:
            matrix[i, i] += r["n"]
            n[i], above[i] = r["n"], r["above"]
    ease, group = np.zeros(len(names)), np.arange(len(names))
    for r in shared:
        group[group == group[at[r["a"]]]] = group[at[r["b"]]]
    for g in np.unique(group):
        linked = np.flatnonzero(group == g)
        found = np.linalg.lstsq(matrix[np.ix_(linked, linked)], above[linked], rcond=None)[0]
        ease[linked] = found - np.average(found, weights=n[linked])
    return scores.sparkSession.createDataFrame(list(zip(names, ease.tolist(), strict=True)), "subject string, ease double")


def adjusted_league(scores: DataFrame, ease: DataFrame) -> DataFrame:
    """``school, n, mean_score, adjusted_mean``: the mean score, and the mean of scores less the ease of their subjects."""
    rows = scores.where("school is not null and subject is not null and score is not null")
    per = rows.groupBy("school", "subject").agg(F.count("*").alias("n"), F.sum("score").alias("s")).join(F.broadcast(ease), "subject")
    n = F.sum("n")
    return per.groupBy("school").agg(
        n.alias("n"), (F.sum("s") / n).alias("mean_score"), ((F.sum("s") - F.sum(F.col("n") * F.col("ease"))) / n).alias("adjusted_mean"))
