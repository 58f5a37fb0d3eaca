"""Loan rules on small hand-made rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from sheaf.functions.loans import legacy_date, loan_status
from sheaf.operators import loans

R = "loan_id long, rating string"
L = "loan_id long, start_date date, term int, borrowed decimal(18,2)"
P = "loan_id long, pay_no int, due_date date, due_amount decimal(18,2), received_date date, received_amount decimal(18,2)"
d = dt.date.fromisoformat


def test_ratings_impute_x(spark):
    df = spark.createDataFrame([(1, "x"), (2, "7"), (3, "X"), (4, " 3")], R)
    assert sorted(tuple(r) for r in loans.impute_ratings(df).collect()) == [(1, 5), (2, 7)]


def test_summary_example_and_cutoff(spark):
    ratings = spark.createDataFrame([(1, "2"), (2, "2")], R)
    ln = spark.createDataFrame([(1, d("2007-06-04"), 3, D("300")), (2, d("2015-06-04"), 3, D("300"))], L)
    pays = spark.createDataFrame(
        [(1, i, d(f"2007-0{6 + i}-04"), D("100"), d(f"2007-0{6 + i}-04"), D("100")) for i in (1, 2, 3)]
        + [(1, 3, d("2007-09-04"), D("100"), d("2007-09-04"), D("100"))],  # an exact re-exported copy
        P,
    )
    rows = loans.loan_summaries(ratings, ln, pays).collect()
    assert [(r["loan_id"], r["received"], r["late_payments"], r["status"]) for r in rows] == [(1, D("300.00"), 0, 0)]
    assert loans.future_loan_audit(ln).first()["future_loans"] == 1


def test_maturity_on_cutoff_stays(spark):
    ln = spark.createDataFrame([(1, d("2011-02-01"), 6, D("1")), (2, d("2014-01-01"), 6, D("1")), (3, d("2014-01-02"), 6, D("1"))], L)
    assert loans.future_loan_audit(ln, "2011-04-01").first()[0] == 3
    assert loans.future_loan_audit(ln, "2011-09-01").first()[0] == 2
    kept = [r["loan_id"] for r in loans.matured_loans(ln, "2014-07-01").collect()]
    assert sorted(kept) == [1, 2]
    clamp = spark.createDataFrame([(9, d("2014-01-31"), 1, D("1"))], L)
    assert loans.with_maturity(clamp).first()["maturity"] == d("2014-02-28")


def test_status_rules(spark):
    rows = [(D("1000"), D("1000"), n) for n in range(5)] + [(D("1000"), D("900"), 0), (D("100.90"), D("100.10"), 0)]
    df = spark.createDataFrame(rows, "b decimal(18,2), r decimal(28,2), l long")
    exact = [r[0] for r in df.select(loan_status(F.col("b"), F.col("r"), F.col("l"))).collect()]
    whole = [r[0] for r in df.select(loan_status(F.col("b"), F.col("r"), F.col("l"), whole_units=True)).collect()]
    assert exact == [0, 1, 2, 3, 3, 4, 4]
    assert whole[-1] == 0


def test_legacy_calendar(spark):
    df = spark.createDataFrame([(d("2014-01-31"),), (d("2014-02-01"),), (d("2014-07-01"),), (d("2013-12-15"),), (d("2012-01-30"),)], "x date")
    got = [r[0] for r in df.select(legacy_date(F.col("x"))).collect()]
    assert got == [d("2014-03-03"), d("2014-03-01"), d("2014-08-01"), d("2014-01-15"), d("2012-03-01")]


def test_late_payment_on_time_in_legacy(spark):
    ratings = spark.createDataFrame([(1, "1")], R)
    ln = spark.createDataFrame([(1, d("2013-12-31"), 1, D("10"))], L)
    pays = spark.createDataFrame([(1, 1, d("2014-01-31"), D("10"), d("2014-02-01"), D("10"))], P)
    assert loans.loan_summaries(ratings, ln, pays).first()["late_payments"] == 1
    legacy = loans.loan_summaries(ratings, ln, pays, legacy_calendar=True).first()
    assert legacy["late_payments"] == 0


def test_no_payments_is_unrepaid(spark):
    ratings = spark.createDataFrame([(1, "3")], R)
    ln = spark.createDataFrame([(1, d("2010-01-01"), 3, D("50"))], L)
    pays = spark.createDataFrame([], P)
    r = loans.loan_summaries(ratings, ln, pays).first()
    assert (r["received"], r["late_payments"], r["status"]) == (D("0.00"), 0, 4)


def test_histogram_merge_and_percentages(spark):
    parts = spark.createDataFrame([(1, 1, 1, 1, 1, 1), (1, 2, 3, 4, 5, 6)], "rating int, c0 long, c1 long, c2 long, c3 long, c4 long")
    merged = loans.merge_histograms(parts).first()
    assert [merged[f"c{i}"] for i in range(5)] == [3, 4, 5, 6, 7] and merged["loans"] == 25
    pct = loans.status_percentages(loans.merge_histograms(parts)).first()
    assert [pct[n] for n in loans.STATUS_NAMES] == [12.0, 16.0, 20.0, 24.0, 28.0]


def test_percentages_sum_to_100(spark, sf001):
    from sheaf.plans.loans import loan_risk_metrics

    for r in loan_risk_metrics(spark, sf001).collect():
        assert abs(sum(r[n] for n in loans.STATUS_NAMES) - 100.0) < 1e-9


def test_model_scores_are_probabilities_and_stable(spark, data_root):
    import os

    from sheaf.plans.loans import loan_nonrepayment_model, loan_summaries_build

    tables = os.path.join(data_root, "sf0.1")
    a = {r[0]: r[1] for r in loan_nonrepayment_model(spark, tables).collect()}
    b = {r[0]: r[1] for r in loan_nonrepayment_model(spark, tables).collect()}
    assert a and all(0.0 <= p <= 1.0 for p in a.values())
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)
    labels = {r["loan_id"]: r["status"] == 4 for r in loan_summaries_build(spark, tables).where("start_date >= date'2012-01-01'").collect()}
    pos = [a[k] for k, y in labels.items() if y]
    neg = [a[k] for k, y in labels.items() if not y]
    if min(len(pos), len(neg)) >= 200:
        import numpy as np

        p, n = np.array(pos), np.array(neg)
        auc = (np.sum(p[:, None] > n[None, :]) + 0.5 * np.sum(p[:, None] == n[None, :])) / (len(p) * len(n))
        assert auc >= 0.60


def test_late_streaks(spark):
    # pay_no 1..7 late, late, on time, late, late, late, missed (not late); pay 3 repeated
    pattern = [5, 5, 0, 3, 3, 3, None]
    rows = [
        (1, i + 1, d("2014-01-10"), D("1"), None if lag is None else d("2014-01-10") + dt.timedelta(days=lag), D("1"))
        for i, lag in enumerate(pattern)
    ] + [(1, 3, d("2014-01-10"), D("1"), d("2014-01-10"), D("1")), (2, 1, d("2014-01-10"), D("1"), d("2014-01-01"), D("1"))]
    pays = spark.createDataFrame(rows, P)
    got = sorted(tuple(r) for r in loans.late_payment_streaks(pays).collect())
    assert got == [(1, 7, 5, 3), (2, 1, 0, 0)]
