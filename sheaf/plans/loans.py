"""Loan risk reports and jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from sheaf.functions.loans import is_late
from sheaf.operators import custom
from sheaf.operators import loans as ops
from sheaf.plans.common import read_input
from sheaf.sources.jdbc import write_table
from sheaf.sources.tables import table

# Positional layouts of headerless loan lines.
RATING_SCHEMA = StructType([StructField("loan_id", LongType()), StructField("rating", StringType())])
LOAN_SCHEMA = StructType(
    [
        StructField("loan_id", LongType()),
        StructField("start_date", DateType()),
        StructField("term", IntegerType()),
        StructField("borrowed", DecimalType(18, 2)),
    ]
)
PAYMENT_SCHEMA = StructType(
    [
        StructField("loan_id", LongType()),
        StructField("pay_no", IntegerType()),
        StructField("due_date", DateType()),
        StructField("due_amount", DecimalType(18, 2)),
        StructField("received_date", DateType()),
        StructField("received_amount", DecimalType(18, 2)),
    ]
)


def _inputs(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return table(spark, d, "loan_ratings"), table(spark, d, "loans"), table(spark, d, "loan_payments")


def loan_summaries_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per matured, rated loan: received, late payments, status."""
    return ops.loan_summaries(*_inputs(spark, tables_dir))


# Ratings read as integers ('x' is 5); payments one copy per (loan_id, pay_no).
RATINGS_SQL = """
(SELECT loan_id, CASE WHEN rating = 'x' THEN 5
                      WHEN regexp_full_match(rating, '[+-]?[0-9]+') THEN TRY_CAST(rating AS INTEGER) END AS rating
 FROM loan_ratings)
"""
PAYMENTS_SQL = "(SELECT DISTINCT * FROM loan_payments)"

SUMMARIES_SQL = f"""
SELECT l.loan_id, r.rating, l.start_date, l.term, l.borrowed,
       CAST(l.start_date + to_months(l.term) AS DATE) AS maturity,
       CAST(COALESCE(p.received, 0) AS DECIMAL(28,2)) AS received,
       CAST(COALESCE(p.late, 0) AS BIGINT) AS late_payments,
       CAST(CASE WHEN l.borrowed > COALESCE(p.received, 0) THEN 4 ELSE LEAST(COALESCE(p.late, 0), 3) END AS INTEGER) AS status
FROM loans l
JOIN {RATINGS_SQL} r ON r.loan_id = l.loan_id AND r.rating IS NOT NULL
LEFT JOIN (SELECT loan_id, SUM(received_amount) AS received, count_if(received_date > due_date) AS late
           FROM {PAYMENTS_SQL} x GROUP BY loan_id) p ON p.loan_id = l.loan_id
WHERE CAST(l.start_date + to_months(l.term) AS DATE) <= DATE '2014-07-01'
"""


def _pct_sql(source: str, keys: str) -> str:
    cols = ", ".join(
        f"100 * CAST(count_if(status = {i}) AS DOUBLE) / COUNT(*) AS {n}" for i, n in enumerate(ops.STATUS_NAMES)
    )
    return f"SELECT {keys}, CAST(COUNT(*) AS BIGINT) AS loans, {cols} FROM ({source}) s GROUP BY {keys}"


def loan_risk_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating the percentage of matured loans in each repayment status."""
    return ops.risk_metrics(loan_summaries_build(spark, tables_dir))


LOAN_RISK_METRICS_SQL = _pct_sql(SUMMARIES_SQL, "rating")


def loan_risk_metrics_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk report with the legacy lenient calendar and whole-unit amounts."""
    s = ops.loan_summaries(*_inputs(spark, tables_dir), legacy_calendar=True, whole_units=True)
    return ops.risk_metrics(s)


def _legacy_sql(col: str) -> str:
    return f"(date_trunc('month', {col}) + INTERVAL 1 MONTH + to_days(CAST(day({col}) - 1 AS INTEGER)))"


LEGACY_SUMMARIES_SQL = f"""
SELECT r.rating,
       CAST(CASE WHEN trunc(l.borrowed) > trunc(COALESCE(p.received, 0)) THEN 4
                 ELSE LEAST(COALESCE(p.late, 0), 3) END AS INTEGER) AS status
FROM loans l
JOIN {RATINGS_SQL} r ON r.loan_id = l.loan_id AND r.rating IS NOT NULL
LEFT JOIN (SELECT loan_id, SUM(received_amount) AS received,
                  count_if({_legacy_sql('received_date')} > {_legacy_sql('due_date')}) AS late
           FROM {PAYMENTS_SQL} x GROUP BY loan_id) p ON p.loan_id = l.loan_id
WHERE CAST({_legacy_sql('l.start_date')} + to_months(l.term) AS DATE) <= {_legacy_sql("DATE '2014-07-01'")}
"""

LOAN_RISK_METRICS_LEGACY_SQL = _pct_sql(LEGACY_SUMMARIES_SQL, "rating")


def future_loan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many loans mature after the cutoff."""
    return ops.future_loan_audit(table(spark, tables_dir, "loans"))


FUTURE_LOAN_AUDIT_SQL = """
SELECT CAST(count_if(CAST(start_date + to_months(term) AS DATE) > DATE '2014-07-01') AS BIGINT) AS future_loans FROM loans
"""


def loan_risk_by_start_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status percentages per rating and start year."""
    s = loan_summaries_build(spark, tables_dir).withColumn("start_year", F.year("start_date"))
    return ops.risk_metrics(s, ["rating", "start_year"])


LOAN_RISK_BY_START_YEAR_SQL = _pct_sql(
    f"SELECT *, CAST(year(start_date) AS INTEGER) AS start_year FROM ({SUMMARIES_SQL}) q", "rating, start_year"
)


def late_payment_rate_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of received payments that came late, per rating."""
    return ops.late_payment_rates(*_inputs(spark, tables_dir))


LATE_PAYMENT_RATE_SQL = f"""
SELECT r.rating, CAST(COUNT(*) AS BIGINT) AS payments, CAST(count_if(p.received_date > p.due_date) AS BIGINT) AS late,
       CAST(count_if(p.received_date > p.due_date) AS DOUBLE) / COUNT(*) AS late_rate
FROM loans l JOIN {RATINGS_SQL} r ON r.loan_id = l.loan_id AND r.rating IS NOT NULL
JOIN {PAYMENTS_SQL} p ON p.loan_id = l.loan_id AND p.received_date IS NOT NULL
GROUP BY r.rating
"""


def payment_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per rating and delay bucket."""
    return ops.payment_delay_histogram(*_inputs(spark, tables_dir))


PAYMENT_DELAY_SQL = f"""
SELECT r.rating,
       CASE WHEN p.received_date IS NULL THEN 'missing'
            WHEN p.received_date - p.due_date < 0 THEN 'early'
            WHEN p.received_date - p.due_date = 0 THEN 'on_time'
            WHEN p.received_date - p.due_date <= 7 THEN 'late_1_7'
            WHEN p.received_date - p.due_date <= 30 THEN 'late_8_30'
            WHEN p.received_date - p.due_date <= 90 THEN 'late_31_90'
            ELSE 'late_over_90' END AS bucket,
       CAST(COUNT(*) AS BIGINT) AS payments
FROM loans l JOIN {RATINGS_SQL} r ON r.loan_id = l.loan_id AND r.rating IS NOT NULL
JOIN {PAYMENTS_SQL} p ON p.loan_id = l.loan_id
GROUP BY 1, 2
"""


def outstanding_balance_per_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount still owed on every loan, with amounts due and received so far."""
    return ops.outstanding_balances(table(spark, tables_dir, "loans"), table(spark, tables_dir, "loan_payments"))


OUTSTANDING_BALANCE_SQL = f"""
SELECT l.loan_id, l.borrowed,
       CAST(COALESCE(p.due, 0) AS DECIMAL(28,2)) AS due_to_date,
       CAST(COALESCE(p.rec, 0) AS DECIMAL(28,2)) AS received,
       CAST(l.borrowed - COALESCE(p.rec, 0) AS DECIMAL(29,2)) AS outstanding
FROM loans l LEFT JOIN (SELECT loan_id, SUM(due_amount) AS due, SUM(received_amount) AS rec
                        FROM {PAYMENTS_SQL} x GROUP BY loan_id) p ON p.loan_id = l.loan_id
"""


def loan_reference_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of loan records lacking their partner rows."""
    return ops.reference_orphans(*_inputs(spark, tables_dir))


LOAN_ORPHANS_SQL = f"""
SELECT 'ratings_without_loan' AS "check", CAST(COUNT(*) AS BIGINT) AS rows FROM loan_ratings WHERE loan_id NOT IN (SELECT loan_id FROM loans)
UNION ALL SELECT 'loans_without_rating', CAST(COUNT(*) AS BIGINT) FROM loans WHERE loan_id NOT IN (SELECT loan_id FROM loan_ratings)
UNION ALL SELECT 'payments_without_loan', CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT loan_id, pay_no FROM loan_payments) p WHERE loan_id NOT IN (SELECT loan_id FROM loans)
UNION ALL SELECT 'loans_without_payments', CAST(COUNT(*) AS BIGINT) FROM loans WHERE loan_id NOT IN (SELECT loan_id FROM loan_payments)
"""


# ---- jobs with paths ---------------------------------------------------------------

def _read_three(spark: SparkSession, ratings_path: str, loans_path: str, payments_path: str, fmt: str):
    return (
        read_input(spark, ratings_path, RATING_SCHEMA, fmt),
        read_input(spark, loans_path, LOAN_SCHEMA, fmt),
        read_input(spark, payments_path, PAYMENT_SCHEMA, fmt),
    )


def run_loan_summaries(
    spark: SparkSession, ratings_path: str, loans_path: str, payments_path: str, output_path: str,
    cutoff: str = ops.CUTOFF, fmt: str = "parquet",
) -> int:
    """Write the summaries as a hand-off table; return how many loans the cutoff dropped."""
    ratings, loans, payments = _read_three(spark, ratings_path, loans_path, payments_path, fmt)
    ops.loan_summaries(ratings, loans, payments, cutoff).write.mode("overwrite").parquet(output_path)
    return ops.future_loan_audit(loans, cutoff).first()["future_loans"]


def run_loan_risk(
    spark: SparkSession, ratings_path: str, loans_path: str, payments_path: str, summaries_path: str,
    url: str | None = None, properties: dict | None = None, cutoff: str = ops.CUTOFF, fmt: str = "parquet",
) -> tuple[DataFrame, int]:
    """Both stages: summaries to ``summaries_path``, then the metrics from that hand-off.

    Returns the metrics and how many loans mature only after the cutoff, which leaves them
    out. With ``url`` the metrics are appended to table ``metrics``. A failing stage raises.
    """
    future_loans = run_loan_summaries(spark, ratings_path, loans_path, payments_path, summaries_path, cutoff, fmt)
    metrics = ops.risk_metrics(spark.read.parquet(summaries_path))
    if url:
        write_table(metrics.drop("loans"), url, "metrics", properties, mode="append")
    return metrics, future_loans


def loan_nonrepayment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a loan starting from 2012 on is not fully repaid, learnt from earlier loans."""
    return ops.nonrepayment_scores(loan_summaries_build(spark, tables_dir))


def loan_risk_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status percentages per rating and loan term, to compare short and long loans."""
    return ops.risk_metrics(loan_summaries_build(spark, tables_dir), ["rating", "term"])


LOAN_RISK_BY_TERM_SQL = _pct_sql(SUMMARIES_SQL, "rating, term")


def loan_vintage_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative share of each start-year and rating cohort fully repaid by payment number."""
    return ops.vintage_curves(*_inputs(spark, tables_dir))


LOAN_VINTAGE_CURVES_SQL = f"""
WITH rated AS (
  SELECT l.loan_id, l.start_date, l.borrowed, r.rating FROM loans l
  JOIN {RATINGS_SQL} r ON r.loan_id = l.loan_id AND r.rating IS NOT NULL),
cum AS (
  SELECT p.loan_id, p.pay_no, rt.borrowed,
         SUM(p.received_amount) OVER (PARTITION BY p.loan_id ORDER BY p.pay_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM (SELECT DISTINCT loan_id, pay_no, received_amount FROM loan_payments) p JOIN rated rt ON rt.loan_id = p.loan_id),
firsts AS (SELECT loan_id, MIN(CASE WHEN c >= borrowed THEN pay_no END) AS repaid_at FROM cum GROUP BY loan_id),
steps AS (
  SELECT CAST(year(rt.start_date) AS INTEGER) AS start_year, rt.rating, a.repaid_at, COUNT(*) AS n
  FROM rated rt LEFT JOIN firsts a ON a.loan_id = rt.loan_id GROUP BY 1, 2, 3)
SELECT start_year, rating, CAST(repaid_at AS INTEGER) AS pay_no,
       CAST(SUM(n) OVER (PARTITION BY start_year, rating) AS BIGINT) AS loans,
       CAST(SUM(CASE WHEN repaid_at IS NOT NULL THEN n ELSE 0 END) OVER (PARTITION BY start_year, rating ORDER BY repaid_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS repaid,
       CAST(SUM(CASE WHEN repaid_at IS NOT NULL THEN n ELSE 0 END) OVER (PARTITION BY start_year, rating ORDER BY repaid_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / SUM(n) OVER (PARTITION BY start_year, rating) AS repaid_share
FROM steps QUALIFY repaid_at IS NOT NULL
"""


def late_payment_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive late payments of every loan with payments."""
    return ops.late_payment_streaks(table(spark, tables_dir, "loan_payments"))


LATE_PAYMENT_STREAKS_SQL = f"""
WITH p AS (
  SELECT loan_id, pay_no, CASE WHEN COALESCE(received_date > due_date, false) THEN 1 ELSE 0 END AS late
  FROM {PAYMENTS_SQL} x),
r AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY pay_no)
            - SUM(late) OVER (PARTITION BY loan_id ORDER BY pay_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM p),
runs AS (SELECT loan_id, run, COUNT(*) AS length FROM r WHERE late = 1 GROUP BY loan_id, run)
SELECT t.loan_id, t.payments, t.late_payments, CAST(COALESCE(m.longest, 0) AS BIGINT) AS longest_late_streak
FROM (SELECT loan_id, CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(late) AS BIGINT) AS late_payments FROM p GROUP BY loan_id) t
LEFT JOIN (SELECT loan_id, MAX(length) AS longest FROM runs GROUP BY loan_id) m ON m.loan_id = t.loan_id
"""


def _count_late_in_a_row(rows, begins, in_a_row):
    """Late payments in a row up to each payment, for many loans at once."""
    place = np.arange(len(rows))
    # The place before each row's streak: its own if in time, the one before a loan's first payment.
    before = np.where(rows["late"], np.where(begins, place - 1, -1 - (in_a_row or 0)), place)
    streak = place - np.maximum.accumulate(before)
    return rows[["loan_id", "pay_no"]].assign(late_in_a_row=streak), int(streak[-1])


def user_ordered_group_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late payments in a row at every payment, by caller code that sees each loan's payments in order.

    A loan has as many payments as its term has months at most, so groups stay small.
    """
    payments = ops.distinct_payments(table(spark, tables_dir, "loan_payments"), "due_date", "received_date")
    rows = payments.select("loan_id", "pay_no", is_late(F.col("due_date"), F.col("received_date")).alias("late"))
    return custom.scan_ordered_groups(
        rows, ["loan_id"], ["pay_no"], _count_late_in_a_row, "loan_id bigint, pay_no int, late_in_a_row bigint"
    )


USER_ORDERED_GROUP_SCAN_SQL = f"""
WITH p AS (
  SELECT loan_id, pay_no, CASE WHEN COALESCE(received_date > due_date, false) THEN 1 ELSE 0 END AS late
  FROM {PAYMENTS_SQL} x),
r AS (
  SELECT *, SUM(1 - late) OVER (PARTITION BY loan_id ORDER BY pay_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS in_time
  FROM p)
SELECT loan_id, pay_no,
       CAST(SUM(late) OVER (PARTITION BY loan_id, in_time ORDER BY pay_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS late_in_a_row
FROM r
"""
