"""Reports on loans against their repayment schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheaf.operators import forecast
from sheaf.operators import instalments as ops
from sheaf.operators.loans import CUTOFF
from sheaf.plans.loans import PAYMENTS_SQL, RATINGS_SQL
from sheaf.sources.tables import table


def first_late_payment_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of loans of each rating still without a late payment after each payment number."""
    return ops.first_late_payments(*(table(spark, tables_dir, t) for t in ("loan_ratings", "loans", "loan_payments")))


FIRST_LATE_SQL = f"""
WITH p AS (SELECT r.rating, p.loan_id, pay_no, coalesce(received_date > due_date, false) AS late
           FROM {PAYMENTS_SQL} p JOIN loans l USING (loan_id) JOIN {RATINGS_SQL} r ON r.loan_id = l.loan_id WHERE r.rating IS NOT NULL),
o AS (SELECT rating, loan_id, MIN(pay_no) FILTER (late) AS first, coalesce(MIN(pay_no) FILTER (late), MAX(pay_no)) AS seen FROM p GROUP BY 1, 2),
n AS (SELECT d.rating, d.pay_no, COUNT(*) AS at_risk, COUNT(*) FILTER (first = pay_no) AS first_late
      FROM (SELECT DISTINCT rating, pay_no FROM p) d JOIN o ON o.rating = d.rating AND seen >= pay_no GROUP BY 1, 2)
SELECT a.rating, a.pay_no, CAST(any_value(a.at_risk) AS BIGINT) AS at_risk, CAST(any_value(a.first_late) AS BIGINT) AS first_late,
       product(1 - b.first_late / b.at_risk) AS never_late
FROM n a JOIN n b ON a.rating = b.rating AND b.pay_no <= a.pay_no GROUP BY 1, 2
"""


def instalment_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each instalment was covered if all money received pays the oldest debt first."""
    return ops.instalment_settlement(table(spark, tables_dir, "loan_payments"))


SETTLEMENT_SQL = f"""
WITH p AS (SELECT *, coalesce(received_date, due_date) AS paid_on FROM {PAYMENTS_SQL} x),
o AS (SELECT *, SUM(due_amount) OVER (PARTITION BY loan_id ORDER BY pay_no) AS owed, SUM(received_amount) OVER (PARTITION BY loan_id ORDER BY paid_on) AS paid FROM p)
SELECT a.loan_id, a.pay_no, a.due_date, a.due_amount, MIN(b.paid_on) AS settled_date, CAST(MIN(b.paid_on) - a.due_date AS INT) AS days_late
FROM o a LEFT JOIN o b ON b.loan_id = a.loan_id AND b.paid >= a.owed GROUP BY 1, 2, 3, 4
"""


def portfolio_at_risk_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money still lent out at each month's end, and the share in loans over thirty days behind schedule."""
    return ops.portfolio_at_risk(table(spark, tables_dir, "loans"), table(spark, tables_dir, "loan_payments"))


PORTFOLIO_SQL = f"""
WITH months AS (SELECT last_day(unnest(generate_series((SELECT date_trunc('month', MIN(start_date)) FROM loans), (SELECT MAX(due_date) FROM loan_payments), INTERVAL 1 MONTH))) AS d),
p AS (SELECT loan_id, coalesce(received_date, due_date) AS paid_on, received_amount FROM {PAYMENTS_SQL} x),
r AS (SELECT d, l.loan_id, borrowed, start_date, term, coalesce(SUM(received_amount), 0) AS received
      FROM months JOIN loans l ON start_date <= d LEFT JOIN p ON p.loan_id = l.loan_id AND paid_on <= d GROUP BY ALL),
s AS (SELECT *, len(list_filter(range(1, term + 1), lambda i: start_date + to_months(CAST(i AS INT)) <= d - INTERVAL 30 DAY)) AS k FROM r WHERE received < borrowed),
t AS (SELECT *, CASE WHEN k = term THEN borrowed ELSE k * CAST(CAST(borrowed * 100 AS BIGINT) // term AS DECIMAL(18, 0)) / 100 END AS scheduled FROM s)
SELECT strftime(d, '%Y-%m') AS month, COUNT(*) AS open_loans, SUM(borrowed - received) AS outstanding,
       coalesce(SUM(borrowed - received) FILTER (CAST(received AS DOUBLE) < scheduled - 0.001), 0) AS at_risk,
       coalesce(SUM(borrowed - received) FILTER (CAST(received AS DOUBLE) < scheduled - 0.001), 0) / SUM(borrowed - received) AS at_risk_share
FROM t GROUP BY 1
"""


def loan_cash_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that the running loans are scheduled, and expected, to bring in each coming month."""
    return forecast.cash_forecast(*(table(spark, tables_dir, t) for t in ("loans", "loan_ratings", "loan_payments")))


def run_cash_forecast(spark: SparkSession, ratings_path: str, loans_path: str, payments_path: str, output_path: str, cutoff: str = CUTOFF) -> None:
    """Write the forecast made on the day of ``cutoff`` from three Parquet tables."""
    ratings, loans, payments = (spark.read.parquet(p) for p in (ratings_path, loans_path, payments_path))
    forecast.cash_forecast(loans, ratings, payments, cutoff).write.mode("overwrite").parquet(output_path)
