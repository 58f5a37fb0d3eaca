"""The forecast of loan repayments against what was really paid later."""

import datetime as dt
import os

import duckdb
import pytest

from sheaf.operators.forecast import cash_forecast
from sheaf.plans import instalments

SCHEDULE_SQL = """
WITH i AS (SELECT start_date + to_months(CAST(k AS INT)) AS due, borrowed, term, k, CAST(borrowed * 100 AS BIGINT) // term AS each
           FROM (SELECT *, unnest(range(1, term + 1)) AS k FROM loans WHERE start_date < DATE '2014-07-01'))
SELECT strftime(due, '%Y-%m') AS month, SUM(CASE WHEN k = term THEN CAST(borrowed * 100 AS BIGINT) - each * (term - 1) ELSE each END) AS cents
FROM i WHERE due >= DATE '2014-07-01' GROUP BY 1
"""
PAID_SQL = """
SELECT strftime(coalesce(received_date, due_date), '%Y-%m') AS month, CAST(SUM(received_amount) AS DOUBLE) AS paid
FROM (SELECT DISTINCT * FROM loan_payments) JOIN loans USING (loan_id) WHERE start_date < DATE '2014-07-01' GROUP BY 1
"""


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return [spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("loans", "loan_ratings", "loan_payments")]


def test_forecast_comes_nearer_to_later_payments_than_the_schedule(spark, sf001):
    got = {r["month"]: r for r in instalments.loan_cash_forecast(spark, sf001).collect()}
    db = duckdb.connect()
    for t in ("loans", "loan_payments"):
        db.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    assert {m: int(r["scheduled"] * 100) for m, r in got.items()} == dict(db.execute(SCHEDULE_SQL).fetchall())
    paid = dict(db.execute(PAID_SQL).fetchall())
    last = db.execute("SELECT strftime(MAX(due_date), '%Y-%m') FROM loan_payments").fetchone()[0]
    error = lambda column: sum(abs(float(r[column]) - paid.get(m, 0)) for m, r in got.items() if m <= last)
    assert error("expected") <= error("scheduled") / 2 and min(r["expected"] for r in got.values()) >= 0


def test_later_payments_and_loans_change_nothing(tables):
    loans, ratings, payments = tables
    known = payments.where("coalesce(received_date, due_date) < '2014-07-01'")
    rows = lambda *given: [(r[0], r[1], pytest.approx(r[2], abs=1e-6)) for r in cash_forecast(*given).orderBy("month").collect()]
    assert rows(*tables) == rows(loans.where("start_date < '2014-07-01'"), ratings, known)


def test_loans_without_history_pay_as_scheduled(spark, tables):
    loans = spark.createDataFrame([(1, dt.date(2014, 6, 30), 3, 100)], "loan_id bigint, start_date date, term int, borrowed int")
    loans = loans.withColumn("borrowed", loans["borrowed"].cast("decimal(18,2)"))
    got = cash_forecast(loans, tables[1].limit(0), tables[2].limit(0)).orderBy("month").collect()
    assert [(r["month"], str(r["scheduled"])) for r in got] == [("2014-07", "33.33"), ("2014-08", "33.33"), ("2014-09", "33.34")]
    assert [r["expected"] for r in got] == pytest.approx([33.33] * 3)
    assert cash_forecast(loans.limit(0), tables[1], tables[2]).count() == 0
