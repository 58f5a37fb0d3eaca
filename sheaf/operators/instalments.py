"""Loans against their repayment schedule: arrears, settlement, first late payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.functions.loans import is_late
from sheaf.operators.loans import distinct_payments, impute_ratings

#: Payments that a task puts in order for their settlement, about: it holds them in several orders at once.
SETTLED_TOGETHER = 500_000


def _cents(amount: str | Column) -> Column:
    return ((F.col(amount) if isinstance(amount, str) else amount) * 100).cast("bigint")


def _month_number(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(36,0)") / 100).cast("decimal(38,2)")


def first_late_payments(ratings: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """``rating, pay_no, at_risk, first_late, never_late``: share of loans still without a late payment.

    A loan is followed up to its first late payment or, if it has none, its last payment, so
    running loans count only as far as they were observed (the product-limit estimator).
    """
    p = distinct_payments(payments, "due_date", "received_date")
    late = is_late(F.col("due_date"), F.col("received_date"))
    per_loan = p.groupBy("loan_id").agg(
        F.min(F.when(late, F.col("pay_no"))).alias("first_late"), F.max("pay_no").alias("last"), F.collect_set("pay_no").alias("pay_nos"))
    rated = impute_ratings(ratings).join(loans.select("loan_id"), "loan_id")
    steps = per_loan.join(rated, "loan_id").select("rating", "first_late", F.coalesce("first_late", "last").alias("seen"), F.explode("pay_nos").alias("pay_no"))
    steps = steps.groupBy("rating", "pay_no").agg(
        F.count_if(F.col("pay_no") == F.col("seen")).alias("leave"), F.count_if(F.col("pay_no") == F.col("first_late")).alias("first_late"))
    on = Window.partitionBy("rating").orderBy(F.desc("pay_no")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = Window.partitionBy("rating").orderBy("pay_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.withColumn("at_risk", F.sum("leave").over(on)).where("at_risk > 0")
    never = F.product(1 - F.col("first_late").cast("double") / F.col("at_risk")).over(upto)
    return steps.select("rating", "pay_no", "at_risk", "first_late", never.alias("never_late"))


def instalment_settlement(payments: DataFrame) -> DataFrame:
    """``loan_id, pay_no, due_date, due_amount, settled_date, days_late`` if money pays the oldest debt first.

    An instalment is settled on the first date by which the loan has received all that is due
    up to it. Both running totals of a loan are put on one scale of money; going down from the
    top, the earliest payment date seen so far is the answer. A payment without a date counts
    on its due date. The rows are counted first, so that more payments make more tasks, not larger ones.
    """
    tasks = max(payments.sparkSession.sparkContext.defaultParallelism, -(-payments.count() // SETTLED_TOGETHER))
    p = distinct_payments(payments, "due_date", "due_amount", "received_date", "received_amount", tasks=tasks)
    p = p.withColumn("paid_on", F.coalesce("received_date", "due_date"))
    loan = Window.partitionBy("loan_id")
    p = p.withColumn("owed", F.sum("due_amount").over(loan.orderBy("pay_no")))
    p = p.withColumn("paid", F.sum("received_amount").over(loan.orderBy("paid_on")))
    none = F.lit(None)
    marks = p.select("loan_id", F.inline(F.array(
        F.struct(F.col("owed").alias("total"), "pay_no", "due_date", "due_amount", none.cast("date").alias("paid_on")),
        F.struct(F.col("paid").alias("total"), none.cast("int").alias("pay_no"), none.cast("date").alias("due_date"),
                 none.cast("decimal(18,2)").alias("due_amount"), "paid_on"),
    )))
    # Rows of the same total are seen together.
    marks = marks.withColumn("settled_date", F.min("paid_on").over(loan.orderBy(F.desc("total"))))
    return marks.where("pay_no is not null").select(
        "loan_id", "pay_no", "due_date", "due_amount", "settled_date", F.datediff("settled_date", "due_date").alias("days_late"))


def instalments_due(start: Column, term: Column, on: Column) -> Column:
    """How many of the dates 1 to ``term`` months after ``start`` (clamped to month ends) are not after ``on``."""
    months = _month_number(on) - _month_number(start)
    whole = months - (F.add_months(start, months) > on).cast("int")
    return F.greatest(F.lit(0), F.least(whole, term))


def portfolio_at_risk(loans: DataFrame, payments: DataFrame, days: int = 30) -> DataFrame:
    """``month, open_loans, outstanding, at_risk, at_risk_share`` at the end of every month with an open loan.

    A loan is open while it has received less than was borrowed, and at risk if it has
    received less than was scheduled ``days`` before. Payments are summed per loan and month
    first; a loan's rows end with the month in which it was repaid.
    """
    p = distinct_payments(payments, "due_date", "received_date", "received_amount")
    paid_in = _month_number(F.coalesce("received_date", "due_date"))
    paid = p.groupBy("loan_id", paid_in.alias("month")).agg(F.sum(_cents("received_amount")).alias("cents"))
    paid = paid.groupBy("loan_id").agg(F.collect_list(F.struct("month", "cents")).alias("paid"), F.max("month").alias("last_paid"), F.sum("cents").alias("all_paid"))
    end = payments.agg(F.max(_month_number("due_date")).alias("end"))
    owed = loans.select("loan_id", "start_date", "term", _cents("borrowed").alias("borrowed")).join(paid, "loan_id", "left").join(F.broadcast(end))
    first = _month_number("start_date")
    last = F.when(F.col("all_paid") >= F.col("borrowed"), F.least(F.greatest("last_paid", first), "end")).otherwise(F.col("end"))
    owed = owed.where(first <= F.col("end")).withColumn("month", F.explode(F.sequence(first, last)))
    received = F.aggregate(F.coalesce("paid", F.array().cast("array<struct<month: int, cents: bigint>>")), F.lit(0).cast("bigint"),
                           lambda total, x: total + F.when(x["month"] <= F.col("month"), x["cents"]).otherwise(0))
    month_end = F.last_day(F.make_date(F.expr("month div 12"), F.col("month") % 12 + 1, F.lit(1)))
    owed = owed.withColumn("received", received).where("received < borrowed").withColumn("month_end", month_end)
    due = instalments_due(F.col("start_date"), F.col("term"), F.date_sub("month_end", days))
    scheduled = F.when(due == F.col("term"), F.col("borrowed")).otherwise(due * F.expr("borrowed div term"))
    balance = (F.col("borrowed") - F.col("received")).cast("decimal(20,0)")
    months = owed.groupBy(F.date_format("month_end", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("open_loans"), _money(F.sum(balance)).alias("outstanding"),
        _money(F.sum(F.when(F.col("received") < scheduled, balance).otherwise(0))).alias("at_risk"))
    return months.withColumn("at_risk_share", F.col("at_risk").cast("double") / F.col("outstanding").cast("double"))
