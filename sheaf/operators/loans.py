"""Loan repayment risk: summaries per matured loan, status histograms and percentages.

The three inputs are keyed by loan id. Payments are reduced to one row per loan before
the join, so every join is one-to-one on loan id and the three sides are shuffled once
each into the same partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions.loans import is_late, legacy_date, loan_status, maturity_date, parse_rating

CUTOFF = "2014-07-01"
STATUS_NAMES = ("full", "late1", "late2", "late3", "notrepaid")


def _date(value: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def impute_ratings(ratings: DataFrame, missing: str = "x", default: int = 5) -> DataFrame:
    """``loan_id, rating``: exactly ``missing`` becomes ``default``; non-integer ratings dropped."""
    return ratings.select("loan_id", parse_rating(F.col("rating"), missing, default).alias("rating")).where(
        F.col("rating").isNotNull()
    )


def with_maturity(loans: DataFrame, legacy_calendar: bool = False) -> DataFrame:
    start = legacy_date(F.col("start_date")) if legacy_calendar else F.col("start_date")
    return loans.withColumn("maturity", maturity_date(start, F.col("term")))


def matured_loans(loans: DataFrame, cutoff: str = CUTOFF, legacy_calendar: bool = False) -> DataFrame:
    """Loans maturing on or before ``cutoff`` (with their ``maturity``)."""
    cut = legacy_date(_date(cutoff)) if legacy_calendar else _date(cutoff)
    return with_maturity(loans, legacy_calendar).where(F.col("maturity") <= cut)


def future_loan_audit(loans: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row: ``future_loans``, the loans maturing after ``cutoff``."""
    return with_maturity(loans).agg(F.count_if(F.col("maturity") > _date(cutoff)).alias("future_loans"))


def distinct_payments(payments: DataFrame, *cols: str, tasks: int | None = None) -> DataFrame:
    """One copy per ``(loan_id, pay_no)`` (a repeated pair is always an exact copy).

    Rows are dealt out by loan, so that totals per loan need no second shuffle; to as many
    ``tasks`` as given, or as Spark finds fit for the size of the data.
    """
    p = payments.select("loan_id", "pay_no", *cols)
    p = p.repartition(tasks, "loan_id") if tasks else p.repartition("loan_id")
    return p.dropDuplicates(["loan_id", "pay_no"])


def payment_totals(payments: DataFrame, legacy_calendar: bool = False) -> DataFrame:
    """Per loan: ``received`` (exact sum) and ``late_payments``."""
    p = distinct_payments(payments, "due_date", "received_date", "received_amount")
    due, rec = F.col("due_date"), F.col("received_date")
    if legacy_calendar:
        due, rec = legacy_date(due), legacy_date(rec)
    return p.groupBy("loan_id").agg(
        F.sum("received_amount").alias("received"), F.count_if(is_late(due, rec)).alias("late_payments")
    )


def loan_summaries(
    ratings: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    cutoff: str = CUTOFF,
    legacy_calendar: bool = False,
    whole_units: bool = False,
) -> DataFrame:
    """One row per matured loan with a rating: received, late payments and status 0 to 4."""
    kept = matured_loans(loans, cutoff, legacy_calendar).join(impute_ratings(ratings), "loan_id", "inner")
    joined = kept.join(payment_totals(payments, legacy_calendar), "loan_id", "left")
    received = F.coalesce(F.col("received"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    late = F.coalesce(F.col("late_payments"), F.lit(0)).cast("bigint")
    return joined.select(
        "loan_id",
        "rating",
        "start_date",
        "term",
        "borrowed",
        "maturity",
        received.alias("received"),
        late.alias("late_payments"),
        loan_status(F.col("borrowed"), received, late, whole_units).alias("status"),
    )


def status_counts(summaries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key: ``c0..c4`` loans of each status."""
    keys = keys or ["rating"]
    return summaries.groupBy(*keys).agg(*[F.count_if(F.col("status") == i).alias(f"c{i}") for i in range(5)])


def merge_histograms(partials: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add partial ``c0..c4`` vectors element by element; ``loans`` is their total."""
    keys = keys or ["rating"]
    merged = partials.groupBy(*keys).agg(*[F.sum(f"c{i}").cast("bigint").alias(f"c{i}") for i in range(5)])
    return merged.withColumn("loans", sum((F.col(f"c{i}") for i in range(5)), F.lit(0)).cast("bigint"))


def status_percentages(histogram: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``100 * count / loans`` per status as unrounded doubles (they sum to 100)."""
    keys = keys or ["rating"]
    loans = sum((F.col(f"c{i}") for i in range(5)), F.lit(0)).cast("bigint")
    h = histogram.withColumn("loans", loans)
    pct = [(F.lit(100) * F.col(f"c{i}").cast("double") / F.col("loans")).alias(n) for i, n in enumerate(STATUS_NAMES)]
    return h.select(*keys, "loans", *pct)


def risk_metrics(summaries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    return status_percentages(status_counts(summaries, keys), keys)


def late_payment_rates(ratings: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """``rating, payments, late, late_rate`` over received payments of rated loans."""
    rated = loans.select("loan_id").join(impute_ratings(ratings), "loan_id", "inner")
    per_loan = (
        distinct_payments(payments.where(F.col("received_date").isNotNull()), "due_date", "received_date")
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_late(F.col("due_date"), F.col("received_date"))).alias("l"))
    )
    return (
        rated.join(per_loan, "loan_id", "inner")
        .groupBy("rating")
        .agg(F.sum("n").cast("bigint").alias("payments"), F.sum("l").cast("bigint").alias("late"))
        .withColumn("late_rate", F.col("late").cast("double") / F.col("payments"))
    )


DELAY_BUCKETS = ("missing", "early", "on_time", "late_1_7", "late_8_30", "late_31_90", "late_over_90")


def delay_bucket(due: Column, received: Column) -> Column:
    d = F.datediff(received, due)
    return (
        F.when(received.isNull(), "missing")
        .when(d < 0, "early")
        .when(d == 0, "on_time")
        .when(d <= 7, "late_1_7")
        .when(d <= 30, "late_8_30")
        .when(d <= 90, "late_31_90")
        .otherwise("late_over_90")
    )


def payment_delay_histogram(ratings: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """``rating, bucket, payments``: payments of rated loans per delay bucket.

    Payments are counted per loan and bucket first, so the join sees at most seven rows per loan.
    """
    rated = loans.select("loan_id").join(impute_ratings(ratings), "loan_id", "inner")
    per_loan = (
        distinct_payments(payments, "due_date", "received_date")
        .groupBy("loan_id", delay_bucket(F.col("due_date"), F.col("received_date")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        rated.join(per_loan, "loan_id", "inner")
        .groupBy("rating", "bucket")
        .agg(F.sum("n").cast("bigint").alias("payments"))
    )


def outstanding_balances(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """``loan_id, borrowed, due_to_date, received, outstanding`` for every loan."""
    totals = distinct_payments(payments, "due_amount", "received_amount").groupBy("loan_id").agg(
        F.sum("due_amount").alias("due_to_date"), F.sum("received_amount").alias("received")
    )
    zero = F.lit(0).cast("decimal(28,2)")
    out = loans.select("loan_id", "borrowed").join(totals, "loan_id", "left")
    due = F.coalesce("due_to_date", zero).cast("decimal(28,2)")
    rec = F.coalesce("received", zero).cast("decimal(28,2)")
    return out.select(
        "loan_id", "borrowed", due.alias("due_to_date"), rec.alias("received"),
        (F.col("borrowed") - rec).cast("decimal(29,2)").alias("outstanding"),
    )


def reference_orphans(ratings: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """``check, rows``: four counts of loan records lacking their partner rows.

    Every table is read once; all three meet in one aggregation by loan id. A null id has
    no partner.
    """
    names = ("loans", "ratings", "payments")
    sides = (loans.select("loan_id"), ratings.select("loan_id"), distinct_payments(payments).select("loan_id"))
    tagged = [df.withColumn("side", F.lit(name)) for df, name in zip(sides, names, strict=True)]
    rows = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    per_loan = rows.groupBy("loan_id").agg(*(F.count_if(F.col("side") == n).alias(n) for n in names))

    def without(side: str, partner: str, name: str) -> Column:
        alone = (F.col(partner) == 0) | F.col("loan_id").isNull()
        return F.coalesce(F.sum(F.when(alone, F.col(side))), F.lit(0)).cast("bigint").alias(name)

    totals = per_loan.agg(
        without("ratings", "loans", "ratings_without_loan"), without("loans", "ratings", "loans_without_rating"),
        without("payments", "loans", "payments_without_loan"), without("loans", "payments", "loans_without_payments"),
    )
    return totals.unpivot([], totals.columns, "check", "rows")


TERMS = (3, 6, 12, 24, 36, 60)


def start_features(summaries: DataFrame) -> DataFrame:
    """Facts known when a loan starts: rating and term indicators, size, instalment, season."""
    cols = [F.when(F.col("rating") == r, 1.0).otherwise(0.0).alias(f"rating_{r}") for r in range(1, 6)]
    cols += [F.when(F.col("term") == t, 1.0).otherwise(0.0).alias(f"term_{t}") for t in TERMS]
    cols += [
        F.col("term").cast("double").alias("term_months"),
        F.log1p(F.greatest(F.col("borrowed").cast("double"), F.lit(0.0))).alias("log_borrowed"),
        F.log1p(F.greatest(F.col("borrowed").cast("double") / F.col("term"), F.lit(0.0))).alias("log_instalment"),
        (F.col("borrowed") != F.floor("borrowed")).cast("double").alias("fractional_amount"),
        F.month("start_date").cast("double").alias("start_month"),
        (F.dayofmonth(F.last_day("start_date")) == F.dayofmonth("start_date")).cast("double").alias("month_end_start"),
    ]
    return summaries.select("loan_id", "start_date", (F.col("status") == 4).cast("double").alias("label"), *cols)


def nonrepayment_scores(summaries: DataFrame, split_date: str = "2012-01-01") -> DataFrame:
    """``loan_id, p_nonrepaid`` for loans starting on or after ``split_date``.

    A logistic regression (Spark ML, distributed L-BFGS) learns from loans that started
    before ``split_date``; payments never enter the features.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = start_features(summaries)
    names = [c for c in feats.columns if c not in ("loan_id", "start_date", "label")]
    cut = _date(split_date)
    train = feats.where(F.col("start_date") < cut)
    score = feats.where(F.col("start_date") >= cut)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, tol=1e-6),
        ]
    ).fit(train)
    out = model.transform(score)
    return out.select("loan_id", vector_to_array("probability")[1].alias("p_nonrepaid"))


def vintage_curves(ratings: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """``start_year, rating, pay_no, loans, repaid, repaid_share`` per loan cohort.

    A loan is repaid at the first payment number at which its cumulative received amount
    (payments in pay_no order, one copy each) reaches what it borrowed. ``repaid`` counts
    the cohort's loans repaid at or before ``pay_no``; ``loans`` is the cohort size.
    The running sum is a window per loan (a loan's own payments); the cumulative counts
    run over per-cohort totals, one row per payment number.
    """
    from pyspark.sql import Window

    rated = loans.select("loan_id", "start_date", "borrowed").join(impute_ratings(ratings), "loan_id", "inner")
    p = distinct_payments(payments, "received_amount").join(rated.select("loan_id", "borrowed"), "loan_id", "inner")
    running = Window.partitionBy("loan_id").orderBy("pay_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumn("cum", F.sum("received_amount").over(running))
    repaid_at = p.groupBy("loan_id").agg(F.min(F.when(F.col("cum") >= F.col("borrowed"), F.col("pay_no"))).alias("repaid_at"))
    cohort = rated.join(repaid_at, "loan_id", "left").select(
        F.year("start_date").alias("start_year"), "rating", "repaid_at"
    )
    per_step = cohort.groupBy("start_year", "rating", "repaid_at").agg(F.count(F.lit(1)).alias("n"))
    by_cohort = Window.partitionBy("start_year", "rating")
    upto = by_cohort.orderBy("repaid_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_step.withColumn("loans", F.sum("n").over(by_cohort)).withColumn(
        "repaid", F.sum(F.when(F.col("repaid_at").isNotNull(), F.col("n")).otherwise(0)).over(upto)
    )
    return out.where(F.col("repaid_at").isNotNull()).select(
        F.col("start_year").cast("int"),
        "rating",
        F.col("repaid_at").cast("int").alias("pay_no"),
        F.col("loans").cast("bigint"),
        F.col("repaid").cast("bigint"),
        (F.col("repaid").cast("double") / F.col("loans")).alias("repaid_share"),
    )


def late_payment_streaks(payments: DataFrame) -> DataFrame:
    """``loan_id, payments, late_payments, longest_late_streak`` per loan with payments.

    A streak is a run of late payments next to each other in pay_no order (one copy per
    payment). Runs are found with two running counts over the loan's own payments: within
    a run, position minus late payments so far stays constant.
    """
    from pyspark.sql import Window

    p = distinct_payments(payments, "due_date", "received_date").withColumn(
        "late", is_late(F.col("due_date"), F.col("received_date")).cast("int")
    )
    order = Window.partitionBy("loan_id").orderBy("pay_no")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumn("run", F.row_number().over(order) - F.sum("late").over(upto))
    # A run is at most one payment in time and the late ones after it.
    runs = p.groupBy("loan_id", "run").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("late"), F.lit(0)).alias("late"))
    return runs.groupBy("loan_id").agg(
        F.sum("n").alias("payments"), F.sum("late").alias("late_payments"), F.max("late").alias("longest_late_streak")
    )
