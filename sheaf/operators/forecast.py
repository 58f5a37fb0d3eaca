"""Money that running loans will bring in, learned from how loans were repaid so far.

Each month of a loan begins in a state: for how many months nothing was paid. From all past
months the model learns, per rating, length and state of loans, how much money comes in for each unit of
instalment, and which state follows. The loans of today start in their present states and
are carried on month by month, all loans of one kind, state and last month together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.operators.instalments import _cents, _money, _month_number
from sheaf.operators.loans import CUTOFF, _date, distinct_payments, impute_ratings

#: Months without a payment after which more of them make no difference.
SILENT = 6
#: The state of a loan that has paid back all.
REPAID = SILENT + 1
#: Months after the last instalment in which late money is still expected.
TAIL = 12
#: Instalments of all loans together that count towards those of each rating and length.
SHARED = 50


def repayment_months(loans: DataFrame, ratings: DataFrame, payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``rating, years, last, month, instalment, cash, state, next``: every month of each loan up to that of ``cutoff``.

    Only loans that start before ``cutoff``, and payments dated before its month, count. Months
    are numbered through; ``last`` is that of the final instalment, ``years`` the term, ten at most. ``next`` is the state
    after the month. Money is in cents.
    """
    now = _month_number(_date(cutoff))
    paid = distinct_payments(payments, "due_date", "received_date", "received_amount")
    paid = paid.select("loan_id", _month_number(F.coalesce("received_date", "due_date")).alias("month"), _cents("received_amount").alias("cents"))
    paid = paid.where(F.col("month") < now).groupBy("loan_id", "month").agg(F.sum("cents").alias("cents"))
    paid = paid.where("cents is not null").groupBy("loan_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "cents"))).alias("paid"))
    start = _month_number("start_date")
    known = loans.where((F.col("start_date") < _date(cutoff)) & (F.col("term") > 0) & (F.col("borrowed") > 0)).select(
        "loan_id", start.alias("start"), "term", _cents("borrowed").alias("borrowed"))
    known = known.join(paid, "loan_id", "left").join(impute_ratings(ratings), "loan_id", "left")
    months = known.withColumn("month", F.explode(F.sequence("start", F.least(now, F.col("start") + F.col("term") + TAIL))))
    so_far = Window.partitionBy("loan_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = months.withColumn("instalment", F.expr("greatest(borrowed div term, 1)")).withColumn("cash", F.coalesce(F.col("paid")[F.col("month")], F.lit(0)))
    months = months.withColumn("received", F.sum("cash").over(so_far))
    # The loan's first month counts as paid.
    months = months.withColumn("paid_in", F.max(F.when((F.col("cash") > 0) | (F.col("month") == F.col("start")), F.col("month"))).over(so_far))

    def state(month, paid_in, received):
        return F.when(received >= F.col("borrowed"), REPAID).otherwise(F.least(month - paid_in, F.lit(SILENT)))

    before = F.coalesce(F.lag("paid_in").over(Window.partitionBy("loan_id").orderBy("month")), F.col("month") - 1)
    return months.select(
        F.coalesce("rating", F.lit(0)).alias("rating"), F.least(F.ceil(F.col("term") / 12), F.lit(10)).alias("years"), (F.col("start") + F.col("term")).alias("last"), "month", "instalment", "cash",
        state(F.col("month") - 1, before, F.col("received") - F.col("cash")).alias("state"),
        state(F.col("month"), F.col("paid_in"), F.col("received")).alias("next"), (F.col("month") > F.col("start")).alias("due"),
    ).where((F.col("month") == now) | F.col("due")).drop("due")


def expected_cash(months: DataFrame, now: int) -> dict[int, float]:
    """Money expected in each month from ``now`` on, in cents, from :func:`repayment_months`.

    The driver gets sums per rating, length, state and last month only.
    """
    # Loans are paid back in their last month, so it has chances of its own, and so have the months after it.
    phase = (F.signum(F.col("month") - F.col("last")) + 1).cast("int")
    seen = months.where(F.col("month") < now).groupBy("rating", "years", phase.alias("phase"), "state", "next").agg(
        F.sum("instalment").alias("due"), F.sum("cash").alias("cash"), F.count("*").alias("n"))
    running = months.where(F.col("month") == now).groupBy("rating", "years", "last", "state").agg(F.sum("instalment").alias("due"))
    size = REPAID + 1
    followed, cash, count = {}, {}, {}
    for r in seen.collect():
        for kind in ((r["rating"], r["years"]), None):  # None: all loans together
            followed.setdefault(kind, np.zeros((3, size, size)))[r["phase"], r["state"], r["next"]] += r["due"]
            cash.setdefault(kind, np.zeros((3, size)))[r["phase"], r["state"]] += r["cash"]
            count.setdefault(kind, np.zeros((3, size)))[r["phase"], r["state"]] += r["n"]
    # A state never seen pays as scheduled and stays.
    chance, share = np.tile(np.eye(size), (3, 1, 1)), np.array([[1.0] * size, [1.0] * size, [0.0] * size])
    share[:, REPAID] = 0

    def learned(kind, chance, share, weight):
        if kind not in followed:
            return chance, share
        due, n = followed[kind].sum(2), count[kind]
        own = n / np.maximum(n + weight, 1)
        part = np.maximum(due, 1)
        return (own[..., None] * followed[kind] / part[..., None] + (1 - own)[..., None] * chance, own * cash[kind] / part + (1 - own) * share)

    overall = learned(None, chance, share, 0)
    groups: dict[int, list] = {}
    for r in running.collect():
        groups.setdefault((r["rating"], r["years"]), []).append(r)
    found: dict[int, float] = {}
    for kind, rows in sorted(groups.items()):
        chance, share = learned(kind, *overall, SHARED)
        first = min(r["last"] for r in rows)
        due = np.zeros((max(r["last"] for r in rows) - first + 1, size))
        for r in rows:
            due[r["last"] - first, r["state"]] += r["due"]
        last = first + np.arange(len(due))
        for month in range(now, int(last[-1]) + TAIL + 1):
            phase = np.sign(month - last) + 1
            due[month > last + TAIL] = 0
            found[month] = found.get(month, 0.0) + float((due * share[phase]).sum())
            due = np.einsum("ls,lst->lt", due, chance[phase])
    return found


def cash_forecast(loans: DataFrame, ratings: DataFrame, payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``month, scheduled, expected`` for every month with an instalment due on or after ``cutoff``.

    ``scheduled`` is the exact sum of those instalments, of loans that start before ``cutoff``;
    ``expected`` the money forecast to arrive, late payments of older instalments included.
    Nothing dated from the cutoff on is looked at. Loans without a term or an amount are left out.
    """
    day = _date(cutoff)
    now = int(cutoff[:4]) * 12 + int(cutoff[5:7]) - 1
    expected = expected_cash(repayment_months(loans, ratings, payments, cutoff), now)
    forecast = loans.sparkSession.createDataFrame([(m, max(c, 0.0) / 100) for m, c in sorted(expected.items())], "number int, expected double")
    covered = loans.where((F.col("start_date") < day) & (F.col("term") > 0) & (F.col("borrowed") > 0))
    due = covered.select("start_date", "term", _cents("borrowed").alias("borrowed"), F.explode(F.sequence(F.lit(1), "term")).alias("k"))
    due = due.withColumn("due_date", F.add_months("start_date", F.col("k"))).where(F.col("due_date") >= day)
    each = F.expr("borrowed div term")
    amount = F.when(F.col("k") == F.col("term"), F.col("borrowed") - each * (F.col("term") - 1)).otherwise(each)
    months = due.groupBy(_month_number("due_date").alias("number")).agg(_money(F.sum(amount)).alias("scheduled"))
    return months.join(F.broadcast(forecast), "number", "left").select(
        F.date_format(F.make_date(F.expr("number div 12"), F.col("number") % 12 + 1, F.lit(1)), "yyyy-MM").alias("month"),
        "scheduled", F.coalesce("expected", F.lit(0.0)).alias("expected"))
