"""Date and repayment rules of the loan analyses, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheaf.functions.fields import parse_int


def maturity_date(start: Column, term_months: Column) -> Column:
    """Start plus ``term`` months, clamped to the last day of a shorter month."""
    return F.add_months(start, term_months)


def legacy_date(d: Column) -> Column:
    """Read ``y-m-d`` as day ``d`` of month ``m+1``, counted leniently.

    This is how a zero-based, lenient calendar sees one-based months: days past the month's
    end roll into the next month and month 13 is January of the next year. So 2014-01-31
    becomes 2014-03-03 and 2014-02-01 becomes 2014-03-01.
    """
    first_of_next = F.add_months(F.make_date(F.year(d), F.month(d), F.lit(1)), 1)
    return F.date_add(first_of_next, F.dayofmonth(d) - 1)


def is_late(due: Column, received: Column) -> Column:
    """Received on a later day than due; the same day is on time and no date is not late."""
    return F.coalesce(received > due, F.lit(False))


def loan_status(borrowed: Column, received: Column, late_payments: Column, whole_units: bool = False) -> Column:
    """4 when under-repaid, otherwise the number of late payments capped at 3.

    With ``whole_units`` both amounts are truncated toward zero first, so 100.10 repays 100.90.
    """
    if whole_units:
        borrowed = borrowed.cast("bigint")
        received = received.cast("bigint")
    return (
        F.when(borrowed > received, F.lit(4))
        .otherwise(F.least(late_payments, F.lit(3)).cast("int"))
        .cast("int")
    )


def parse_rating(rating: Column, missing: str = "x", default: int = 5) -> Column:
    """Rating text to an integer: exactly ``missing`` becomes ``default``; non-integers null."""
    return F.when(rating == missing, F.lit(default)).otherwise(parse_int(rating)).cast("int")


def loan_date(text: Column, legacy_calendar: bool = False) -> Column:
    """``y-m-d`` text to a date; with ``legacy_calendar`` read as the lenient calendar does."""
    d = F.try_to_date(text, "yyyy-M-d")
    return legacy_date(d) if legacy_calendar else d
