"""Strict text-to-number tests for raw fields (no trimming, no exponents)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int(col: Column) -> Column:
    """A 32-bit integer if the text is an optional sign and digits, else null."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("int"))


def parse_long(col: Column) -> Column:
    """A 64-bit integer if the text is an optional sign and digits, else null."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("bigint"))


def unsigned_number(col: Column) -> Column:
    """A 64-bit integer only if the text is all ASCII digits."""
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("bigint"))


def report_label(left: Column, right: Column, sep: str = " - ") -> Column:
    """``left - right`` labels such as ``school - mean`` and ``id - text``."""
    return F.concat_ws(sep, left.cast("string"), right.cast("string"))
