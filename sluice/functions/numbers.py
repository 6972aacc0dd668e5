"""Exact numeric conversions.

Scale-0 conversions round half away from zero (0.625 -> 1, -0.5 -> -1). Spark's cast to an
integer would truncate instead, so values go through ``round`` on a decimal first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value, scale: int = 0) -> Column:
    """Round a number or numeric string half away from zero; null when it is not a number."""
    value = F.col(value) if isinstance(value, str) else value
    as_decimal = value.cast("string").try_cast("decimal(38,10)")
    return F.round(as_decimal, scale)


def money(text) -> Column:
    """Parse money text such as ``$1,234.56`` into ``decimal(10,2)``; null when it is not a number."""
    text = F.col(text) if isinstance(text, str) else text
    cleaned = F.regexp_replace(F.regexp_replace(text, r"[,\s]", ""), r"^\$", "")
    return cleaned.try_cast("decimal(10,2)")


def exact_amount(value) -> Column:
    """A double amount as a decimal, so sums are exact and order-free; null if it isn't a finite amount."""
    value = F.col(value) if isinstance(value, str) else value
    return value.try_cast("decimal(38,12)")
