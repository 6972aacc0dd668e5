"""Zone-free time arithmetic on wall-clock (``timestamp_ntz``) values.

Landed timestamps carry no zone, so epoch conversions are done against the wall-clock epoch
instead of through the session time zone. Differences count unit boundaries crossed, which is
floor(b) - floor(a) in that unit, not Spark's truncating ``timestampdiff``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(ts) if isinstance(ts, str) else ts)


def from_epoch_micros(micros) -> Column:
    """Wall-clock timestamp for a count of microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def floor_div(value, divisor: int) -> Column:
    """Exact integer floor division, also for negative values.

    ``value - pmod(value, d)`` is an exact multiple of ``d``, so the division below is exact
    for any value within 2**53 (microseconds up to the year 2255).
    """
    value = F.col(value) if isinstance(value, str) else value
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def boundaries_between(start, end, unit_micros: int) -> Column:
    """Number of unit boundaries crossed from ``start`` to ``end`` (negative if end is earlier)."""
    return floor_div(epoch_micros(end), unit_micros) - floor_div(epoch_micros(start), unit_micros)


def shift_hours(ts, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), F.col(ts) if isinstance(ts, str) else ts)


def ntz(literal: str) -> Column:
    """A wall-clock timestamp literal such as ``'2026-03-15 12:00:00'``."""
    return F.lit(literal).cast("timestamp_ntz")


def add_months_end_aware(d, months: int) -> Column:
    """Shift a date by calendar months; a month-end date stays at month end."""
    d = F.col(d) if isinstance(d, str) else d
    shifted = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)


def parse_http_date(s) -> Column:
    """Parse ``'Thu, 01 Jan 2026 02:59:46 GMT'`` (weekday ignored) as a wall-clock GMT time."""
    s = F.col(s) if isinstance(s, str) else s
    body = F.regexp_replace(F.trim(s), r"^[A-Za-z]+,\s*", "")
    body = F.regexp_replace(body, r"\s+GMT$", "")
    return F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss")).cast("timestamp_ntz")
