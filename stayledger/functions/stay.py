"""Stay arithmetic: billable days and closed-interval overlap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (may be negative)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def billable_days(start: Column, end: Column, extra_hours: Column) -> Column:
    """Billable days of a stay under the extra-hours rule.

    With ``d`` the elapsed seconds, ``r = d mod 86400`` (non-negative) and
    ``q = floor(d / 86400)``: every started day counts, and when the leftover
    ``r`` reaches ``extra_hours`` whole hours (and ``extra_hours > 0``) one more
    day is charged on top. Elapsed time counts, not calendar dates; inverted
    stays are not rejected. A NULL date gives 0; a NULL threshold counts as 0.
    """
    d = elapsed_seconds(start, end)
    r = F.pmod(d, F.lit(DAY_SECONDS))
    q = F.floor((d - r) / F.lit(DAY_SECONDS))
    h = F.coalesce(extra_hours, F.lit(0))
    days = (
        q
        + F.when(r > 0, 1).otherwise(0)
        + F.when((h > 0) & (F.floor(r / F.lit(HOUR_SECONDS)) >= h), 1).otherwise(0)
    )
    return F.when(start.isNull() | end.isNull(), F.lit(0)).otherwise(days).cast("int")


def extra_day_charged(start: Column, end: Column, extra_hours: Column) -> Column:
    """True when the leftover hours of a stay reach the threshold (both dates set)."""
    d = elapsed_seconds(start, end)
    r = F.pmod(d, F.lit(DAY_SECONDS))
    h = F.coalesce(extra_hours, F.lit(0))
    return (
        start.isNotNull() & end.isNotNull() & (h > 0)
        & (F.floor(r / F.lit(HOUR_SECONDS)) >= h)
    )


def _within(x: Column, lo: Column, hi: Column) -> Column:
    return (lo <= x) & (x <= hi)


def intervals_collide(a_start: Column, a_end: Column,
                      b_start: Column, b_end: Column) -> Column:
    """Front-desk collision test of two stays, ends included.

    Some endpoint of either interval lies within the other. For well-formed
    intervals this is ``a_start <= b_end AND b_start <= a_end``; an inverted
    interval contains no point, so it collides only through its endpoints.
    """
    return (
        _within(b_start, a_start, a_end)
        | _within(b_end, a_start, a_end)
        | _within(a_start, b_start, b_end)
        | _within(a_end, b_start, b_end)
    )


def is_live_booking(status: Column) -> Column:
    """A booking blocks its room unless it is cancelled; a NULL status blocks."""
    return ~status.eqNullSafe(F.lit("cancel"))
