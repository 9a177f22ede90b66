"""Wall-clock times of a hotel's zone, shifted to UTC.

Stored stay times are UTC; hotels think in local time. The shift follows the
front desk's rules rather than Spark's defaults:

- a zone that is NULL or not in the IANA database means no shift;
- an ambiguous local time (the repeated hour in autumn) takes the
  daylight-saving offset, which is also Spark's choice;
- a local time inside the spring-forward gap also takes the daylight-saving
  offset. Spark moves such a time forward by the gap instead, so the result is
  corrected by the difference between the local time and the round trip of the
  shifted time.

Zone names are checked against the IANA database as shipped with Python
(``zoneinfo``) and the JVM's own list, both read once: a few hundred names, so the
check is a plain ``IN`` set, never a join, a Python function or a call for a row.
A name that only one of them knows leaves the time unshifted.
"""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SERVER_FORMAT = "yyyy-MM-dd HH:mm:ss"
# year-month-day hour:minute:second, with or without zero padding.
LOOSE_STAMP = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"


# IANA names that the JVM resolves as fixed offsets but does not list.
UNLISTED_ZONES = frozenset(("EST", "MST", "HST"))


@lru_cache(maxsize=1)
def known_zones() -> tuple[str, ...]:
    """IANA zone names that Spark can convert."""
    listed = SparkSession.active().sql(
        "SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')").first()[0]
    return tuple(sorted(zoneinfo.available_timezones()
                        & (UNLISTED_ZONES | set(listed.strip("[]").split(", ")))))


def is_known_zone(tz: Column) -> Column:
    return F.coalesce(tz.isin(*known_zones()), F.lit(False))


def parse_loose_stamp(text: Column) -> Column:
    """Parse ``y-M-d H:m:s`` text (padding optional) to TIMESTAMP_NTZ; NULL if invalid."""
    parts = [F.regexp_extract(text, LOOSE_STAMP, i) for i in range(1, 7)]
    ok = text.rlike(LOOSE_STAMP)
    y, mo, d, h, mi, s = [p.cast("int") for p in parts]
    return F.when(
        ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)"))
    )


def wall_clock_to_utc(local: Column, tz: Column) -> Column:
    """Shift a TIMESTAMP_NTZ wall-clock value of zone ``tz`` to UTC.

    No shift when ``tz`` is NULL or unknown. Gap times take the daylight-saving
    offset (see the module notes).
    """
    known = is_known_zone(tz)
    shifted = F.convert_timezone(tz, F.lit("UTC"), local)
    round_trip = F.convert_timezone(F.lit("UTC"), tz, shifted)
    corrected = shifted - (round_trip - local)
    return F.when(known, corrected).otherwise(local)


LOOSE_FORMAT = "y-M-d H:m:s"


def local_text_to_utc_text(src: Column, tz: Column, keep_unparsable: bool = True,
                           src_fmt: str | None = LOOSE_FORMAT,
                           dst_fmt: str | None = SERVER_FORMAT) -> Column:
    """Local wall-clock text of zone ``tz`` to UTC text in ``dst_fmt``.

    Empty or NULL text gives NULL. With either format missing the text comes
    back unchanged. Text that does not parse comes back unchanged, or NULL
    when ``keep_unparsable`` is false. ``src_fmt`` and ``dst_fmt`` are Spark
    datetime patterns; the default source pattern accepts fields with or
    without zero padding. Other source patterns are parsed by
    ``try_to_timestamp``, which reads wall times through the session zone, so
    run them in a UTC session.
    """
    empty = src.isNull() | (src == "")
    if src_fmt is None or dst_fmt is None:
        return F.when(empty, F.lit(None).cast("string")).otherwise(src)
    if src_fmt == LOOSE_FORMAT:
        parsed = parse_loose_stamp(src)
    else:
        parsed = F.try_to_timestamp(src, F.lit(src_fmt)).cast("timestamp_ntz")
    utc = F.date_format(wall_clock_to_utc(parsed, tz), dst_fmt)
    fallback = src if keep_unparsable else F.lit(None).cast("string")
    return F.when(empty, F.lit(None).cast("string")).when(parsed.isNull(), fallback).otherwise(utc)


def default_checkin_at(now: Column, tz: Column) -> Column:
    """The clock read as local time of ``tz`` (UTC when NULL), in UTC, plus 20 minutes."""
    return wall_clock_to_utc(now, tz) + F.expr("INTERVAL 20 MINUTES")


def default_checkout_at(now: Column, tz: Column) -> Column:
    """13:00 local on the clock's date, in UTC, plus 24 hours."""
    d = F.to_date(now)
    one_pm = F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(13), F.lit(0), F.lit(0))
    return wall_clock_to_utc(one_pm, tz) + F.expr("INTERVAL 24 HOURS")


def loose_text(ts: Column) -> Column:
    """Write a timestamp as ``y-M-d H:m:s`` with no zero padding (e.g. 2025-3-9 2:30:0)."""
    return F.date_format(ts, "y-M-d H:m:s")
