"""Shared pieces of the runnable jobs: default parameters and SQL fragments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clock used by jobs that need "now" when the caller gives none: the end
# of the period the tables cover.
DEFAULT_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)
DEFAULT_NOW_SQL = "TIMESTAMP '2027-01-01 00:00:00'"


def now_col(now: dt.datetime | None = None) -> Column:
    return F.lit((now or DEFAULT_NOW).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def billable_days_sql(cin: str, cout: str, hours: str) -> str:
    """The billable-days rule as a DuckDB expression, for SQL statements of results."""
    d = f"CAST(floor((epoch_us({cout}) - epoch_us({cin})) / 1000000.0) AS BIGINT)"
    r = f"((({d}) % 86400 + 86400) % 86400)"
    q = f"CAST((({d}) - {r}) / 86400 AS BIGINT)"
    h = f"coalesce({hours}, 0)"
    return (
        f"CAST(CASE WHEN {cin} IS NULL OR {cout} IS NULL THEN 0 ELSE "
        f"{q} + (CASE WHEN {r} > 0 THEN 1 ELSE 0 END) + "
        f"(CASE WHEN {h} > 0 AND floor({r} / 3600) >= {h} THEN 1 ELSE 0 END) END AS INTEGER)"
    )


# folio_id -> hotel's company_id and additional_hours (0 when unknown), in DuckDB.
THRESHOLD_SQL = """
SELECT f.folio_id, f.hotel_id, h.company_id,
       CAST(coalesce(c.additional_hours, 0) AS INTEGER) AS additional_hours
FROM folio f
LEFT JOIN hotel h ON h.hotel_id = f.hotel_id
LEFT JOIN company c ON c.company_id = h.company_id
"""

# Interval collision, ends included, as a DuckDB predicate over a_s, a_e, b_s, b_e.
def collide_sql(a_s: str, a_e: str, b_s: str, b_e: str) -> str:
    return (
        f"(({a_s} <= {b_s} AND {b_s} <= {a_e}) OR ({a_s} <= {b_e} AND {b_e} <= {a_e}) "
        f"OR ({b_s} <= {a_s} AND {a_s} <= {b_e}) OR ({b_s} <= {a_e} AND {a_e} <= {b_e}))"
    )


def wall_to_utc_sql(local: str, tz: str) -> str:
    """DuckDB expression: wall-clock TIMESTAMP ``local`` of zone ``tz`` in UTC.

    The offsets in force 14 hours before and after are the candidates; an
    interpretation is kept when the zone really has that offset at the
    resulting instant. Of the kept ones (two for a repeated autumn hour) the
    larger, daylight-saving offset wins; with none kept (a spring-forward gap)
    the larger offset applies too. NULL or unknown zones are not shifted.
    """
    def offset_at(utc: str) -> str:
        return f"(timezone({tz}, ({utc}) AT TIME ZONE 'UTC') - ({utc}))"

    o1 = offset_at(f"{local} - INTERVAL 14 HOUR")
    o2 = offset_at(f"{local} + INTERVAL 14 HOUR")
    ok1 = f"({offset_at(f'{local} - {o1}')} = {o1})"
    ok2 = f"({offset_at(f'{local} - {o2}')} = {o2})"
    known = f"({tz} IN (SELECT name FROM pg_timezone_names()))"
    return (
        f"(CASE WHEN {tz} IS NULL OR NOT {known} THEN {local} "
        f"WHEN {ok1} AND NOT {ok2} THEN {local} - {o1} "
        f"WHEN {ok2} AND NOT {ok1} THEN {local} - {o2} "
        f"ELSE {local} - greatest({o1}, {o2}) END)"
    )
