"""Jobs over stays: thresholds, billable days, line quantities and default dates.

Each job reads the tables of ``data_dir`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the same tables
(registered as views under their names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import stays as ops
from stayledger.plans.common import (
    DEFAULT_NOW_SQL,
    THRESHOLD_SQL,
    billable_days_sql,
    now_col,
    wall_to_utc_sql,
)
from stayledger.sources.tables import Tables


def overstay_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extra-hours threshold of every folio, through its hotel and company."""
    t = Tables(spark, data_dir)
    return ops.overstay_threshold(t.folio, t.hotel, t.company)


OVERSTAY_THRESHOLD_SQL = THRESHOLD_SQL


def folio_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable days of every folio's stay."""
    t = Tables(spark, data_dir)
    return ops.folio_duration(t.folio, t.hotel, t.company)


FOLIO_DURATION_SQL = f"""
WITH th AS ({THRESHOLD_SQL})
SELECT f.folio_id, th.additional_hours,
       {billable_days_sql('f.checkin_date', 'f.checkout_date', 'th.additional_hours')} AS duration
FROM folio f JOIN th USING (folio_id)
"""


def stale_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folios whose stored duration disagrees with the billable-days rule."""
    t = Tables(spark, data_dir)
    return ops.stale_duration_audit(t.folio, t.hotel, t.company)


STALE_DURATION_AUDIT_SQL = f"""
WITH th AS ({THRESHOLD_SQL}),
c AS (
  SELECT f.folio_id, f.hotel_id, f.duration AS stored_duration,
         {billable_days_sql('f.checkin_date', 'f.checkout_date', 'th.additional_hours')}
           AS computed_duration
  FROM folio f JOIN th USING (folio_id))
SELECT folio_id, hotel_id, stored_duration, computed_duration,
       CAST(computed_duration - stored_duration AS INTEGER) AS difference
FROM c WHERE stored_duration IS DISTINCT FROM computed_duration
"""


def extra_day_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, how many stays were charged a day more for leftover hours."""
    t = Tables(spark, data_dir)
    return ops.extra_day_folios(t.folio, t.hotel, t.company)


EXTRA_DAY_FOLIOS_SQL = """
WITH f AS (
  SELECT c.company_id, CAST(coalesce(c.additional_hours, 0) AS INTEGER) AS h,
         (f.checkin_date IS NOT NULL AND f.checkout_date IS NOT NULL
          AND coalesce(c.additional_hours, 0) > 0
          AND floor(((CAST(floor((epoch_us(f.checkout_date) - epoch_us(f.checkin_date))
                 / 1000000.0) AS BIGINT) % 86400 + 86400) % 86400) / 3600)
              >= coalesce(c.additional_hours, 0)) AS extra
  FROM folio f JOIN hotel hh ON hh.hotel_id = f.hotel_id
  JOIN company c ON c.company_id = hh.company_id)
SELECT company_id, max(h) AS additional_hours, count(*) AS folios,
       count(*) FILTER (WHERE extra) AS extra_day_folios,
       CAST(count(*) FILTER (WHERE extra) AS DOUBLE) / count(*) AS extra_day_share
FROM f GROUP BY company_id
"""


def room_line_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity of every line from its own dates, missing dates taken as now."""
    t = Tables(spark, data_dir)
    return ops.room_line_nights(t.folio_line, t.folio, t.hotel, t.company, now_col())


ROOM_LINE_NIGHTS_SQL = f"""
WITH th AS ({THRESHOLD_SQL}),
l AS (SELECT DISTINCT line_id, folio_id, checkin_date, checkout_date FROM folio_line),
d AS (
  SELECT l.line_id, l.folio_id,
         coalesce(l.checkin_date, {DEFAULT_NOW_SQL}) AS checkin_date,
         coalesce(l.checkout_date, {DEFAULT_NOW_SQL}) AS checkout_date,
         coalesce(th.additional_hours, 0) AS h
  FROM l LEFT JOIN th USING (folio_id))
SELECT line_id, folio_id, checkin_date, checkout_date,
       {billable_days_sql('checkin_date', 'checkout_date', 'h')} AS qty
FROM d
"""


def default_line_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's dates filled from the folio or the clock, with their source."""
    t = Tables(spark, data_dir)
    return ops.default_line_dates(t.folio_line, t.folio, now_col())


DEFAULT_LINE_DATES_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, folio_id, checkin_date, checkout_date FROM folio_line)
SELECT l.line_id, l.folio_id,
  coalesce(l.checkin_date, f.checkin_date, {DEFAULT_NOW_SQL}) AS checkin_date,
  coalesce(l.checkout_date, f.checkout_date, {DEFAULT_NOW_SQL}) AS checkout_date,
  CASE WHEN l.checkin_date IS NOT NULL THEN 'line'
       WHEN f.checkin_date IS NOT NULL THEN 'folio' ELSE 'now' END AS in_source,
  CASE WHEN l.checkout_date IS NOT NULL THEN 'line'
       WHEN f.checkout_date IS NOT NULL THEN 'folio' ELSE 'now' END AS out_source
FROM l LEFT JOIN folio f USING (folio_id)
"""


def default_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check-in time each hotel would propose now."""
    t = Tables(spark, data_dir)
    return ops.default_checkin(t.hotel, now_col())


def default_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checkout time each hotel would propose now."""
    t = Tables(spark, data_dir)
    return ops.default_checkout(t.hotel, now_col())


DEFAULT_CHECKIN_SQL = f"""
SELECT hotel_id, tz,
       {wall_to_utc_sql(DEFAULT_NOW_SQL, 'tz')} + INTERVAL 20 MINUTE AS default_checkin
FROM hotel
"""

_ONE_PM = f"(CAST(CAST({DEFAULT_NOW_SQL} AS DATE) AS TIMESTAMP) + INTERVAL 13 HOUR)"

DEFAULT_CHECKOUT_SQL = f"""
SELECT hotel_id, tz, {wall_to_utc_sql(_ONE_PM, 'tz')} + INTERVAL 24 HOUR AS default_checkout
FROM hotel
"""
