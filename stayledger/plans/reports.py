"""Report jobs: first room lines, companions, labels, totals, arrivals, money
display and the reference integrity report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators import reports as ops
from stayledger.session import new_run_dir
from stayledger.sources.literals import empty_frame
from stayledger.sources.snapshots import read_snapshot, write_snapshot
from stayledger.sources.tables import Tables

# Default range of folio_total_report: the whole period the tables cover.
DEFAULT_RANGE = (dt.datetime(2024, 1, 1), dt.datetime(2027, 1, 1))


def first_room_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first room line of each folio, with the name of the room it sells."""
    t = Tables(spark, data_dir)
    return ops.first_room_line(t.folio_line, t.room)


FIRST_ROOM_LINE_SQL = """
WITH l AS (SELECT DISTINCT * FROM folio_line WHERE line_type = 'room'),
f AS (SELECT *, row_number() OVER (PARTITION BY folio_id ORDER BY seq, line_id) AS rn FROM l),
r AS (SELECT product_id, arg_min(name, room_id) AS room_name FROM room GROUP BY product_id)
SELECT f.folio_id, f.line_id, f.product_id, f.price_unit, r.room_name
FROM f LEFT JOIN r ON r.product_id = f.product_id WHERE rn = 1
"""


def companion_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each folio's companions with name, country, birthday and id number."""
    t = Tables(spark, data_dir)
    return ops.companion_roster(t.folio, t.partner)


COMPANION_ROSTER_SQL = """
WITH c AS (SELECT DISTINCT folio_id, unnest(companion_ids) AS partner_id FROM folio)
SELECT c.folio_id, c.partner_id, p.name, p.country, p.birthday_date, p.vat
FROM c LEFT JOIN partner p ON p.partner_id = c.partner_id
"""


def localize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest-document labels in each guest's language, falling back to English."""
    t = Tables(spark, data_dir)
    return ops.localize_labels(t.partner, ops.label_catalog(spark))


def _ts(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def folio_total_report(spark: SparkSession, data_dir: str,
                       between: tuple[dt.datetime, dt.datetime] = DEFAULT_RANGE) -> DataFrame:
    """Folios staying inside ``between``, with customer and total, plus a total per currency."""
    t = Tables(spark, data_dir)
    return ops.folio_total_report(t.folio, t.partner, _ts(between[0]), _ts(between[1]))


FOLIO_TOTAL_REPORT_SQL = """
WITH f AS (
  SELECT folio_id, name, partner_id, checkin_date, checkout_date, currency,
         CAST(amount_untaxed + amount_tax AS DECIMAL(28,2)) AS total
  FROM folio WHERE checkin_date >= TIMESTAMP '2024-01-01 00:00:00'
             AND checkout_date <= TIMESTAMP '2027-01-01 00:00:00')
SELECT f.folio_id, f.name, p.name AS customer, f.checkin_date, f.checkout_date, f.currency,
       f.total, false AS is_total
FROM f LEFT JOIN partner p ON p.partner_id = f.partner_id
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, currency, CAST(sum(total) AS DECIMAL(28,2)), true
FROM f GROUP BY currency
"""


def daily_arrivals_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals, departures and arriving guests per hotel and day."""
    t = Tables(spark, data_dir)
    return ops.daily_arrivals_departures(t.folio)


DAILY_ARRIVALS_DEPARTURES_SQL = """
WITH f AS (SELECT * FROM folio WHERE state IS DISTINCT FROM 'cancel' AND hotel_id IS NOT NULL),
m AS (
  SELECT hotel_id, CAST(checkin_date AS DATE) AS day, 1 AS a, 0 AS d,
         1 + len(list_distinct(companion_ids)) AS g
  FROM f WHERE checkin_date IS NOT NULL
  UNION ALL
  SELECT hotel_id, CAST(checkout_date AS DATE), 0, 1, 0 FROM f WHERE checkout_date IS NOT NULL)
SELECT hotel_id, day, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(d) AS BIGINT) AS departures,
       CAST(sum(g) AS BIGINT) AS arriving_guests
FROM m GROUP BY hotel_id, day
"""


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amounts and folio totals as display text with their currency label."""
    t = Tables(spark, data_dir)
    return ops.format_money(t.payment, t.folio)


def data_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dangling references; write the report and the orphan rows to quarantine.

    Every reference of every table is checked in one join. The orphan
    references are written to ``quarantine/keys`` and the full orphan rows (as
    JSON) to ``quarantine/rows``, both partitioned by relation.
    """
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "data_integrity_report")
    flagged = ops.flag_references(t)
    write_snapshot(flagged.where(F.col("orphan")).drop("orphan"), run, "quarantine/keys")
    keys = read_snapshot(spark, run, "quarantine/keys")
    rows = ops.orphan_rows(t, keys)
    if keys.isEmpty():
        # Nothing dangles: skip scanning every referring table for rows.
        rows = empty_frame(spark, rows.schema)
    rows.write.mode("errorifexists").partitionBy("relation").parquet(f"{run}/quarantine/rows")
    write_snapshot(ops.integrity_report(flagged), run, "report")
    return read_snapshot(spark, run, "report")


def _integrity_sql() -> str:
    parts = []
    for table, col, target, key in ops.REFERENCES:
        parts.append(
            f"SELECT '{table}.{col}' AS relation, count(*) AS set_rows, "
            f"count(*) FILTER (WHERE t.{key} IS NULL) AS orphans "
            f"FROM {table} s LEFT JOIN {target} t ON t.{key} = s.{col} "
            f"WHERE s.{col} IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


DATA_INTEGRITY_REPORT_SQL = _integrity_sql()
