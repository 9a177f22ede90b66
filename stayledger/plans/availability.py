"""Jobs over room availability: double bookings, free rooms, calendars, blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators import availability as ops
from stayledger.operators import rebooking
from stayledger.plans.common import collide_sql
from stayledger.session import new_run_dir
from stayledger.sources.snapshots import read_snapshot, write_snapshot
from stayledger.sources.tables import Tables

# Default stay searched by available_rooms: a week in June 2025, whole chain.
DEFAULT_STAY = (dt.datetime(2025, 6, 1, 15, 0, 0), dt.datetime(2025, 6, 8, 13, 0, 0))
# Default calendar range: every night of the period the tables cover.
DEFAULT_NIGHTS = (dt.date(2024, 1, 1), dt.date(2026, 12, 31))

_LIVE = ("status IS DISTINCT FROM 'cancel' AND check_in IS NOT NULL "
         "AND check_out IS NOT NULL")


def double_booked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of live bookings holding the same room at colliding times."""
    t = Tables(spark, data_dir)
    return ops.double_booked_pairs(t.booking)


DOUBLE_BOOKED_PAIRS_SQL = f"""
WITH l AS (SELECT * FROM booking WHERE {_LIVE})
SELECT a.room_id, a.booking_id AS booking_a, b.booking_id AS booking_b,
       greatest(a.check_in, b.check_in) AS overlap_start,
       least(a.check_out, b.check_out) AS overlap_end
FROM l a JOIN l b ON a.room_id = b.room_id AND a.booking_id < b.booking_id
WHERE {collide_sql('a.check_in', 'a.check_out', 'b.check_in', 'b.check_out')}
"""


def _ts(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def available_rooms(spark: SparkSession, data_dir: str,
                    stay: tuple[dt.datetime, dt.datetime] = DEFAULT_STAY,
                    hotel_id: int | None = None) -> DataFrame:
    """Rooms free for ``stay`` (in ``hotel_id``, or chain-wide) with no colliding live booking."""
    t = Tables(spark, data_dir)
    return ops.available_rooms(t.room, t.booking, _ts(stay[0]), _ts(stay[1]), hotel_id)


AVAILABLE_ROOMS_SQL = f"""
SELECT room_id, product_id, hotel_id, name FROM room
WHERE room_id NOT IN (
  SELECT room_id FROM booking WHERE {_LIVE} AND
  {collide_sql("TIMESTAMP '2025-06-01 15:00:00'", "TIMESTAMP '2025-06-08 13:00:00'",
               'check_in', 'check_out')})
"""


def availability_calendar(spark: SparkSession, data_dir: str,
                          nights: tuple[dt.date, dt.date] = DEFAULT_NIGHTS) -> DataFrame:
    """Rooms, free rooms and blocked rooms per hotel for each night of ``nights``."""
    t = Tables(spark, data_dir)
    return ops.availability_calendar(t.room, t.booking, nights[0], nights[1])


AVAILABILITY_CALENDAR_SQL = f"""
WITH n AS (SELECT CAST(d AS DATE) AS night
           FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(d)),
r AS (SELECT room_id, hotel_id FROM room WHERE hotel_id IS NOT NULL),
h AS (SELECT hotel_id, count(*) AS rooms FROM r GROUP BY hotel_id),
k AS (SELECT room_id, check_in, check_out FROM booking WHERE {_LIVE}),
b AS (
  SELECT DISTINCT r.hotel_id, k.room_id, n.night
  FROM k JOIN r ON r.room_id = k.room_id JOIN n ON
    n.night BETWEEN CAST(least(k.check_in, k.check_out) AS DATE) - 1
               AND CAST(greatest(k.check_in, k.check_out) AS DATE)
  WHERE {collide_sql('CAST(n.night AS TIMESTAMP) + INTERVAL 15 HOUR',
                     'CAST(n.night AS TIMESTAMP) + INTERVAL 37 HOUR',
                     'k.check_in', 'k.check_out')}),
bc AS (SELECT hotel_id, night, count(*) AS blocked FROM b GROUP BY hotel_id, night)
SELECT h.hotel_id, n.night, h.rooms, h.rooms - coalesce(bc.blocked, 0) AS available,
       coalesce(bc.blocked, 0) AS blocked
FROM h CROSS JOIN n LEFT JOIN bc ON bc.hotel_id = h.hotel_id AND bc.night = n.night
"""


def occupancy_by_night(spark: SparkSession, data_dir: str,
                       nights: tuple[dt.date, dt.date] = DEFAULT_NIGHTS) -> DataFrame:
    """Nights sold and occupancy rate per hotel for each night of ``nights``."""
    t = Tables(spark, data_dir)
    return ops.occupancy_by_night(t.room, t.booking, nights[0], nights[1])


OCCUPANCY_BY_NIGHT_SQL = f"""
SELECT hotel_id, night, rooms, blocked AS nights_sold,
       CAST(blocked AS DOUBLE) / rooms AS occupancy_rate
FROM ({AVAILABILITY_CALENDAR_SQL}) c
"""


def booking_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's live bookings merged into continuous occupied blocks."""
    t = Tables(spark, data_dir)
    return ops.booking_blocks(t.booking).select(
        "room_id", "block_start", "block_end", "bookings")


BOOKING_BLOCKS_SQL = f"""
WITH l AS (SELECT room_id, booking_id, check_in, check_out FROM booking
           WHERE {_LIVE} AND check_in <= check_out),
m AS (SELECT *, max(check_out) OVER (PARTITION BY room_id ORDER BY check_in, booking_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM l),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR check_in > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY room_id ORDER BY check_in, booking_id
                      ROWS UNBOUNDED PRECEDING) AS grp FROM m)
SELECT room_id, min(check_in) AS block_start, max(check_out) AS block_end,
       count(*) AS bookings
FROM g GROUP BY room_id, grp
"""


def extension_conflicts(spark: SparkSession, data_dir: str,
                        ids: DataFrame | None = None) -> DataFrame:
    """Bookings the extra night of each folio in ``ids`` (every folio by default) would hit."""
    t = Tables(spark, data_dir)
    ids = t.folio.select("folio_id") if ids is None else ids
    return ops.extension_conflicts(t.folio, t.folio_line, t.room, t.booking, ids)


EXTENSION_CONFLICTS_SQL = f"""
WITH req AS (
  SELECT DISTINCT f.folio_id, r.room_id, f.checkout_date AS s,
         f.checkout_date + INTERVAL 86400 SECOND AS e
  FROM folio f
  JOIN (SELECT DISTINCT folio_id, product_id FROM folio_line WHERE line_type = 'room') l
    ON l.folio_id = f.folio_id
  JOIN room r ON r.product_id = l.product_id
  WHERE f.checkout_date IS NOT NULL)
SELECT req.folio_id, req.room_id, b.booking_id
FROM req JOIN booking b ON b.room_id = req.room_id
WHERE b.{_LIVE.replace(' AND ', ' AND b.')}
  AND (b.folio_id IS NULL OR b.folio_id <> req.folio_id)
  AND {collide_sql('req.s', 'req.e', 'b.check_in', 'b.check_out')}
"""


def rebook_double_bookings(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Move bookings that collide with others to free rooms of their hotel; list every live booking's outcome.

    ``outcome`` is ``kept``, ``moved`` (to ``new_room_id``) or ``unplaced``. Bookings
    that end before they start are not considered, those without a room are kept, and
    of rows with one booking_id the smallest counts. Writes ``booking``, the table with
    the new rooms (NULL for unplaced ones), and ``unplaced`` for the front desk.
    """
    t = Tables(spark, data_dir)
    run = run_dir or new_run_dir(spark, "rebook_double_bookings")

    def save(df: DataFrame, name: str) -> DataFrame:
        write_snapshot(df, run, name)
        return read_snapshot(spark, run, name)

    stays = ops.live_bookings(t.booking).where("check_in <= check_out")
    live = save(stays.groupBy("booking_id").agg(F.min(F.struct(
        "room_id", "folio_id", "check_in", "check_out", "status")).alias("b")).select("booking_id", "b.*"), "live")
    room = t.room.groupBy("room_id").agg(F.min(F.struct("hotel_id", "capacity")).alias("r")).select("room_id", "r.*")
    housed = live.where("room_id is not null")
    kept = save(rebooking.kept_bookings(housed), "kept")
    moved = rebooking.place(housed, kept, room, save)
    places = kept.select("booking_id", F.lit("kept").alias("outcome"), F.col("room_id").alias("new_room_id")).unionByName(
        moved.select("booking_id", F.lit("moved").alias("outcome"), F.col("room_id").alias("new_room_id")))
    outcome = F.coalesce("outcome", F.when(F.col("room_id").isNull(), "kept").otherwise("unplaced"))
    result = save(live.join(places, "booking_id", "left").withColumn("outcome", outcome), "outcomes")
    changed = result.where("outcome <> 'kept'").select("booking_id", "outcome", "new_room_id")
    write_snapshot(t.booking.join(changed, "booking_id", "left").withColumn(
        "room_id", F.when(F.col("outcome").isNull(), F.col("room_id")).otherwise(F.col("new_room_id"))).select(
        *t.booking.columns), run, "booking")
    write_snapshot(result.where("outcome = 'unplaced'").drop("outcome", "new_room_id", "status"), run, "unplaced")
    return result.select("booking_id", "room_id", "outcome", "new_room_id")
