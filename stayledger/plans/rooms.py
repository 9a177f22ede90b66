"""Jobs over rooms: the room board, dirty marking, the status cycle, the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import rooms as ops
from stayledger.plans.lifecycle import VALID_EVENTS_SQL
from stayledger.session import new_run_dir
from stayledger.sources.snapshots import read_snapshot, write_snapshot
from stayledger.sources.tables import Tables


def room_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every room with status, rate, capacity and color, and how many share its status."""
    t = Tables(spark, data_dir)
    return ops.room_status_board(t.room)


ROOM_STATUS_BOARD_SQL = """
WITH r AS (SELECT room_id, hotel_id, name, coalesce(status, 'available') AS status,
                  list_price, capacity, color FROM room)
SELECT r.*, count(*) OVER (PARTITION BY hotel_id, status) AS rooms_in_status FROM r
"""


def mark_rooms_dirty(spark: SparkSession, data_dir: str,
                     ids: DataFrame | None = None) -> DataFrame:
    """Dirty the rooms sold to the folios in ``ids`` (every folio by default).

    Writes the new room snapshot to a fresh run folder and returns it.
    """
    t = Tables(spark, data_dir)
    ids = t.folio.select("folio_id") if ids is None else ids
    run = new_run_dir(spark, "mark_rooms_dirty")
    write_snapshot(ops.mark_rooms_dirty(t.room, t.folio_line, ids), run, "room")
    return read_snapshot(spark, run, "room").select(
        "room_id", "hotel_id", "name", "status", "color")


MARK_ROOMS_DIRTY_SQL = """
WITH names AS (
  SELECT DISTINCT name FROM room WHERE product_id IN (
    SELECT product_id FROM folio_line
    WHERE line_type = 'room' AND folio_id IN (SELECT folio_id FROM folio)))
SELECT room_id, hotel_id, name,
       CASE WHEN name IN (SELECT name FROM names) THEN 'dirty' ELSE status END AS status,
       CASE WHEN name IN (SELECT name FROM names) THEN 7 ELSE color END AS color
FROM room
"""


def advance_room_status(spark: SparkSession, data_dir: str,
                        ids: DataFrame | None = None) -> DataFrame:
    """Move the rooms in ``ids`` (every room by default) one housekeeping step."""
    t = Tables(spark, data_dir)
    ids = t.room.select("room_id") if ids is None else ids
    run = new_run_dir(spark, "advance_room_status")
    write_snapshot(ops.advance_room_status(t.room, ids), run, "room")
    return read_snapshot(spark, run, "room").select("room_id", "status")


ADVANCE_ROOM_STATUS_SQL = """
SELECT room_id,
       CASE WHEN status IS NULL OR status = 'available' THEN 'occupied'
            WHEN status IN ('occupied', 'dirty') THEN 'available' ELSE status END AS status
FROM room
"""


def room_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each room stayed dirty before housekeeping released it."""
    t = Tables(spark, data_dir)
    return ops.room_turnaround(t.desk_event, t.room)


ROOM_TURNAROUND_SQL = f"""
WITH e AS (SELECT room_id, event_id, event_ts, status,
                  lag(status) OVER (PARTITION BY room_id ORDER BY event_ts, event_id) AS earlier
           FROM ({VALID_EVENTS_SQL}) v WHERE kind = 'room_status'),
s AS (SELECT *, lead(event_ts) OVER w AS released_at, lead(status) OVER w AS next_status
      FROM e WHERE status IS DISTINCT FROM earlier
      WINDOW w AS (PARTITION BY room_id ORDER BY event_ts, event_id))
SELECT s.event_id, s.room_id, r.hotel_id, s.event_ts AS dirty_from, s.released_at, s.next_status,
       CAST(floor((epoch_us(s.released_at) - epoch_us(s.event_ts)) / 1000000.0) AS BIGINT)
         AS seconds_dirty
FROM s LEFT JOIN room r ON r.room_id = s.room_id WHERE s.status = 'dirty'
"""


def catalog_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms, hotels and capacity per room category."""
    t = Tables(spark, data_dir)
    return ops.catalog_by_category(t.room)


CATALOG_BY_CATEGORY_SQL = """
SELECT category, count(*) AS rooms, count(DISTINCT hotel_id) AS hotels,
       CAST(sum(capacity) AS BIGINT) AS capacity
FROM room GROUP BY category
"""
