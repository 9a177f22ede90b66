"""Room board and housekeeping: statuses, dirty marking, the status cycle and turnaround."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.operators.events import valid_events
from stayledger.operators.intervals import next_in_order, previous_in_order

DIRTY_COLOR = 7


def board_status(status: Column) -> Column:
    """A room with no status is available."""
    return F.coalesce(status, F.lit("available"))


def room_status_board(room: DataFrame) -> DataFrame:
    """Every room with status, rate, capacity and color, and how many rooms of
    its hotel share that status.

    The per-(hotel, status) count is an aggregate joined back (null-safe, so
    rooms without a hotel form one group), not a window over a whole hotel.
    """
    r = room.select("room_id", "hotel_id", "name", board_status(F.col("status")).alias("status"),
                    "list_price", "capacity", "color")
    counts = r.groupBy("hotel_id", "status").agg(F.count(F.lit(1)).alias("rooms_in_status"))
    c = counts.select(F.col("hotel_id").alias("_h"), F.col("status").alias("_s"),
                      "rooms_in_status")
    j = r.join(c, r["hotel_id"].eqNullSafe(c["_h"]) & (r["status"] == c["_s"]), "left")
    return j.select("room_id", "hotel_id", "name", "status", "list_price", "capacity",
                    "color", "rooms_in_status")


def names_sold(room: DataFrame, folio_line: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct names of the rooms sold on the room lines of the folios in ``ids``."""
    products = (
        folio_line.where(F.col("line_type") == "room")
        .join(ids.select("folio_id"), "folio_id", "left_semi")
        .select("product_id").distinct()
    )
    return room.join(products, "product_id", "left_semi").select("name").distinct()


def mark_rooms_dirty(room: DataFrame, folio_line: DataFrame, ids: DataFrame) -> DataFrame:
    """New room snapshot: rooms named like a room sold to a folio in ``ids`` are dirty.

    Rooms are matched by exact name across the whole chain, as the front desk
    does; every other room keeps its status and color.
    """
    hit = names_sold(room, folio_line, ids).withColumn("_dirty", F.lit(True))
    j = room.join(hit, "name", "left")
    dirty = F.coalesce("_dirty", F.lit(False))
    return j.select(
        *[F.when(dirty, F.lit("dirty")).otherwise(F.col("status")).alias("status")
          if c == "status"
          else F.when(dirty, F.lit(DIRTY_COLOR)).otherwise(F.col("color")).alias("color")
          if c == "color" else F.col(c)
          for c in room.columns])


def advance_room_status(room: DataFrame, ids: DataFrame) -> DataFrame:
    """New room snapshot: rooms in ``ids`` take one step of the housekeeping cycle.

    available (or NULL) -> occupied; occupied or dirty -> available; any other
    value stays. Not idempotent.
    """
    chosen = ids.select(F.col("room_id").alias("_rid")).distinct().withColumn("_go", F.lit(True))
    j = room.join(chosen, room["room_id"] == chosen["_rid"], "left")
    s = F.col("status")
    nxt = (F.when(s.isNull() | (s == "available"), F.lit("occupied"))
           .when(s.isin("occupied", "dirty"), F.lit("available")).otherwise(s))
    go = F.coalesce("_go", F.lit(False))
    return j.select(*[F.when(go, nxt).otherwise(s).alias("status") if c == "status"
                      else F.col(c) for c in room.columns])


def room_turnaround(desk_event: DataFrame, room: DataFrame) -> DataFrame:
    """How long rooms stayed dirty: one row per spell, named by its first event.

    A spell starts when a room turns dirty and ends with its next other status.
    Further dirty events do not restart it; while it lasts, its end is NULL.
    """
    ev = valid_events(desk_event, ("room_status",)).select(
        "room_id", "event_id", "event_ts", "status")
    changes = previous_in_order(ev, ["room_id"], "event_ts", "event_id", ["status"], ntz=False).where(
        ~F.col("status").eqNullSafe(F.col("prev_status"))).select(*ev.columns)
    spells = next_in_order(changes, ["room_id"], "event_ts", "event_id", ["status"], ntz=False).where(
        F.col("status") == "dirty")
    micros = F.unix_micros("next_event_ts") - F.unix_micros("event_ts")
    return spells.join(room.select("room_id", "hotel_id"), "room_id", "left").select(
        "event_id", "room_id", "hotel_id", F.col("event_ts").alias("dirty_from"),
        F.col("next_event_ts").alias("released_at"), "next_status",
        F.floor(micros / 1_000_000).cast("long").alias("seconds_dirty"))


def catalog_by_category(room: DataFrame) -> DataFrame:
    """Rooms, distinct hotels and total capacity per exact category text."""
    return room.groupBy("category").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.count_distinct("hotel_id").alias("hotels"),
        F.sum("capacity").cast("long").alias("capacity"))
