"""Room availability: collisions, double bookings, free rooms and occupied blocks.

A booking blocks its room unless its status is ``cancel`` (a NULL status
blocks) and only when both of its dates are set. Collisions include the ends:
a checkout at 13:00 collides with a check-in at 13:00.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.stay import intervals_collide, is_live_booking
from stayledger.operators.intervals import (
    WEEK_SECONDS,
    chunk_of,
    colliding_pairs,
    epoch_seconds,
    next_in_order,
    running_max_before,
)


def live_bookings(booking: DataFrame) -> DataFrame:
    """Bookings that block their room: not cancelled, both dates set."""
    return booking.where(
        is_live_booking(F.col("status"))
        & F.col("check_in").isNotNull() & F.col("check_out").isNotNull())


def booking_conflicts(request: DataFrame, booking: DataFrame) -> DataFrame:
    """Live bookings of each requested room that collide with the requested stay.

    ``request``: request_id, room_id, check_in, check_out. The request's own
    booking is not exempt.
    """
    req = request.where(F.col("check_in").isNotNull() & F.col("check_out").isNotNull()).select(
        "request_id", "room_id", F.col("check_in").alias("req_in"),
        F.col("check_out").alias("req_out"))
    bk = live_bookings(booking).select("booking_id", "room_id", "check_in", "check_out")
    pairs = colliding_pairs(req, bk, "room_id", ("req_in", "req_out"), ("check_in", "check_out"))
    return pairs.select("request_id", "room_id", "booking_id", "check_in", "check_out")


def double_booked_pairs(booking: DataFrame) -> DataFrame:
    """Every unordered pair of live bookings of one room whose stays collide."""
    live = live_bookings(booking)
    a = live.select("room_id", F.col("booking_id").alias("booking_a"),
                    F.col("check_in").alias("a_in"), F.col("check_out").alias("a_out"))
    b = live.select("room_id", F.col("booking_id").alias("booking_b"),
                    F.col("check_in").alias("b_in"), F.col("check_out").alias("b_out"))
    pairs = colliding_pairs(a, b, "room_id", ("a_in", "a_out"), ("b_in", "b_out"))
    return pairs.where(F.col("booking_a") < F.col("booking_b")).select(
        "room_id", "booking_a", "booking_b",
        F.greatest("a_in", "b_in").alias("overlap_start"),
        F.least("a_out", "b_out").alias("overlap_end"))


def blocked_rooms(booking: DataFrame, check_in: Column, check_out: Column) -> DataFrame:
    """Distinct room_id with a live booking colliding with ``[check_in, check_out]``."""
    hit = intervals_collide(check_in, check_out, F.col("check_in"), F.col("check_out"))
    return live_bookings(booking).where(hit).select("room_id").distinct()


def available_rooms(room: DataFrame, booking: DataFrame, check_in: Column,
                    check_out: Column, hotel_id: int | None = None) -> DataFrame:
    """Rooms (of ``hotel_id``, or of the whole chain) free for the requested stay."""
    candidates = room.select("room_id", "product_id", "hotel_id", "name")
    if hotel_id is not None:
        candidates = candidates.where(F.col("hotel_id") == F.lit(hotel_id))
    return candidates.join(blocked_rooms(booking, check_in, check_out), "room_id", "left_anti")


def _night_start(night: Column) -> Column:
    return F.make_timestamp_ntz(F.year(night), F.month(night), F.dayofmonth(night),
                                F.lit(15), F.lit(0), F.lit(0))


def _night_end(night: Column) -> Column:
    nxt = F.date_add(night, 1)
    return F.make_timestamp_ntz(F.year(nxt), F.month(nxt), F.dayofmonth(nxt),
                                F.lit(13), F.lit(0), F.lit(0))


def availability_calendar(room: DataFrame, booking: DataFrame, start_date: dt.date,
                          end_date: dt.date) -> DataFrame:
    """Free rooms per hotel for each night (15:00 to 13:00 next day) of a date range.

    Each live booking is expanded only into the nights it can touch (its own
    dates plus the night before), never crossed with every room or night.
    """
    lo_d, hi_d = F.lit(start_date), F.lit(end_date)
    s, e = F.col("check_in"), F.col("check_out")
    first = F.greatest(F.date_sub(F.to_date(F.least(s, e)), 1), lo_d)
    last = F.least(F.to_date(F.greatest(s, e)), hi_d)
    night = F.col("night")
    touched = (
        live_bookings(booking).select("room_id", "check_in", "check_out")
        .where(first <= last)
        .withColumn("night", F.explode(F.sequence(first, last)))
        .where(intervals_collide(_night_start(night), _night_end(night), s, e))
        .select("room_id", "night").distinct()
    )
    rooms = room.where(F.col("hotel_id").isNotNull()).select("room_id", "hotel_id")
    blocked = touched.join(rooms, "room_id").groupBy("hotel_id", "night").agg(
        F.count(F.lit(1)).alias("blocked"))
    grid = (
        rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
        .withColumn("night", F.explode(F.sequence(lo_d, hi_d)))
    )
    blocked_n = F.coalesce("blocked", F.lit(0)).cast("long")
    return grid.join(blocked, ["hotel_id", "night"], "left").select(
        "hotel_id", "night", "rooms", (F.col("rooms") - blocked_n).alias("available"),
        blocked_n.alias("blocked"))


def occupancy_by_night(room: DataFrame, booking: DataFrame, start_date: dt.date,
                       end_date: dt.date) -> DataFrame:
    """Nights sold per hotel and the share of its rooms they fill, for each night of a date range."""
    return availability_calendar(room, booking, start_date, end_date).select(
        "hotel_id", "night", "rooms", F.col("blocked").alias("nights_sold"),
        (F.col("blocked") / F.col("rooms")).alias("occupancy_rate"))


def with_block_start(stays: DataFrame) -> DataFrame:
    """``stays`` (room_id, booking_id, check_in, check_out) and the start of the block each belongs to."""
    chunked = stays.withColumn("_chunk", chunk_of("check_in"))
    marked = running_max_before(chunked, ["room_id"], "check_in", "booking_id", "check_out",
                                "_ended_before", chunk_col="_chunk")
    opens = F.col("_ended_before").isNull() | (F.col("check_in") > F.col("_ended_before"))
    marked = marked.withColumn("_open_at", F.when(opens, F.col("check_in")))
    # Latest opening at or before each booking: a running max including itself,
    # over the same (room, day) partitioning as the first scan.
    return running_max_before(marked, ["room_id"], "check_in", "booking_id", "_open_at",
                              "block_start", inclusive=True, chunk_col="_chunk").drop(
        "_chunk", "_ended_before", "_open_at")


def booking_blocks(booking: DataFrame) -> DataFrame:
    """Merge each room's live bookings into continuous occupied blocks.

    Bookings that overlap or touch, directly or through a chain, form one
    block. A booking opens a new block when it starts after every earlier
    booking of the room has ended; its block is the latest opening at or
    before it. Both steps are ordered scans split by day, not one window per
    room.
    """
    live = live_bookings(booking).where(F.col("check_in") <= F.col("check_out")).select(
        "room_id", "booking_id", "check_in", "check_out")
    m = with_block_start(live)
    return m.groupBy("room_id", "block_start").agg(
        F.max("check_out").alias("block_end"), F.count(F.lit(1)).alias("bookings"))


def free_gaps(room: DataFrame, booking: DataFrame) -> DataFrame:
    """When each room is free: room_id, after and before, the instants between which nothing holds it.

    NULL means without limit, so a room that is never booked has one row of NULLs.
    """
    live = live_bookings(booking).select("room_id", "booking_id", "check_in", "check_out", "status")
    # A booking that ends before it starts blocks its two dates only.
    turned = F.col("check_in") > F.col("check_out")
    points = live.where(turned).withColumn("at", F.explode(F.array("check_in", "check_out"))).select(
        "room_id", "booking_id", F.col("at").alias("check_in"), F.col("at").alias("check_out"), "status")
    blocks = booking_blocks(live.where(~turned).unionByName(points))
    later = next_in_order(blocks, ["room_id"], "block_start", "bookings").select(
        "room_id", F.col("block_end").alias("after"), F.col("next_block_start").alias("before"))
    rooms = room.select("room_id").distinct()
    first = rooms.join(blocks.groupBy("room_id").agg(F.min("block_start").alias("before")), "room_id", "left")
    return later.join(rooms, "room_id", "left_semi").unionByName(
        first.withColumn("after", F.lit(None).cast("timestamp_ntz")))


def _week(at: Column) -> Column:
    return F.floor(epoch_seconds(at) / WEEK_SECONDS)


def free_rooms(room: DataFrame, booking: DataFrame, stays: DataFrame) -> DataFrame:
    """Every requested stay with each room of its hotel that is free for all of it.

    ``stays``: hotel_id, check_in, check_out and any other columns, which are kept
    (except free_room_id and free_capacity, which are added). Stays without a hotel
    or a date, or that end before they start, get no rooms. Each gap between bookings
    is listed under the weeks it covers, and a stay is looked up in the week of its
    check-in, so that only rooms free at that time are compared.
    """
    asked = stays.where((F.col("check_in") <= F.col("check_out")) & F.col("hotel_id").isNotNull())
    span = asked.agg(F.min(_week(F.col("check_in"))), F.max(_week(F.col("check_in")))).first()
    first, last = (F.lit(w if w is not None else 0).cast("long") for w in span)
    opens = F.greatest(_week(F.col("after")), first)
    closes = F.least(_week(F.col("before")), last)
    hotels = room.where(F.col("hotel_id").isNotNull()).select(
        F.col("room_id").alias("free_room_id"), F.col("hotel_id").alias("_hotel"),
        F.col("capacity").alias("free_capacity"))
    gaps = free_gaps(room, booking).where(opens <= closes).withColumn(
        "_week", F.explode(F.sequence(opens, closes))).join(hotels, F.col("room_id") == F.col("free_room_id"))
    gaps = gaps.select("free_room_id", "free_capacity", "_hotel", "_week", "after", "before")
    fits = ((F.col("after").isNull() | (F.col("check_in") > F.col("after")))
            & (F.col("before").isNull() | (F.col("check_out") < F.col("before"))))
    return asked.join(gaps, (F.col("hotel_id") == F.col("_hotel")) & (_week(F.col("check_in")) == F.col("_week"))
                      & fits).select(*stays.columns, "free_room_id", "free_capacity")


def extension_requests(folio: DataFrame, folio_line: DataFrame, room: DataFrame,
                       ids: DataFrame) -> DataFrame:
    """The extra night of each folio in ``ids`` and the rooms its room lines sell."""
    f = folio.join(ids.select("folio_id").distinct(), "folio_id", "left_semi").where(
        F.col("checkout_date").isNotNull()).select("folio_id", "checkout_date")
    products = folio_line.where(F.col("line_type") == "room").select(
        "folio_id", "product_id").distinct()
    rooms = room.select("room_id", "product_id")
    return (
        f.join(products, "folio_id").join(rooms, "product_id")
        .select("folio_id", "room_id",
                F.col("checkout_date").alias("ext_in"),
                (F.col("checkout_date") + F.expr("INTERVAL 86400 SECONDS")).alias("ext_out"))
        .distinct()
    )


def extension_conflicts(folio: DataFrame, folio_line: DataFrame, room: DataFrame,
                        booking: DataFrame, ids: DataFrame) -> DataFrame:
    """Other live bookings the extra night of each folio in ``ids`` would collide with."""
    req = extension_requests(folio, folio_line, room, ids)
    bk = live_bookings(booking).select(
        "booking_id", "room_id", F.col("folio_id").alias("bk_folio"), "check_in", "check_out")
    pairs = colliding_pairs(req, bk, "room_id", ("ext_in", "ext_out"), ("check_in", "check_out"))
    other = F.col("bk_folio").isNull() | (F.col("bk_folio") != F.col("folio_id"))
    return pairs.where(other).select("folio_id", "room_id", "booking_id")


__all__ = [
    "available_rooms",
    "availability_calendar",
    "booking_blocks",
    "booking_conflicts",
    "double_booked_pairs",
    "extension_conflicts",
    "free_gaps",
    "free_rooms",
    "live_bookings",
    "occupancy_by_night",
]
