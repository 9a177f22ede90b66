"""Resolving double bookings: who keeps the room, and where the others can go.

Placing bookings one after another would tie a whole hotel to one task. Here
all bookings without a room choose one of the free rooms at the same time; of
those that chose the same room at overlapping times some get it, and the rest
choose again among what is still free. A booking leaves the search when it is
placed or when no room is left for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.availability import booking_blocks, free_rooms, with_block_start
from stayledger.operators.intervals import colliding_pairs

STAY = ["booking_id", "room_id", "check_in", "check_out"]


def first_come(stays: DataFrame) -> DataFrame:
    """The stays that can all be held: in each room the first, then the next that starts after its end.

    ``stays``: booking_id, room_id, check_in, check_out. Every stay left out overlaps
    one of those returned. Blocks of overlapping stays are decided apart from each
    other, and a task remembers only the last stay that it kept.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room, until = None, 0
        for batch in batches:
            starts, ends = (batch[c].cast(pa.int64()).to_pylist() for c in ("check_in", "check_out"))
            keep = []
            for here, start, end in zip(batch["room_id"].to_pylist(), starts, ends, strict=True):
                free = here != room or start > until
                if free:
                    room, until = here, end
                keep.append(free)
            yield batch.filter(pa.array(keep, pa.bool_()))

    blocks = with_block_start(stays.select(*STAY))
    ordered = blocks.repartition("room_id", "block_start").sortWithinPartitions("room_id", "check_in", "booking_id")
    return ordered.select(*STAY).mapInArrow(scan, "booking_id long, room_id long, check_in timestamp_ntz, "
                                                  "check_out timestamp_ntz")


def kept_bookings(live: DataFrame) -> DataFrame:
    """The live bookings that keep their room: all blocks (no folio), and guests that collide with none of them.

    Every other booking overlaps one that is kept.
    """
    blocks = live.where(F.col("folio_id").isNull())
    guests = live.where(F.col("folio_id").isNotNull()).select(*STAY)
    held = booking_blocks(blocks).select("room_id", "block_start", "block_end")
    hit = colliding_pairs(guests, held, "room_id", ("check_in", "check_out"), ("block_start", "block_end"))
    return blocks.select(*STAY).unionByName(
        first_come(guests.join(hit.select("booking_id").distinct(), "booking_id", "left_anti")))


def place(live: DataFrame, kept: DataFrame, room: DataFrame,
          save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """New rooms (booking_id, room_id, check_in, check_out) for live bookings that are not ``kept``.

    A new room is free for the whole stay, in the same hotel and at least as large
    as the old one; bookings of unknown rooms get none. A booking is missing from the
    result only if every such room is taken. ``save`` writes a table under a name and
    reads it back, once or twice a round. Work follows the number of rooms free at the
    time of each displaced booking.
    """
    own = room.select("room_id", "hotel_id", "capacity")
    displaced = live.join(kept.select("booking_id"), "booking_id", "left_anti").select(*STAY).join(own, "room_id")
    occupied = kept.withColumn("status", F.lit(None).cast("string"))
    offers = save(
        free_rooms(room, occupied, displaced).where(F.col("free_capacity") >= F.col("capacity"))
        .select("booking_id", F.col("free_room_id").alias("room_id"), "check_in", "check_out"), "offers_0")
    placed, turn = None, 0
    while placed is None or not offers.isEmpty():
        turn += 1
        # A different order of rooms for each booking and turn spreads them over what is free.
        chosen = offers.groupBy("booking_id").agg(F.min_by(
            F.struct("room_id", "check_in", "check_out"), F.xxhash64("booking_id", "room_id", F.lit(turn))).alias("o"))
        new = save(first_come(chosen.select("booking_id", "o.*")), f"placed_{turn}")
        placed = new if placed is None else placed.unionByName(new)
        waiting = offers.join(new.select("booking_id"), "booking_id", "left_anti")
        taken = colliding_pairs(
            waiting, new.select("room_id", F.col("check_in").alias("from"), F.col("check_out").alias("to")),
            "room_id", ("check_in", "check_out"), ("from", "to")).select("booking_id", "room_id").distinct()
        offers = save(waiting.join(taken, ["booking_id", "room_id"], "left_anti"), f"offers_{turn}")
    return placed
