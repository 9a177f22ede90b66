"""Free rooms for many stays, and the laws of moving double bookings."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stayledger.operators import availability as ops
from stayledger.plans import availability as jobs
from stayledger.sources.tables import SCHEMAS, Tables

DAY = dt.datetime(2030, 1, 1, 15)


def overlap(a, b) -> bool:
    return a.check_in <= b.check_out and b.check_in <= a.check_out


def check_laws(bookings, rooms, outcomes) -> None:
    """Compare every booking with all others of the rooms it could have had."""
    live = {b.booking_id: b for b in bookings if b.status != "cancel" and b.check_in and b.check_out
            and b.check_in <= b.check_out}
    rooms = {r.room_id: r for r in rooms}
    assert sorted(o.booking_id for o in outcomes) == sorted(live)
    held: dict[int, list] = {}
    kept: dict[int, list] = {}
    for o in outcomes:
        b = live[o.booking_id]
        assert o.room_id == b.room_id
        if o.new_room_id is not None:
            held.setdefault(o.new_room_id, []).append(b)
        if o.outcome == "kept":
            assert o.new_room_id == o.room_id
            kept.setdefault(o.room_id, []).append(b)
    for together in held.values():
        for a, b in combinations(together, 2):
            assert not overlap(a, b) or (a.folio_id is None and b.folio_id is None)
    for o in outcomes:
        b, own = live[o.booking_id], rooms.get(o.room_id)
        if o.outcome == "kept":
            continue
        assert b.folio_id is not None and any(overlap(b, k) for k in kept.get(b.room_id, []))
        fitting = {r.room_id for r in rooms.values() if own and r.room_id != own.room_id and own.hotel_id is not None
                   and r.hotel_id == own.hotel_id and None not in (r.capacity, own.capacity)
                   and r.capacity >= own.capacity}
        if o.outcome == "moved":
            assert o.new_room_id in fitting
        else:
            assert o.outcome == "unplaced" and o.new_room_id is None
            assert all(any(overlap(b, h) for h in held.get(r, [])) for r in fitting)


@pytest.mark.parametrize("seed", [1, 2])
def test_laws_on_made_up_collisions(spark, seed):
    rnd = random.Random(seed)
    folder = tempfile.mkdtemp(prefix="rebooking-")
    rooms = [(i, i, rnd.choice([1, 1, 1, 2, None]), str(i), "Doble", 1, rnd.choice([1, 2, 2, 4, None]), None, None, None)
             for i in range(1, 13)]
    bookings = []
    for i in range(1, 301):
        start = DAY + dt.timedelta(days=rnd.randrange(60))
        end = rnd.choice([start + dt.timedelta(days=rnd.randrange(0, 12), hours=-2 * rnd.randrange(2))] * 9 + [None])
        bookings.append((i, rnd.choice([1, 1, *range(1, 14), None]), rnd.choice([i] * 9 + [None]), start, end,
                         rnd.choice(["sale", "done", None, "cancel"])))
    for name, rows in (("room", rooms), ("booking", bookings)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    got = jobs.rebook_double_bookings(spark, folder, f"{folder}/run").collect()
    t = Tables(spark, folder)
    check_laws(t.booking.collect(), t.room.collect(), got)
    assert {o.outcome for o in got} == {"kept", "moved", "unplaced"}
    after = {b.booking_id: b.room_id for b in spark.read.parquet(f"{folder}/run/booking").collect()}
    assert len(after) == 300 and all(after[o.booking_id] == o.new_room_id for o in got)


def test_free_rooms_agree_with_single_searches(spark, sf0001):
    t = Tables(spark, sf0001)
    start = dt.datetime(2025, 3, 1, 15)
    stays = [(i, 1 + i % 2, start + dt.timedelta(days=40 * i), start + dt.timedelta(days=40 * i + i, hours=-2 * (i > 0)))
             for i in range(8)]
    stays += [(8, None, start, start), (9, 1, start, None), (10, 1, start, start - dt.timedelta(days=1))]
    asked = spark.createDataFrame(stays, "request long, hotel_id long, check_in timestamp_ntz, check_out timestamp_ntz")
    found = {(r.request, r.free_room_id) for r in ops.free_rooms(t.room, t.booking, asked).collect()}
    expected = set()
    for request, hotel, a, b in stays[:8]:
        one = ops.available_rooms(t.room, t.booking, *(F.lit(str(x)).cast("timestamp_ntz") for x in (a, b)), hotel)
        expected |= {(request, r.room_id) for r in one.collect()}
    assert found == expected and found
    assert ops.free_rooms(t.room, t.booking, asked.limit(0)).count() == 0
