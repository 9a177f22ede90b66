"""The bucketed interval join and the split ordered scans against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stayledger.functions.stay import intervals_collide
from stayledger.operators import availability
from stayledger.operators.intervals import (
    colliding_pairs,
    next_in_order,
    previous_in_order,
    running_max_before,
)

BASE = dt.datetime(2024, 3, 1)


def _bookings(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        start = BASE + dt.timedelta(hours=rnd.randrange(0, 24 * 60))
        length = dt.timedelta(hours=rnd.choice([0, 1, 13, 24, 46, 200, 900]))
        end = start + length
        if rnd.random() < 0.1:
            start, end = end, start  # inverted stay
        if rnd.random() < 0.05:
            end = start  # zero-length stay
        if rnd.random() < 0.1:
            end = start + dt.timedelta(hours=rnd.choice([24, 48]))  # back to back
        status = rnd.choice(["sale", "done", "cancel", None, "draft"])
        rows.append((i, rnd.randrange(1, 4), start, end, status))
    return rows


SCHEMA = ("booking_id long, room_id long, check_in timestamp_ntz, check_out timestamp_ntz, "
          "status string")


def test_double_booked_pairs_equal_brute_force(spark):
    b = spark.createDataFrame(_bookings(300, 1), SCHEMA)
    got = {tuple(r) for r in availability.double_booked_pairs(b).collect()}
    live = availability.live_bookings(b)
    x = live.alias("x")
    y = live.alias("y")
    brute = x.join(y, (F.col("x.room_id") == F.col("y.room_id"))
                   & (F.col("x.booking_id") < F.col("y.booking_id"))).where(
        intervals_collide(F.col("x.check_in"), F.col("x.check_out"),
                          F.col("y.check_in"), F.col("y.check_out"))).select(
        F.col("x.room_id"), F.col("x.booking_id"), F.col("y.booking_id"),
        F.greatest("x.check_in", "y.check_in"), F.least("x.check_out", "y.check_out"))
    want = {tuple(r) for r in brute.collect()}
    assert got == want and len(got) > 50


def test_colliding_pairs_with_narrow_buckets(spark):
    b = spark.createDataFrame(_bookings(200, 2), SCHEMA)
    live = availability.live_bookings(b)
    a = live.select("room_id", F.col("booking_id").alias("ia"), F.col("check_in").alias("as_"),
                    F.col("check_out").alias("ae"))
    c = live.select("room_id", F.col("booking_id").alias("ib"), F.col("check_in").alias("bs"),
                    F.col("check_out").alias("be"))
    pairs = colliding_pairs(a, c, "room_id", ("as_", "ae"), ("bs", "be"), width_seconds=3_600)
    got = sorted((r.ia, r.ib) for r in pairs.collect())
    brute = a.join(c, "room_id").where(
        intervals_collide(F.col("as_"), F.col("ae"), F.col("bs"), F.col("be")))
    want = sorted((r.ia, r.ib) for r in brute.collect())
    assert got == want


def _blocks_brute(rows):
    live = sorted((r for r in rows if r[4] != "cancel" and r[2] <= r[3]),
                  key=lambda r: (r[1], r[2], r[0]))
    out, cur = set(), None
    for _, room, s, e, _ in live:
        if cur and cur[0] == room and s <= cur[2]:
            cur = (room, cur[1], max(cur[2], e), cur[3] + 1)
        else:
            if cur:
                out.add(cur)
            cur = (room, s, e, 1)
    if cur:
        out.add(cur)
    return out


def test_booking_blocks_equal_brute_force(spark):
    rows = _bookings(400, 3)
    got = {tuple(r) for r in availability.booking_blocks(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _blocks_brute(rows)


def test_previous_and_next_equal_window(spark):
    rnd = random.Random(4)
    rows = [(i, rnd.randrange(1, 4), BASE + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 9)),
             rnd.choice(["a", "b"])) for i in range(1, 500)]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz, v string")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.lag("id").over(w).alias("p"), F.lag("v").over(w).alias("pv"),
                     F.lead("id").over(w).alias("n"),
                     F.max("id").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    prev = previous_in_order(df, ["k"], "ts", "id", ["v"]).select("id", "prev_id", "prev_v")
    nxt = next_in_order(df, ["k"], "ts", "id").select("id", "next_id")
    mx = running_max_before(df, ["k"], "ts", "id", "id", "m2").select("id", "m2")
    got = prev.join(nxt, "id").join(mx, "id")
    a = {r.id: (r.p, r.pv, r.n, r.m) for r in want.collect()}
    b = {r.id: (r.prev_id, r.prev_v, r.next_id, r.m2) for r in got.collect()}
    assert a == b


def test_resolve_chains_on_long_chains(spark):
    from stayledger.operators.lifecycle import resolve_chains

    # Made-up copy links: one chain of 5,000 links from folio 0, and a short one.
    long_chain = spark.range(0, 5000).select(F.col("id").alias("source_folio_id"),
                                             (F.col("id") + 1).alias("copy_folio_id"))
    short = spark.createDataFrame([(100000, 100001), (100001, 100002)],
                                  "source_folio_id long, copy_folio_id long")
    got = resolve_chains(long_chain.unionByName(short))
    rows = {r.folio_id: (r.root_folio_id, r.depth, r.chain_length) for r in got.collect()}
    assert len(rows) == 5004
    assert all(rows[i] == (0, i, 5001) for i in range(5001))
    assert rows[100002] == (100000, 2, 3) and rows[100000] == (100000, 0, 3)
