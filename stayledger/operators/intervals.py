"""Interval joins and ordered scans that stay balanced when one key is hot.

Spark has no native range join: with only ``room_id`` as an equi-key, every
pair of a room's bookings is compared in one task, which is quadratic and
concentrates a busy room on a single executor. Two tools here avoid that.

``colliding_pairs`` joins on ``(key, time bucket)``. Each interval is exploded
into the fixed-width buckets it covers; a colliding pair is kept only in the
bucket holding the later of the two starts, which lies inside both intervals,
so every pair is reported exactly once without a ``distinct``. The collision
test is the front desk's: some endpoint of either interval lies within the
other, ends included. A well-formed interval is one segment; an inverted one
(start after end) contains no point and collides only through its two
endpoints, so it becomes two point segments, and a pair found through both
points is kept once. Two inverted intervals never collide.

``previous_in_order``/``running_max_before`` compute "the row just before me"
and "the largest value before me" within a key, ordered by time, without a
window over the whole key: rows are windowed inside ``(key, time chunk)``
groups, and a small per-chunk summary table (at most one row per key and
chunk) carries values across chunk boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.stay import elapsed_seconds

WEEK_SECONDS = 7 * 86_400
DAY_SECONDS = 86_400


def epoch_seconds(ts: Column, ntz: bool = True) -> Column:
    """Seconds since 1970-01-01 00:00:00 (UTC for TIMESTAMP; wall clock for NTZ)."""
    if ntz:
        return elapsed_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def _segments(df: DataFrame, start: str, end: str, prefix: str) -> DataFrame:
    """One row per segment: well-formed intervals as-is, inverted ones as two points."""
    s, e = F.col(start), F.col(end)
    inverted = s > e
    pts = F.when(
        inverted,
        F.array(F.struct(F.lit(0).alias("idx"), e.alias("ss"), e.alias("se")),
                F.struct(F.lit(1).alias("idx"), s.alias("ss"), s.alias("se"))),
    ).otherwise(F.array(F.struct(F.lit(0).alias("idx"), s.alias("ss"), e.alias("se"))))
    return (
        df.withColumn(f"{prefix}inv", inverted)
        .withColumn("_seg", F.explode(pts))
        .withColumn(f"{prefix}idx", F.col("_seg.idx"))
        .withColumn(f"{prefix}ss", F.col("_seg.ss"))
        .withColumn(f"{prefix}se", F.col("_seg.se"))
        .drop("_seg")
    )


def _bucketed(seg: DataFrame, prefix: str, width: int) -> DataFrame:
    lo = F.floor(epoch_seconds(F.col(f"{prefix}ss")) / width).cast("long")
    hi = F.floor(epoch_seconds(F.col(f"{prefix}se")) / width).cast("long")
    return seg.withColumn("_bucket", F.explode(F.sequence(lo, hi)))


def colliding_pairs(left: DataFrame, right: DataFrame, key: str,
                    left_span: tuple[str, str], right_span: tuple[str, str],
                    width_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Pairs of rows with equal ``key`` whose intervals collide, ends included.

    ``left`` and ``right`` must have disjoint column names apart from ``key``,
    and both interval columns must be set (filter NULLs first). Returns the
    columns of both sides, each pair once.
    """
    ls, le = left_span
    rs, re_ = right_span
    a = _bucketed(_segments(left, ls, le, "_a"), "_a", width_seconds)
    b = _bucketed(_segments(right, rs, re_, "_b"), "_b", width_seconds)
    later_start = F.greatest(F.col("_ass"), F.col("_bss"))
    hit = later_start <= F.least(F.col("_ase"), F.col("_bse"))
    in_bucket = F.floor(epoch_seconds(later_start) / width_seconds).cast("long") == b["_bucket"]
    # An inverted side is kept through its first point only when both of its
    # points fall inside the other (well-formed) side.
    a_twice = (F.col("_ainv") & (F.col("_aidx") == 1)
               & (F.col(rs) <= F.col(le)) & (F.col(le) <= F.col(re_)))
    b_twice = (F.col("_binv") & (F.col("_bidx") == 1)
               & (F.col(ls) <= F.col(re_)) & (F.col(re_) <= F.col(le)))
    cond = [a[key] == b[key], a["_bucket"] == b["_bucket"]]
    j = a.join(b, cond).where(
        hit & in_bucket & ~(F.col("_ainv") & F.col("_binv")) & ~a_twice & ~b_twice)
    cols = [a[key]] + [a[c] for c in left.columns if c != key] + [
        b[c] for c in right.columns if c != key]
    return j.select(*cols)


def chunk_of(ts: str, width: int = DAY_SECONDS, ntz: bool = True) -> Column:
    """Time chunk of ``ts``: whole ``width``-second periods since 1970."""
    return F.floor(epoch_seconds(F.col(ts), ntz) / width).cast("long")


def running_max_before(df: DataFrame, keys: list[str], ts: str, tiebreak: str,
                       value: str, out: str, ntz: bool = True,
                       width_seconds: int = DAY_SECONDS, inclusive: bool = False,
                       chunk_col: str | None = None) -> DataFrame:
    """Add ``out`` = max of ``value`` over the earlier rows of the same key.

    Earlier means smaller ``(ts, tiebreak)``; with ``inclusive`` the row itself
    counts too. NULL when there is no such row. ``chunk_col`` names an existing
    time-chunk column (as made by ``chunk_of``); passing the same one to
    successive scans keeps the data partitioned by ``(key, chunk)`` between
    them, so the later scans shuffle nothing but their small summaries.
    """
    chunk = chunk_col or "_chunk"
    d = df if chunk_col else df.withColumn(chunk, chunk_of(ts, width_seconds, ntz))
    last = 0 if inclusive else -1
    w = (Window.partitionBy(*keys, chunk).orderBy(ts, tiebreak)
         .rowsBetween(Window.unboundedPreceding, last))
    local = d.withColumn("_local_max", F.max(value).over(w))
    # The summary is a map-side partial aggregate: its shuffle moves one row
    # per (key, chunk) and task, not the rows themselves.
    per_chunk = d.groupBy(*keys, chunk).agg(F.max(value).alias("_chunk_max"))
    wc = (Window.partitionBy(*keys).orderBy(chunk)
          .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_chunk.withColumn("_prior_max", F.max("_chunk_max").over(wc)).drop("_chunk_max")
    out_df = (
        local.join(prior, [*keys, chunk], "left")
        .withColumn(out, F.greatest("_local_max", "_prior_max"))
        .drop("_local_max", "_prior_max")
    )
    return out_df if chunk_col else out_df.drop(chunk)


def _neighbor(df: DataFrame, keys: list[str], ts: str, tiebreak: str,
              carry: list[str], prefix: str, ntz: bool, width_seconds: int,
              forward: bool) -> DataFrame:
    chunk = "_chunk"
    d = df.withColumn(chunk, chunk_of(ts, width_seconds, ntz))
    packed = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"),
                      *[F.col(c).alias(c) for c in carry])
    w = Window.partitionBy(*keys, chunk).orderBy(ts, tiebreak)
    shift = F.lead if forward else F.lag
    local = d.withColumn("_local", shift(packed).over(w))
    edge = F.min(packed) if forward else F.max(packed)
    per_chunk = d.groupBy(*keys, chunk).agg(edge.alias("_edge"))
    wc = Window.partitionBy(*keys).orderBy(chunk)
    across = per_chunk.withColumn("_across", shift("_edge").over(wc)).drop("_edge")
    j = local.join(across, [*keys, chunk], "left")
    near = F.coalesce("_local", "_across")
    out = j.withColumn(f"{prefix}{ts}", near["t"]).withColumn(f"{prefix}{tiebreak}", near["i"])
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", near[c])
    return out.drop("_local", "_across", chunk)


def previous_in_order(df: DataFrame, keys: list[str], ts: str, tiebreak: str,
                      carry: list[str] | None = None, prefix: str = "prev_",
                      ntz: bool = True, width_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add the ``ts``, ``tiebreak`` and ``carry`` values of the previous row of the key."""
    return _neighbor(df, keys, ts, tiebreak, carry or [], prefix, ntz, width_seconds, False)


def next_in_order(df: DataFrame, keys: list[str], ts: str, tiebreak: str,
                  carry: list[str] | None = None, prefix: str = "next_",
                  ntz: bool = True, width_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add the ``ts``, ``tiebreak`` and ``carry`` values of the next row of the key."""
    return _neighbor(df, keys, ts, tiebreak, carry or [], prefix, ntz, width_seconds, True)


__all__ = [
    "chunk_of",
    "colliding_pairs",
    "epoch_seconds",
    "next_in_order",
    "previous_in_order",
    "running_max_before",
]
