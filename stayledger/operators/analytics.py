"""Chain analytics: hot accounts, event lateness, approximate guest counts and
stay quantiles. All are mergeable aggregates that run partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import TOTAL_TYPE
from stayledger.functions.stay import billable_days
from stayledger.operators.events import valid_events
from stayledger.operators.stays import with_threshold

LATE_SECONDS = 3_600


def charges_by_folio(desk_event: DataFrame) -> DataFrame:
    """Per folio: total amount and number of its valid charge events (each event once)."""
    ch = valid_events(desk_event, ("charge",))
    return ch.groupBy("folio_id").agg(F.sum("amount").alias("amount"),
                                      F.count(F.lit(1)).alias("charges"))


def top_folios_by_charges(desk_event: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` folios with the largest charge totals, ties to the smaller folio_id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once, so
    only ``k`` rows per partition ever move; the ranking window then runs over
    those ``k`` rows alone.
    """
    top = charges_by_folio(desk_event).orderBy(F.desc("amount"), F.asc("folio_id")).limit(k)
    w = Window.orderBy(F.desc("amount"), F.asc("folio_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "folio_id",
                      F.col("amount").cast(TOTAL_TYPE).alias("amount"), "charges")


def event_lateness_profile(desk_event: DataFrame) -> DataFrame:
    """How late events arrive per source: counts, late share and the largest delay."""
    ev = desk_event.select("event_id", "event_ts", "received_ts", "source").dropDuplicates(
        ["event_id"])
    delay = F.floor((F.unix_micros("received_ts") - F.unix_micros("event_ts"))
                    / F.lit(1_000_000)).cast("long")
    g = ev.withColumn("delay", delay).groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay") > LATE_SECONDS).alias("late_events"),
        F.max("delay").alias("max_delay_seconds"))
    return g.withColumn("late_share", (F.col("late_events") / F.col("events")).cast("double"))


def approx_distinct_guests(folio: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Folios and an estimate of distinct guests (guest plus companions) per hotel and month.

    HyperLogLog++ sketches merge across partitions, so the estimate never
    gathers a hotel's guest ids in one place.
    """
    f = folio.where(F.col("hotel_id").isNotNull() & F.col("checkin_date").isNotNull()).select(
        "hotel_id", F.trunc(F.to_date("checkin_date"), "month").alias("month"), "partner_id",
        "companion_ids")
    guests = f.select("hotel_id", "month", F.explode(F.concat(
        F.when(F.col("partner_id").isNotNull(), F.array("partner_id"))
        .otherwise(F.array().cast("array<bigint>")),
        F.coalesce("companion_ids", F.array().cast("array<bigint>")))).alias("guest"))
    counts = f.groupBy("hotel_id", "month").agg(F.count(F.lit(1)).alias("folios"))
    est = guests.groupBy("hotel_id", "month").agg(
        F.approx_count_distinct("guest", rsd).cast("double").alias("guests"))
    return counts.join(est, ["hotel_id", "month"], "left").select(
        "hotel_id", "month", "folios", F.coalesce("guests", F.lit(0.0)).alias("guests"))


def approx_stay_quantiles(folio: DataFrame, hotel: DataFrame, company: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of billable days per hotel."""
    f = with_threshold(
        folio.where(F.col("hotel_id").isNotNull() & F.col("checkin_date").isNotNull()
                    & F.col("checkout_date").isNotNull())
        .select("folio_id", "hotel_id", "checkin_date", "checkout_date"), hotel, company)
    d = f.select("hotel_id", billable_days(F.col("checkin_date"), F.col("checkout_date"),
                                           F.col("additional_hours")).alias("days"))
    return d.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q")).select(
        "hotel_id", "stays", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"))
