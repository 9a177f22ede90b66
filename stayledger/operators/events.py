"""Front-desk events: validation, quarantine and de-duplication of redelivered copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.events import (
    EVENT_KINDS,
    FOLIO_STATES,
    ROOM_STATUSES,
    invalid_reason,
    normalized_kind,
)

EVENT_COLUMNS = ["event_id", "event_ts", "received_ts", "hotel_id", "folio_id", "room_id",
                 "kind", "amount", "status", "source"]


def with_reason(desk_event: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid event, else why it is rejected."""
    return desk_event.withColumn("reason", invalid_reason(
        F.col("kind"), F.col("folio_id"), F.col("room_id"), F.col("amount"), F.col("status")))


def implied_by_validity(kinds: tuple[str, ...]) -> Column:
    """Plain column tests every valid event of ``kinds`` passes.

    Validity itself looks at normalized text, which a Parquet scan cannot
    evaluate; these implied tests (set columns, status lists) can be pushed
    into the scan and skip row groups before validation runs.
    """
    tests = []
    if {"charge", "payment"} & set(kinds):
        tests.append(F.col("folio_id").isNotNull() & F.col("amount").isNotNull())
    if "room_status" in kinds:
        tests.append(F.col("room_id").isNotNull() & F.col("status").isin(*ROOM_STATUSES))
    if "state" in kinds:
        tests.append(F.col("folio_id").isNotNull() & F.col("status").isin(*FOLIO_STATES))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def valid_events(desk_event: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Valid events with ``kind`` normalized, one row per event_id.

    Redelivered copies are identical in every column, so any copy serves.
    ``kinds`` optionally keeps only some normalized kinds; the filter runs
    before the de-duplication shuffle.
    """
    wanted = kinds or EVENT_KINDS
    v = with_reason(desk_event.where(implied_by_validity(wanted))).where(
        F.col("reason").isNull()).withColumn("kind", normalized_kind(F.col("kind")))
    if kinds:
        v = v.where(F.col("kind").isin(*kinds))
    return v.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])


def quarantined_events(desk_event: DataFrame) -> DataFrame:
    """Invalid rows as read, with the reason they were rejected."""
    return with_reason(desk_event).where(F.col("reason").isNotNull())
