"""Streams over several files, stopped and restarted, must equal the batch result."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_root
from stayledger.operators import lifecycle
from stayledger.operators.events import valid_events
from stayledger.sources.tables import read_table
from stayledger.streaming import jobs


def _split_feed(src: str, parts: int) -> tuple[str, list[str]]:
    """Cut the event table into ``parts`` files in arrival order, into a staging folder."""
    table = pq.read_table(src)
    staging = tempfile.mkdtemp(prefix="feed-staging-")
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return staging, files


def _deliver(files: list[str], inbox: str) -> None:
    """Move files into the watched folder one at a time, in order of arrival."""
    for path in files:
        target = os.path.join(inbox, os.path.basename(path))
        shutil.copy(path, target)  # with a new time, so that files are read in this order
        time.sleep(0.02)


@pytest.fixture(scope="module")
def feed_parts():
    return _split_feed(f"{data_root()}/sf0.01/desk_event.parquet", 4)


def _run_in_two_legs(spark, job, files):
    """A first leg without any event, then the files in reverse order, one a batch."""
    inbox = tempfile.mkdtemp(prefix="feed-inbox-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    empty = os.path.join(tempfile.mkdtemp(prefix="feed-empty-"), "none.parquet")
    pq.write_table(pq.read_table(files[0]).slice(0, 0), empty)
    _deliver([empty], inbox)
    assert job(spark, inbox, out, max_files_per_trigger=1).isEmpty()
    files = files[::-1]
    _deliver(files[:2], inbox)
    job(spark, inbox, out, max_files_per_trigger=1)
    _deliver(files[2:], inbox)
    return job(spark, inbox, out, max_files_per_trigger=1)


def test_folio_balance_stream_equals_batch(spark, feed_parts):
    _, files = feed_parts
    got = _run_in_two_legs(spark, jobs.folio_balance_stream, files)
    ev = valid_events(read_table(spark, f"{data_root()}/sf0.01", "desk_event"),
                      ("charge", "payment"))
    zero = F.lit(0).cast("decimal(18,2)")
    c = F.sum(F.when(F.col("kind") == "charge", F.col("amount")).otherwise(zero))
    p = F.sum(F.when(F.col("kind") == "payment", F.col("amount")).otherwise(zero))
    want = ev.groupBy("folio_id").agg(
        c.cast("decimal(18,2)").alias("charges"), p.cast("decimal(18,2)").alias("payments"),
        (c - p).cast("decimal(18,2)").alias("balance"), F.count(F.lit(1)).alias("events"))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_room_status_stream_equals_batch(spark, feed_parts):
    _, files = feed_parts
    got = _run_in_two_legs(spark, jobs.room_status_stream, files)
    ev = valid_events(read_table(spark, f"{data_root()}/sf0.01", "desk_event"),
                      ("room_status",))
    order = F.struct("event_ts", "event_id")
    want = ev.groupBy("room_id").agg(F.max_by("status", order).alias("status"),
                                     F.max(order)["event_ts"].alias("status_ts"),
                                     F.count(F.lit(1)).alias("changes"))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_reopen_alerts_stream_equals_batch(spark, feed_parts):
    _, files = feed_parts
    got = _run_in_two_legs(spark, jobs.reopen_alerts_stream, files)
    want = lifecycle.reopen_violations(read_table(spark, f"{data_root()}/sf0.01", "desk_event"))
    assert spark_rows(got) == spark_rows(want)


def test_ingest_twice_adds_nothing(spark, feed_parts):
    _, files = feed_parts
    inbox = tempfile.mkdtemp(prefix="feed-inbox-")
    out = tempfile.mkdtemp(prefix="ingest-out-")
    _deliver(files, inbox)
    first = spark_rows(jobs.ingest_events(spark, inbox, out, max_files_per_trigger=2))
    # The same events delivered again under new file names.
    again = tempfile.mkdtemp(prefix="feed-again-")
    for path in files:
        os.link(path, os.path.join(again, "copy-" + os.path.basename(path)))
    for path in sorted(os.listdir(again)):
        os.link(os.path.join(again, path), os.path.join(inbox, path))
    second = spark_rows(jobs.ingest_events(spark, inbox, out, max_files_per_trigger=2))
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    want = valid_events(read_table(spark, f"{data_root()}/sf0.01", "desk_event"))
    assert first == spark_rows(want.select(*jobs.SCHEMAS["desk_event"].fieldNames()))


def test_hourly_charges_stream_equals_batch(spark, feed_parts):
    _, files = feed_parts
    got = _run_in_two_legs(spark, jobs.hourly_charges_stream, files)
    ev = valid_events(read_table(spark, f"{data_root()}/sf0.01", "desk_event"),
                      ("charge",)).where(F.col("hotel_id").isNotNull())
    want = ev.groupBy("hotel_id", F.window("event_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.sum("amount").cast("decimal(28,2)").alias("amount")).select(
        "hotel_id", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "charges", "amount")
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_ingest_quarantines_invalid_events_with_reasons(spark, feed_parts):
    _, files = feed_parts
    inbox = tempfile.mkdtemp(prefix="feed-inbox-")
    out = tempfile.mkdtemp(prefix="ingest-out-")
    _deliver(files, inbox)
    jobs.ingest_events(spark, inbox, out, max_files_per_trigger=2)
    bad = spark.read.parquet(f"{out}/quarantine")
    raw = read_table(spark, f"{data_root()}/sf0.01", "desk_event")
    valid_ids = valid_events(raw).select("event_id")
    want = raw.join(valid_ids, "event_id", "left_anti").select("event_id").distinct()
    got = bad.select("event_id").distinct()
    assert got.count() == want.count() > 0
    assert got.join(want, "event_id", "left_anti").count() == 0
    assert bad.where(F.col("reason").isNull()).count() == 0
