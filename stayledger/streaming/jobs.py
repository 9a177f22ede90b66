"""Runnable streaming jobs: each processes the feed through a checkpointed query
and returns the current result table.

``source`` is the folder (or file) of raw event files; ``out`` is the job's own
folder in the shared work area, holding the checkpoint and the batch logs.
Running a job again with the same ``out`` resumes from its checkpoint and only
reads files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.operators.intervals import previous_in_order
from stayledger.plans.lifecycle import REOPEN_VIOLATIONS_SQL, VALID_EVENTS_SQL
from stayledger.session import new_run_dir
from stayledger.sources.literals import empty_frame
from stayledger.sources.tables import SCHEMAS, Tables, table_path
from stayledger.streaming import desk_feed as feed


def _run(spark: SparkSession, events: DataFrame, table: feed.RunningTable, out: str) -> DataFrame:
    feed.run_to_end(events, f"{out}/checkpoint", table.writer(spark, out))
    return table.current(spark, out)


def folio_balance_stream(spark: SparkSession, source: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running balance of every folio from charge and payment events."""
    s = feed.event_stream(spark, source, max_files_per_trigger)
    return _run(spark, feed.valid_of_kind(s, "charge", "payment"), feed.FOLIO_BALANCES, out)


def room_status_stream(spark: SparkSession, source: str, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest status of every room by event time."""
    s = feed.event_stream(spark, source, max_files_per_trigger)
    return _run(spark, feed.valid_of_kind(s, "room_status"), feed.ROOM_STATUSES, out)


def folio_state_stream(spark: SparkSession, source: str, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest state of every folio by event time."""
    s = feed.event_stream(spark, source, max_files_per_trigger)
    return _run(spark, feed.valid_of_kind(s, "state"), feed.FOLIO_STATES, out)


def hourly_charges_stream(spark: SparkSession, source: str, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Charges per hotel and hour of event time, late events included."""
    s = feed.event_stream(spark, source, max_files_per_trigger)
    charges = feed.valid_of_kind(s, "charge").where(F.col("hotel_id").isNotNull()).withColumn(
        "window_start", F.date_trunc("hour", "event_ts"))
    return _run(spark, charges, feed.HOURLY_CHARGES, out)


def dirty_rooms_by_hotel(statuses: DataFrame, room: DataFrame) -> DataFrame:
    """Rooms per hotel currently available, occupied and dirty (rooms with an event only)."""
    j = statuses.join(room.select("room_id", "hotel_id"), "room_id", "left")
    return j.groupBy("hotel_id").agg(
        F.count_if(F.col("status") == "available").alias("available"),
        F.count_if(F.col("status") == "occupied").alias("occupied"),
        F.count_if(F.col("status") == "dirty").alias("dirty"))


# ---- reopen alerts ----------------------------------------------------------

def _alerts_for(history: DataFrame) -> DataFrame:
    p = previous_in_order(history, ["folio_id"], "event_ts", "event_id", ["status"], ntz=False)
    return p.where((F.col("status") == "draft") & (F.col("prev_status") == "cancel")).select(
        "folio_id", "event_id", "event_ts", "prev_event_id", "prev_event_ts")


HISTORY_BUCKETS = 64


def reopen_alert_sink(spark: SparkSession, out: str):
    """``foreachBatch`` function: keep the state-event history and re-derive the
    alerts of every folio touched by the batch.

    A late event can fall between two earlier ones and change which pairs are
    adjacent, so a touched folio's alert set is recomputed from its whole
    history and written as that folio's new version. The history is stored in
    ``HISTORY_BUCKETS`` folders by a hash of folio_id, and a batch reads only
    the folders of the folios it touched. Writes are keyed by batch id, so a
    replayed batch rewrites the same files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds three writes; keep it instead of recomputing it.
        batch = batch.persist()
        try:
            _write_alert_batch(spark, out, batch, batch_id)
        finally:
            batch.unpersist()
    return write


def _write_alert_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    """Store one batch of state events and re-derive the touched folios' alerts."""
    bucket = F.pmod(F.xxhash64("folio_id"), F.lit(HISTORY_BUCKETS))
    # One file per bucket: shuffle by bucket before the partitioned write.
    batch.withColumn("fbucket", bucket).repartition("fbucket").write.mode(
        "overwrite").partitionBy("fbucket").parquet(f"{out}/events/batch={batch_id}")
    touched = batch.select("folio_id").distinct()
    touched.write.mode("overwrite").parquet(f"{out}/touched/batch={batch_id}")
    touched = spark.read.parquet(f"{out}/touched/batch={batch_id}")
    buckets = [r[0] for r in touched.select(bucket).distinct().collect()]
    stored = T.StructType([*batch.schema.fields, T.StructField("fbucket", T.LongType())])
    history = (spark.read.schema(stored).parquet(f"{out}/events")
               .where(F.col("fbucket").isin(*buckets))
               .select(*batch.columns)
               .join(touched, "folio_id", "left_semi").dropDuplicates(["event_id"]))
    _alerts_for(history).write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")


def reopen_alerts_stream(spark: SparkSession, source: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for cancelled folios set back to draft, as events stream in."""
    s = feed.event_stream(spark, source, max_files_per_trigger)
    # The history drops redelivered copies when it is read.
    ev = feed.valid_of_kind(s, "state").select("folio_id", "event_id", "event_ts", "status")
    feed.run_to_end(ev, f"{out}/checkpoint", reopen_alert_sink(spark, out))
    return current_alerts(spark, out)


ALERT_SCHEMA = T.StructType([
    T.StructField("folio_id", T.LongType()), T.StructField("event_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("prev_event_id", T.LongType()),
    T.StructField("prev_event_ts", T.TimestampType())])


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The current alert set, folded into ``<out>/current/upto=<batch>``.

    A folio's alerts are those of the latest batch that touched it; the fold
    reads the newest snapshot and only the batches after it.
    """
    current, upto = feed.newest_snapshot(spark, out, ALERT_SCHEMA)
    touched = feed.read_or_none(spark, f"{out}/touched", T.StructType([
        T.StructField("folio_id", T.LongType()), T.StructField("batch", T.LongType())]))
    newer = None if touched is None else touched.where(F.col("batch") > upto)
    last = None if newer is None else newer.agg(F.max("batch")).first()[0]
    if last is None:
        return current if current is not None else empty_frame(spark, ALERT_SCHEMA)
    latest = newer.groupBy("folio_id").agg(F.max("batch").alias("batch"))
    alerts = spark.read.schema(T.StructType(list(ALERT_SCHEMA.fields) + [
        T.StructField("batch", T.LongType())])).parquet(f"{out}/alerts").where(
        F.col("batch") > upto)
    fresh = alerts.join(latest, ["folio_id", "batch"]).select(*ALERT_SCHEMA.fieldNames())
    kept = None if current is None else current.join(latest.select("folio_id"), "folio_id",
                                                     "left_anti")
    folded = fresh if kept is None else kept.unionByName(fresh)
    folded.write.mode("overwrite").parquet(f"{out}/current/upto={last}")
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/current/upto={last}")


# ---- ingestion --------------------------------------------------------------

def ingest_sink(spark: SparkSession, out: str):
    """``foreachBatch`` function: valid events to ``clean``, invalid ones to ``quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        for folder, rows in (("clean", batch.where(F.col("reason").isNull()).drop("reason")),
                             ("quarantine", batch.where(F.col("reason").isNotNull()))):
            feed.unseen(spark, f"{out}/{folder}", rows, batch_id).write.mode(
                "overwrite").parquet(f"{out}/{folder}/batch={batch_id}")
    return write


def ingest_events(spark: SparkSession, source: str, out: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate raw events, quarantine bad rows, drop copies, append to the clean table.

    Returns the clean event table (one row per valid event_id).
    """
    s = feed.event_stream(spark, source, max_files_per_trigger)
    feed.run_to_end(feed.validated(s), f"{out}/checkpoint", ingest_sink(spark, out))
    try:
        clean = spark.read.schema(SCHEMAS["desk_event"]).parquet(f"{out}/clean")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return empty_frame(spark, SCHEMAS["desk_event"])
    return clean.select(*SCHEMAS["desk_event"].fieldNames())


# ---- jobs over a data folder ---------------------------------------------------

def _source(data_dir: str) -> str:
    """The event table as a stream source: a glob, since a file stream reads folders."""
    path = table_path(data_dir, "desk_event")
    return f"{path[:-1]}[{path[-1]}]"


def stream_folio_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running folio balances from the event table read as a stream."""
    return folio_balance_stream(spark, _source(data_dir),
                                new_run_dir(spark, "stream_folio_balance"))


def stream_room_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status of every room from the event table read as a stream."""
    return room_status_stream(spark, _source(data_dir), new_run_dir(spark, "stream_room_status"))


def stream_folio_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every folio from the event table read as a stream."""
    return folio_state_stream(spark, _source(data_dir), new_run_dir(spark, "stream_folio_state"))


def stream_hourly_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges per hotel and hour from the event table read as a stream."""
    return hourly_charges_stream(spark, _source(data_dir),
                                 new_run_dir(spark, "stream_hourly_charges"))


def stream_reopen_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for reopened cancelled folios from the event table read as a stream."""
    return reopen_alerts_stream(spark, _source(data_dir),
                                new_run_dir(spark, "stream_reopen_alerts"))


def stream_dirty_rooms_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms per hotel currently available, occupied and dirty, from the status stream."""
    statuses = room_status_stream(spark, _source(data_dir),
                                  new_run_dir(spark, "stream_dirty_rooms_by_hotel"))
    return dirty_rooms_by_hotel(statuses, Tables(spark, data_dir).room)


def desk_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean event table ingested from the raw event table."""
    return ingest_events(spark, _source(data_dir), new_run_dir(spark, "desk_event_ingest"))


# ---- the same results over the whole table, as SQL ----------------------------

STREAM_FOLIO_BALANCE_SQL = f"""
SELECT folio_id,
  CAST(sum(CASE WHEN kind = 'charge' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS charges,
  CAST(sum(CASE WHEN kind = 'payment' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS payments,
  CAST(sum(CASE WHEN kind = 'charge' THEN amount ELSE 0 END)
       - sum(CASE WHEN kind = 'payment' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS balance,
  count(*) AS events
FROM ({VALID_EVENTS_SQL}) v WHERE kind IN ('charge', 'payment') GROUP BY folio_id
"""

_LATEST_SQL = """
SELECT {key}, status AS {status}, event_ts AS {ts}, changes FROM (
  SELECT {key}, status, event_ts,
         row_number() OVER (PARTITION BY {key} ORDER BY event_ts DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY {key}) AS changes
  FROM ({valid}) v WHERE kind = '{kind}') x
WHERE rn = 1
"""

STREAM_ROOM_STATUS_SQL = _LATEST_SQL.format(
    key="room_id", status="status", ts="status_ts", kind="room_status", valid=VALID_EVENTS_SQL)

STREAM_FOLIO_STATE_SQL = _LATEST_SQL.format(
    key="folio_id", status="state", ts="state_ts", kind="state", valid=VALID_EVENTS_SQL)

STREAM_HOURLY_CHARGES_SQL = f"""
WITH c AS (
  SELECT hotel_id, amount,
         date_trunc('hour', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start
  FROM ({VALID_EVENTS_SQL}) v WHERE kind = 'charge' AND hotel_id IS NOT NULL)
SELECT hotel_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS charges, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM c GROUP BY hotel_id, window_start
"""

STREAM_REOPEN_ALERTS_SQL = REOPEN_VIOLATIONS_SQL

STREAM_DIRTY_ROOMS_BY_HOTEL_SQL = f"""
SELECT r.hotel_id, count(*) FILTER (WHERE s.status = 'available') AS available,
       count(*) FILTER (WHERE s.status = 'occupied') AS occupied,
       count(*) FILTER (WHERE s.status = 'dirty') AS dirty
FROM ({STREAM_ROOM_STATUS_SQL}) s LEFT JOIN room r ON r.room_id = s.room_id
GROUP BY r.hotel_id
"""

DESK_EVENT_INGEST_SQL = f"""
SELECT event_id, event_ts, received_ts, hotel_id, folio_id, room_id, kind, amount, status,
       source
FROM ({VALID_EVENTS_SQL}) v
"""
