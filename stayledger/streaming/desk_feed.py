"""Structured Streaming jobs over the front-desk event feed.

Source: a folder of event files (Parquet, the ``desk_event`` schema) read as a
stream in file order, with a declared schema.

Each event counts exactly once, in whatever order its files arrive. A job keeps
a log of the events it has counted. A redelivered copy carries the arrival time
of its original, so a micro-batch is compared only with the logged events of
the arrival times it spans, which the file scan finds by its column statistics.
No event is too late to count, and no state grows between batches.

Every batch writes its new events and what they add to each key to folders named
after the batch id. A retry after a failure compares itself with earlier batches
only and writes the same files again. The current table adds up these
contributions; each run folds the new ones into a snapshot, so that later runs
read only what is new. Progress lives in the checkpoint folder, and a stopped
stream resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.functions.events import invalid_reason, normalized_kind
from stayledger.operators.events import implied_by_validity
from stayledger.sources.literals import empty_frame
from stayledger.sources.tables import SCHEMAS

# Bytes of files that one micro-batch takes in, unless a number of files is given.
BATCH_BYTES = 64 << 30


def event_stream(spark: SparkSession, source: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw event feed as a stream, with the declared ``desk_event`` schema."""
    limit = (("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger
             else ("maxBytesPerTrigger", BATCH_BYTES))
    reader = spark.readStream.schema(SCHEMAS["desk_event"]).option(*limit)
    return reader.parquet(source)


def unseen(spark: SparkSession, log: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The events of ``batch`` that no earlier batch in ``log`` holds, one row each."""
    once = batch.dropDuplicates(["event_id"])
    logged = read_or_none(spark, log, T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("received_ts", T.TimestampType()),
        T.StructField("batch", T.LongType())]))
    if logged is None:
        return once
    first, last = batch.agg(F.min("received_ts"), F.max("received_ts")).first()
    same_time = F.col("received_ts").isNull()
    if first is not None:
        same_time |= F.col("received_ts").between(F.lit(first), F.lit(last))
    earlier = logged.where((F.col("batch") < batch_id) & same_time).select("event_id")
    return once.join(earlier, "event_id", "left_anti")


def validated(stream: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid) and normalize ``kind``."""
    reason = invalid_reason(F.col("kind"), F.col("folio_id"), F.col("room_id"),
                            F.col("amount"), F.col("status"))
    return stream.withColumn("reason", reason).withColumn(
        "kind", F.when(F.col("reason").isNull(), normalized_kind(F.col("kind")))
        .otherwise(F.col("kind")))


def valid_of_kind(stream: DataFrame, *kinds: str) -> DataFrame:
    """Valid events of ``kinds`` only, with the implied column tests first so the
    file scan can skip data. A copy passes or fails exactly like its original, so
    a job logs only the events that it uses."""
    v = validated(stream.where(implied_by_validity(kinds)))
    return v.where(F.col("reason").isNull() & F.col("kind").isin(*kinds)).drop("reason")


@dataclass(frozen=True)
class RunningTable:
    """A table by key that grows by adding up what each batch of events contributes.

    ``add`` maps columns to SQL aggregates over events, ``merge`` the same columns to
    aggregates over contributions; ``show`` lists the columns of the result.
    """

    keys: tuple[str, ...]
    schema: str
    add: dict[str, str]
    merge: dict[str, str]
    show: tuple[str, ...]

    def writer(self, spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that logs the new events and their contributions."""
        def write(batch: DataFrame, batch_id: int) -> None:
            events = f"{out}/events/batch={batch_id}"
            unseen(spark, f"{out}/events", batch, batch_id).write.mode("overwrite").parquet(events)
            new = spark.read.schema(batch.schema).parquet(events)
            new.groupBy(*self.keys).agg(*(F.expr(e).alias(c) for c, e in self.add.items())).write.mode(
                "overwrite").parquet(f"{out}/updates/batch={batch_id}")
        return write

    def current(self, spark: SparkSession, out: str) -> DataFrame:
        """The table after all batches, folded into ``<out>/current/upto=<batch>``."""
        schema = T.StructType.fromDDL(self.schema)
        folded, upto = newest_snapshot(spark, out, schema)
        log = read_or_none(spark, f"{out}/updates", T.StructType(
            [*schema.fields, T.StructField("batch", T.LongType())]))
        newer = None if log is None else log.where(F.col("batch") > upto)
        last = None if newer is None else newer.agg(F.max("batch")).first()[0]
        if last is not None:
            rows = newer.drop("batch") if folded is None else folded.unionByName(newer.drop("batch"))
            merged = rows.groupBy(*self.keys).agg(*(F.expr(e).alias(c) for c, e in self.merge.items()))
            merged.write.mode("overwrite").parquet(f"{out}/current/upto={last}")
            folded = spark.read.schema(schema).parquet(f"{out}/current/upto={last}")
        return (empty_frame(spark, schema) if folded is None else folded).selectExpr(*self.show)


def run_to_end(stream_df: DataFrame, checkpoint: str, sink) -> None:
    """Process everything available now through ``sink`` and stop.

    Rerunning with the same checkpoint resumes after the last committed batch.
    """
    q = (stream_df.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def newest_snapshot(spark: SparkSession, out: str, schema: T.StructType
                    ) -> tuple[DataFrame | None, int]:
    """The newest snapshot that has rows and its last batch; (None, -1) if there is none."""
    folded = read_or_none(spark, f"{out}/current", T.StructType(
        [*schema.fields, T.StructField("upto", T.LongType())]))
    upto = None if folded is None else folded.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return folded.where(F.col("upto") == upto).select(*schema.fieldNames()), upto


def _amount(kind: str) -> str:
    return f"cast(sum(case when kind = '{kind}' then amount else 0 end) as decimal(28,2))"


FOLIO_BALANCES = RunningTable(
    keys=("folio_id",),
    schema="folio_id bigint, charges decimal(28,2), payments decimal(28,2), events bigint",
    add={"charges": _amount("charge"), "payments": _amount("payment"), "events": "count(*)"},
    merge={"charges": "cast(sum(charges) as decimal(28,2))",
           "payments": "cast(sum(payments) as decimal(28,2))", "events": "sum(events)"},
    show=("folio_id", "cast(charges as decimal(18,2)) as charges",
          "cast(payments as decimal(18,2)) as payments",
          "cast(charges - payments as decimal(18,2)) as balance", "events"),
)


def latest_status(key: str, status_name: str, ts_name: str) -> RunningTable:
    """Latest status per key by (event_ts, event_id), with the number of events."""
    return RunningTable(
        keys=(key,),
        schema=f"{key} bigint, last struct<event_ts: timestamp, event_id: bigint, status: string>, "
               "changes bigint",
        add={"last": "max(struct(event_ts, event_id, status))", "changes": "count(*)"},
        merge={"last": "max(last)", "changes": "sum(changes)"},
        show=(key, f"last.status as {status_name}", f"last.event_ts as {ts_name}", "changes"),
    )


ROOM_STATUSES = latest_status("room_id", "status", "status_ts")
FOLIO_STATES = latest_status("folio_id", "state", "state_ts")

# Charges per hotel and event-time hour, however late they arrive.
HOURLY_CHARGES = RunningTable(
    keys=("hotel_id", "window_start"),
    schema="hotel_id bigint, window_start timestamp, charges bigint, amount decimal(28,2)",
    add={"charges": "count(*)", "amount": "cast(sum(amount) as decimal(28,2))"},
    merge={"charges": "sum(charges)", "amount": "cast(sum(amount) as decimal(28,2))"},
    show=("hotel_id", "window_start", "window_start + INTERVAL 1 HOUR as window_end", "charges", "amount"),
)
