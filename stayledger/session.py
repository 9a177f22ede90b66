"""Session settings and the shared work folder for snapshots and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (stored times are UTC),
# adaptive execution for runtime re-planning of joins, partition counts and skew.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams run as catch-up (available-now) jobs; a batch without data would
    # only advance the watermark and evict state, which the next data batch
    # does as well, so it is skipped.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state."
        "RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app: str = "stayledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session with no
    such setting gets a fresh folder of its own; a cluster session without it
    is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayledger-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def scaled_conf(input_bytes: int, cores: int, shuffled_bytes: int | None = None,
                target_partition_bytes: int = 512 << 20) -> dict[str, str]:
    """Shuffle and scan settings for a job reading ``input_bytes`` on ``cores``.

    Every shuffle writes scan tasks times partitions blocks, so both are kept as
    low as memory allows: partitions hold ``target_partition_bytes`` of what the
    job really shuffles (a tenth of the input unless ``shuffled_bytes`` says
    otherwise), and scans read splits of twice that size once there are several
    for each core. Adaptive execution merges small partitions and splits skewed ones.
    """
    shuffled = input_bytes // 10 if shuffled_bytes is None else shuffled_bytes
    partitions = max(2 * cores, -(-shuffled // target_partition_bytes))
    split = min(2 * target_partition_bytes, max(128 << 20, input_bytes // (4 * cores)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
    }
