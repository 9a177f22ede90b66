"""Writing new table snapshots and documents.

A state change never overwrites its input. Each run writes complete new
snapshots into a folder of its own; a retry starts again from the old
snapshots and writes to a new folder, so a failed or repeated run can never
leave a half-updated table behind. Writes go through Spark's commit protocol,
so a lost executor only causes its task to be redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, run_dir: str, name: str) -> str:
    """Write ``df`` as table ``name`` of the run; fails if it already exists."""
    path = f"{run_dir.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{run_dir.rstrip('/')}/{name}")


def write_documents(df: DataFrame, path: str, fmt: str = "json",
                    by: str = "lang") -> str:
    """One document per row, in folders per value of ``by`` (e.g. the guest's language).

    Rows with no value land in the ``__HIVE_DEFAULT_PARTITION__`` folder.
    """
    df.write.mode("errorifexists").partitionBy(by).format(fmt).save(path)
    return path


def merge_by_key(current: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """The current table with its rows replaced by the changed rows of the same key.

    Rows of ``current`` whose key is not in ``changed`` pass through unchanged;
    the result has the columns of ``current``.
    """
    keep = current.join(changed.select(key), key, "left_anti")
    return keep.unionByName(changed.select(*current.columns))
