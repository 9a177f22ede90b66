"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.tables import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node.

    Each pass hangs all smaller neighbours of a node under the smallest of them
    and then shortens every path by half, so the number of passes grows with
    the logarithm of the longest chain. No pass gathers the neighbours of a node.
    """
    links = saved(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("under"))
        .distinct(), "links")
    while True:
        lowest = saved(links.groupBy("node").agg(F.min("under").alias("low")), "lowest")
        hung = (
            links.join(lowest, "node")
            .select(F.explode(F.array(
                F.struct("node", F.col("low").alias("under")),
                F.struct(F.col("under").alias("node"), F.col("low").alias("under")),
            )).alias("e")).select("e.*").where("node <> under").distinct())
        above = lowest.select(F.col("node").alias("under"), "low")
        shorter = saved(
            hung.join(above, "under", "left")
            .select("node", F.coalesce("low", "under").alias("under")).distinct(), "links")
        unfinished = shorter.join(
            shorter.select(F.col("node").alias("under")).distinct(), "under", "left_semi")
        links = shorter
        if unfinished.isEmpty() and not _repeats(shorter):
            return links.withColumnRenamed("under", "component")


def _repeats(links: DataFrame) -> bool:
    """Whether any node still hangs under two others."""
    return not links.groupBy("node").count().where("count > 1").isEmpty()
