"""Mixing sources to target weights by fitting word budgets.

Every source gets a share of the corpus by weight, limited to a multiple of its
own size. Its documents are first taken as often as they fit whole into the
target. For the words still missing, documents are counted by exact length, a
bounded-knapsack table finds how many of each length add up to the budget, and
that many are picked in a seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.tables import saved

#: Words of each budget that are left to the knapsack table, after a first pass.
TABLE_WORDS = 1 << 14
#: Documents ranked together when some of one length are picked.
PART_ROWS = 20_000


def word_count(text: Column) -> Column:
    """The number of runs of characters other than space and tab to carriage return."""
    return F.coalesce(
        F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most: int = 3) -> DataFrame:
    """(source, source_size, target) for documents (source, size).

    Sources take ``weights`` in turn, in code point order with NULL last, and
    share the size of the whole corpus. No target exceeds ``most`` times its
    source; what is cut off goes to the others by weight. The level of words
    per weight follows from the sources ordered by how soon they fill up.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    weighed = totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    level = ((F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max("level").over(all_rows))
        .select("source", "source_size",
                F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come next to ``budget``.

    A proportional share of every length comes first, then the longest that fit,
    until about ``TABLE_WORDS`` are left. Those are filled by a bounded-knapsack
    table over the sums that the documents left can reach, kept as bits.
    """
    lengths, counts = [int(x) for x in lengths], [int(x) for x in counts]
    total = sum(n * c for n, c in zip(lengths, counts, strict=True))
    taken = [c * max(0, budget - TABLE_WORDS) // max(total, 1) if n else 0
             for n, c in zip(lengths, counts, strict=True)]
    left = budget - sum(n * t for n, t in zip(lengths, taken, strict=True))
    order = sorted((i for i in range(len(lengths)) if lengths[i]), key=lambda i: -lengths[i])
    for i in order:
        more = min(counts[i] - taken[i], max(0, left - TABLE_WORDS) // lengths[i])
        taken[i] += more
        left -= more * lengths[i]
    if left <= 0:
        return np.array(taken, np.int64)
    sums, steps, within = 1, [], (1 << (2 * left)) - 1
    for i in order:
        free, size = counts[i] - taken[i], 1
        while free > 0 and not sums >> left & 1:
            size = min(size, free)  # 1, 2, 4, ... documents as one item
            steps.append((i, size, sums))
            sums |= (sums << (lengths[i] * size)) & within if lengths[i] * size < 2 * left else 0
            free -= size
            size *= 2
    below = (sums & ((1 << (left + 1)) - 1)).bit_length() - 1
    above = sums >> left
    above = left + (above & -above).bit_length() - 1 if above else 2 * left + 1
    at = below if left - below <= above - left else above
    for i, size, sums in reversed(steps):
        if not sums >> at & 1:
            taken[i] += size
            at -= size * lengths[i]
    return np.array(taken, np.int64)


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    """Whole takes and further single takes for each length of one source."""
    size, target = int(group.source_size.iloc[0]), float(group.target.iloc[0])
    whole = int(target // size) if size else 0
    group = group.sort_values("size")
    extra = fit_budget(group["size"].to_numpy(), group.n.to_numpy(), round(target - whole * size))
    return group.assign(whole=whole, extra=extra)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
                seed: int = 1) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, source, text, ...).

    ``size`` counts the words of the text (none for NULL), ``taken`` the words
    that the mix takes of it, repeats counted. NULL is a source of its own.
    Which of several documents of one length are taken depends on ``seed`` and
    doc_id alone. Other columns are ignored.
    """
    sizes = saved(docs.select(
        "doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights, most)
    lengths = sizes.groupBy("source", "size").agg(F.count("*").alias("n")).alias("l")
    plan = saved(
        lengths.join(targets.alias("t"), F.expr("l.source <=> t.source"))
        .select("l.source", "size", "n", "source_size", "target")
        .groupBy("source").applyInPandas(
            _plan, "source string, size long, n long, source_size long, target double, "
                   "whole long, extra long"), "plan")
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = (
        sizes.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.size = p.size"))
        .select("doc_id", "d.source", "d.size", "source_size", "target", "whole", "extra", "n",
                order.alias("order"))
        .withColumn("part", F.pmod("order", F.ceil(F.col("n") / PART_ROWS))))
    # All or none of a length need no ranking; the rest is ranked in parts of bounded size.
    some = (F.col("extra") > 0) & (F.col("extra") < F.col("n"))
    partly = dealt.where(some)
    length = Window.partitionBy("source", "size").orderBy("part")
    before = (
        partly.groupBy("source", "size", "part").agg(F.count("*").alias("rows"))
        .withColumn("before", F.sum("rows").over(length) - F.col("rows")).drop("rows"))
    rank = F.row_number().over(
        Window.partitionBy("b.source", "b.size", "b.part").orderBy("order", "doc_id"))
    picked = (
        partly.alias("d").join(before.alias("b"), F.expr(
            "d.source <=> b.source and d.size = b.size and d.part = b.part"))
        .select("doc_id", "d.size", "source_size", "target", "whole",
                (rank + F.col("before") <= F.col("extra")).alias("once_more")))
    rest = dealt.where(~some).select(
        "doc_id", "size", "source_size", "target", "whole", (F.col("extra") > 0).alias("once_more"))
    return picked.unionByName(rest).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("whole") + F.col("once_more").cast("long"))).alias("taken"))
