"""Document fingerprints by winnowing.

Every run of ``GRAM`` words gets a cyclic-polynomial hash, the kind that rolls
from one run to the next. Of every ``WINDOW`` consecutive hashes the smallest is
selected, the rightmost of equal ones, and kept with its position. Two texts
that share ``GRAM + WINDOW - 1`` consecutive words therefore always share a
selected hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 4
#: A selected entry is one number: the hash above, the place counted from the end below.
PLACE_BITS = 26
#: Documents of consecutive ids that are put in order together.
BLOCK_IDS = 512


def _joined(values: str, by: int, combine) -> Column:
    """``combine`` each value with the one ``by`` places on; the last ``by`` drop out."""
    n = F.greatest(F.size(values) - by, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, by + 1, n), combine)


def _spun(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def winnow(df: DataFrame, text: str, entries: str) -> DataFrame:
    """``df`` with the selected entries of column ``text``, in order and without repeats.

    Hashes of runs of two and four words are joined from their halves, so every
    word is hashed once; so are the smallest of two and four entries. Each step
    is a column of its own, used several times and computed once. A text of
    fewer words than a run is one run; NULL, empty and blank texts have none.
    """
    last = (1 << PLACE_BITS) - 1
    none = F.array().cast("array<long>")

    def roll(bits: int):
        return lambda a, b: _spun(a, bits).bitwiseXOR(b)

    steps = {
        "_words": F.array_remove(F.split(
            F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"), ""),
        "_one": F.transform("_words", lambda w: F.xxhash64(w)),
        "_two": _joined("_one", 1, roll(1)),
        "_four": _joined("_two", 2, roll(2)),
        "_grams": F.when(F.size("_one") >= GRAM, F.zip_with(
            F.slice("_four", 1, F.greatest(F.size("_one") - 4, F.lit(0))),
            F.slice("_one", 5, F.greatest(F.size("_one") - 4, F.lit(0))), roll(1)))
        .otherwise(F.when(F.size("_one") > 0, F.array(F.xxhash64("_one"))).otherwise(none)),
        # Of equal hashes the one further right has the smaller number, so it wins.
        "_all": F.transform("_grams", lambda h, i: F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(h), PLACE_BITS + 1), PLACE_BITS)
            .bitwiseOR((F.lit(last) - i).cast("long"))),
        "_pairs": _joined("_all", 1, lambda a, b: F.least(a, b)),
        entries: F.when(F.size("_all") >= WINDOW, F.array_distinct(
            _joined("_pairs", 2, lambda a, b: F.least(a, b))))
        .otherwise(F.when(F.size("_all") > 0, F.array(F.array_min("_all"))).otherwise(none)),
    }
    for name, step in steps.items():
        df = df.withColumn(name, step)
    return df.drop(*(name for name in steps if name != entries))


def hashes(entries: Column) -> Column:
    """The distinct hashes of selected entries, without their places."""
    return F.array_distinct(F.transform(entries, lambda e: F.shiftright(e, PLACE_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of hashes; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either > 0, shared / either).otherwise(F.lit(1.0))


def as_text(entries: Column) -> Column:
    """Entries as ``hash@place`` in base 16 and 10, joined by spaces; equal for equal texts."""
    last = (1 << PLACE_BITS) - 1
    return F.array_join(F.transform(entries, lambda e: F.concat(
        F.hex(F.shiftright(e, PLACE_BITS)), F.lit("@"),
        (F.lit(last) - e.bitwiseAND(F.lit(last).cast("long"))).cast("string"))), " ")


def with_next(docs: DataFrame, derived: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, text, ``derived``, next_text, next_``derived``) of every document.

    ``derive`` adds the column ``derived`` to rows with a ``text``, here once for
    each document. The next document has the next larger doc_id, and the last is
    followed by the first. Rows that share a doc_id follow each other in order of
    their text; a NULL doc_id comes first and a NULL text is an empty one.
    Documents are dealt out and put in order in blocks of ids; only the first of
    each block takes part in joining the blocks.
    """
    block = F.floor(F.coalesce("doc_id", F.lit(-(1 << 62))) / BLOCK_IDS)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("block", block)
    inside = Window.partitionBy("block").orderBy("doc_id", "text")
    followed = (
        derive(texts.repartition("block"))
        .withColumn("next_text", F.lead("text").over(inside))
        .withColumn(f"next_{derived}", F.lead(derived).over(inside)))
    first = texts.groupBy("block").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    heads = derive(
        _next_block(first.select("block")).alias("n")
        .join(first.alias("f"), F.expr("n.next_block = f.block"))
        .select("n.block", "first.text"))
    heads = heads.select("block", F.struct("text", derived).alias("head"))
    return (
        followed.alias("d").join(heads.alias("n"), F.expr("d.block = n.block"), "left")
        .select("doc_id", "text", derived, F.coalesce("next_text", "head.text").alias("next_text"),
                F.coalesce(f"next_{derived}", f"head.{derived}").alias(f"next_{derived}")))


def _next_block(blocks: DataFrame, group: int = 4096) -> DataFrame:
    """(block, next_block), the largest followed by the smallest.

    Blocks are ordered within groups, then only the smallest of each group.
    """
    grouped = blocks.withColumn("group", F.floor(F.col("block") / group))
    inside = Window.partitionBy("group").orderBy("block")
    heads = grouped.groupBy("group").agg(F.min("block").alias("head"))
    over = Window.orderBy("group")
    everything = over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = heads.select(
        "group", F.coalesce(F.lead("head").over(over), F.min("head").over(everything)).alias("next_head"))
    return (
        grouped.select("*", F.lead("block").over(inside).alias("inner_next"))
        .join(following, "group")
        .select("block", F.coalesce("inner_next", "next_head").alias("next_block")))
