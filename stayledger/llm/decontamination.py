"""Benchmark passages inside documents, by a prefix-filtered set join.

An item is cut into windows of ``WINDOW`` consecutive words, each a set of word
shingles. A document that holds the window holds all of its shingles, so one
of them is enough to find it: the rarest over all documents. Its place in the
document and in the window fixes where the window would start; windows that
would stick out are dropped, the others are compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.tables import saved

WINDOW = 10
SHINGLE = 5
#: Benchmark tables of up to so many rows (8 to 200 bytes each) are sent to every executor.
BROADCAST_ROWS = 200_000


def ascii_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and any other non-ASCII characters, A-Z as a-z.

    NULL has no words.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(words: Column, size: Column | int, of) -> Column:
    """``of(start)`` for every run of ``size`` consecutive words; none if there are fewer."""
    last = F.size(words) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), of)).otherwise(F.array())


def shingles(words: Column, size: Column | int) -> Column:
    """A hash of every run of ``size`` words, in order."""
    size = F.lit(size) if isinstance(size, int) else size
    return _runs(words, size, lambda i: F.xxhash64(F.slice(words, i, size)))


def _small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if its size allows one."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def item_windows(items: DataFrame) -> DataFrame:
    """(window, length, item_ids, shingles) of the distinct windows of items (item_id, text).

    An item of fewer words than a window is one window; an item without words
    has none.
    """
    length = F.least(F.size("words"), F.lit(WINDOW))
    words = items.select(F.col("item_id").cast("string").alias("item_id"),
                         ascii_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    windows = words.withColumn("length", length).select(
        "item_id", "length",
        F.explode(_runs(F.col("words"), F.col("length"),
                        lambda i: F.slice("words", i, F.col("length")))).alias("run"))
    return (
        windows.groupBy("run", "length").agg(F.collect_set("item_id").alias("item_ids"))
        .select(F.array_join("run", " ").alias("window"), "length", "item_ids",
                shingles(F.col("run"), F.least(F.col("length"), F.lit(SHINGLE))).alias("shingles")))


def _key() -> Column:
    """Tells rows apart that share a doc_id."""
    return F.xxhash64("doc_id", "text")


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every row of ``docs`` with n_words, n_hit and item_ids (array of string, sorted).

    ``n_hit`` counts the words inside any occurrence of an item's window, and
    ``item_ids`` lists the items with occurring windows. NULL and empty texts
    have no words and no items; items without words or with a NULL item_id are
    never reported. Repeated rows are judged alike. ``docs`` (doc_id, text, ...)
    keeps its columns; those named like a result are replaced.
    """
    windows = saved(item_windows(items.where("item_id is not null")), "windows")
    parts = windows.select("window", "length", F.posexplode("shingles").alias("offset", "shingle"))
    wanted = _small(saved(parts.select("shingle").distinct(), "shingles"))
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]
    words = docs.select("doc_id", _key().alias("key"), ascii_words(F.col("text")).alias("words"))
    found = None
    for size in sorted(sizes) or [SHINGLE]:
        own = words.select(
            "doc_id", "key", F.size("words").alias("n_words"),
            F.posexplode(shingles(F.col("words"), size)).alias("place", "shingle")
        ).join(wanted, "shingle")
        found = own if found is None else found.unionByName(own)
    found = saved(found, "found")
    # The rarest shingle of each window; a shingle found nowhere rules its window out.
    rarity = found.groupBy("shingle").agg(F.count("*").alias("times"))
    prefix = (
        parts.join(rarity, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset")).alias("rarest"))
        .where("rarest.times > 0")
        .join(windows.select("window", "item_ids"), "window")
        .select("window", "length", "item_ids", "rarest.shingle", "rarest.offset"))
    candidates = (
        found.join(_small(saved(prefix, "prefix")), "shingle")
        .withColumn("start", F.col("place") - F.col("offset") + 1)
        .where("start >= 1 and start + length - 1 <= n_words")
        .groupBy("doc_id", "key")
        .agg(F.collect_set(F.struct("start", "length", "window", "item_ids")).alias("candidates")))
    return _verified(docs, candidates)


def _verified(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare each candidate window with the words of its document."""
    hits = F.filter("candidates", lambda c: F.array_join(
        F.slice("words", c["start"], c["length"]), " ") == c["window"])
    # Windows in order of their start; each adds the words beyond the last covered one.
    covered = F.aggregate(
        F.array_sort("hits"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, h: F.struct(
            (acc["n"] + F.greatest(F.lit(0), h["start"] + h["length"] - 1
                                   - F.greatest(acc["end"], h["start"] - 1))).alias("n"),
            F.greatest(acc["end"], h["start"] + h["length"] - 1).alias("end")))
    own = [c for c in docs.columns if c not in ("n_words", "n_hit", "item_ids")]
    return (
        docs.select(*own).alias("d").withColumn("own_key", _key())
        .join(candidates.alias("c"), F.expr("d.doc_id <=> c.doc_id and own_key = c.key"), "left")
        .select(*(F.col(f"d.`{c}`") for c in own), "candidates",
                ascii_words(F.col("d.text")).alias("words"))
        .withColumn("hits", F.when(F.col("candidates").isNotNull(), hits))
        .select(*(f"`{c}`" for c in own), F.size("words").cast("long").alias("n_words"),
                F.coalesce(covered["n"], F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce(F.array_sort(F.array_distinct(F.flatten(
                    F.transform("hits", lambda h: h["item_ids"])))), F.array().cast("array<string>"))
                .alias("item_ids")))
