"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``threshold``; linked documents form groups.

* Each set gets a signature of ``SYMBOLS`` 16-bit MinHash values. More than
  ``MAX_ERRORS`` of them differ for about one pair in 280,000 with a similarity of
  0.85, and for one in 7,000 with 0.8.
* The signature is cut into ``CHUNKS`` chunks. Two signatures with at most
  ``MAX_ERRORS`` differing values have a chunk with at most
  ``MAX_ERRORS // CHUNKS`` = 1 of them, so each chunk is indexed once for each
  position left out. Every pair within the distance meets under some key.
* The documents under a key all meet the smallest of them, so the work list has
  one row for a document and key, never one for a pair. Documents that met the
  same smallest one are compared in blocks, on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm import words
from stayledger.llm.components import components
from stayledger.llm.tables import saved

SYMBOLS, CHUNKS, MAX_ERRORS = 32, 8, 15
SHINGLE = 5
#: Documents compared in one block; larger groups are dealt to pairs of blocks.
BLOCK = 800
#: Bits that mark the documents to compare; they take 8 MB on every executor.
MAP_BITS = 1 << 26

_WIDTH = SYMBOLS // CHUNKS
_FACTORS = words.mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
#: For each chunk and each position left out, the positions that form the key.
_KEPT = np.array([[c * _WIDTH + p for p in range(_WIDTH) if p != out]
                  for c in range(CHUNKS) for out in range(_WIDTH)])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a set, 16 bits each."""
    return words.mix((_FACTORS[:, None] * shingles).min(1)) >> np.uint64(48)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of signatures: equal for equal kept values of the same chunk."""
    kept = signatures[:, _KEPT]
    key = np.arange(len(_KEPT), dtype=np.uint64) + np.uint64(1)
    for p in range(_KEPT.shape[1]):
        key = words.mix(key ^ (kept[:, :, p] + np.uint64(0x10000)))
    return key


def set_profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, keys) of each document.

    ``set_key`` is equal for equal sets and NULL for an empty one.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signatures = [], [], []
            for shingles in words.shingle_sets(batch.column(1), SHINGLE):
                sizes.append(len(shingles))
                if len(shingles):
                    both = np.array([shingles.sum(), words.mix(shingles).sum()], np.uint64)
                    sets.append(both.tobytes())
                    signatures.append(signature(shingles))
                else:
                    sets.append(None)
                    signatures.append(np.zeros(SYMBOLS, np.uint64))
            keys = index_keys(np.array(signatures, np.uint64).reshape(-1, SYMBOLS))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, len(_KEPT), dtype=np.int32),
                    pa.array(keys.ravel().view(np.int64))),
            ], ["doc_id", "n_shingles", "set_key", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        profile, "doc_id long, n_shingles long, set_key binary, keys array<long>")


def _linker(threshold: float):
    """A function that links the documents of one block pair on their full sets."""
    percent = round(100 * threshold)

    def link(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["doc_id", "text"]).sort_values(
            ["first", "doc_id"], ascending=[False, True], kind="stable")
        ids = block.doc_id.to_numpy()
        sets = list(words.shingle_sets(pa.array(block.text, pa.large_string()), SHINGLE))
        sizes = np.array([len(s) for s in sets])
        _, items = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        group = np.arange(len(ids))
        marked = np.zeros(items.max() + 1 if len(items) else 1, np.int32)
        links = []
        for i in range(len(ids) - 1):
            own = items[ends[i] - sizes[i]:ends[i]]
            # Later documents outside this one's group whose size allows a link.
            others = i + 1 + np.flatnonzero(
                (group[i + 1:] != group[i])
                & (100 * np.minimum(sizes[i + 1:], sizes[i]) >= percent * np.maximum(sizes[i + 1:], sizes[i])))
            if not len(others):
                continue
            marked[own] = 1
            if len(others) > 0.3 * (len(ids) - i):
                shared = np.add.reduceat(marked[items], ends - sizes)[others]
            else:
                shared = np.array([marked[items[ends[j] - sizes[j]:ends[j]]].sum() for j in others])
            marked[own] = 0
            for j in others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]:
                if group[j] != group[i]:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text, ...).

    Texts are compared as sets of runs of five lower-cased words; a text of
    fewer words is one run. ``component_id`` is the smallest doc_id that links
    reach, and ``kept`` marks the document that has it. A text without words
    (NULL, empty, blank) is linked with nothing. Rows that share a doc_id count
    as one document with several texts; a NULL doc_id stays alone and is kept.
    Other columns are ignored.
    """
    profiles = saved(set_profiles(docs), "profiles")
    named = profiles.where("doc_id is not null and set_key is not null")
    # Equal sets need no comparison: one document stands for all that share a set.
    sets = named.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    equal = named.join(sets.withColumnRenamed("doc_id", "a"), "set_key").select(
        "a", F.col("doc_id").alias("b"))
    entries = saved(
        named.join(sets, ["set_key", "doc_id"], "left_semi")
        .select("doc_id", F.explode("keys").alias("key")), "keys")
    first = saved(
        entries.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").drop("last"), "first")
    met = saved(entries.join(first, "key").where("doc_id <> first")
                .select("first", "doc_id").distinct(), "met")
    links = _compare(docs, met, threshold)
    groups = components(equal.unionByName(links))
    return (
        profiles.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("set_key").isNull(), F.col("doc_id"))
                .otherwise(F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _mostly_in(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is in ``ids``, and few others.

    An exact join must follow. This one marks hashed ids in bitmaps of
    ``MAP_BITS`` in total, which may be sent everywhere at any size of the
    corpus, and so spares the other texts the shuffle.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS))
    maps = (
        ids.select(place.alias("place"))
        .select("place", F.bitmap_bucket_number("place").alias("bucket")).repartition("bucket")
        .groupBy("bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("map")))
    bit = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("map", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return (
        texts.withColumn("place", place).withColumn("bucket", F.bitmap_bucket_number("place"))
        .join(F.broadcast(maps), "bucket")
        .where(F.getbit(byte.cast("long"), (bit % 8).cast("int")) == 1)
        .select(*texts.columns))


def _compare(docs: DataFrame, met: DataFrame, threshold: float) -> DataFrame:
    """Links between documents that met the same first one, in blocks of bounded size.

    A group of up to ``BLOCK`` documents is one block. A larger one is dealt
    into parts by document, each pair of parts is a block, and the first
    document goes to all of them.
    """
    parts = met.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    # Every part pairs with each part, itself included: (low, high) names the block.
    dealt = met.join(parts, "first").withColumn("part", part).select(
        "first", "doc_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "part"
    ).select("first", "doc_id", F.least("part", "other").alias("low"),
             F.greatest("part", "other").alias("high"))
    leaders = parts.select(
        "first", F.col("first").alias("doc_id"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("low"), "parts"
    ).select("first", "doc_id", "low",
             F.explode(F.sequence(F.col("low"), F.col("parts") - 1)).alias("high"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    compared = met.select(F.explode(F.array("first", "doc_id")).alias("doc_id"))
    return (
        _mostly_in(texts.where("doc_id is not null and text is not null"), compared)
        .join(dealt.unionByName(leaders), "doc_id")
        .select("first", "low", "high", "doc_id", "text")
        .groupBy("first", "low", "high").applyInPandas(_linker(threshold), "a long, b long"))
