"""Hashed n-gram indicators of texts, and the labelled sample that classifiers learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.llm import words

BUCKETS = 1 << 18
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(0x80, 0x100)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
#: Words that are no longer than this count with their beginnings of 3, 4, ... bytes too.
BEGINNINGS = (3, 4, 5, 6, 8)

Indicators = Callable[[pa.Array], Iterator[np.ndarray]]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (words.mix(hashes) >> np.uint64(64 - 18)).astype(np.int32)


def _by_row(found: list[np.ndarray], rows: list[np.ndarray]) -> Iterator[np.ndarray]:
    for parts in zip(*(np.split(f, r[1:-1]) for f, r in zip(found, rows, strict=True)), strict=True):
        yield np.unique(np.concatenate(parts))


def beginnings(texts: pa.Array) -> Iterator[np.ndarray]:
    """Buckets of the lower-cased words of each text and of their beginnings.

    A word is a run of letters or non-ASCII characters here. Beginnings catch
    the inflected and compound forms of a word that no label has shown.
    """
    for _, data, offsets in words.text_chunks(texts):
        data = words.lowered(data)
        letters = np.where(_LETTER[data], data, np.uint8(0x20))
        starts, ends, rows = words.cut_words(letters, offsets)
        found, at = [_buckets(words.hash_words(letters, starts, ends))], [rows]
        lengths = ends - starts
        for n in BEGINNINGS:
            long = np.flatnonzero(lengths > n)
            found.append(_buckets(words.hash_words(letters, starts[long], starts[long] + n) + np.uint64(n)))
            at.append(np.searchsorted(long, rows))
        yield from _by_row(found, at)


def shapes_and_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Buckets of runs of one to four word shapes, and of one and two words, of each text.

    Words are lower-cased and lose up to three trailing symbols. A shape is the word's last characters other than letters, whether it holds
    a capital after its first character, whether it equals the word before it,
    and its length up to 3.
    """
    for _, data, offsets in words.text_chunks(texts):
        starts, ends, rows = words.cut_words(data, offsets)
        if not len(starts):
            yield from (np.zeros(0, np.int32) for _ in offsets[1:])
            continue
        hashes = words.hash_words(data, starts, ends)
        plain = _LETTER[data] | _UPPER[data]
        tail = np.zeros(len(starts), np.uint64)
        open_ = np.ones(len(starts), bool)
        open_at_end = np.zeros(len(starts), np.int64)
        for back in range(1, 4):
            at = np.maximum(ends - back, 0)
            open_ &= (ends - back >= starts) & ~plain[at]
            open_at_end += open_
            tail = tail * np.uint64(256) + np.where(open_, data[at], 0).astype(np.uint64)
        capitals = np.append(0, np.cumsum(_UPPER[data]))
        shouted = capitals[ends] - capitals[np.minimum(starts + 1, ends)] > 0
        same = np.append(False, hashes[1:] == hashes[:-1])
        shape = words.mix(tail * np.uint64(16) + shouted * np.uint64(8) + same * np.uint64(4)
                          + np.minimum(ends - starts, 3).astype(np.uint64))
        bare = np.where(open_at_end < ends - starts, ends - open_at_end, ends)
        plain_words = words.hash_words(data, starts, bare, lower=True)
        found, at = [], []
        for items, n in [*((shape, n) for n in range(1, 5)), (plain_words, 1), (plain_words, 2)]:
            runs = _buckets(words.runs(items, n) + np.uint64(n))
            inside = np.zeros(len(items), bool)
            inside[:len(runs)] = True
            for k in range(1, n):  # a run does not go on into the next text
                inside[np.maximum(rows[1:] - k, 0)] = False
            kept = np.flatnonzero(inside)
            found.append(runs[kept])
            at.append(np.searchsorted(kept, rows))
        yield from _by_row(found, at)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    extract: Indicators) -> pd.DataFrame:
    """(label, buckets) of at most ``rows`` labelled documents, chosen by a hash of doc_id.

    ``labels`` holds (doc_id, ``label``); rows without a label and labels other
    than 0 and 1 are left out. The buckets are made where the texts are.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b.tobytes() for b in extract(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                ["doc_id", "label", "buckets"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = (
        F.broadcast(chosen).join(texts, "doc_id").select("doc_id", "label", "text")
        .mapInArrow(buckets, "doc_id long, label int, buckets binary").toPandas()
        .sort_values(["doc_id", "label", "buckets"], kind="stable"))
    sample["buckets"] = [np.frombuffer(b, np.int32) for b in sample["buckets"]]
    return sample[["label", "buckets"]].reset_index(drop=True)


def score_texts(docs: DataFrame, weights: np.ndarray, bias: float, extract: Indicators) -> DataFrame:
    """``docs`` with ``score``: the logistic function of the summed weights of each text's buckets."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    own = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([shared.value[b].sum(dtype=np.float64) for b in extract(batch.columns[-1])])
            scores = 1 / (1 + np.exp(-np.clip(margins + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())],
                                             [*own, "score"])

    schema = T.StructType([*(docs.schema[c] for c in own), T.StructField("score", T.DoubleType())])
    return docs.select(*(F.col(f"`{c}`") for c in own), F.col("text").cast("string").alias("scored")
                       ).mapInArrow(score, schema)
