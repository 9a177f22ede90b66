"""Removal of repeated passages, with a compressed full-text index per shard.

A window is ``WINDOW`` consecutive words. Every word is removed that lies in a
window whose words also start earlier in the corpus.

* Each window is named after its smallest run of ``ANCHOR`` words, so equal
  windows have equal anchors. Neighbouring windows with one anchor form a
  stretch. Only stretches whose anchor occurs more than once can repeat.
* Equal stretches need no search: the first stays and the others go.
* Different stretches with a common anchor may still share windows. One of each
  kind goes to the shard of its anchor, which indexes them and streams them
  through a backward search. Where the match reaches a window's length, its
  earliest occurrence tells whether the window repeats.
* A passage in very many documents has as many different stretches at its ends.
  Under anchors with over ``MANY`` kinds, windows are therefore compared by their
  hashes: an aggregate finds the first of equal ones and a join marks the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.llm import words
from stayledger.llm.fm_index import WordIndex
from stayledger.llm.tables import saved

WINDOW = 20
ANCHOR = 4
#: Kinds of stretches under one anchor that still share a shard.
MANY = 2000
#: Stretches indexed together, of up to ``2 * WINDOW`` words each.
SHARD_STRETCHES = 12_000
_PLACE = np.uint64((1 << 26) - 1)


def stretches(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, kind, first window, windows) of the stretches of one text's word hashes.

    ``kind`` is equal for stretches of equal words.
    """
    if len(hashes) < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    grams = words.runs(hashes, ANCHOR)
    lowest = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, WINDOW - ANCHOR + 1
    while width * 2 <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if span > width:
        lowest = np.minimum(lowest[:width - span], lowest[span - width:])
    place = (lowest & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    count = np.diff(np.append(first, len(place)))
    windows = words.runs(hashes, WINDOW)
    # The first and the last window hold all words of a stretch.
    kind = words.mix(words.mix(windows[first]) ^ windows[first + count - 1] ^ count.astype(np.uint64))
    return grams[place[first]].view(np.int64), kind.view(np.int64), first, count


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [stretches(h)[0] for h in words.hashed_texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))], ["anchor"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [stretches(h) for h in words.hashed_texts(batch.column(1))]
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
        parts = [pa.array(np.concatenate([*(f[i] for f in found), np.zeros(0, np.int64)])) for i in range(4)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *parts], ["doc_id", "anchor", "kind", "start", "windows"])


def _windows(crowded: Broadcast):
    """All windows under the sorted anchors ``crowded``, each with a hash of its words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = crowded.value
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 4]
            for doc_id, hashes in zip(batch.column(0).to_pylist(), words.hashed_texts(batch.column(1)), strict=True):
                anchor, _, _, count = stretches(hashes)
                wanted = anchors[np.minimum(np.searchsorted(anchors, anchor), len(anchors) - 1)] == anchor
                if wanted.any():
                    at = np.flatnonzero(np.repeat(wanted, count))  # stretches follow each other without gaps
                    found.append((np.full(len(at), doc_id), np.repeat(anchor, count)[at],
                                  words.runs(hashes, WINDOW)[at].view(np.int64), at))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(f)) for f in zip(*found, strict=True)],
                                             ["doc_id", "anchor", "window", "start"])

    return cut


def _crowded_repeats(texts: DataFrame, crowded: np.ndarray) -> DataFrame:
    """(doc_id, start, words) of the windows under ``crowded`` anchors that also start earlier."""
    windows = saved(
        texts.mapInArrow(_windows(texts.sparkSession.sparkContext.broadcast(np.sort(crowded))),
                         "doc_id long, anchor long, window long, start long"), "windows")
    firsts = (
        windows.groupBy("anchor", "window")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    return (
        windows.join(firsts.select("anchor", "window", "first"), ["anchor", "window"])
        .where("doc_id <> first.doc_id or start <> first.start")
        .select("doc_id", "start", F.lit(WINDOW).cast("long").alias("words")))


def _passages(shards: int):
    """Cut the listed stretches out of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, wanted = batch.column(0).to_pylist(), batch.column(1), batch.column(2)
            row, out = 0, []
            for _, data, offsets in words.text_chunks(texts):
                starts, ends, rows = words.cut_words(data, offsets)
                whole = data.tobytes()
                for first in rows[:-1]:
                    for s in wanted[row].as_py():
                        a, b = s["start"], s["start"] + s["windows"] + WINDOW - 1
                        out.append((s["anchor"] % shards, ids[row], a, whole[starts[first + a]:ends[first + b - 1]]))
                    row += 1
            yield pa.RecordBatch.from_arrays([
                pa.array([o[i] for o in out], t) for i, t in
                enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))
            ], ["shard", "doc_id", "start", "passage"])

    return cut


def _search(shard: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, start, words) of the repeated windows in one shard, neighbours joined."""
    # In order of the corpus, so that a smaller place is an earlier one.
    shard = shard.sort_values(["doc_id", "start"], kind="stable")
    hashes = list(words.hashed_texts(pa.array(shard.passage, pa.binary()).cast(pa.large_string())))
    lengths = np.array([len(h) for h in hashes])
    _, symbols = np.unique(np.concatenate(hashes), return_inverse=True)
    ends = np.cumsum(lengths + 1) - 1
    text = np.zeros(ends[-1] + 1, np.int64)
    inner = np.ones(len(text), bool)
    inner[ends] = False
    text[inner] = symbols + 1
    docs = np.repeat(shard.doc_id.to_numpy(), lengths + 1)
    places = np.repeat(shard.start.to_numpy() - (ends - lengths), lengths + 1) + np.arange(len(text))
    corpus_order = np.empty(len(text), np.int64)
    by_place = np.lexsort((places, docs))
    new = (docs[by_place][1:] != docs[by_place][:-1]) | (places[by_place][1:] != places[by_place][:-1])
    corpus_order[by_place] = np.append(0, np.cumsum(new))
    index = WordIndex(text, WINDOW)
    earliest = np.zeros(len(text), np.int64)
    earliest[index.group_starts] = np.minimum.reduceat(corpus_order[index.order], index.group_starts)
    found = [at[earliest[low] < corpus_order[at]] for _, at, low, _ in index.matches(ends, lengths)]
    at = np.sort(np.concatenate(found))
    first = np.flatnonzero(np.append(True, np.diff(at) != 1)) if len(at) else at
    last = np.append(first[1:], len(at)) - 1 if len(at) else at
    return pd.DataFrame({"doc_id": docs[at[first]], "start": places[at[first]],
                         "words": at[last] - at[first] + WINDOW})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, words): stretches of words to remove; they may overlap."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null and text is not null")
    repeated = saved(
        texts.mapInArrow(_anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("n"))
        .where("n > 1").select("anchor"), "anchors")
    found = saved(
        texts.mapInArrow(_stretches, "doc_id long, anchor long, kind long, start long, windows long")
        .join(repeated, "anchor"), "stretches")
    kinds = saved(
        found.groupBy("anchor", "kind")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.min("windows").alias("windows"),
             F.count("*").alias("n")), "kinds")
    again = (
        found.join(kinds.where("n > 1").select("anchor", "kind", "first"), ["anchor", "kind"])
        .where("doc_id <> first.doc_id or start <> first.start")
        .select("doc_id", "start", (F.col("windows") + WINDOW - 1).alias("words")))
    several = saved(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "several")
    listed = saved(
        kinds.join(several.where(F.col("kinds") <= MANY), "anchor").groupBy("first.doc_id")
        .agg(F.collect_list(F.struct("anchor", "first.start", "windows")).alias("wanted")), "listed")
    size = listed.select(F.sum(F.size("wanted"))).first()[0] or 0
    searched = (
        texts.join(listed, "doc_id").select("doc_id", "text", "wanted")
        .mapInArrow(_passages(1 + size // SHARD_STRETCHES),
                    "shard long, doc_id long, start long, passage binary")
        .groupBy("shard").applyInPandas(_search, "doc_id long, start long, words long"))
    found_again = again.unionByName(searched)
    crowded = several.where(F.col("kinds") > MANY).select("anchor").toPandas()["anchor"].to_numpy(np.int64)
    return found_again.unionByName(_crowded_repeats(texts, crowded)) if len(crowded) else found_again


def _cut(own: int, layout: bool):
    """Drop the words of the spans that follow ``own`` columns of each row."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column(own), batch.column(own + 1), strict=True):
                found = (text.as_py() or "").encode().split()
                keep = np.ones(len(found), bool)
                for start, count in spans.as_py() or ():
                    keep[start:start + count] = False
                totals.append(len(found))
                removed.append(len(found) - int(keep.sum()))
                if layout:  # each word goes with the white space after it
                    blank, *spaced = re.split(rb"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])|^(?=[^\x20\x09-\x0D])",
                                              (text.as_py() or "").encode()) if removed[-1] else [b""]
                    kept.append((blank + b"".join(compress(spaced, keep))).decode() if removed[-1] else text.as_py())
                else:
                    kept.append(b" ".join(compress(found, keep) if removed[-1] else found).decode())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:own], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())],
                [*batch.schema.names[:own], "n_words", "n_removed", "kept_text"])

    return cut


def remove_repeats(docs: DataFrame, keep_columns: list[str] | None = None,
                   layout: bool = False) -> DataFrame:
    """The columns ``keep_columns`` (all) of every row of ``docs``, with n_words, n_removed, kept_text.

    ``kept_text`` holds the words left, joined by single spaces or, with ``layout``, with
    the white space that follows each in the text. "Earlier" means
    a smaller doc_id, or an earlier place in the same document; windows are
    judged on the input, not on what is left. A NULL text has no words. Rows with
    a NULL doc_id stay whole. Rows that share a doc_id are one document: equal
    ones do not repeat each other. Columns named like a result are replaced.
    """
    own = [c for c in (keep_columns or docs.columns) if c not in ("n_words", "n_removed", "kept_text")]
    spans = repeated_spans(docs).groupBy("doc_id").agg(
        F.collect_set(F.array("start", "words")).alias("spans")).withColumnRenamed("doc_id", "of")
    whole = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(own)),
                        F.col("doc_id").cast("long").alias("key"), F.col("text").cast("string").alias("whole"))
    joined = whole.join(spans, F.col("key") == F.col("of"), "left").select(
        *(f"c{i}" for i in range(len(own))), "whole", "spans")
    schema = T.StructType([
        *(T.StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(own)),
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept_text", T.StringType())])
    return joined.mapInArrow(_cut(len(own), layout), schema).toDF(*own, "n_words", "n_removed", "kept_text")
