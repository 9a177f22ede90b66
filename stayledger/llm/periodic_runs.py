"""Periodic runs in texts: the same few words repeated over and over.

A run is a stretch of words in which words ``period`` apart are equal, with the
smallest such period and not extendable on either side. Listed are runs of at
least ``MIN_WORDS`` words and ``MIN_COPIES`` periods.

* The first phase of Baier's suffix sorter groups the positions of a text by the
  longest Lyndon word that starts there. The sizes it ends with are the Lyndon
  array, so no suffix array is needed.
* Every run is tiled by copies of a Lyndon word of its period, either in the
  order of the words or in the reverse one. Under both orders, neighbouring
  positions of one group that lie one Lyndon word apart are such copies; the
  longest common extension on both sides gives the whole run.
* Words that cannot lie in a run are left out before: inside a run every three
  neighbouring words occur three times or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm import words

MIN_WORDS, MIN_COPIES = 6, 4
_GRAM = 3

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_groups(ranks: list[int]) -> tuple[list[int], list[int]]:
    """For each position the length of the longest Lyndon word starting there, and its group.

    ``ranks`` are numbers from 0. Positions share a group if the same word
    starts there. Groups are taken from the highest down. A member is removed
    from the chain of positions; the position left before it continues its own
    word with that of the member, and moves to a new group just above its old one.
    """
    n = len(ranks)
    size, group = [1] * n, list(ranks)
    before, after = list(range(-1, n)), list(range(1, n + 2))
    top = max(ranks, default=-1) + 1  # an empty group above all others
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    now = top - 1
    while now >= 0:
        heads: dict[int, int] = {}
        added = 0
        for i in members[now]:
            if group[i] == now:
                added = size[i]
                head, rest = before[i], after[i]
                before[rest] = head
                if head >= 0:
                    after[head] = rest
                    heads[head] = heads.get(head, 0) + 1
        raised: dict[tuple[int, int], int] = {}
        for head, copies in sorted(heads.items(), key=lambda item: -item[1]):
            old = group[head]
            new = raised.get((copies, old))
            if new is None:
                new = raised[copies, old] = len(members)
                members.append([])
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
            members[new].append(head)
            group[head] = new
            size[head] += copies * added
        now = below[now]
    return size, group


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two arrays of one length are equal."""
    apart = a != b
    return int(apart.argmax()) if apart.any() else len(a)


def find_runs(items: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in an array, by start, then period."""
    ranks = np.unique(items, return_inverse=True)[1]
    n, found = len(items), set()
    at = np.arange(n)
    for order in (ranks, ranks.max(initial=0) - ranks):
        sizes, groups = (np.array(x, np.int64) for x in lyndon_groups(order.tolist()))
        follows = np.minimum(at + sizes, n)
        again = np.append(groups, -1)[follows] == groups
        first = (at < sizes) | (groups[at - sizes] != groups)
        # At least three whole copies of the Lyndon word lie in a run of four periods.
        for start in np.flatnonzero(first & again & np.append(again, False)[follows]).tolist():
            period, group, end = int(sizes[start]), groups[start], start
            while end < n and groups[end] == group:
                end += period
            left = min(period, start)
            left = _agree(items[start - left:start][::-1],
                          items[start + period - left:start + period][::-1])
            right = min(period, n - end)
            right = _agree(items[end:end + right], items[end - period:end - period + right])
            length = end + right - start + left
            if length >= max(MIN_WORDS, MIN_COPIES * period):
                found.add((start - left, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_parts(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the word stretches that can hold runs; no run lies across an end.

    ``rows`` are the first words of the texts, and the number of all words.
    """
    starts, ends = rows[:-1], rows[1:]
    left = len(hashes) + 1
    while len(starts) and (ends - starts).sum() < left:
        left = (ends - starts).sum()
        grams = np.maximum(ends - starts - _GRAM + 1, 0)
        part = np.repeat(np.arange(len(starts)), grams)
        place = np.arange(len(part)) - np.repeat(np.cumsum(grams) - grams, grams) + starts[part]
        key = words.mix(part.astype(np.uint64) + np.uint64(1))
        for k in range(_GRAM):
            key = words.mix(key ^ hashes[place + k])
        _, kind, count = np.unique(key, return_inverse=True, return_counts=True)
        keep = count[kind] >= MIN_COPIES - 1
        part, place = part[keep], place[keep]
        new = np.ones(len(place) + 1, bool)
        new[1:-1] = (np.diff(place) != 1) | (np.diff(part) != 0)
        edges = np.flatnonzero(new)
        starts, ends = place[edges[:-1]], place[edges[1:] - 1] + _GRAM
        long = ends - starts >= MIN_WORDS
        starts, ends = starts[long], ends[long]
    return starts, ends


def _runs_by_text(hashes: np.ndarray, rows: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has any, numbered from its first word."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for a, b in zip(*repetitive_parts(hashes, rows), strict=True):
        row = int(np.searchsorted(rows, a, "right")) - 1
        shift = int(a - rows[row])
        runs = [(start + shift, length, period) for start, length, period in find_runs(hashes[a:b])]
        if runs:
            found.setdefault(row, []).extend(runs)
    return found


def _collapsed(text: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside all runs, and the first period of each run unless another run drops it."""
    edges = np.zeros(len(text) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    dropped = np.cumsum(edges[:-1])
    return [text[i] for i in np.flatnonzero(dropped == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed_text) for every row of ``docs`` (doc_id, text, ...).

    Words are separated by white space and compared exactly. ``runs`` lists each
    run with the number of its first word, counted from 0. ``collapsed_text``
    keeps the first period of every run, unless it lies inside another run, and
    joins all kept words by one space. A text without words (NULL, empty, blank)
    has no runs and an empty ``collapsed_text``. Other columns are ignored, and
    repeated rows or ids stay as they are.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.text_chunks(batch.column(1)):
                starts, ends, rows = words.cut_words(data, offsets)
                by_text = _runs_by_text(words.hash_words(data, starts, ends), rows)
                texts, counts, runs = [], np.zeros(len(offsets), np.int32), []
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    text = data[a:b].tobytes().split()
                    if i in by_text:
                        text = _collapsed(text, by_text[i])
                        runs += by_text[i]
                        counts[i + 1] = len(by_text[i])
                    texts.append(b" ".join(text))
                fields = np.array(runs, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(texts)), pa.array(np.diff(rows).astype(np.int64)),
                    pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), pa.StructArray.from_arrays(
                        [pa.array(f) for f in fields], fields=list(_ARROW_RUN))),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ], ["doc_id", "n_words", "runs", "collapsed_text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, n_words long, runs {RUNS_TYPE}, collapsed_text string")
