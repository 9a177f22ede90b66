"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over word indicators learns from labelled texts. Wherever such
a text names a group of people, a copy names another group of the same kind
instead, and the fit penalises every difference between the two scores. A group
that is often insulted in the labelled texts then does not make a neutral
mention of it look toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stayledger.llm.indicators import BUCKETS, beginnings, labelled_sample, score_texts

#: Labelled documents that the model learns from, at most.
SAMPLE_ROWS = 10_000
#: Names that may stand for each other, by kind and language.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "locals"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
)
_NEXT = {name: group[(i + 1) % len(group)] for group in GROUPS for i, name in enumerate(group)}
_NAMES = re.compile(r"\b(?:" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swap_groups(text: str) -> str:
    """The text with every group name replaced by the next one of its kind."""
    return _NAMES.sub(lambda m: _NEXT.get(m[0].lower(), m[0]), text)


def _with_swapped(texts: pa.Array) -> Iterator[np.ndarray]:
    """The buckets of each text, then -1 and those of its counterfactual copy if it names a group."""
    copies = pa.array([swap_groups(t or "") for t in texts.to_pylist()], pa.large_string())
    for own, other in zip(beginnings(texts), beginnings(copies), strict=True):
        same = np.array_equal(own, other)
        yield own if same else np.concatenate([own, np.array([-1], np.int32), other])


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.zeros(0, np.int64)])


def fit(sample: pd.DataFrame, penalty: float = 1.0, ridge: float = 0.005, steps: int = 400
        ) -> tuple[np.ndarray, float]:
    """Weights of all buckets and a bias, from rows (label, buckets).

    Only buckets that occur clearly more often with one label take part.
    ``penalty`` weighs the squared score changes between texts and their
    counterfactual copies. With labels of one kind or none, all weights are 0
    and the bias alone says toxic, or not.
    """
    label = sample["label"].to_numpy(float)
    weights = np.zeros(BUCKETS)
    if len(set(label)) < 2:
        return weights, 30.0 if label.any() else -30.0
    cuts = [np.flatnonzero(b == -1) for b in sample["buckets"]]
    own = [b[:c[0]] if len(c) else b for b, c in zip(sample["buckets"], cuts, strict=True)]
    pairs = [(b[:c[0]], b[c[0] + 1:]) for b, c in zip(sample["buckets"], cuts, strict=True) if len(c)]
    row, bucket = _flat(own)
    seen = np.stack([np.bincount(bucket, (label == k)[row], BUCKETS) + 0.5 for k in (0, 1)])
    share = seen / np.array([[(label == k).sum() + 1.0] for k in (0, 1)])
    clear = np.abs(np.log(share[1] / share[0])) / np.sqrt((1 / seen).sum(0)) > 3
    clear &= seen.sum(0) > 3
    if pairs:  # names of groups always take part, so that their weights are held together
        clear[np.concatenate([np.setxor1d(a, b) for a, b in pairs])] = True
    used = np.flatnonzero(clear)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    row, column = row[clear[bucket]], place[bucket[clear[bucket]]]
    a_row, a = _flat([place[p[clear[p]]] for p, _ in pairs])
    b_row, b = _flat([place[p[clear[p]]] for _, p in pairs])
    w, bias, n = np.zeros(len(used)), 0.0, len(label)
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        off = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], n) + bias, -30, 30))) - label
        slope = np.bincount(column, off[row], len(used)) / n + ridge * w / len(own) ** 0.5
        if pairs:
            change = np.bincount(a_row, w[a], len(pairs)) - np.bincount(b_row, w[b], len(pairs))
            slope += 2 * penalty / len(pairs) * (
                np.bincount(a, change[a_row], len(used)) - np.bincount(b, change[b_row], len(used)))
        slope = np.append(slope, off.mean())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[used] = w
    return weights, float(bias)


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with a ``score`` from 0 to 1, higher if likelier toxic.

    ``labels`` (doc_id, toxic) marks some documents 0 or 1; other labels are
    ignored, and at most ``rows`` are used. Only the text decides a score. NULL
    and empty texts get the score of a text without known words. Without toxic
    labels all scores are next to 0.
    """
    weights, bias = fit(labelled_sample(docs, labels, "toxic", rows, _with_swapped))
    return score_texts(docs, weights, bias, beginnings)
