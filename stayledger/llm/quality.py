"""Quality scores from naive Bayes support vectors.

Indicators of n-grams of words and of their shapes are scaled by the log ratio of how often good
and bad texts have them. A linear model with hinge loss is fitted to them by
dual coordinate descent, and its margins are mapped to probabilities.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stayledger.llm.indicators import BUCKETS, labelled_sample, score_texts, shapes_and_words

#: Labelled documents that the model learns from, at most.
SAMPLE_ROWS = 10_000


def log_count_ratios(buckets: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's share among texts labelled 1 and 0, smoothed by one."""
    row = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    flat = np.concatenate(buckets)
    counts = [np.bincount(flat, (label == k)[row], BUCKETS) + 1.0 for k in (1, 0)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def hinge_fit(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray,
              cost: np.ndarray, passes: int = 20, seed: int = 1) -> np.ndarray:
    """Weights that minimise half their squared norm plus the hinge losses times ``cost``.

    Each dual variable is set in turn to its best value within 0 and its cost.
    """
    weights, dual = np.zeros(BUCKETS + 1), np.zeros(len(rows))
    norms = np.array([v @ v for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        largest = 0.0
        for i in rng.permutation(len(rows)):
            if not norms[i]:
                continue
            gap = sign[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gap / norms[i], 0.0), cost[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                largest = max(largest, abs(new - dual[i]) / cost[i])
                dual[i] = new
        if largest < 1e-3:
            break
    return weights


def _calibrated(margins: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into log odds, by Newton steps on the log loss."""
    x = np.stack([margins, np.ones_like(margins)], 1)
    # Softened labels keep the slope finite where the margins separate them.
    target = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2))
    fitted = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        move = np.linalg.solve(bend, x.T @ (p - target))
        fitted -= np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return float(fitted[0]), float(fitted[1])


def fit(sample: pd.DataFrame, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights of all buckets and a bias, in log odds, from rows (label, buckets).

    Both labels weigh the same in the loss however rare one is. With labels of
    one kind or none, all weights are 0.
    """
    label = sample["label"].to_numpy(float)
    if len(set(label)) < 2:
        return np.zeros(BUCKETS), float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)))
    buckets = [b.astype(np.int64) for b in sample["buckets"]]
    ratios = log_count_ratios(buckets, label)
    # One more bucket, present in every text, is the bias.
    rows = [np.append(b, BUCKETS) for b in buckets]
    scale = np.append(ratios, 1.0)
    share = np.where(label == 1, label.mean(), 1 - label.mean())
    weights = hinge_fit(rows, [scale[r] for r in rows], np.where(label == 1, 1.0, -1.0), cost / (2 * share))
    margins = np.array([weights[r] @ scale[r] for r in rows])
    slope, offset = _calibrated(margins, label)
    return slope * (weights * scale)[:-1], slope * float(weights[-1]) + offset


def quality_scores(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with a ``score`` from 0 to 1, higher if likelier good.

    ``labels`` (doc_id, quality) marks some documents 0 or 1; other labels are
    ignored, and at most ``rows`` are used. Only the text decides a score. NULL
    and empty texts get the score of a text without words, and without labels
    of both kinds all scores are equal.
    """
    weights, bias = fit(labelled_sample(docs, labels, "quality", rows, shapes_and_words))
    return score_texts(docs, weights, bias, shapes_and_words)
