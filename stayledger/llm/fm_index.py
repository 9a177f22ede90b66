"""A compressed full-text index over words, searched for many patterns at once.

The words of a collection are sorted by the ``depth`` words that follow each of
them. The preceding words in that order form a wavelet matrix of packed bits,
which a backward search walks with two ranks for each further word.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence of small integers, one packed bit row per binary digit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.rows: list[tuple[np.ndarray, np.ndarray, int]] = []
        self.bits = bits
        for level in range(bits - 1, -1, -1):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            packed[:(len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            packed = packed.view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))[:-1]
            self.rows.append((packed, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        first = np.zeros_like(at)
        for level, (packed, before, zeros) in enumerate(self.rows):
            one = (symbols >> (self.bits - 1 - level) & 1).astype(bool)
            moved = []
            for place in (first, at):
                word = place >> 6
                below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[word] + np.bitwise_count(packed[word] & below)
                moved.append(np.where(one, zeros + ones, place - ones))
            first, at = moved
        return at - first


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The dense rank of each pair."""
    order = np.lexsort((second, first))
    new = (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])
    ranks = np.empty(len(first), np.int64)
    ranks[order] = np.append(0, np.cumsum(new))
    return ranks


class WordIndex:
    """An index over passages: ``symbols`` from 1, each passage followed by a 0."""

    def __init__(self, symbols: np.ndarray, depth: int):
        n = len(symbols)
        self.symbols, self.depth = symbols, depth
        # Ranks by the first 1, 2, 4, ... words give those by any number of them.
        doubled, size = {1: symbols}, 1
        while size * 2 <= depth:
            doubled[size * 2] = _ranks(doubled[size], self._moved(doubled[size], size))
            size *= 2

        def ranked(length: int) -> np.ndarray:
            ranks, done = None, 0
            for size in sorted(doubled, reverse=True):
                if length & size:
                    ranks = doubled[size] if ranks is None else _ranks(ranks, self._moved(doubled[size], done))
                    done += size
            return ranks

        full, less = ranked(depth), ranked(depth - 1)
        self.order = np.argsort(full, kind="stable")
        self.group_starts = np.flatnonzero(np.append(True, np.diff(full[self.order]) != 0))
        # The rows that agree in one word less, for dropping the last word of a match.
        shorter = np.flatnonzero(np.append(True, np.diff(less[self.order]) != 0))
        sizes = np.diff(np.append(shorter, n))
        self.wide_from = np.repeat(shorter, sizes)
        self.wide_to = np.repeat(shorter + sizes, sizes)
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols)))
        self.preceding = WaveletMatrix(symbols[self.order - 1], int(symbols.max()).bit_length() or 1)

    @staticmethod
    def _moved(ranks: np.ndarray, by: int) -> np.ndarray:
        return np.append(ranks[by:], np.full(min(by, len(ranks)), -1))

    def matches(self, ends: np.ndarray, lengths: np.ndarray):
        """Search passages from their last word to their first.

        Yields (passages, positions, low, high) for each step at which passages
        have ``depth`` matched words: where the match starts, and its rows.
        """
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.symbols))
        for step in range(int(lengths.max(initial=0))):
            active = np.flatnonzero(lengths > step)
            at = ends[active] - 1 - step
            a, b = low[active], high[active]
            if step >= self.depth:
                a, b = self.wide_from[a], self.wide_to[a]
            word = self.symbols[at]
            ranks = self.preceding.rank(np.concatenate([word, word]), np.concatenate([a, b]))
            low[active] = self.smaller[word] + ranks[:len(at)]
            high[active] = self.smaller[word] + ranks[len(at):]
            if step >= self.depth - 1:
                yield active, at, low[active], high[active]
