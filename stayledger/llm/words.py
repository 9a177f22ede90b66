"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than space and the control characters from tab
to carriage return. These bytes never occur inside a multi-byte UTF-8
character, so texts are cut as bytes, a few megabytes of whole texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1024), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return _LOWER[data]


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of whole texts of about ``limit`` bytes.

    NULL counts as an empty text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each row's first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a word never runs on into the next text
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` takes A-Z as a-z.

    Eight bytes of every word are mixed in at a time, so the work follows the
    number of words rather than of bytes.
    """
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = _LOWER[data] if lower else data
    eights = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) + np.uint64(_BASE))
    rest, at, left = slice(None), starts, lengths
    while len(at):
        kept = np.uint64(64) - np.uint64(8) * np.minimum(left, 8).astype(np.uint64)
        hashes[rest] = mix(hashes[rest] ^ (eights[at] << kept))
        longer = np.flatnonzero(left > 8)
        rest = longer if isinstance(rest, slice) else rest[longer]
        at, left = at[longer] + 8, left[longer] - 8
    return hashes


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive items."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(powers(size)):
        total += hashes[j:j + n] * factor
    return mix(total)


def hashed_texts(texts: pa.Array, lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn."""
    for _, data, offsets in text_chunks(texts):
        starts, ends, rows = cut_words(data, offsets)
        hashes = hash_words(data, starts, ends, lower)
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            yield hashes[a:b]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed runs of ``size`` lower-cased words of each text, sorted.

    A text of fewer words has one run, the whole sequence; one without words
    has none.
    """
    for _, data, offsets in text_chunks(texts):
        starts, ends, rows = cut_words(data, offsets)
        hashes = hash_words(data, starts, ends, lower=True)
        shingles = runs(hashes, size)
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            if b - a >= size:
                found = np.sort(shingles[a:b - size + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield runs(hashes[a:b], max(b - a, 1))
