"""Byte-level BPE: texts to token ids by a given rank table, and back.

* Texts are first cut into pieces: contractions, letters, digits, other signs
  (each with one space before it), and white space. Every code point has a class;
  a small automaton over the classes says where a piece starts. Its steps are
  functions of the state, so blocks of text are composed side by side first, then
  each block is replayed from its true first state.
* Each distinct piece is merged once: the neighbouring parts of lowest rank
  first, in all new pieces side by side. Results are kept for the pieces to come.
* Every token keeps the byte at which it ends, so any span of tokens can be decoded
  and found in its text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm import words

#: Pieces whose ids a worker remembers before it starts afresh.
CACHED = 400_000
#: Bytes of a piece up to which it is merged beside others rather than with a heap of its own.
SHORT = 48
_BLOCK = 64
_CHUNK_BYTES = 1 << 20  # of texts cut at once
_NO_PAIR = np.iinfo(np.int64).max

# Classes of code points. White space counts by what follows it.
_LETTER, _DIGIT, _SIGN, _SHORT, _LONG, _SPACES, _LAST, _PREFIX = range(8)
_FIRST, _PADDING = 8, 16  # added for the first code point of a text; no code point
# States: what the piece so far allows to follow.
_NEW, _IN_LETTERS, _IN_DIGITS, _IN_SIGNS, _AFTER_PREFIX, _IN_SPACES, _ONE_MORE, _TWO_MORE = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece starts, for class * 8 + state."""
    step = np.tile(np.arange(8, dtype=np.uint8), (17, 1))
    starts = np.zeros((17, 8), bool)
    # What a class leads to where it starts a piece, and the states it continues.
    begins = {_LETTER: _IN_LETTERS, _DIGIT: _IN_DIGITS, _SIGN: _IN_SIGNS, _SHORT: _ONE_MORE,
              _LONG: _TWO_MORE, _SPACES: _IN_SPACES, _LAST: _NEW, _PREFIX: _AFTER_PREFIX}
    signs = {_IN_SIGNS: _IN_SIGNS, _AFTER_PREFIX: _IN_SIGNS}
    continues = {
        _LETTER: {_IN_LETTERS: _IN_LETTERS, _AFTER_PREFIX: _IN_LETTERS,
                  _ONE_MORE: _NEW, _TWO_MORE: _ONE_MORE},
        _DIGIT: {_IN_DIGITS: _IN_DIGITS, _AFTER_PREFIX: _IN_DIGITS},
        _SIGN: signs, _SHORT: signs, _LONG: signs, _SPACES: {_IN_SPACES: _IN_SPACES}}
    for kind, state in begins.items():
        step[kind] = step[kind + _FIRST] = state
        starts[kind] = starts[kind + _FIRST] = True
        for old, new in continues.get(kind, {}).items():
            step[kind, old], starts[kind, old] = new, False
    return step.ravel(), starts.ravel()


_STEP, _STARTS = _automaton()


@cache
def _code_point_classes() -> np.ndarray:
    """The class of every code point by the Unicode version of the tokenizer library.

    An encoding that matches one property keeps exactly the code points that have it.
    """
    table = np.full(0x110000, _SIGN, np.uint8)
    every = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000))
    single = {bytes([i]): i for i in range(256)}
    for kind, having in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+"), (_SPACES, r"\s+")):
        matched = tiktoken.Encoding(having, pat_str=having, mergeable_ranks=single, special_tokens={})
        for some in np.array_split(every, 100):  # to hold few tokens at a time
            kept = matched.decode_bytes(matched.encode_ordinary(some.tobytes().decode("utf-32-le"))).decode()
            table[np.frombuffer(kept.encode("utf-32-le"), np.uint32)] = kind
    return table


def _classes(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The class of each code point; ``first`` marks where texts start."""
    kinds = _code_point_classes()[points]
    ends = np.append(first[1:], True)
    after = np.append(points[1:], 0)
    after[ends] = 0
    second = np.append(after[1:], 0)
    second[ends] = 0
    closing = (kinds == _SPACES) & (np.append(kinds[1:], _SPACES) != _SPACES) & ~ends
    mark = np.flatnonzero(points == ord("'"))
    one, two = after[mark], second[mark]
    kinds[mark[np.isin(one, [ord(c) for c in "stmd"])]] = _SHORT
    kinds[mark[(np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")))
               | ((one == ord("l")) & (two == ord("l")))]] = _LONG
    kinds[closing] = np.where(points[closing] == 0x20, _PREFIX, _LAST)
    return kinds + first.astype(np.uint8) * np.uint8(_FIRST)


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Indexes of the code points at which a piece starts."""
    n = len(points)
    rows = -(-n // _BLOCK)
    kinds = np.full(rows * _BLOCK, _PADDING, np.uint8)
    kinds[:n] = _classes(points, first)
    columns = np.ascontiguousarray(kinds.reshape(rows, _BLOCK).T) * np.uint8(8)
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:  # each block as one function of its first state
        whole = _STEP[column[:, None] + whole]
    state, entry = _NEW, np.zeros(rows, np.uint8)
    for row, block in enumerate(whole.tolist()):
        entry[row] = state
        state = block[state]
    found = np.empty((_BLOCK, rows), bool)
    for j, column in enumerate(columns):
        at = column + entry
        found[j] = _STARTS[at]
        entry = _STEP[at]
    return np.flatnonzero(found.T.ravel()[:n])


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: on each line the token in base64 and its rank."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def pair_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that together are a token, as sorted keys, and the rank of that token."""
    pairs = {}
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            left, right = ranks.get(token[:i]), ranks.get(token[i:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    keys = np.array(sorted(pairs), np.int64)
    return np.append(keys, _NO_PAIR), np.array([*map(pairs.get, keys.tolist()), _NO_PAIR], np.int64)


def merge_pairs(pieces: list[bytes], ranks: dict[bytes, int],
                pairs: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids and ends of all pieces' tokens, and each piece's number of tokens.

    Of equal ranks the leftmost pair merges first. Pieces of up to ``SHORT`` bytes are
    merged side by side, one pair of each at a time.
    """
    short, number, ids, ends = [], [], [], []
    for i, piece in enumerate(pieces):
        if piece in ranks:
            stops = [len(piece)]
        elif len(piece) <= SHORT:
            short.append(i)
            continue
        else:
            stops = _merge_long(piece, ranks)
        number += [i] * len(stops)
        ids += [ranks[piece[a:b]] for a, b in zip([0, *stops[:-1]], stops, strict=True)]
        ends += stops
    found = [tuple(np.array(x, np.int64) for x in (number, ids, ends))]
    if short:
        found += _merge_short(np.array(short), [pieces[i] for i in short], ranks, pairs)
    number, ids, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(number, kind="stable")
    return ids[order], ends[order], np.bincount(number, minlength=len(pieces))


def _merge_short(number: np.ndarray, pieces: list[bytes], ranks: dict[bytes, int],
                 pairs: tuple[np.ndarray, np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(piece number, id, end) of tokens, by rounds of one merge in every piece that has any left."""
    keys, merged = pairs

    def rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(keys, key)
        return np.where(keys[at] == key, merged[at], _NO_PAIR)

    single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
    size = np.array([len(piece) for piece in pieces])
    tokens = single[np.frombuffer(b"".join(pieces), np.uint8)]
    ends = _spread(np.ones(len(size), np.int64), size)
    first = np.cumsum(size) - size
    best = np.append(rank(tokens[:-1], tokens[1:]), _NO_PAIR)
    best[first[1:] - 1] = _NO_PAIR  # the last token of a piece has no partner
    found = []
    while len(size):
        least = np.minimum.reduceat(best, first)
        done = least == _NO_PAIR
        if done.any():
            out = np.repeat(done, size)
            found.append((np.repeat(number[done], size[done]), tokens[out], ends[out]))
            tokens, ends, best = tokens[~out], ends[~out], best[~out]
            size, number, least = size[~done], number[~done], least[~done]
            first = np.cumsum(size) - size
        same = np.flatnonzero(best == np.repeat(least, size))
        at = same[np.searchsorted(same, first)]  # the leftmost of each piece
        tokens[at], ends[at] = least, ends[at + 1]
        last = at + 2 == first + size
        best[at] = np.where(last, _NO_PAIR, rank(tokens[at], tokens[np.where(last, at, at + 2)]))
        behind = at[at > first]
        best[behind - 1] = rank(tokens[behind - 1], tokens[behind])
        left = np.ones(len(tokens), bool)
        left[at + 1] = False
        tokens, ends, best = tokens[left], ends[left], best[left]
        size = size - 1
        first = np.cumsum(size) - size
    return found


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ends of the tokens, with a heap of pairs: near-linear in pieces of any length."""
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n))
    pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, i, end = heapq.heappop(pairs)
        middle = ends[i]
        if not middle or middle >= n or ends[middle] != end:
            continue  # one of the two parts has merged with another since
        ends[i], ends[middle], before[end] = end, 0, i
        for a, b in ((before[i], end), (i, ends[end] if end < n else 0)):
            if a >= 0 and b and (rank := ranks.get(piece[a:b])) is not None:
                heapq.heappush(pairs, (rank, a, b))
    return [end for end in ends if end]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every stretch, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids, ends) for every row of ``docs`` (doc_id, text, ...).

    ``ids`` are the tokens of the whole text and ``ends`` the bytes of its UTF-8
    form at which they end. ``ranks`` must hold all 256 single bytes. NULL counts
    as an empty text and has no tokens. Other columns are ignored; repeated rows
    or ids stay as they are.
    """
    table = docs.sparkSession.sparkContext.broadcast((ranks, pair_table(ranks)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}  # the number of each piece whose tokens are kept
        ids = places = sizes = np.zeros(0, np.int64)
        for batch in batches:
            for row, data, offsets in words.text_chunks(batch.column(1), _CHUNK_BYTES):
                letters = data.tobytes()
                points = np.frombuffer(letters.decode().encode("utf-32-le"), np.uint32)
                letter = np.flatnonzero((data & 0xC0) != 0x80)
                first = np.zeros(len(data) + 1, bool)
                first[offsets] = True
                starts = letter[piece_starts(points, first[letter])] if len(data) else letter
                ends = np.append(starts[1:], len(data))[:len(starts)]
                _, sample, kind = np.unique(
                    words.hash_words(data, starts, ends), return_index=True, return_inverse=True)
                if len(known) > CACHED:
                    known.clear()
                    ids = places = sizes = np.zeros(0, np.int64)
                pieces = [letters[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist(), strict=True)]
                new = [piece for piece in pieces if piece not in known]
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                ids, places, sizes = (np.append(*x) for x in zip(
                    (ids, places, sizes), merge_pairs(new, *table.value), strict=True))
                kind = np.array([known[piece] for piece in pieces], np.int64)[kind]
                lengths = sizes[kind]
                tokens = _spread((np.cumsum(sizes) - sizes)[kind], lengths)
                # The piece of each token, then its text, turns ends into bytes of the text.
                text = np.repeat(offsets[:-1], np.diff(np.searchsorted(starts, offsets)))
                stops = places[tokens] + np.repeat(starts - text, lengths)
                lists = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, offsets)].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(offsets) - 1),
                    pa.ListArray.from_arrays(lists, pa.array(ids[tokens].astype(np.int32))),
                    pa.ListArray.from_arrays(lists, pa.array(stops.astype(np.int32))),
                ], ["doc_id", "ids", "ends"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, ids array<int>, ends array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (with ids, ends) and ``decoded``, the bytes that its tokens stand for.

    The bytes of all tokens lie in one array, from which each token's are copied to
    where it ends. NULL or empty ``ids`` give no bytes. An id that is not in ``ranks``
    or does not fit its place raises an error.
    """
    table = encoded.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.zeros(max(table.value.values()) + 1, np.int64)
        for token, rank in table.value.items():
            lengths[rank] = len(token)
        begins = np.cumsum(lengths) - lengths
        by_rank = sorted(table.value, key=table.value.__getitem__)
        letters = np.frombuffer(b"".join(by_rank), np.uint8)
        for batch in batches:
            texts = []
            for ids, ends in zip(batch["ids"], batch["ends"], strict=True):
                tokens = np.array(ids.values or [], np.int64)
                sizes = lengths[tokens]
                if (sizes == 0).any() or (np.cumsum(sizes) != np.array(ends.values or [], np.int64)).any():
                    raise ValueError("token ids do not fit their ends")
                texts.append(letters[_spread(begins[tokens], sizes)].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(scan, f"{fields}, decoded binary")
