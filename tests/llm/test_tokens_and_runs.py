"""Token ids against the tokenizer library, and periodic runs against a brute-force search."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from stayledger.llm.byte_pairs import decode, encode, merge_pairs, pair_table, read_ranks
from stayledger.llm.periodic_runs import periodic_runs

#: How the vocabulary's texts are cut before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_match_the_library_and_decode_to_the_text(spark, ranks):
    rng = random.Random(1)
    parts = ["'", "s", "t", "re", "ve", "l", "ll", "d", "m", " ", "  ", "\n", "\t", "The", "9", "!", "é", "日本",
             " ", "　", "\x1c", "👍🏽", "²", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(800)]
    texts += [None, "", " ", "<|endoftext|>", "ab" * 30_000, "same", "same", "\U0001e5d0x"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode(encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.ends == sorted(set(row.ends)) and (row.ends or [0])[-1] == len(text.encode())
    assert encode(docs.limit(0), ranks).count() == 0


def test_long_and_short_pieces_merge_alike(ranks, monkeypatch):
    rng = random.Random(2)
    pieces = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 45))).encode() for _ in range(500)]
    pairs = pair_table(ranks)
    short = [x.tolist() for x in merge_pairs(pieces, ranks, pairs)]
    monkeypatch.setattr("stayledger.llm.byte_pairs.SHORT", 0)
    assert short == [x.tolist() for x in merge_pairs(pieces, ranks, pairs)]


def _runs(items: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying each period at each place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(items) // 4 + 1):
        start = 0
        while start + period < len(items):
            end = start
            while end + period < len(items) and items[end] == items[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # multiples of a period come later
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_periodic_runs_match_brute_force(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n ", "a", "a a a a a a", "a a a a a", "x y " * 5000]
    for _ in range(1500):
        text: list[str] = []
        while len(text) < 40:
            unit = [rng.choice("abB") for _ in range(rng.randint(1, 5))]
            text += unit * rng.choice([1, 1, 4, 5, 6]) + unit[:rng.randint(0, len(unit))]
        texts.append("  ".join(text))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA.replace("ids", "runs"))
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        items = (texts[row.doc_id] or "").split()
        if len(items) > 1000:
            assert [tuple(r) for r in row.runs] == [(0, 10_000, 2)] and row.collapsed_text == "x y"
            continue
        runs = _runs(items)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed_text == " ".join(w for i, w in enumerate(items) if i not in dropped)
        assert row.n_words == len(items)
    assert periodic_runs(docs.limit(0)).count() == 0
