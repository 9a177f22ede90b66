"""Each corpus operator against a brute-force version on small made-up texts."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stayledger.llm import decontamination, mixing, near_duplicates, substrings
from stayledger.llm.fingerprints import GRAM, WINDOW, as_text, hashes, likeness, winnow, with_next
from stayledger.llm.fm_index import WordIndex
from stayledger.llm.licences import TEMPLATES, THRESHOLD, Templates, bigrams, scan_licences
from stayledger.llm.main_text import extract_main_text, main_text
from stayledger.llm.quality import quality_scores
from stayledger.llm.toxicity import swap_groups, toxicity_scores
from stayledger.llm.url_filter import judge_urls, lexical_features

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple]:
    """Prose with copies, near copies and shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünï", "日本", "a,b", "X."]
    prose = [[rng.choice(vocabulary) for _ in range(rng.randint(1, 90))] for _ in range(40)]
    shared = [rng.choice(vocabulary) for _ in range(45)]
    for i in range(0, 12, 3):
        prose[i][5:5] = shared
    texts = [" ".join(p) for p in prose]
    base = [rng.choice(vocabulary) for _ in range(120)]
    for i in range(12):
        edited = list(base)
        edited[9 * i] = "edited"
        texts.append(("\n" if i % 2 else " ").join(edited))
    texts += [texts[0], texts[0].upper(), None, "", "  \n\t ", "one", "one", "x " * 3000, "same " * 25]
    return [(i, t, "en", (None, "a", "b", "c")[i % 4], len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(5)


def _lower(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_near_duplicates_match_all_pairs(docs, monkeypatch):
    sets = {}
    for i, text, *_ in _texts():
        found = SPACE.findall(_lower(text))
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    for block in (800, 3):  # all in one block, and dealt into pairs of blocks
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        rows = near_duplicates.near_duplicate_groups(docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
            i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("many", [2000, 0])
def test_repeated_passages_match_a_scan_in_order(docs, monkeypatch, many):
    monkeypatch.setattr(substrings, "MANY", many)  # 0 deals all stretches window by window
    seen, want = set(), {}
    for i, text, *_ in _texts():
        found = SPACE.findall(text or "")
        keep = [True] * len(found)
        for k in range(len(found) - 19):
            window = tuple(found[k:k + 20])
            if window in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(window)
        want[i] = (len(found), keep.count(False), " ".join(w for w, k in zip(found, keep, strict=True) if k))
    rows = substrings.remove_repeats(docs.withColumn("n_words", F.lit("clash"))).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == want


def test_a_passage_in_many_documents_is_not_searched_in_one_task(spark, monkeypatch):
    rng = random.Random(8)
    shared = " ".join(f"s{i}" for i in range(30))
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(25)) for _ in range(600)]
    rows = [(i, f"{a} {shared} {b}") for i, (a, b) in enumerate(zip(texts[::2], texts[1::2], strict=True))]
    monkeypatch.setattr(substrings, "MANY", 50)
    search = substrings._search

    def small_search(shard):
        assert len(shard) < 100
        return search(shard)

    monkeypatch.setattr(substrings, "_search", small_search)
    left = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in left} == {i: 30 * (i > 0) for i in range(300)}


def test_word_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    passages = [rng.integers(1, 4, rng.integers(5, 15)) for _ in range(40)]
    text = np.concatenate([np.append(p, 0) for p in passages])
    lengths = np.array([len(p) for p in passages])
    index = WordIndex(text, 5)
    for _, places, low, high in index.matches(np.cumsum(lengths + 1) - 1, lengths):
        for at, a, b in zip(places, low, high, strict=True):
            same = [j for j in range(len(text) - 4) if (text[j:j + 5] == text[at:at + 5]).all()]
            assert sorted(index.order[a:b]) == same


def test_contamination_matches_a_scan(spark, docs):
    texts = {i: t for i, t, *_ in _texts()}
    items = [(0, " ".join((texts[0] or "").split()[3:30])), (1, "one"), (2, None), (3, ""), (4, "not there"),
             (5, " ".join((texts[0] or "").split()[3:30])), (None, "one"), (10, texts[41])]
    windows = {}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for item, text in items:
        found = word.findall(_lower(text))
        size = min(10, len(found))
        for k in range(len(found) - size + 1 if size and item is not None else 0):
            windows.setdefault(tuple(found[k:k + size]), set()).add(str(item))
    want = {}
    for i, text in texts.items():
        found, hit, names = word.findall(_lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if tuple(found[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    names |= windows[tuple(found[k:k + size])]
        want[i] = (len(found), len(hit), sorted(names))
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_items(docs, table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == want
    assert decontamination.find_items(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_winnowing_selects_the_rightmost_smallest_hash(spark):
    text = " ".join(random.Random(1).choice("abcd") for _ in range(200))
    part = " ".join(text.split()[50:50 + GRAM + WINDOW - 1])
    rows = [(1, text), (2, text), (3, part), (4, None), (5, ""), (6, "two words"), (7, "same " * 9)]
    found = winnow(spark.createDataFrame(rows, "doc_id long, text string"), "text", "entries")
    prints = {r.doc_id: r for r in found.select(
        "doc_id", as_text(F.col("entries")).alias("text"), hashes(F.col("entries")).alias("hashes"),
        likeness(hashes(F.col("entries")), hashes(F.col("entries"))).alias("self")).collect()}
    assert prints[1].text == prints[2].text
    assert set(prints[1].hashes) & set(prints[3].hashes)  # a shared stretch of this length is always seen
    assert prints[4].text == prints[5].text == "" and len(prints[6].hashes) == 1
    places = [int(e.split("@")[1]) for e in prints[7].text.split()]
    assert places == [3, 4]  # five equal hashes, two windows, the last place of each
    assert all(p.self == 1.0 for p in prints.values())
    steps = [b - a for a, b in itertools.pairwise(int(e.split("@")[1]) for e in prints[1].text.split())]
    assert max(steps) <= WINDOW


def test_next_document_goes_around(spark):
    ids = [5, 700, 701, 3_000_000, -4, 9_999_999]
    table = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    rows = with_next(table, "own", lambda df: df.withColumn("own", F.concat("text", F.lit("!")))).collect()
    ordered = sorted(ids)
    following = dict(zip(ordered, [*ordered[1:], ordered[0]], strict=True))
    assert {r.doc_id: (r.next_text, r.next_own) for r in rows} == {
        i: (f"t{j}", f"t{j}!") for i, j in following.items()}


def test_budgets_are_met_exactly_where_sums_allow():
    rng = random.Random(3)
    for _ in range(200):
        lengths = rng.sample(range(1, 30), rng.randint(1, 5))
        counts = [rng.randint(1, 4) for _ in lengths]
        budget = rng.randint(0, sum(n * c for n, c in zip(lengths, counts, strict=True)))
        taken = mixing.fit_budget(np.array(lengths), np.array(counts), budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts, strict=True))
        sums = {0}
        for n, c in zip(lengths, counts, strict=True):
            sums = {s + n * k for s in sums for k in range(c + 1)}
        assert abs(int(taken @ np.array(lengths)) - budget) == min(abs(s - budget) for s in sums)


def test_mix_meets_targets_and_repeats(docs):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(2)).collect())
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows))
    for size, target in targets.items():  # one text of 3,000 words leaves gaps between the possible sums
        assert sum(r.taken for r in rows if r.source_size == size) == pytest.approx(target, rel=0.05)


def test_licences_by_dice_coefficient(spark):
    mit = max((t for n, t in TEMPLATES if n == "MIT"), key=len)
    wrapped = re.sub(r"((?:\S+ ){11}\S+) ", r"\1\n", mit)
    rows = [(1, f"Some project\n\n{wrapped}\nmore text"), (2, "Released under the MIT License."), (3, None),
            (4, ""), (5, "A plain text about the use of the software."), (6, wrapped.replace("sublicense", "lend"))]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].licence for i in range(1, 7)] == ["MIT", "MIT", None, None, None, "MIT"]
    a, b = bigrams(wrapped.replace("sublicense", "lend")), bigrams(mit)
    assert found[6].score == pytest.approx(2 * len(a & b) / (len(a) + len(b)))
    assert (found[1].notices[0].first_line, found[1].n_notices) == (2, 1)


def test_licence_notices_share_lines_with_other_text():
    compared = Templates(TEMPLATES, THRESHOLD)
    notice = "Copyright 2020 X. Licensed under the Apache License, Version 2.0."
    assert compared.scan(notice) == [("Apache-2.0", 1.0, 0, 0)]
    prose = "Some other words stand here. " * 50
    assert compared.scan(f"\n{prose}{notice} {prose}Released under the MIT License. {prose}") == [
        ("Apache-2.0", 1.0, 1, 1), ("MIT", 1.0, 1, 1)]


def test_neighbouring_gnu_versions_are_told_apart():
    notice = ("This {2} is free software; you can redistribute it and/or modify it\nunder the terms of the GNU {0}General "
              "Public License as published by\nthe Free Software Foundation; either version {1} of the License, or\n(at your "
              "option) any later version.\n\nThis {2} is distributed in the hope that it will be useful,\nbut WITHOUT ANY "
              "WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the\n"
              "GNU {0}General Public License for more details.")
    compared = Templates(TEMPLATES, THRESHOLD)
    for kind, version, what, licence in (
            ("", "2", "program", "GPL-2.0"), ("", "3", "program", "GPL-3.0"), ("Lesser ", "2.1", "library", "LGPL-2.1"),
            ("Lesser ", "3", "library", "LGPL-3.0"), ("Affero ", "3", "program", "AGPL-3.0")):
        assert [m[0] for m in compared.scan(notice.format(kind, version, what))] == [f"{licence}-or-later"]


def test_main_text_leaves_out_page_furniture(spark):
    html = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header>
      <nav><a href=/>Home</a></nav><div class="ad-banner">Buy, buy, buy</div><article><h1>Caf&eacute;</h1>
      <p>First,   part<br>of it. <b>Bold<p>Second &amp; last.</p><div id="comments"><p>Nice, great!</p></div>
      <form>Name</form></article><footer>&copy;</footer>"""
    assert main_text(html) == "Café\nFirst, part of it. Bold\nSecond & last."
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""
    assert main_text("<p>Only <![odd text") .startswith("Only")
    assert main_text("<div>" * 3000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None, html), (2, "u", None)], "page_id long, url string, html string")
    assert [(r.page_id, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [
        (1, len(main_text(html))), (2, 0)]


def test_main_text_keeps_layout_named_like_furniture():
    text = "<p>A long paragraph, with commas, that is the article of the page.</p>"
    assert main_text(f'<div class="site no-sidebar"><article>{text}</article></div>').startswith("A long")
    assert main_text(f'<div class="content has-sidebar">{text}</div><div class="sidebar">More</div>') == text[3:-4]
    # Furniture beside or inside an article stays out, also where it holds articles itself.
    card = '<div class="related"><article><p>Card, card, card</p></article></div>'
    for page in (f"<main>{text}{card}</main>", f'<div class="no-sidebar"><article>{text}</article>{card}</div>',
                 f'<div>{text}</div><div id="comments"><p>{"Nice, great! " * 20}</p></div>'):
        assert main_text(page) == text[3:-4]


def test_main_text_keeps_short_sections():
    long = "word, and, " + "more " * 60 + "words."
    page = (f"<body><div><h2>One</h2><p>{long}</p></div><div><h2>Two</h2><p>Short.</p></div>"
            "<div><a href=/>Home</a> <a href=/b>Other</a></div></body>")
    assert main_text(page) == f"One\n{long}\nTwo\nShort."


def test_url_rules_and_trees(spark):
    urls = ["http://a.net/x", "https://Sub.Example.NET/en/1?q=/de/", "http://example.com/de/", "http://b.org/fr/2#a",
            "http://xnet/", "http://c.com/1", None, "no url", "http://c.org", "ftp://notexample.com/de/"]
    urls += [f"http://n{i}.net/{i}" for i in range(20)] + [f"http://o{i}.org/fr/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [found[i].rule for i in range(10)] == [
        "net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None, None, None]
    assert (found[1].host, found[1].path, found[1].verdict) == ("sub.example.net", "/en/1", "allow")
    assert (found[6].host, found[7].path) == ("", "") and {r.verdict for r in found.values()} == {"allow", "block"}
    assert judge_urls(pages.where("page_id = 5")).first().verdict == "allow"  # nothing to learn from


def test_classifiers_on_held_out_texts(spark):
    # Insults and broken prose made up for the test.
    rng = random.Random(4)
    plain = [" ".join(rng.choice(["tree", "river", "stone", "bird", "cloud"]) for _ in range(12)) for _ in range(400)]
    texts = [t + (" you idiots" if i % 4 == 0 else "") + (" women" if i % 8 < 2 else "") if i % 5 else
             " ".join(w + "***" for w in t.split()) for i, t in enumerate(plain)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(bool(i % 5)), int("idiots" in texts[i])) for i in range(200)] + [(3, None, None)],
        "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.score for r in quality_scores(table, labels).collect()}
    toxic = {r.doc_id: r.score for r in toxicity_scores(table, labels).collect()}
    assert all((good[i] > 0.5) == bool(i % 5) for i in range(200, 400))
    assert all((toxic[i] > 0.5) == ("idiots" in texts[i]) for i in range(200, 400))
    assert len(toxic) == 402 and good[400] == good[401]
    assert len({r.score for r in toxicity_scores(table, labels.limit(0)).collect()}) == 1
    neutral = spark.createDataFrame([(1, "tree women"), (2, "tree men")], "doc_id long, text string")
    a, b = (r.score for r in toxicity_scores(
        table.unionByName(neutral.selectExpr("doc_id + 1000 as doc_id", "text")), labels
    ).where("doc_id > 1000").orderBy("doc_id").collect())
    assert abs(a - b) < 0.05 and swap_groups("Women, men") == "men, women"


def test_quality_shows_in_words_alone(spark):
    # Adverts and prose made up for the test, with the same punctuation and word lengths.
    rng = random.Random(6)
    kinds = (["offer", "bargain", "discount", "order", "voucher"], ["river", "history", "mountain", "theory", "village"])
    rows = [(i, " ".join(rng.choice(kinds[i % 2] + ["people", "every", "around"] * 2) for _ in range(15)) + ".")
            for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scores = quality_scores(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert sum((r.score > 0.5) == r.doc_id % 2 for r in scores if r.doc_id >= 200) >= 190


def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path):
    rows = [*_texts(), (None, "no id " * 9, None, None, None), (None, None, None, None, None), _texts()[1]]
    for name, table in (("some", rows), ("none", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(table, SCHEMA).withColumn("score", F.lit("x")).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, " ".join(rows[1][1].split()[:12]))], "item_id long, text string").write.parquet(
            f"{folder}/benchmark.parquet")
        mixed = corpus_pipeline.run(spark, folder).collect()
        assert bool(mixed) == bool(table)
        ids = [r.doc_id for r in mixed if r.doc_id is not None]
        assert len(ids) == len(set(ids)) and 1 not in ids


def test_entropy_covers_the_whole_url(spark):
    urls = ["", None, "aab", "http://x.org/" + "a" * 3000 + "b" * 3000, "é😀é😀"]
    rows = spark.createDataFrame([(u, "", "") for u in urls], "url string, host string, path string")
    for row in lexical_features(rows).select("url", "entropy").collect():
        counts = Counter(row.url or "").values()
        want = -sum(n / sum(counts) * math.log2(n / sum(counts)) for n in counts)
        assert abs(row.entropy - want) < 1e-9
