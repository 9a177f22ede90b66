"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from stayledger.llm.spelling_variants import spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_variants_match_all_pairs(spark):
    rng = random.Random(4)
    syllables = ["tion", "an", "ver", "é", "ßa", "ing", "re", "aa", "a", "ba"]
    counts: Counter[str] = Counter()
    for _ in range(250):
        word = "".join(rng.choices(syllables, k=rng.randint(3, 6)))
        counts[word] += rng.choice([1, 2, 30, 400])
        for _ in range(3):  # misspellings made up for the test
            i, kind = rng.randrange(len(word) + 1), rng.randrange(3)
            word = word[:i] + (rng.choice("abéz") if kind else "") + word[i + (kind < 2):]
            counts[word] += rng.choice([1, 2, 3, 30])
    counts["aaaaaaa"] += 2
    counts["aaaaaaaa"] += 20
    texts = [" ".join([w.capitalize() if w[0] < "z" and i % 2 else w] * n) for i, (w, n) in enumerate(counts.items())]
    docs = spark.createDataFrame([(t, "clash") for t in [*texts, None, "", "1 ×÷ 日本"]], "text string, word string")
    known = {w: n for w, n in (counts + Counter({"×÷": 1})).items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-known[v], v) for v in known if _one_edit(w, v)) for w in known}
    form = {w: v[0][1] if v and -v[0][0] >= 10 * known[w] else None for w, v in near.items()}
    rows = spelling_variants(docs).collect()
    assert {r.word for r in rows} == set(known) and len(rows) == len(known)
    assert any(form.values())
    for row in rows:
        root = row.word
        while form[root]:
            root = form[root]
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (
            known[row.word], len(near[row.word]), form[row.word], known.get(form[row.word]), root)
    assert spelling_variants(docs.limit(0)).count() == 0
