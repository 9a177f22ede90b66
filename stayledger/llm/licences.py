"""Licence notices in documents, by Dice coefficient with licence templates.

Texts and templates are normalised to lower-cased words. A run of sentences
or lines matches a template when the Dice coefficient of their sets of word bigrams reaches the
threshold. Two sets can only reach it when their sizes are close, so these
bounds decide which templates a run is compared with and how long a run can be.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.licence_texts import TEMPLATES

THRESHOLD = 0.85
_WORD = re.compile(r"[^\W_]+")
_ENDS = re.compile(r"(?<=[.,:;!?)])\s+|\s+(?=[(])")
_NOTICES = "array<struct<licence:string,score:double,first_line:int,last_line:int>>"


def bigrams(text: str) -> set[tuple[str, str]]:
    """Pairs of neighbouring words."""
    found = _WORD.findall(text.lower())
    return set(zip(found, found[1:], strict=False))


class Templates:
    """Templates by size, and what of a text can match them."""

    def __init__(self, templates: tuple[tuple[str, str], ...], threshold: float):
        self.threshold = threshold
        self.sets = sorted(((name, bigrams(text)) for name, text in templates), key=lambda t: len(t[1]))

    def possible(self, found: set) -> list[tuple[str, set]]:
        """Templates that a part of a text with the bigrams ``found`` can match.

        A match shares at least threshold / (2 - threshold) of the template's bigrams.
        """
        least = self.threshold / (2 - self.threshold) - 1e-9
        return [(name, own) for name, own in self.sets if own and len(found & own) >= least * len(own)]

    def best(self, found: set, templates: list[tuple[str, set]]) -> tuple[float, str]:
        """The highest coefficient and its licence; (0, "") if none reaches the threshold."""
        top, n = (0.0, ""), len(found)
        for name, own in templates:
            if 2 * min(n, len(own)) >= self.threshold * (n + len(own)):
                score = 2 * len(found & own) / (n + len(own))
                if score >= self.threshold and score > top[0]:
                    top = (score, name)
        return top

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, score, first line, last line) of the best separate matches, in order.

        A run starts and ends at parts of sentences that hold a template's bigram;
        blank lines inside it do not count.
        """
        templates = self.possible(bigrams(text or ""))
        if not templates:
            return []
        known = set().union(*(own for _, own in templates))
        # 2 * min(a, b) >= threshold * (a + b) bounds the size b for a given a.
        most = max(len(own) for _, own in templates) * (2 - self.threshold) / self.threshold
        parts = [(number, _WORD.findall(part.lower())) for number, line in enumerate(text.split("\n"))
                 for part in _ENDS.split(line)]
        lines = [found for _, found in parts]
        related = [any(b in known for b in zip(w, w[1:], strict=False)) or len(w) == 1 for w in lines]
        matches = []
        for first, start in enumerate(related):
            if not start:
                continue
            found, before = set(), None
            for last in range(first, len(lines)):
                line = lines[last]
                if not line:
                    continue
                if before is not None:
                    found.add((before, line[0]))
                found.update(zip(line, line[1:], strict=False))
                before = line[-1]
                if len(found) > most:
                    break
                if related[last] and (top := self.best(found, templates))[0]:
                    matches.append((top[1], top[0], first, last))
        taken, chosen = set(), []
        for match in sorted(matches, key=lambda m: (-m[1], m[2] - m[3], m[2])):
            span = range(match[2], match[3] + 1)
            if taken.isdisjoint(span):
                taken.update(span)
                chosen.append(match)
        chosen.sort(key=lambda m: m[2])
        return [(name, score, parts[first][0], parts[last][0]) for name, score, first, last in chosen]


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, licence, score, n_notices, notices) of every row of ``docs`` (doc_id, text, ...).

    ``notices`` lists every match with its licence, score and lines, counted
    from 0; ``licence`` and ``score`` are those of the best one. Texts without a
    notice, NULL and empty texts have a NULL licence and no notices.
    """
    compared = Templates(templates, threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64()),
                                   ("first_line", pa.int32()), ("last_line", pa.int32())]))
        for batch in batches:
            notices = [[dict(zip(("licence", "score", "first_line", "last_line"), m, strict=True))
                        for m in compared.scan(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(notices, kind)], ["doc_id", "notices"])

    found = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, notices {_NOTICES}")
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["score"], n["licence"])))
    return found.select("doc_id", best["licence"].alias("licence"), best["score"].alias("score"),
                        F.size("notices").cast("long").alias("n_notices"), "notices")
