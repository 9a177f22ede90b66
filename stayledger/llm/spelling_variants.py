"""Spelling variants: words one edit apart, and the common form that rare ones stand for.

The words are joined through an index of grams of variable length.

* A dictionary of grams is pruned by frequency: a gram of few words stays short, a
  frequent one gives way to its longer forms. So lists of words under a gram stay short.
* A word is decomposed into the gram that starts at each place. A gram depends on
  its own letters alone, so an edit affects only grams that it touches.
* Of two grams that do not overlap one edit affects one at most. So it is enough to look up
  the two rarest such grams of a word, at the places where an edit can leave them,
  in the lists of words of its length and one letter longer. Every pair within one
  edit meets there, and is then verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.tables import saved

#: Letters of the shortest words compared, and how often a word must occur.
MIN_LETTERS, MIN_COUNT = 7, 2
#: How many times as frequent as a word its common form is.
MORE_FREQUENT = 10
SHORTEST, LONGEST = 2, 6
#: A gram is frequent from this share of all grams of its length, so at most
#: 2**16 grams of each length are sent to the executors, whatever the vocabulary.
FREQUENT = 1 / (1 << 16)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of all runs of Latin letters in ``docs`` (text, ...), with A-Z as a-z.

    Runs shorter than ``MIN_LETTERS`` or rarer than ``MIN_COUNT`` are left out.
    """
    found = F.regexp_extract_all(
        F.translate("text", UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}"), F.lit(0))
    return (docs.select(F.explode(found).alias("word")).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


def frequent_grams(counts: DataFrame) -> dict[str, int]:
    """The grams that are extended by a letter, and in how many places they occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams: Counter[str] = Counter()
            texts = batch.column(0).to_pylist()
            for size in range(SHORTEST, LONGEST + 1):
                grams.update(w[i:i + size] for w in texts for i in range(len(w) - size + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.keys(), pa.string()), pa.array(grams.values(), pa.int64())], ["gram", "n"])

    grams = saved(counts.select("word").mapInArrow(count, "gram string, n long")
                  .groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    size = F.char_length("gram").alias("size")
    least = {row.size: row.n * FREQUENT for row in grams.groupBy(size).agg(F.sum("n").alias("n")).collect()}
    if not least:
        return {}
    limit = F.create_map(*(F.lit(x) for item in least.items() for x in item))
    return {row.gram: row.n for row in grams.where(
        (F.col("n") > 1) & (F.col("n") >= limit[F.char_length("gram")])).collect()}


def decompose(word: str, longest: int, frequent: dict[str, int]) -> list[str]:
    """The gram at each place of a word where one of ``longest`` letters fits."""
    grams = []
    for i in range(len(word) - longest + 1):
        size = SHORTEST
        while size < longest and word[i:i + size] in frequent:
            size += 1
        grams.append(word[i:i + size])
    return grams


def _longest(letters: int) -> int:
    """The longest gram for pairs whose shorter word has so many letters: two must fit."""
    return min(LONGEST, letters // 2)


def listed_under(word: str, frequent: dict[str, int]) -> list[str]:
    """The keys of the lists that hold a word: for words of its length and one letter shorter."""
    return [f"{letters} {len(word) - letters} {i} {gram}"
            for letters in (len(word), len(word) - 1) if letters >= MIN_LETTERS
            for i, gram in enumerate(decompose(word, _longest(letters), frequent))]


def looked_up(word: str, frequent: dict[str, int]) -> list[str]:
    """The keys under which all words of its length or one letter longer within one edit are found."""
    grams = decompose(word, _longest(len(word)), frequent)
    weights = [frequent.get(gram, 0) for gram in grams]
    best, left, end = None, 0, 0
    for right in range(1, len(grams)):
        # Grams end in the order of their starts; ``left`` is the rarest that ends before ``right``.
        while end < right and end + len(grams[end]) <= right:
            left = min(left, end, key=weights.__getitem__)
            end += 1
        if end and (best is None or weights[left] + weights[right] < best[0]):
            best = weights[left] + weights[right], left, right
    _, a, b = best
    # A letter put in before the right gram moves it; one put in later leaves the left one.
    return [f"{len(word)} {more} {i} {grams[gram]}" for more, i, gram in
            ((0, a, a), (0, b, b), (1, a, a), (1, b + 1, b))]


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all words of ``counts`` (word, n) one edit apart, both ways."""
    frequent = counts.sparkSession.sparkContext.broadcast(frequent_grams(counts))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([
                *batch.columns,
                pa.array([listed_under(w, frequent.value) for w in texts], pa.list_(pa.string())),
                pa.array([looked_up(w, frequent.value) for w in texts], pa.list_(pa.string())),
            ], ["word", "n", "listed", "sought"])

    keys = saved(counts.select("word", "n").mapInArrow(
        index, "word string, n long, listed array<string>, sought array<string>"), "keys")
    lists = keys.select(F.explode("listed").alias("key"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    met = keys.select(F.explode("sought").alias("key"), "word", "n").join(lists, "key").where(
        F.levenshtein("word", "other", 1) == 1)
    both = F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                 F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return met.select(both.alias("pair")).select("pair.*").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.

    Every step leads to a word at least ten times as frequent, so chains are short;
    each round doubles the steps taken.
    """
    links = saved(forms.select("word", F.col("form").alias("root")), "links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "links")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs`` (text, ...).

    ``n`` counts a word's occurrences and ``n_near`` the words one letter put in, left
    out or replaced apart. ``form`` is the most frequent of these (of equal ones the
    first in code-point order) if it occurs at least ten times as often, else NULL;
    ``root`` is the last word that forms lead to, or the word itself. NULL and empty
    texts have no words. Repeated rows count each time; other columns are ignored.
    """
    counts = saved(count_words(docs), "counts")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other")))
    near = saved(near_words(counts).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
                 .select("word", "n_near", (-F.col("best.less") >= MORE_FREQUENT * F.col("n")).alias("common"),
                         F.col("best.other").alias("other"), (-F.col("best.less")).alias("other_n"))
                 .select("word", "n_near", F.when(F.col("common"), F.col("other")).alias("form"),
                         F.when(F.col("common"), F.col("other_n")).alias("form_n")), "near")
    roots = _last_forms(near.where("form is not null"))
    return counts.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
