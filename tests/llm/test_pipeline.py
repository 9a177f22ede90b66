"""The corpus pipeline keeps what it has no reason to drop."""

from __future__ import annotations

import random

import corpus_pipeline
from stayledger.llm.tables import saved

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score string, n_words string, row string, Repeats string")


def test_extra_columns_shared_ids_and_line_breaks_stay(spark, tmp_path):
    rng = random.Random(6)

    def prose(n: int) -> str:
        return "\n".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(8)) for _ in range(n))

    passage = prose(5)
    texts = [(1, prose(6)), (2, prose(7)), (2, prose(9)), (3, f"{prose(4)}\n{passage}\n{prose(3)}"),
             (4, first := prose(6)), (4, f"{first}\n\n{passage}\n{(last := prose(8))}"), (5, None)]
    rows = [(i, t, "en", "a", len(t or ""), f"s{k}", f"n{k}", f"r{k}", f"t{k}") for k, (i, t) in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame([(100 + i, i % 2, i % 2) for i in range(4)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", "an item that no text holds at all " * 3)], "item_id string, text string"
                          ).write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    left = {r.score: r for r in docs.collect()}
    assert set(left) == {r[5] for r in rows}
    for given in rows:
        row = left[given[5]]
        assert (row.doc_id, *row[5:]) == (given[0], *given[5:])
        if given[5] not in ("s3", "s4", "s5"):
            assert row.text == given[1]
    # The later of the two texts with the passage lost it, and nothing else but what it repeats.
    cut = [k for k in ("s3", "s5") if passage not in left[k].text]
    assert len(cut) == 1 and all("\n" in left[k].text and "w" in left[k].text for k in cut)
    assert last in left["s5"].text and left["s5"].n_chars == len(left["s5"].text)
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == [*docs.columns, "repeats_"] and mixed.count()
