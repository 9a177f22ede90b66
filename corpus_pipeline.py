"""The corpus pipeline: from raw documents to a mix for training.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and
returns what it keeps of ``docs``; all but the last keep the columns of
``documents``. ``run`` writes each result before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.decontamination import find_items
from stayledger.llm.mixing import mix_sources
from stayledger.llm.near_duplicates import near_duplicate_groups
from stayledger.llm.substrings import remove_repeats
from stayledger.llm.tables import read, saved
from stayledger.llm.toxicity import toxicity_scores

#: Documents that score as high as this are rejected.
TOXIC = 0.3
#: Jaccard similarity of word shingles from which documents are near-duplicates.
SIMILAR = 0.8


#: The columns that stages read; all others are carried along unseen.
READ = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a new doc_id for all but one of the different texts that share one.

    New ids lie above 2**62, so that a given id comes first.
    """
    text = F.xxhash64("text")
    shared = saved(
        docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("shared"))
        .agg(F.min(text).alias("first"), F.max(text).alias("last")).where("first < last").drop("last"), "shared_ids")
    new = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    return docs.join(shared, F.col("doc_id") == F.col("shared"), "left").withColumn(
        "doc_id", F.when(text != F.col("first"), new).otherwise(F.col("doc_id"))).drop("shared", "first")


def whole_rows(stage: Stage) -> Stage:
    """Let a stage tell apart different texts under one doc_id, and return all other columns as they were.

    A column that the stage adds gets underscores where its name is taken.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        carried = [c for c in docs.columns if c not in READ[1:]]
        packed = docs.select(*READ, F.struct(*(F.col(f"`{c}`") for c in carried)).alias("carried"))
        left = stage(spark, _with_own_ids(packed), data_dir)
        taken = {c.lower() for c in docs.columns}
        added = []
        for name in left.columns:
            if name not in packed.columns:
                free = name
                while free.lower() in taken:
                    free += "_"
                added.append(F.col(name).alias(free))
        return left.select(*(F.col("carried")[c].alias(c) if c in carried else F.col(c) for c in docs.columns), *added)

    return run_stage


@whole_rows
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not look toxic to a classifier trained on the labelled ones."""
    scored = toxicity_scores(docs, read(spark, data_dir, "labels"))
    return scored.where(F.col("score") < TOXIC).select(*docs.columns)


@whole_rows
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Of rows with equal doc_id and text one stays. Documents without words are no duplicates of each
    other, and rows with a NULL doc_id all stay.
    """
    kept = near_duplicate_groups(docs, SIMILAR).where("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))


@whole_rows
def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of 20 words or more that occur earlier.

    Texts without such a passage stay as they are, and others keep their line breaks;
    ``n_chars`` follows the text.
    """
    left = remove_repeats(docs, layout=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        .cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@whole_rows
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any window of a benchmark item."""
    found = find_items(docs, read(spark, data_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


@whole_rows
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with ``repeats``: how often each goes into it."""
    # Rows are told apart by their content, whatever their ids are.
    rows = docs.withColumn("row", F.xxhash64("doc_id", "source", "text"))
    taken = (
        mix_sources(rows.select(F.col("row").alias("doc_id"), "source", "text")).where("taken > 0")
        .groupBy(F.col("doc_id").alias("row")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("repeats")))
    return rows.join(taken, "row").select(*docs.columns, "repeats")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
