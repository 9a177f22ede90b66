"""Corpus jobs over a folder of tables: each reads its tables and runs one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.byte_pairs import decode, encode, read_ranks
from stayledger.llm.decontamination import find_items
from stayledger.llm.fingerprints import as_text, hashes, likeness, winnow, with_next
from stayledger.llm.licences import scan_licences
from stayledger.llm.main_text import extract_main_text
from stayledger.llm.mixing import mix_sources
from stayledger.llm.near_duplicates import near_duplicate_groups
from stayledger.llm.quality import quality_scores
from stayledger.llm.substrings import remove_repeats
from stayledger.llm.tables import read
from stayledger.llm.toxicity import toxicity_scores
from stayledger.llm.url_filter import judge_urls


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group to keep."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), threshold=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3, ... takes."""
    return mix_sources(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items."""
    found = find_items(read(spark, data_dir, "documents").select("doc_id", "text"),
                       read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited copy of it.

    The edited copy has its second half replaced by the start of the next
    document. How alike the fingerprints are shows what an edit leaves of them.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = (
        with_next(read(spark, data_dir, "documents"), "own", lambda df: winnow(df, "text", "own"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", F.concat(
            F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
            F.substring("next_text", F.lit(1), half)))
        .withColumn("own_set", hashes(F.col("own")))
        .withColumn("edited_sha256", F.sha2("edited", 256)))
    changed = winnow(texts, "edited", "changed")
    return changed.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own_set"), hashes(F.col("changed"))).alias("near_edited"),
        likeness(F.col("own_set"), hashes(F.col("next_own"))).alias("near_next"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    left = remove_repeats(read(spark, data_dir, "documents"), ["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document, and the one that matches best."""
    return scan_licences(read(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to block or allow the URL of every page."""
    return judge_urls(read(spark, data_dir, "pages"))


def _held_out() -> Column:
    """A fixed quarter of the documents, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _scores(spark: SparkSession, data_dir: str, score, threshold: float) -> DataFrame:
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, read(spark, data_dir, "labels").where(~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from three quarters of the labels."""
    return _scores(spark, data_dir, toxicity_scores, 0.3)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt from three quarters of the labels."""
    return _scores(spark, data_dir, quality_scores, 0.7)


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of its ids and of the text decoded from them.

    ``rank_file`` defaults to the English byte-level vocabulary in the folder ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = decode(encode(read(spark, data_dir, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
