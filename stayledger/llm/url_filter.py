"""URL filters: host and path rules, and boosted trees for what no rule decides.

The URLs that rules decide are labelled examples. Gradient-boosted trees learn
from lexical features of these how blocked URLs look and judge the others.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.tables import saved

#: (verdict, rule): a rule is a host and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Labelled URLs that the trees learn from, at most.
SAMPLE_ROWS = 20_000
FEATURES = ("length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "host_parts", "is_https", "suffix_pages", "suffix_blocked", "domain_pages", "domain_blocked")


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): the host A-Z lower-cased; both empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, capitals, small), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is the URL's or above it and whose path starts the URL's."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the features that need nothing but the URL."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    length = F.char_length(url)
    # Each distinct letter's share of the URL, from what is left without it.
    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    shares = F.transform(letters, lambda c: (length - F.char_length(F.replace(url, c, F.lit("")))) / length)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return (
        urls.withColumn("shares", shares)
        .withColumn("length", length)
        .withColumn("host_length", F.char_length("host"))
        .withColumn("depth", F.regexp_count("path", F.lit("/[^/]")))
        .withColumn("digit_ratio", F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)))
        .withColumn("entropy", -F.aggregate("shares", F.lit(0.0), lambda a, p: a + p * F.log2(p)))
        .withColumn("parameters", F.regexp_count(query, F.lit("[^&]+")))
        .withColumn("hyphens", F.regexp_count("host", F.lit("-")))
        .withColumn("host_parts", F.regexp_count("host", F.lit(r"[^.]+")))
        .withColumn("is_https", url.startswith("https").cast("int"))
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("domain", F.substring_index("host", ".", -2))
        .drop("shares"))


def _suffix_statistics(urls: DataFrame) -> DataFrame:
    """How many pages each host suffix and domain has, and what share of the labelled ones is blocked.

    Shares are drawn towards one half for suffixes with few labels.
    """
    for name in ("domain", "suffix"):
        counts = urls.groupBy(name).agg(
            F.log1p(F.count("*")).alias(f"{name}_pages"),
            ((F.coalesce(F.sum("label"), F.lit(0.0)) + 1) / (F.count("label") + 2)).alias(f"{name}_blocked"))
        urls = urls.join(counts, name)
    return urls


def judge_urls(pages: DataFrame, rules=RULES, rows: int = SAMPLE_ROWS, seed: int = 1) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url, ...).

    The longest fitting rule gives the verdict, else the trees do. NULL URLs and
    those without ``://`` have an empty host and path, fit no rule and are judged
    like others. If the rules decide no URL, or all alike, the rest is allowed.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", F.col("url").cast("string"), host.alias("host"), path.alias("path"))
    ruled = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "*", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled"),
        (F.col("found.verdict") == "block").cast("double").alias("label")).drop("found")
    # Equal URLs are judged once; their number does not matter to the trees.
    features = saved(
        _suffix_statistics(lexical_features(ruled.select("url", "host", "path", "label").distinct()))
        .select("url", "label", *(F.col(c).cast("double") for c in FEATURES)), "url_features")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    sample = saved(
        features.where("label is not null").orderBy(F.xxhash64("url"), "url").limit(rows), "url_sample")
    if sample.select("label").distinct().count() < 2:
        judged = features.select("url", F.lit(0.0).alias("prediction"))
    else:
        trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=seed)
        judged = trees.fit(vectors.transform(sample)).transform(
            vectors.transform(features.where("label is null"))).select("url", "prediction")
    judged = judged.withColumnRenamed("url", "judged_url")
    return (
        ruled.join(judged, F.col("ruled").isNull() & F.col("url").eqNullSafe(F.col("judged_url")), "left")
        .select("page_id", "host", "path", "rule", F.coalesce(
            "ruled", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict")))
