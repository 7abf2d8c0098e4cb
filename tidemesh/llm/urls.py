"""Allow or block URLs by host and path rules.

A rule names a host, which stands for all its subdomains too, and the start of
a path.  Each URL is expanded into every host suffix joined with every path
beginning that some rule could name.  The expressions meet the rules on a short
prefix of their SHA-256 digest, full digests confirm the match, and the longest
rule decides.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the standard list: host, path, verdict.
STANDARD_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Hexadecimal digits of the digest on which URLs and rules meet.
SHORT = 8


def url_host(url: str | Column) -> Column:
    """Host between the first `://` and the next `/`, `?` or `#`, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every page's url: page_id, host, path, rule, verdict.

    ``pages``: page_id, url; ``rules``: host, path, verdict (`allow` or `block`).
    One row per input row, repeated rows included.  A rule fits if its host is
    the URL's or a parent of it and the URL's path starts with its path.  The
    rule with the longest host and path together wins; of equally long ones the
    one with the longer host, of equal rules `block`.  Where none fits, ``rule``
    is null and the verdict is ``otherwise``.  Rules with a null are left out.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"),
        "host",
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        F.col("verdict").alias("ruled"),
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"),
    )
    # At most one number for each path length in use, so no more than a URL is long.
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())
    # No host suffix with more labels than the longest rule's host can match.
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.", -1)))).first()[0] or 1
    urls = (
        pages.groupBy("page_id", "url")
        .agg(F.count("*").alias("copies"))
        .select("page_id", "url", "copies", url_host("url").alias("host"), url_path("url").alias("path"))
    )
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(
        F.sequence(F.greatest(F.size(labels) - deepest + 1, F.lit(1)), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    beginnings = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring("path", F.lit(1), n),
    )
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(beginnings, lambda p: F.concat(s, p))))
    short = F.substring("digest", 1, SHORT)
    expanded = urls.select("*", F.explode_outer(expressions).alias("expression")).withColumn(
        "digest", F.sha2("expression", 256)
    )
    rank = F.struct(
        F.length("rule").alias("length"), "host_length", (F.col("ruled") == "block").alias("blocks"), "rule", "ruled"
    )
    # Few rules share a prefix by chance; the full digests tell them apart after the join.
    met = expanded.join(rules.drop("host"), short == F.substring("rule_digest", 1, SHORT), "left")
    return (
        met.groupBy("page_id", "url", "copies", "host", "path")
        .agg(F.max(F.when(F.col("digest") == F.col("rule_digest"), rank)).alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.ruled", F.lit(otherwise)).alias("verdict"),
            F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"),
        )
        .drop("copy")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every url of the pages table by the standard rules."""
    rules = spark.createDataFrame(STANDARD_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(os.path.join(data_dir, "pages.parquet")), rules)
