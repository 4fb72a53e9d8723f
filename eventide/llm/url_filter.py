"""Judge URLs against host-and-path rules.

Every URL is expanded into the host suffixes and path prefixes that some rule
could name, and the expansions meet the rules in an equi-join on a short hash
prefix.  Full digests then confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hex digits of the digest that the join compares.
HASH_PREFIX = 8


def url_host(url: str | Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _labels(host: str) -> Column:
    return F.length(host) - F.length(F.translate(host, ".", "")) + F.lit(1)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", default: str = "allow") -> DataFrame:
    """Verdict of the longest fitting rule for every row: id, host, path, rule, verdict.

    A rule fits its host and all subdomains when the URL's path starts with
    the rule's path.  Of several that fit, the longest host plus path wins,
    then the longer host, then ``block``.  URLs that no rule fits, null URLs
    and URLs without ``://`` (host and path are then empty) get ``default``
    and a null rule.  ``rules`` has the columns verdict, host and path; rows with a null part are ignored; repeated rows are
    each judged.  ``id_col`` may repeat or be null.
    """
    pages = pages.select(
        F.col(id_col).alias("id"),
        F.coalesce(url_host("url"), F.lit("")).alias("host"),
        F.coalesce(url_path("url"), F.lit("")).alias("path"),
    )
    rules = (
        rules.select("verdict", F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
        .dropna()
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("digest", F.sha2("rule", 256))
        .withColumn("short", F.substring("digest", 1, HASH_PREFIX))
    )
    # Only suffixes and prefixes as long as some rule's can match; there are at
    # most as many shapes as a URL has labels times characters.
    shapes = rules.select(_labels("rule_host").alias("labels"), F.length("rule_path").alias("chars")).distinct().collect()
    wanted = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars")) for s in shapes])
    wanted = wanted.cast("array<struct<labels:int,chars:int>>")

    # A URL that fills a third of the table is judged once.
    urls = pages.select("host", "path").distinct()
    expanded = (
        urls.withColumn("shape", F.explode(wanted))
        .where((F.col("shape.labels") <= _labels("host")) & (F.col("shape.chars") <= F.length("path")))
        .withColumn("suffix", F.expr("substring_index(host, '.', -shape.labels)"))
        .withColumn("digest_seen", F.sha2(F.concat("suffix", F.expr("left(path, shape.chars)")), 256))
    )
    hits = expanded.join(
        rules, (F.substring("digest_seen", 1, HASH_PREFIX) == F.col("short"))
    ).where(
        # A path starts with a slash and a host has none, so the joined text is unambiguous.
        (F.col("digest_seen") == F.col("digest")) & (F.col("suffix") == F.col("rule_host"))
    )
    longest = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == "block", "rule", "verdict")
    judged = hits.groupBy("host", "path").agg(F.max(longest).alias("best"))
    judged = written(judged.select("host", "path", "best.rule", "best.verdict"), "url-verdicts")
    return pages.join(judged, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
