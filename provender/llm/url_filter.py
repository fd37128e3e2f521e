"""Judges urls by allow and block rules, and the rest by trust that spreads over links.

Trust starts at hosts with allowed pages and follows links forwards
(personalised PageRank); distrust starts at hosts with blocked pages and follows
links backwards, to those who link there. A host that gathers more distrust than
trust is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
STEPS = 10
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest fitting rule, or null; ``rules`` is a short list."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and the share of the source's links to other hosts that go there."""
    links = pages.select(host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    links = links.select("source", host_of(F.regexp_replace("link", "^//", "http://")).alias("target"))
    counts = links.where("source != '' AND target != '' AND source != target").groupBy("source", "target").count()
    totals = counts.groupBy("source").agg(F.sum("count").alias("total"))
    return counts.join(totals, "source").select("source", "target", (F.col("count") / F.col("total")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame, steps: int = STEPS, damping: float = DAMPING) -> DataFrame:
    """``host``, ``kind`` and ``score`` after ``steps`` rounds; what reaches a host without links ends there."""
    back = links.groupBy("target").agg(F.sum("share").alias("total"))
    back = links.join(back, "target").select(F.col("target").alias("host"), F.lit("block").alias("kind"), F.col("source").alias("to"), (F.col("share") / F.col("total")).alias("share"))
    paths = links.select(F.col("source").alias("host"), F.lit("allow").alias("kind"), F.col("target").alias("to"), "share").union(back).checkpoint()
    start = seeds.withColumn("score", F.col("score") * (1 - damping))
    scores = seeds
    for step in range(steps):
        moved = scores.join(paths, ["host", "kind"]).select(F.col("to").alias("host"), "kind", (F.col("score") * F.col("share") * damping).alias("score"))
        scores = start.union(moved).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if step % 5 == 4:
            scores = scores.checkpoint()
    return scores


def judge_pages(pages: DataFrame, rules: list[Rule], key: str = "page_id") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    A page without a fitting rule gets its host's verdict; hosts that gather
    neither trust nor distrust, and urls without a host, are allowed. Repeated
    rows are each judged.
    """
    url = F.col("url")
    parsed = pages.select(F.col(key), host_of(url).alias("host"), path_of(url).alias("path"))
    parsed = parsed.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    seeds = parsed.where("found IS NOT NULL").groupBy("host", F.col("found.verdict").alias("kind")).count()
    totals = seeds.groupBy("kind").agg(F.sum("count").alias("total"))
    seeds = seeds.join(totals, "kind").select("host", "kind", (F.col("count") / F.col("total")).alias("score")).checkpoint()
    scores = spread(seeds, host_links(pages))
    balance = F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(-F.col("score")))
    blocked = scores.groupBy("host").agg(balance.alias("balance")).where("balance > 0").select("host", F.lit("block").alias("by_links"))
    return parsed.join(blocked, "host", "left").select(
        key, "host", "path", "found.rule", F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict"))
