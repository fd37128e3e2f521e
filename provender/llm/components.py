"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node with an edge.

    ``edges`` holds two long columns. Alternating large-star and small-star
    steps hook nodes to ever smaller neighbours until only stars are left; no
    step gathers a node's neighbours in one place. Each step is checkpointed, so
    a lost executor costs one step at most.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct().checkpoint()
    seen = None
    while seen != (seen := _state(edges)):
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.union(edges.select("root", "root").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hook every larger neighbour to the smallest node in the neighbourhood."""
    both = edges.union(edges.select("root", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
    return both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hook a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    hooked = edges.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return hooked.union(least).distinct()
