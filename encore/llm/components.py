"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of `links` (a, b long) the smallest node it can reach: (node, component).

    Alternates two steps until nothing changes: each node's larger neighbours
    move to its smallest neighbour, then its smaller ones do. The number of
    rounds grows with the logarithm of the longest path. A node's links are
    only ever aggregated and joined, never gathered, so a hub with a large
    share of all links is no single task's work. Links from a node to itself
    keep the node in the result; no links give no rows.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b >= a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a > b").union(edges.where("a = b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.greatest("b", "low").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()
