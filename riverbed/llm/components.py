"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import checkpoint_root


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("nearest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest id around it."""
    both = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = _nearest(both).withColumn("nearest", F.least("node", "nearest"))
    return (both.where(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("node"), F.col("nearest").alias("other")))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = _nearest(links)
    moved = (links.join(least, "node").where(F.col("other") != F.col("nearest"))
             .select(F.col("other").alias("node"), F.col("nearest").alias("other")))
    return moved.unionAll(least.select("node", F.col("nearest").alias("other"))).distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (smallest id reachable) for every node but the smallest of each component.

    Links have no direction. NULLs and links of a node with itself say nothing
    and are left out; an empty graph gives no rows. Each round is checkpointed
    in the shared folder, and rounds grow with the logarithm of the longest
    chain. Joins are between plain shuffles, so Spark may split a node with
    very many links.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    now = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    state = None
    while True:
        now = now.checkpoint()
        after = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if after == state or not after[0]:
            return now.select("node", F.col("other").alias("component"))
        state = after
        now = _small_star(_large_star(now))
