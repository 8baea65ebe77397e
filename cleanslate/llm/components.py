"""Connected components of a graph given as edges between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanslate.llm.common import saved


def nearest(edges: DataFrame) -> DataFrame:
    """Each node `a` of directed edges with the smallest of itself and its neighbours: a, low."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """Maps every node of the edges (a, b) to the smallest node it can reach: node, root.

    Alternates two steps until nothing changes: larger neighbours, then smaller ones, are linked
    to the smallest neighbour.  The number of rounds grows with the logarithm of the longest
    path, no step gathers a node's neighbours, and edges never grow in number.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        up = (both.join(nearest(both), "a").where("b > a")
              .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a")
        edges = saved(down.select("a", F.col("low").alias("b"))
                      .union(down.where("b != low").select("b", "low")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
