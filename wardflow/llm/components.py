"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)`` but the roots; a root is its component's smallest node.

    Each turn links the larger neighbours of every node to its smallest neighbour, then the smaller
    ones, until nothing changes. The number of turns grows with the logarithm of the longest path.
    """
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = (larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least).distinct().checkpoint())
