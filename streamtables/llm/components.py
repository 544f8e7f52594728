"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: A task takes so many edges.
EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it can reach, of every node of edges (a, b) that has a neighbour.

    Large-star and small-star steps in turn, until nothing changes: each step ties
    neighbours to the smallest node around, so long chains fold up in few rounds and
    no task ever holds all neighbours of a node.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        # Few edges need few tasks, however many partitions a shuffle has.
        tasks = 1 + state[0] // EDGES
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select("b", "least").union(least)
        edges = small.toDF("a", "b").distinct().coalesce(tasks).checkpoint()
