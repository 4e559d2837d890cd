"""Connected components of large graphs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgate.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in edges (a, b).

    Each round maps every node to the smallest of itself and its neighbours and contracts the graph
    by that map, until no edge is left. Stars vanish in one round, chains shrink by half or more.
    """
    maps = []
    edges = edges.where("a != b").select("a", "b")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
        nearest = stored(nearest.select("node", F.least("node", "next").alias("next")), "component-maps")
        maps.append(nearest)
        for end in ("a", "b"):
            edges = edges.join(nearest, edges[end] == nearest["node"]).drop("node", end).withColumnRenamed("next", end)
        edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "component-edges")
    if not maps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(found: DataFrame, later: DataFrame) -> DataFrame:
        later = later.select(F.col("node").alias("_node"), F.col("next").alias("_next"))
        moved = found.join(later, found["next"] == later["_node"], "left")
        return moved.select("node", F.coalesce("_next", "next").alias("next"))

    return reduce(follow, maps).select("node", F.col("next").alias("component"))
