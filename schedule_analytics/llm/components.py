"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps find the least neighbour of each node in a partial aggregation and
join it back to the edges, so the neighbours of a node never meet in one place
and the runtime can split a hot node's part of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedule_analytics.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them; every edge has a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    smaller = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.withColumnRenamed("least", "b"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either has one edge to its root or is a root itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where(F.col("up") + F.col("down") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as edges (a, b) of one orderable type.

    Returns (node, root) for every node on an edge between different nodes; the
    root is the least node of the component. Repeated edges, loops and edges
    with a null end change nothing. Each round is a reliable checkpoint.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        stars = cut_lineage(_small_star(_large_star(stars)).distinct())
        if _all_stars(stars):
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
