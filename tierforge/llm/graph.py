"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.llm.common import stored


def are_stars(edges: DataFrame) -> bool:
    """Whether every node of distinct ``edges`` (a, b), a > b, is a centre or hangs on one centre only."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).union(edges.select("b", F.lit(0)))
    per_node = ends.groupBy("node").agg(F.sum("hangs").alias("centres"), F.min("hangs").alias("hangs_only"))
    return per_node.where("centres > 1 or (centres = 1 and hangs_only = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reached.

    Each round hangs all larger neighbours of a node on its smallest one, then all smaller
    neighbours and the node itself (large-star, small-star). Stars remain after a number of rounds
    that grows with the logarithm of the longest chain. Minima are taken before rows move, so a
    node with very many links is no burden for one task. An empty table gives no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Here a > b always, so a's smaller neighbours are its rows.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        edges = stored(small, "links")
        if are_stars(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
