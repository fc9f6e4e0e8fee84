"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node ``a`` or ``b`` can reach, as ``node`` and ``component``.

    Alternates two steps until only stars around smallest nodes are left: every
    node links its larger neighbours, then its smaller ones, to the smallest node
    it knows.  The number of rounds grows with the logarithm of the longest
    chain, and there are never more links than at the start.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    while True:
        ends = edges.select(F.explode(F.array("a", "b")).alias("node"), "b")
        nodes = ends.groupBy("node").agg(F.min("b").alias("component"), F.max("b").alias("high")).checkpoint()
        if nodes.where("component != high").isEmpty():
            return nodes.select("node", "component")
        edges = edges.join(nodes.select(F.col("node").alias("b"), "component"), "b").select("a", F.col("component").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        other = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        edges = edges.join(least, "a").select(other.alias("a"), F.col("m").alias("b")).checkpoint()
