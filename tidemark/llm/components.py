"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach.

    Returns (node, component), without nodes that have no link to another one.
    Each round points all neighbours of a node at the smallest of them (large
    star), then all smaller neighbours of a node at the smallest (small star),
    until every link points at a component's smallest node; the number of
    rounds grows with the logarithm of a component's size.  A hot node is only
    ever aggregated with ``min``, and every round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lower, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lower.select("a", F.col("m").alias("b"))).distinct())
        after = small.checkpoint()
        moved = after.join(edges, ["a", "b"], "left_anti").limit(1).count()
        shrunk = not moved and after.count() != edges.count()
        edges = after
        if not moved and not shrunk:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
