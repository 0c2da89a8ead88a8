"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b): node and component, its smallest node.

    Alternates two steps that hang each node's larger, then its smaller,
    neighbours on the smallest one, until only stars are left.  The number of
    rounds grows with the logarithm of the largest component's size.  Each round
    is written to the checkpoint folder, so lost executors cost one round.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = materialize(pairs), None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum("b"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        before = state
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        pairs = materialize(small.where("a <> b").distinct())
