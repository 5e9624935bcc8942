"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``); the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to the smallest one, then its smaller neighbours.  The edges
    shrink to stars within a number of steps that grows with the logarithm of
    the longest path.  No neighbourhood is gathered in one place: each step is
    an aggregation and a join, and its result is checkpointed."""

    def checksum(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def towards_smallest(pairs: DataFrame) -> DataFrame:
        """``pairs`` (node, other): link every other, and the node, to the smallest of them all."""
        least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        linked = pairs.join(least, "node")
        return linked.select(F.col("other").alias("a"), F.col("least").alias("b"), "node")

    current = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .filter("a != b").distinct().checkpoint())
    before = checksum(current)
    while before[0]:
        both = current.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            current.select(F.col("b").alias("node"), F.col("a").alias("other")))
        larger = towards_smallest(both).filter("a > node").select("a", "b")
        smaller = towards_smallest(larger.select(F.col("a").alias("node"), F.col("b").alias("other")))
        current = (smaller.select("a", "b").union(smaller.select(F.col("node").alias("a"), "b"))
                   .filter("a != b").distinct().checkpoint())
        after = checksum(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
