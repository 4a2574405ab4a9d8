"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.tables import written


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Link each ``v`` of every centre ``u`` to the smallest node among ``u`` and its neighbours."""
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))
    joined = links.join(smallest, "u")
    return joined.select(F.col("v").alias("a"), F.col("root").alias("b")).unionByName(
        smallest.select(F.col("u").alias("a"), F.col("root").alias("b"))
    ).where("a <> b")


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step; every edge points from a larger to a smaller node."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))
    large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return _hang_on_smallest(large.distinct()).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edge table (a, b); root is the component's smallest node.

    Each round contracts every neighbourhood to a star around its smallest
    node with aggregates and joins, and is written to shared storage, so no
    component is ever gathered in one place and lineage stays short.  Rounds
    stop when the edge set no longer changes; their number grows with the
    logarithm of the longest chain.  Self-links and repeated edges are
    allowed.  An empty edge table gives an empty result.
    """
    current = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        current = written(_round(current), "links")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
