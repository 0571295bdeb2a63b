"""Connected components of a graph of links, by alternating star steps (joins and grouped minima only)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import saved


def _with_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with the least of each node's others.  Joined back, so Spark can split hubs."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (node, other: long) to one row per linked node: (node, component), the component's least node.

    Direction and repeated links do not matter; links of a node to itself and links with a null are left out.
    """
    edges = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    edges, before = saved(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("component"))
        before = state
        # Each node hands its least neighbour (or itself) to its greater neighbours...
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        handed = _with_least(both).where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        # ...and then links itself and its lesser neighbours to the least of them.
        lesser = _with_least(handed)
        edges = saved(lesser.select("node", F.col("least").alias("other")).unionByName(
            lesser.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        ).distinct(), "links")
