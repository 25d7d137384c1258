"""Connected components of a link table, computed by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.session import cut_lineage

# Rows up to this number are broadcast (16 bytes each, so at most 32 MB); larger tables are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def small_side(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` with a broadcast hint if there are at most ``most`` of them.

    Only for narrow rows of fixed width that are already stored, as they are counted.
    """
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: hang neighbours (the larger or the smaller ones) on the least neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an undirected link table.

    A component is named by its smallest node. Alternating "large star" and
    "small star" steps rewrite the links until all nodes hang on the smallest
    node of their component, which takes a number of steps logarithmic in the
    component's size. Minimum and join replace any per-node list, so a node
    with very many links needs no memory; each step is stored in the shared
    checkpoint folder. Null ends and self links add nothing, except that a self
    link lists its node.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    edges = cut_lineage(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges, before = edges.where("a > b"), None
    while True:
        edges = cut_lineage(_contract(_contract(edges, larger=True), larger=False))
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
