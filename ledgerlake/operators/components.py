"""Connected components of graphs held as DataFrames.

Components are found by alternating large-star and small-star steps: a node's
neighbours are re-hung on the smallest one, first the larger neighbours, then
the smaller ones.  A chain of n nodes collapses in about log n rounds, where
plain label propagation would need n.  Each round is written to the session's
shared folder, which cuts the lineage, so a lost executor costs one round at
most.  Nothing is collected but one row of counts per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import written


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component_id`` for every node of ``edges``; the id is the smallest node reachable.

    Both columns must have the same ordered type.  Edges have no direction;
    repeated edges and loops are allowed, edges with a null end are ignored.
    The loop runs until nothing changes, however large the diameter.
    """
    a, b = F.col(f"`{left}`"), F.col(f"`{right}`")
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a.isNull() | b.isNull()).alias("open"))
    ends = written(ends.filter(~F.col("open")).select("u", "v").distinct(), "edges")
    nodes = ends.select(F.col("u").alias("node")).union(ends.select("v")).distinct()
    stars = ends.filter("u != v")
    state = _state(stars)
    while True:
        stars = written(_small_star(_large_star(stars)).distinct(), "stars")
        before, state = state, _state(stars)
        if state == before:
            break
    hung = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.join(hung, "node", "left").select("node", F.coalesce("root", "node").alias("component_id"))


def _state(stars: DataFrame) -> tuple:
    """Count and checksums of the edges; equal before and after a round only when nothing moved."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node among its neighbours and itself."""
    both = stars.union(stars.select("v", "u").toDF("u", "v"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    lowest = stars.groupBy("u").agg(F.min("v").alias("m"))
    rest = stars.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.union(lowest.select("u", F.col("m").alias("v")))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the smallest left node of its component.

    The left nodes that share a right node are hung on the smallest of them,
    which leaves an ordinary graph of left nodes.  Returns ``left,
    component_id``; :func:`right_labels` gives the matching frame for right nodes.
    """
    pairs = written(edges.select(left, right).distinct(), "pairs")
    lowest = pairs.groupBy(right).agg(F.min(left).alias("lowest"))
    hung = pairs.join(lowest, right).select(left, "lowest")
    return connected_components(hung, left, "lowest").withColumnRenamed("node", left)


def right_labels(edges: DataFrame, left_labels: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every right node: the label of any of its left neighbours."""
    e = edges.select(left, right).distinct()
    return e.join(left_labels, left).groupBy(right).agg(F.min("component_id").alias("component_id"))
