"""Connected components of a graph given as a table of edges.

Every round pulls each node's neighbours to the smallest node among them, first the larger
neighbours and then the smaller ones (the large-star and small-star steps of Kiveris et
al., 2014). Paths shrink by about half each time, so a chain needs a number of rounds that
grows with the logarithm of its length. Rounds are joins and grouped minimums whose result
is checkpointed; no component ever reaches the driver or a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.session import checkpoint_dir


def _pull(edges: DataFrame, larger: bool) -> DataFrame:
    """Ties the larger (or the smaller) neighbours of each node to the smallest of them all."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.filter("b < a")
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    pulled = near.join(lowest, "a")
    if larger:
        return pulled.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = lowest.select("a", F.col("low").alias("b"))
    return pulled.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, component) for all nodes of ``edges`` (a, b); a component is named by
    its smallest node. Edges with a null end, loops and repeated edges make no difference,
    but a node that has only such edges is not returned."""
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").filter("a <> b").distinct().checkpoint()
    state = None
    while True:
        edges = _pull(_pull(edges, larger=True).checkpoint(), larger=False).checkpoint()
        # The edge set as a whole stays the same only once every node points at its component.
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
