"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an edge list ``(a, b)`` with the smallest node they can reach.

    Every node adopts its smallest neighbour, the edges are redrawn between the adopted
    nodes, and this repeats until no edge is left. The number of passes grows with the
    logarithm of the longest chain. Returns ``(node, component)`` for nodes with an edge.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        parent = stored(ends.groupBy(F.col("e.a").alias("node")).agg(F.min("e.b").alias("near"))
                        .select("node", F.least("node", "near").alias("parent")), "parents")
        if labels is None:
            labels = parent.select("node", F.col("parent").alias("component"))
        else:
            up = parent.select(F.col("node").alias("component"), "parent")
            labels = labels.join(up, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        labels = stored(labels, "labels")
        left = parent.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = parent.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        edges = stored(edges.join(left, "a").join(right, "b").where("pa <> pb")
                       .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
