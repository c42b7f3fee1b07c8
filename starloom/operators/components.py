"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named after its
    smallest node.

    Nodes take the smallest label among their neighbours and then the label of that label, so
    the number of passes grows with the logarithm of the longest path. Labels stay in Spark;
    each pass is written to the checkpoint folder.
    """
    both = cut_lineage(edges.where("a <> b").select("a", "b")
                       .union(edges.where("a <> b").select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node"))
                         .agg(F.min("b").alias("near"))
                         .select("node", F.least("node", "near").alias("component")))
    while True:
        nearest = (both.join(labels, both.b == labels.node)
                   .groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(nearest, labels.node == nearest.a)
                 .select("node", F.col("component").alias("before"),
                         F.least("component", "near").alias("component")))
        of_label = labels.select(F.col("node").alias("label"), F.col("component").alias("above"))
        following = cut_lineage(
            lower.join(of_label, lower.component == of_label.label, "left")
            .select("node", "before", F.least("component", "above").alias("component")))
        changed = following.where("component <> before").limit(1).count()
        labels = following.select("node", "component")
        if not changed:
            return labels
