"""Connected components of links between documents, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links(a, b)`` can reach: ``node, component``.

    Each round takes the smallest label among a node's neighbours and then the label of that label's node, so the
    number of rounds grows with the logarithm of the longest chain. Labels are stored in the shared folder after
    each round. Nodes with very many links are pre-aggregated before each shuffle.
    """
    edges = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                          .select("node", F.least("node", "near").alias("component")))
    while True:
        reached = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearest = labels.join(reached, "node").select("node", F.col("component").alias("old"),
                                                      F.least("component", "near").alias("label"))
        jumps = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        moved = checkpointed(nearest.join(jumps, "label")
                             .select("node", "old", F.least("label", "further").alias("component")))
        labels = moved.select("node", "component")
        if moved.filter("old <> component").isEmpty():
            return labels
