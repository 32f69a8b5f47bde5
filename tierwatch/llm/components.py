"""Connected components of a link table, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tierwatch.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): component is the smallest node reachable.

    Each round a node takes the smallest label among its neighbours, then the
    label of its label, so labels travel twice as far every round. Rounds end
    when no label changes. Each round's labels are checkpointed, so nothing
    but a count reaches the driver and a lost executor costs one round.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(both.where("a <> b").distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        offered = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("label").alias("offer"))
        nearer = labels.join(offered, labels.node == offered.a).select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("near")
        )
        over = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        moved = materialize(
            nearer.join(over, "near", "left").select("node", "old", F.least("near", "far").alias("label"))
        )
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
