"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is connected to: (node, component).

    Each round takes the smallest label among a node's neighbours and then the label
    of that label, so long chains shrink to half at every round. Labels are written
    to the shared folder between rounds; only the number of changes reaches the driver.
    The links are written before both directions are taken, as computing them again may
    give other links that connect the same nodes.
    """
    links = materialize(links.select("a", "b"), "found-links")
    links = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("component")), "components")
    changed = 1
    while changed:
        near = (links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
                .withColumnRenamed("a", "node"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        following = materialize(lower.join(jump, "component").select("node", "old", F.least("component", "root").alias("component")),
                                "components")
        changed = following.filter("old != component").count()
        labels = following.select("node", "component")
    return labels
