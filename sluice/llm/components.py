"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b`` longs); a component's id is its least node.

    In each step a node takes the least label among itself and its neighbours, and then the label of
    that label, so the number of steps grows with the logarithm of the longest path. Each step's labels
    are kept in the shared folder. Hot nodes meet only joins and sums that Spark can split.
    """
    both = materialise(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct())
    labels = materialise(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")))
    while True:
        near = (both.join(labels.withColumnsRenamed({"node": "b"}), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near")))
        stepped = labels.join(near, "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new"))
        onward = labels.select(F.col("node").alias("_new"), F.col("component").alias("_onward"))
        stepped = materialise(stepped.join(onward, "_new", "left").select(
            "node", F.least("_new", "_onward").alias("component"), "_old"))
        labels = stepped.select("node", "component")
        if stepped.filter("component <> _old").isEmpty():
            return labels
