"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    Each round takes the smallest component among a node's neighbours and then
    the component of that component, so long chains shorten geometrically.
    Labels are checkpointed in the shared folder each round; only the number of
    changed labels passes through the driver.
    """
    checkpoint_root(links.sparkSession)
    both = (links.select(F.col(a).alias("node"), F.col(b).alias("other"))
            .unionByName(links.select(F.col(b).alias("node"), F.col(a).alias("other"))).distinct().checkpoint())
    labels = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        onward = labels.select(F.col("node").alias("low"), F.col("component").alias("onward"))
        moved = lower.join(onward, "low").select("node", "component", "onward").checkpoint()
        if moved.where(F.col("onward") != F.col("component")).isEmpty():
            return labels
        labels = moved.select("node", F.col("onward").alias("component"))
