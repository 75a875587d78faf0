"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is joined to, for every linked id.

    ``links`` has two id columns; direction, repeats and links to oneself don't
    matter. In each round a node takes the smallest component among its neighbours,
    then that component's own. The second step doubles the distance covered, so a
    chain takes logarithmically many rounds. Each round is checkpointed.
    """
    a, b = links.columns
    both = stored(links.select(F.col(a).alias("id"), F.col(b).alias("other"))
                  .union(links.select(F.col(b), F.col(a))).distinct())
    labels = stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")))
    while True:
        near = (both.join(labels.toDF("other", "near"), "other")
                .groupBy("id").agg(F.min("near").alias("near")))
        nearer = labels.join(near, "id").select(
            "id", "component", F.least("component", "near").alias("near"))
        over = labels.toDF("near", "over")
        after = stored(nearer.join(over, "near").select(
            "id", F.least("near", "over").alias("component"),
            (F.least("near", "over") != F.col("component")).alias("moved")))
        labels = after.select("id", "component")
        if after.where("moved").isEmpty():
            return labels
