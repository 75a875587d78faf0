"""Transitive closure of a place hierarchy by breadth-first expansion.

Each round joins the current frontier to the edge list (a distributed
shuffle join), drops places already reached, and checkpoints the new
frontier to the shared checkpoint folder. Checkpointing keeps every round's
lineage one step deep, so a lost executor recomputes one round, not all of
them. The driver only loops over rounds; the number of rounds is the depth
of the hierarchy, and a cycle ends the loop because a place is reached once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import shared_folder


def reachable_from(edges: DataFrame, root: str, parent: str = "geo_id",
                   child: str = "related_geo_id", max_depth: int | None = None) -> DataFrame:
    """Every place reachable from ``root`` over ``parent -> child`` edges, root excluded,
    with ``depth``: the fewest edges on any path (1 for direct children)."""
    shared_folder(edges.sparkSession)
    links = (edges.select(F.col(parent).alias("parent"), F.col(child).alias("node"))
             .where(F.col("parent").isNotNull() & F.col("node").isNotNull())
             .distinct()
             .checkpoint())
    frontier = (links.where(F.col("parent") == F.lit(root))
                .select("node").where(F.col("node") != F.lit(root)).distinct()
                .withColumn("depth", F.lit(1).cast("bigint"))
                .checkpoint())
    reached = frontier
    depth = 1
    while not frontier.isEmpty() and (max_depth is None or depth < max_depth):
        depth += 1
        frontier = (frontier.select(F.col("node").alias("parent"))
                    .join(links, "parent")
                    .select("node")
                    .where(F.col("node") != F.lit(root))
                    .distinct()
                    .join(reached.select("node"), "node", "left_anti")
                    .withColumn("depth", F.lit(depth).cast("bigint"))
                    .checkpoint())
        reached = reached.unionByName(frontier)
    return reached.select("node", "depth")
