"""Search through lineage metadata that the user supplies as a table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carril.session import cut_lineage


def lineage_closure(relations: DataFrame, seeds: DataFrame, max_depth: int | None = None,
                    relation_type: str = "data_flow") -> DataFrame:
    """Every object reachable from the seeds against the data flow (what they read from,
    directly or not), with its minimum depth.

    ``relations`` rows (object_id, related_id) say that ``object_id`` feeds ``related_id``.
    Each round joins the frontier with the edges and drops nodes already visited (an anti
    join), so cycles end; the loop stops when the frontier is empty, or at ``max_depth`` if one is given.
    The edges are written once and the frontier each round, so the plan does not grow with the
    depth. The joins are merge joins: a broadcast in every round would add up on the driver.
    """
    edges = (relations.where(F.col("relation_type") == relation_type)
             .select(F.col("related_id").alias("__to"), F.col("object_id").alias("__from"))
             .where(F.col("__to") != F.col("__from")).distinct())
    edges = cut_lineage(edges, "lineage_edges").hint("merge")
    frontier = seeds.select(F.col("object_id").alias("object_id")).distinct().withColumn(
        "depth", F.lit(0))
    visited = frontier
    for depth in count(1) if max_depth is None else range(1, max_depth + 1):
        step = (frontier.join(edges, frontier["object_id"] == edges["__to"], "inner")
                .select(F.col("__from").alias("object_id")).distinct()
                .join(visited.select("object_id").hint("merge"), "object_id", "left_anti")
                .withColumn("depth", F.lit(depth)))
        step = cut_lineage(step, "lineage_frontier")
        if step.isEmpty():
            break
        visited = cut_lineage(visited.unionByName(step), "lineage_visited")
        frontier = step
    return visited.where(F.col("depth") > 0)
