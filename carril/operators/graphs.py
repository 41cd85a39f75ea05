"""Groups and order of the nodes of a directed graph, given as a table of edges.

Edges are rows ``source``, ``target``. Every round of a search is one join that writes its result, so
plans stay small however deep the graph is, and no node's edges are collected in one place. The joins
are merge joins: a broadcast of every round's table would add up on the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carril.session import cut_lineage, new_run_dir


def _past_sources(edges: DataFrame) -> DataFrame:
    """Edges whose source is itself a target of another edge."""
    return edges.join(edges.select(F.col("target").alias("source")).hint("merge"), "source", "left_semi")


def _between_cycles(edges: DataFrame) -> DataFrame:
    """Edges on a cycle or on a way from one cycle to another."""
    edges = cut_lineage(edges, "cycle_edges")
    left = edges.count()
    while left:
        for _ in range(2):  # both ends of the graph lose two layers a round
            edges = _past_sources(edges)
            edges = edges.join(edges.select(F.col("source").alias("target")).hint("merge"), "target", "left_semi")
        edges, before = cut_lineage(edges.select("source", "target"), "cycle_edges"), left
        left = edges.count()
        if left == before:
            break
    return edges


def _spread(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Give each ``node`` the smallest ``label`` among its own and those of all nodes that lead to it."""
    labels = cut_lineage(labels.withColumn("changed", F.col("label").isNotNull()), "labels")
    while not labels.where("changed").isEmpty():
        offers = (labels.where("changed").join(edges.hint("merge"), F.col("node") == F.col("source"))
                  .groupBy(F.col("target").alias("node")).agg(F.min("label").alias("offer")))
        labels = cut_lineage(labels.join(offers.hint("merge"), "node", "left").select(
            "node", F.least("label", "offer").alias("label"),
            F.coalesce(F.col("offer") < F.col("label"), F.col("offer").isNotNull()).alias("changed")), "labels")
    return labels.drop("changed")


def cycle_groups(edges: DataFrame) -> DataFrame:
    """Each node that lies on a cycle, with the smallest node that it reaches and is reached from.

    Every node takes the smallest node that leads to it as its colour. Those that also lead back to
    their colour are its group. Groups found are cut out, and the rest is searched again.
    """
    edges = _between_cycles(edges.where("source <> target").select("source", "target").distinct())
    found = edges.select(F.col("source").alias("node"), F.col("source").alias("group")).where("false")
    while not edges.isEmpty():
        nodes = edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()
        colours = _spread(nodes.withColumn("label", F.col("node")), edges)
        sources, targets = (colours.select(F.col("node").alias(end), F.col("label").alias(f"{end}_colour")).hint("merge") for end in ("source", "target"))
        back = cut_lineage(edges.join(sources, "source").join(targets, "target").where("source_colour = target_colour").select(
            F.col("target").alias("source"), F.col("source").alias("target")), "cycle_edges")
        own = colours.select("node", F.when(F.col("node") == F.col("label"), F.col("node")).alias("label"))
        groups = _spread(own, back).where("label is not null").select("node", F.col("label").alias("group"))
        found = cut_lineage(found.union(groups), "cycle_groups")
        for end in ("source", "target"):
            edges = edges.join(groups.select(F.col("node").alias(end)).hint("merge"), end, "left_anti")
        edges = _between_cycles(edges.select("source", "target"))
    sizes = found.groupBy("group").count().where("count > 1").select("group")
    return found.join(sizes.hint("merge"), "group", "left_semi").select("node", "group")


def order_nodes(edges: DataFrame) -> DataFrame:
    """Each ``node`` that is a target, with its ``wave``: one more than the greatest among its sources.

    Nodes without a source have wave 1 and aren't returned. The graph must have no cycle. Each round
    drops the edges whose sources have their wave; a target's last round is its own.
    """
    spark, rounds = edges.sparkSession, new_run_dir(edges.sparkSession, "waves")
    for wave in count(2):
        edges.select("source", "target").write.parquet(f"{rounds}/wave={wave}")
        edges = spark.read.schema(edges.select("source", "target").schema).parquet(f"{rounds}/wave={wave}")
        if edges.isEmpty():
            break
        edges = _past_sources(edges)
    return spark.read.parquet(rounds).groupBy(F.col("target").alias("node")).agg(F.max("wave").alias("wave"))
