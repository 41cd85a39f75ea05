"""Connected components of a link table, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carril.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with ``component``, the smallest node that links lead to.

    ``links`` has the columns ``a`` and ``b``. Every round turns each node's links to its
    smallest neighbour, first those from larger nodes, then those to smaller ones, until all
    links of a component lead to its smallest node. The number of rounds grows with the
    logarithm of the longest path. Links are only grouped by their minimum and joined, so a node
    with very many links needs no task of its own. An empty table gives an empty table.
    """
    stars = cut_lineage(_ordered(links), "links")
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        turned = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = turned.groupBy("a").agg(F.min("b").alias("low"))
        moved = turned.join(least, "a")
        stars = cut_lineage(_ordered(moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
                                     .union(least.select("a", F.col("low").alias("b")))), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    """Count and checksum of a link table; both stay when nothing changes any more."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
