"""Comparing stored snapshots by checksums of key ranges, reading only the ranges that differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.operators.history import diff_by_hash


def write_with_checksums(rows: DataFrame, path: str, key: str, tracked: Sequence[str], range_size: int) -> None:
    """Store a snapshot by ranges of ``range_size`` keys, with one checksum for each range.

    ``key`` is a whole number, unique and never NULL. A checksum adds up a hash of every row's key and
    ``tracked`` columns, so it doesn't depend on the order of rows.
    """
    ranged = rows.withColumn("key_range", F.floor(F.col(key) / range_size))
    ranged.repartition("key_range").write.partitionBy("key_range").parquet(f"{path}/rows")
    sums = rows.sparkSession.read.parquet(f"{path}/rows").groupBy("key_range").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(key, *tracked).cast("decimal(38,0)")).alias("checksum"))
    sums.coalesce(1).write.parquet(f"{path}/sums")


def differing_ranges(spark: SparkSession, old_path: str, new_path: str) -> list[int]:
    """Key ranges whose checksums differ, or that only one snapshot has; at most all ranges."""
    old, new = (spark.read.parquet(f"{path}/sums") for path in (old_path, new_path))
    both = old.union(new.select(old.columns)).groupBy("key_range", "n", "checksum").agg(F.count("*").alias("sides"))
    return sorted(row[0] for row in both.where("sides = 1").select("key_range").distinct().collect())


def diff_stored(spark: SparkSession, old_path: str, new_path: str, key: str, tracked: Sequence[str]) -> DataFrame:
    """Keys that are ``new``, ``changed`` or ``vanished`` between two stored snapshots.

    Gives what ``diff_by_hash`` gives for the whole snapshots. Both must have been stored with the
    same ``tracked`` columns and range size.
    """
    ranges = differing_ranges(spark, old_path, new_path)
    old, new = (spark.read.parquet(f"{path}/rows").where(F.col("key_range").isin(ranges)) for path in (old_path, new_path))
    return diff_by_hash(new, old, key, list(tracked))
