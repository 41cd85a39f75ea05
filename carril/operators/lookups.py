"""Lookups that attach one of many rows, or that reach a table through another one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_top1(rows: DataFrame, details: DataFrame, keys: Sequence[str], order: Sequence[Column],
                values: Sequence[str]) -> DataFrame:
    """Attach the ``values`` of the first detail row by ``order`` among those with equal ``keys``.

    ``order`` may name any column of ``details``. Every row stays, and stays one row: without a match,
    or with a NULL key, the values are NULL. Spark ranks the details once per key, on both sides of
    the shuffle, so a key with very many details costs no more than its first row.
    """
    same = F.lit(True)
    for key in keys:
        same = same & (F.col(f"detail.{key}") == F.col(f"row.{key}").outer())
    first = details.alias("detail").where(same).orderBy(*order).limit(1).select(*[F.col(f"detail.{v}") for v in values])
    return rows.alias("row").lateralJoin(first, how="left")


def thin_by_keys(rows: DataFrame, keys: DataFrame, on: str, bits: int = 1 << 24) -> DataFrame:
    """Rows whose ``on`` may be among ``keys``, before any shuffle of ``rows``.

    A Bloom filter with one hash: each key sets one of ``bits`` bits, and 64 of them make a row of a
    small table that is sent to all tasks, of at most ``bits / 64`` rows however many keys there are.
    No row with a key is lost; of the others about ``number of keys / bits`` stay. NULL is no key.
    """
    kind = dict(rows.dtypes)[on]

    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column.cast(kind)), F.lit(bits))

    marks = keys.where(F.col(on).isNotNull()).select(place(F.col(on)).alias("__place"))
    words = marks.groupBy(F.expr("__place div 64").alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(__place % 64 as int))")).alias("__bits"))
    asked = rows.where(F.col(on).isNotNull()).withColumn("__place", place(F.col(on)))
    found = asked.join(F.broadcast(words), F.expr("__place div 64 = __word"))
    return found.where("__bits & shiftleft(1L, cast(__place % 64 as int)) <> 0").select(*rows.columns)
