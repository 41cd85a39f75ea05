"""Per-key first/last row selection.

All of them use ``row_number() == 1`` over a key partition, which Spark plans with a
``WindowGroupLimit`` on both sides of the shuffle: each task keeps only its best row per key
before exchanging, so a key with many rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _keys(keys):
    return [keys] if isinstance(keys, str) else list(keys)


def first_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order`` (ties: any one of the tied rows)."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def keep_earliest(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """First row per key; a NULL in the order sorts first and therefore wins."""
    return first_per_key(df, key, [F.col(c).asc_nulls_first() for c in order])


def keep_latest(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Last row per key; a NULL in the order sorts last and loses."""
    return first_per_key(df, key, [F.col(c).desc_nulls_last() for c in order])


def keep_first_or_last(df: DataFrame, key: str, order: Sequence[str], mode_col: str,
                       first_values: Sequence = (1,), last_values: Sequence = (3,)) -> DataFrame:
    """Rows whose ``mode_col`` is in ``first_values`` keep their first event, those in
    ``last_values`` their last; any other mode is dropped."""
    first = keep_earliest(df.where(F.col(mode_col).isin(*first_values)), key, order)
    last = keep_latest(df.where(F.col(mode_col).isin(*last_values)), key, order)
    return first.unionByName(last)


def first_qualifying_event(audit: DataFrame, keys: Sequence[str], qualifies: Column,
                           order: Sequence[str]) -> DataFrame:
    """Per key, the first row (by ``order``) among the rows that qualify."""
    return first_per_key(audit.where(qualifies), keys, [F.col(c).asc_nulls_last() for c in order])
