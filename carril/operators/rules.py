"""Prioritised rules whose conditions may be left open."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all_same(pairs: Sequence[tuple[str, str]]) -> Column:
    same = F.lit(True)
    for a, b in pairs:
        same = same & F.col(a).eqNullSafe(F.col(b))
    return same


def apply_rules(rows: DataFrame, rules: DataFrame, conditions: Sequence[str], values: Sequence[str],
                priority: str = "priority") -> DataFrame:
    """Add to each row the ``values`` and the ``priority`` of the best rule that matches it.

    ``rules`` has the ``conditions`` columns, as ``rows`` has. A rule matches a row that equals it in
    every condition that it fixes; a NULL condition is open and matches anything, NULL included. The
    highest priority wins (NULL is the lowest), on ties the smallest ``values``. Rows without a
    matching rule get NULLs.

    Rules that fix the same conditions form a group, which one equality join looks up. Only the
    distinct condition values of ``rows`` are looked up, once for each group, so a value that very
    many rows share is resolved once.
    """
    names = list(conditions)
    group = sum((F.when(F.col(c).isNotNull(), 1 << k).otherwise(0) for k, c in enumerate(names)), F.lit(0))
    rank = F.struct(F.col(priority).isNull().alias("open"), (-F.col(priority)).alias("high"), *values, priority)
    best = rules.groupBy(group.alias("__group"), *[F.col(c).alias(f"__fixed_{c}") for c in names]).agg(F.min(rank).alias("__rule"))
    # at most one number for each set of conditions that rules fix
    groups = [row[0] for row in best.select("__group").distinct().collect()]

    asked = rows.select(*names).distinct().withColumn("__asked_group", F.explode(F.array(*map(F.lit, groups)).cast("array<int>")))
    for k, c in enumerate(names):
        fixed = F.col("__asked_group").bitwiseAND(F.lit(1 << k)) != 0
        asked = asked.where(~fixed | F.col(c).isNotNull()).withColumn(f"__asked_{c}", F.when(fixed, F.col(c)))
    found = (asked.join(best, (F.col("__asked_group") == F.col("__group"))
                        & _all_same([(f"__asked_{c}", f"__fixed_{c}") for c in names]))
             .groupBy(*[F.col(c).alias(f"__of_{c}") for c in names]).agg(F.min("__rule").alias("__rule")))
    return rows.join(found, _all_same([(c, f"__of_{c}") for c in names]), "left").select(
        *rows.columns, *[F.col("__rule")[v].alias(v) for v in (*values, priority)])
