"""Scope filters and routing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def filter_or_exists(ops: DataFrame, direct: Column, conditional: Column, evidence: DataFrame,
                     evidence_condition: Column, key: str) -> DataFrame:
    """Rows that qualify directly, or conditionally when a related evidence row exists.

    The evidence is reduced to its distinct qualifying keys and semi-joined, so related rows
    never multiply the operations.
    """
    keys = evidence.where(evidence_condition).select(key).distinct()
    direct_rows = ops.where(direct)
    related = ops.where(~F.coalesce(direct, F.lit(False)) & conditional).join(keys, key, "left_semi")
    return direct_rows.unionByName(related)


def route_by_state(df: DataFrame, state_col: str, routes: Mapping[str, Sequence[str]],
                   id_by_state: Mapping[str, str], out_col: str = "final_id") -> dict[str, DataFrame]:
    """Split rows by state into named routes and pick the id of each row's final stage.

    ``routes`` maps a route name to the states it takes; a NULL state goes to no route.
    ``id_by_state`` maps a final-stage letter (first character of the state) to the id column.
    """
    stage = F.substring(F.col(state_col), 1, 1)
    chosen = None
    for letter, col in id_by_state.items():
        chosen = (F.when(stage == letter, F.col(col)) if chosen is None
                  else chosen.when(stage == letter, F.col(col)))
    with_id = df.withColumn(out_col, chosen)
    return {name: with_id.where(F.col(state_col).isin(*states)) for name, states in routes.items()}


def rows_at_max(df: DataFrame, group: str | Sequence[str], col: str) -> DataFrame:
    """All rows equal to their group's maximum of ``col``; ties are kept."""
    g = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*g).orderBy(F.col(col).desc())
    return (df.where(F.col(col).isNotNull()).withColumn("__rank", F.rank().over(w))
            .where("__rank = 1").drop("__rank"))
