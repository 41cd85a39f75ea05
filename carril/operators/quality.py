"""Data-quality checks. Each returns results or violations; callers decide whether to fail."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carril.operators.windows import keep_latest


class LoadCheckError(RuntimeError):
    """A load check failed; the load must not be published."""


def side_by_side(frames: Sequence[DataFrame]) -> DataFrame:
    """Put one-row results with distinct column names beside each other in one row.

    The rows are stacked (each column is set in one frame only) and folded by a global
    aggregate, so no join is needed.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def reconcile_counts(source_rows: DataFrame, target_rows: DataFrame) -> DataFrame:
    """One row comparing two counts; ``source_rows``/``target_rows`` are one-row frames
    holding a single count column each."""
    s = source_rows.select(F.col(source_rows.columns[0]).alias("source_rows"))
    t = target_rows.select(F.col(target_rows.columns[0]).alias("target_rows"))
    return side_by_side([s, t]).withColumn("ok", F.col("source_rows") == F.col("target_rows"))


def require_ok(result: DataFrame, flag: str = "ok") -> DataFrame:
    """Raise ``LoadCheckError`` when any row of a (small) check result is not ok."""
    bad = result.where(~F.coalesce(F.col(flag), F.lit(False))).limit(1).collect()
    if bad:
        raise LoadCheckError(f"load check failed: {bad[0].asDict()}")
    return result


def duplicate_keys(df: DataFrame, key: str | Sequence[str], count_col: str = "copies") -> DataFrame:
    """Keys seen more than once, most frequent first."""
    ks = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*ks).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1).orderBy(F.col(count_col).desc(), *ks))


def orphan_references(relations: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Per relation, the non-NULL child values with no parent and their row counts.

    Each relation is ``(name, child, child column, parent, parent column)``. The child is
    aggregated by value first, so the anti join ships one row per distinct value.
    """
    out = None
    for name, child, ccol, parent, pcol in relations:
        counts = (child.where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("__v"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        parents = parent.select(F.col(pcol).alias("__v")).where(F.col("__v").isNotNull()).distinct()
        part = (counts.join(parents, "__v", "left_anti")
                .select(F.lit(name).alias("relation"), F.col("__v").cast("string").alias("child_value"),
                        "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def reconcile_ledger(ledger: DataFrame, actual_rows: DataFrame, entity: str,
                     entity_col: str = "entity", current_col: str = "current_count",
                     deleted_col: str = "deleted_count") -> DataFrame:
    """Expected rows (the highest current count plus all deletes) beside the actual count."""
    led = ledger.where(F.col(entity_col) == entity)
    top = led.agg(F.max(current_col).alias("c"))
    deletes = led.agg(F.sum(deleted_col).alias("d"))
    actual = actual_rows.select(F.col(actual_rows.columns[0]).cast("bigint").alias("actual_rows"))
    return (side_by_side([top, deletes, actual])
            .withColumn("expected_rows",
                        (F.coalesce("c", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint"))
            .withColumn("entity", F.lit(entity))
            .withColumn("ok", F.col("expected_rows") == F.col("actual_rows"))
            .select("entity", "expected_rows", "actual_rows", "ok"))


def check_history(history: DataFrame, key: str, to_col: str, first_col: str,
                  open_end: dt.date) -> DataFrame:
    """Per key: whether it has an open version and whether it has exactly one first version.
    Only keys failing either check are returned."""
    open_lit = F.lit(open_end.isoformat()).cast("date")
    return (history.groupBy(key).agg(
        F.count_if(F.col(to_col) >= open_lit).alias("open_versions"),
        F.count_if(F.col(first_col)).alias("first_versions"))
        .withColumns({"no_open_version": F.col("open_versions") == 0,
                      "bad_first_flag": F.col("first_versions") != 1})
        .where(F.col("no_open_version") | F.col("bad_first_flag")))


def latest_check_status(results: DataFrame, required: DataFrame, since: dt.datetime,
                        keys: Sequence[str] = ("database", "table_name"),
                        check_col: str = "check_name", ts_col: str = "run_ts",
                        result_col: str = "result", error_value: str = "ERROR") -> DataFrame:
    """Latest result per (database, table, check) in the period; a required table fails when
    it has no result in the period or any latest result is an error."""
    ks = list(keys)
    recent = results.where(F.col(ts_col) >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz"))
    latest = keep_latest(recent, [*ks, check_col], [ts_col])
    per_table = latest.groupBy(*ks).agg(
        F.count(F.lit(1)).alias("checks"),
        F.bool_or(F.upper(F.trim(F.col(result_col))) == error_value).alias("any_error"))
    # the required list and the per-table results are stacked and folded per table, so a
    # required table without results still gets its row
    wanted = required.select(*ks, F.lit(0).cast("bigint").alias("checks"),
                             F.lit(None).cast("boolean").alias("any_error"),
                             F.lit(True).alias("__required"))
    stacked = per_table.withColumn("__required", F.lit(False)).unionByName(wanted)
    return (stacked.groupBy(*ks)
            .agg(F.sum("checks").alias("checks"), F.bool_or("any_error").alias("any_error"),
                 F.bool_or("__required").alias("__required"))
            .where("__required")
            .withColumn("failed", (F.col("checks") == 0) | F.coalesce("any_error", F.lit(False)))
            .drop("any_error", "__required"))


def table_freshness(tables: Mapping[str, DataFrame], ts_col: str = "load_ts") -> DataFrame:
    """Latest load time (and its day) of each table; an empty table gives NULLs."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.max(ts_col).alias("latest_load_ts")).select(
            F.lit(name).alias("table_name"), "latest_load_ts",
            F.to_date("latest_load_ts").alias("latest_day"))
        out = part if out is None else out.unionByName(part)
    return out
