"""Incremental scans and watermarks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carril.functions.codes import DEFAULT_WATERMARK, FULL_LOAD_WATERMARK, ts_lit


def scan_incremental(df: DataFrame, ts_col: str, since: dt.datetime | None) -> DataFrame:
    """Rows loaded strictly after ``since``; the full-load watermark (or None) keeps all.

    The comparison is a plain column filter, so it reaches the Parquet scan as a pushed
    filter and prunes row groups (and partitions, when the feed is partitioned by load day).
    """
    if since is None or since <= FULL_LOAD_WATERMARK:
        return df
    return df.where(F.col(ts_col) > ts_lit(since))


def load_watermark(target: DataFrame, ts_col: str, override: dt.datetime | None = None,
                   default: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """One row: the override, else the target's latest load time, else ``default``."""
    return target.agg(
        F.coalesce(ts_lit(override), F.max(ts_col), ts_lit(default)).alias("watermark"))
