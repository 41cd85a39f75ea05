"""Incremental loads: watermarks, changed keys and the quote table upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.functions.codes import DEFAULT_WATERMARK, FULL_LOAD_WATERMARK, as_datetime
from carril.operators.maintenance import upsert, upsert_counts
from carril.operators.scans import load_watermark as watermark_of
from carril.operators.scans import scan_incremental as scan_after
from carril.operators.sets import changed_keys
from carril.operators.windows import keep_latest
from carril.session import new_run_dir
from carril.sources.sinks import log_step_counts, write_table
from carril.sources.staging import ingest_staging_files as stage_files
from carril.sources.tables import SCHEMAS, Tables, read_table


def scan_incremental(spark: SparkSession, tables_dir: str,
                     since: dt.datetime | str = DEFAULT_WATERMARK) -> DataFrame:
    """Estimate operations loaded strictly after ``since`` (1901-01-01 reloads everything)."""
    ops = read_table(spark, tables_dir, "operations")
    return scan_after(ops, "load_ts", as_datetime(since)).select(
        "doc_id", "op_type", "action", "issue_ts", "load_ts")


def load_watermark(spark: SparkSession, tables_dir: str, override: dt.datetime | None = None,
                   default: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """Watermark for the next quote load (the quote feed stands in for the target)."""
    return watermark_of(read_table(spark, tables_dir, "quote_requests"), "load_ts",
                        as_datetime(override), default)


def changed_estimate_keys(spark: SparkSession, tables_dir: str,
                          since: dt.datetime | str = DEFAULT_WATERMARK) -> DataFrame:
    """Estimate documents touched by any contributing feed after ``since``."""
    t = Tables(spark, tables_dir)
    keys = changed_keys([(t.operations, F.col("doc_id")),
                         (t.inspection_requests, F.col("doc_id"))],
                        "load_ts", as_datetime(since))
    return keys.select(F.col("key").alias("doc_id"))


QUOTE_COLUMNS = [c.split()[0] for c in SCHEMAS["quote_requests"].split(", ")]


def quote_table_state(quotes: DataFrame) -> DataFrame:
    """The quote table: per quote id its most recently loaded row."""
    return keep_latest(quotes, "quote_id", ["load_ts"]).select(*QUOTE_COLUMNS)


def incremental_quote_load(spark: SparkSession, tables_dir: str,
                           since: dt.datetime | str = DEFAULT_WATERMARK,
                           out_dir: str | None = None) -> DataFrame:
    """Upsert the quotes loaded after ``since`` into the quote table as it stood before.

    Writes the previous state and the new state to separate version folders, logs inserted
    and updated counts, and returns the new state read back.
    """
    since = as_datetime(since)
    out_dir = out_dir or new_run_dir(spark, "quote_table")
    raw = read_table(spark, tables_dir, "quote_requests")
    before = raw.where(F.col("load_ts") <= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz"))
    previous = write_table(quote_table_state(before), f"{out_dir}/v0")
    delta = quote_table_state(scan_after(raw, "load_ts", since))
    counts = upsert_counts(previous, delta, "quote_id").first()
    current = write_table(upsert(previous, delta, "quote_id"), f"{out_dir}/v1")
    log_step_counts(spark, [("quotes", "inserted", counts["inserted"]),
                            ("quotes", "updated", counts["updated"])], f"{out_dir}/load_log")
    return current


def ingest_staging_files(spark: SparkSession, tables_dir: str, prefix: str = "quote_requests",
                         limit: int | None = None) -> DataFrame:
    """Stage the quote files of ``tables_dir`` (name prefix ``quote_requests``)."""
    return stage_files(spark, tables_dir, prefix, "parquet", SCHEMAS["quote_requests"], limit)


__all__ = ["scan_incremental", "load_watermark", "changed_estimate_keys",
           "incremental_quote_load", "ingest_staging_files", "FULL_LOAD_WATERMARK"]


# Reference SQL (DuckDB dialect) for the default parameters.

SCAN_INCREMENTAL_SQL = """
SELECT doc_id, op_type, action, issue_ts, load_ts FROM operations
WHERE load_ts > TIMESTAMP '2017-01-02 00:00:00'
"""

LOAD_WATERMARK_SQL = """
SELECT coalesce(max(load_ts), TIMESTAMP '2017-01-02 00:00:00') AS watermark FROM quote_requests
"""

CHANGED_ESTIMATE_KEYS_SQL = """
SELECT doc_id FROM operations WHERE load_ts > TIMESTAMP '2017-01-02 00:00:00'
UNION
SELECT doc_id FROM inspection_requests WHERE load_ts > TIMESTAMP '2017-01-02 00:00:00'
"""

# The latest row per quote; ties between different rows make only load_ts comparable.
INCREMENTAL_QUOTE_LOAD_SQL = """
SELECT DISTINCT q.quote_id, q.load_ts FROM quote_requests q
WHERE NOT EXISTS (SELECT 1 FROM quote_requests r WHERE r.quote_id = q.quote_id AND r.load_ts > q.load_ts)
"""
