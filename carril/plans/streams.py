"""Streaming jobs over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carril.plans.policies import FEED_COLUMNS, FEED_ORDER
from carril.session import new_run_dir
from carril.sources.tables import SCHEMAS
from carril.streaming.change_feed import stream_change_feed
from carril.streaming.ingest import ingest_arriving_files


def ingest_arriving_quote_files(spark: SparkSession, tables_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Load the quote request files arriving in ``tables_dir`` into a raw table, once each.

    The job runs twice from the same checkpoint: the restart finds nothing new and adds no row.
    """
    work_dir = work_dir or new_run_dir(spark, "raw_quotes")
    args = dict(source_dir=tables_dir, schema=SCHEMAS["quote_requests"],
                out_dir=f"{work_dir}/table", checkpoint_dir=f"{work_dir}/checkpoint",
                name_glob="quote_requests*.parquet")
    ingest_arriving_files(spark, **args)
    return ingest_arriving_files(spark, **args)


def stream_policy_feed(spark: SparkSession, tables_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Apply the policy change feed as it arrives; the current table equals the batch result."""
    work_dir = work_dir or new_run_dir(spark, "policy_stream")
    args = dict(source_dir=tables_dir, schema=SCHEMAS["policy_feed"], table_dir=f"{work_dir}/table",
                checkpoint_dir=f"{work_dir}/checkpoint", key="policy_id", order=FEED_ORDER,
                name_glob="policy_feed*.parquet")
    stream_change_feed(spark, **args)
    return stream_change_feed(spark, **args).select(*FEED_COLUMNS)


# Reference SQL (DuckDB dialect): the ingested table is the input multiset; the streamed
# policy table has the batch result's winning change per policy.

INGEST_ARRIVING_QUOTE_FILES_SQL = "SELECT * FROM quote_requests"

STREAM_POLICY_FEED_SQL = """
WITH f AS (SELECT * FROM policy_feed WHERE upper(trim(op)) IN ('I', 'R', 'D'))
SELECT DISTINCT a.policy_id, a.generated_ts FROM f a
WHERE NOT EXISTS (SELECT 1 FROM f b WHERE b.policy_id = a.policy_id
                  AND (b.generated_ts > a.generated_ts
                       OR (b.generated_ts = a.generated_ts AND b.load_ts > a.load_ts)))
"""
