"""Load checks over the raw feeds: duplicates, orphans, reconciliation, freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carril.functions.codes import DEFAULT_WATERMARK, code
from carril.operators.aggregates import count_by
from carril.operators.ordering import log_tail as tail_of
from carril.operators.quality import (
    duplicate_keys,
    reconcile_counts,
    require_ok,
)
from carril.operators.quality import latest_check_status as status_of
from carril.operators.quality import reconcile_ledger as ledger_check
from carril.operators.quality import orphan_references as find_orphans
from carril.operators.quality import table_freshness as freshness_of
from carril.plans.loads import incremental_quote_load
from carril.plans.policies import current_policies
from carril.sources.tables import RAW_FEEDS, Tables, read_table


def duplicate_quote_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote ids loaded more than once, most frequent first."""
    return duplicate_keys(read_table(spark, tables_dir, "quote_requests"), "quote_id")


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key values of the feeds that have no parent row."""
    t = Tables(spark, tables_dir)
    return find_orphans([
        ("models", t.operations, "model_id", t.vehicle_models, "model_id"),
        ("businesses", t.quote_requests, "business_id", t.businesses, "business_id"),
        ("links_policy", t.policy_links, "policy_id", t.policy_movements, "policy_id"),
        ("links_estimate", t.policy_links, "estimate_id", t.operations, "doc_id"),
    ])


def reconcile_quote_counts(spark: SparkSession, tables_dir: str,
                           since: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """Distinct quotes of the feed against rows of the loaded quote table; fails on mismatch."""
    raw = read_table(spark, tables_dir, "quote_requests")
    table = incremental_quote_load(spark, tables_dir, since)
    result = reconcile_counts(raw.agg(F.count_distinct("quote_id")), table.agg(F.count(F.lit(1))))
    rows = result.collect()
    require_ok(spark.createDataFrame(rows, result.schema))
    return spark.createDataFrame(rows, result.schema)


def table_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load time of each raw feed."""
    t = Tables(spark, tables_dir)
    return freshness_of({name: t[name] for name in RAW_FEEDS})


def feed_counts_by_op(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feed rows and distinct policies per operation and generation day."""
    feed = read_table(spark, tables_dir, "policy_feed")
    return count_by(feed, [code("op").alias("op"), F.to_date("generated_ts").alias("gen_day")],
                    distinct_col="policy_id")


# Reference SQL (DuckDB dialect) stating what each check returns, over views named as the tables.

DUPLICATE_QUOTE_KEYS_SQL = """
SELECT quote_id, count(*) AS copies FROM quote_requests GROUP BY quote_id HAVING count(*) > 1
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'models' AS relation, CAST(c.model_id AS VARCHAR) AS child_value, count(*) AS rows
FROM operations c WHERE c.model_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vehicle_models p WHERE p.model_id = c.model_id) GROUP BY c.model_id
UNION ALL
SELECT 'businesses', c.business_id, count(*) FROM quote_requests c WHERE c.business_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM businesses p WHERE p.business_id = c.business_id) GROUP BY c.business_id
UNION ALL
SELECT 'links_policy', CAST(c.policy_id AS VARCHAR), count(*) FROM policy_links c
WHERE c.policy_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM policy_movements p WHERE p.policy_id = c.policy_id) GROUP BY c.policy_id
UNION ALL
SELECT 'links_estimate', CAST(c.estimate_id AS VARCHAR), count(*) FROM policy_links c
WHERE c.estimate_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM operations p WHERE p.doc_id = c.estimate_id) GROUP BY c.estimate_id
"""

RECONCILE_QUOTE_COUNTS_SQL = """
SELECT count(DISTINCT quote_id) AS source_rows,
       (SELECT count(*) FROM (SELECT DISTINCT quote_id FROM quote_requests)) AS target_rows,
       true AS ok
FROM quote_requests
"""

TABLE_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max(load_ts) AS latest_load_ts, "
    f"CAST(max(load_ts) AS DATE) AS latest_day FROM {t}" for t in RAW_FEEDS)

FEED_COUNTS_BY_OP_SQL = """
SELECT upper(trim(op)) AS op, CAST(generated_ts AS DATE) AS gen_day, count(*) AS rows,
       count(DISTINCT policy_id) AS keys
FROM policy_feed GROUP BY 1, 2
"""


# ----------------------------------------------------------- load log, ledger, check results

def feed_load_log(feed: DataFrame, database: str = "dw", entity: str = "policy_feed") -> DataFrame:
    """The load log the change-feed ingestion writes: one row per load day with the count of
    each operation. Ids follow the load order."""
    per_day = (feed.groupBy(F.to_date("load_ts").alias("load_day"))
               .agg(F.count(F.lit(1)).alias("rows"), F.max("load_ts").alias("logged_ts"),
                    *[F.count_if(code("op") == op).alias(op) for op in ("I", "R", "D")]))
    # the log has one row per load day: a small table, numbered in one ordered pass
    w = Window.orderBy("load_day")
    return per_day.select(
        F.row_number().over(w).cast("bigint").alias("id"), F.lit(database).alias("database"),
        F.lit(entity).alias("entity"), "load_day", "logged_ts",
        F.format_string("%d changes loaded: %d I, %d R, %d D", "rows", "I", "R", "D").alias("message"))


def log_tail(spark: SparkSession, tables_dir: str, database: str = "dw",
             entity: str = "policy_feed", n: int | None = None) -> DataFrame:
    """Newest rows of the policy feed's load log, optionally only the ``n`` newest."""
    log = feed_load_log(read_table(spark, tables_dir, "policy_feed"))
    return tail_of(log, (F.col("database") == database) & (F.col("entity") == entity), n)


def feed_ledger(feed: DataFrame, entity: str = "policies") -> DataFrame:
    """Load ledger of the policy table fed by the change feed: per load day, the policies
    current after that load and how many more are deleted than before it.

    Each policy's state change per day is a +1/-1 delta (a partial aggregation per day);
    the running total over the days is a small ordered table.
    """
    ops = feed.withColumn("op", code("op")).where(F.col("op").isin("I", "R", "D")).withColumn(
        "load_day", F.to_date("load_ts"))
    # the state of each policy after each load day: its latest change up to then
    per_day = (ops.groupBy("policy_id", "load_day")
               .agg(F.max_by("op", F.struct("generated_ts", "load_ts")).alias("op"),
                    F.max(F.struct("generated_ts", "load_ts")).alias("__ord")))
    kw = Window.partitionBy("policy_id").orderBy("load_day")
    upto = kw.rowsBetween(Window.unboundedPreceding, 0)
    state = per_day.withColumn("__current", F.max_by(F.col("op"), F.col("__ord")).over(upto) != "D")
    state = state.withColumn("__prev", F.lag("__current").over(kw))
    delta = state.withColumn("__delta", F.col("__current").cast("int") - F.coalesce(F.col("__prev").cast("int"), F.lit(0)))
    gone = (~F.col("__current")).cast("int") - F.coalesce((~F.col("__prev")).cast("int"), F.lit(0))
    days = (delta.groupBy("load_day").agg(F.sum("__delta").alias("__delta"), F.sum(gone).alias("deleted_count"))
            .join(ops.groupBy("load_day").agg(F.max("load_ts").alias("load_ts")), "load_day", "full_outer"))
    w = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(F.lit(entity).alias("entity"),
                       F.sum(F.coalesce("__delta", F.lit(0))).over(w).cast("bigint").alias("current_count"),
                       F.coalesce("deleted_count", F.lit(0)).cast("bigint").alias("deleted_count"), "load_ts")


def reconcile_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected rows of the policy table from its ledger beside the rows it actually holds."""
    feed = read_table(spark, tables_dir, "policy_feed")
    actual = current_policies(feed).agg(F.count(F.lit(1)))
    return ledger_check(feed_ledger(feed), actual, "policies")


SNAPSHOT_CHECKS = ("has_rows", "unique_policy", "tax_id_present", "premium_positive")


def snapshot_check_results(movements: DataFrame, database: str = "dw",
                           table_name: str = "policy_movements") -> DataFrame:
    """Run the load checks on every snapshot of the portfolio: one result row per snapshot
    and check, stamped with the snapshot's load time."""
    per_snap = (movements.groupBy("snapshot_date", "policy_id").agg(F.count(F.lit(1)).alias("n"),
                F.max("load_ts").alias("ts"), F.count_if(F.col("tax_id").isNull()).alias("no_tax"),
                F.count_if(~(F.col("premium") > 0)).alias("bad_premium"))
                .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("policies"),
                                              F.count_if(F.col("n") > 1).alias("dupes"),
                                              F.sum("no_tax").alias("no_tax"),
                                              F.sum("bad_premium").alias("bad_premium"),
                                              F.max("ts").alias("run_ts")))
    checks = F.array(
        F.struct(F.lit("has_rows").alias("check_name"), (F.col("policies") > 0).alias("ok")),
        F.struct(F.lit("unique_policy").alias("check_name"), (F.col("dupes") == 0).alias("ok")),
        F.struct(F.lit("tax_id_present").alias("check_name"), (F.col("no_tax") == 0).alias("ok")),
        F.struct(F.lit("premium_positive").alias("check_name"), (F.col("bad_premium") == 0).alias("ok")))
    return per_snap.select("run_ts", F.explode(checks).alias("c")).select(
        F.lit(database).alias("database"), F.lit(table_name).alias("table_name"),
        F.col("c.check_name").alias("check_name"), "run_ts",
        F.when(F.col("c.ok"), F.lit("OK")).otherwise(F.lit("ERROR")).alias("result"))


def latest_check_status(spark: SparkSession, tables_dir: str,
                        since: dt.datetime = dt.datetime(2018, 12, 27),
                        required: tuple[tuple[str, str], ...] = (("dw", "policy_movements"),
                                                                  ("dw", "policies"))) -> DataFrame:
    """Status of each required table from its latest check results since ``since``; a table
    with no result in the period (here the policy master, which has no checks) fails."""
    results = snapshot_check_results(read_table(spark, tables_dir, "policy_movements"))
    req = spark.createDataFrame(list(required), "database string, table_name string")
    return status_of(results, req, since)
