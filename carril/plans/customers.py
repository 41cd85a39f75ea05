"""Jobs about customers and what became of their quotes and estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carril.functions import cleansing as C
from carril.functions.codes import as_date, clean_tax_id, code, date_lit
from carril.operators.joins import earliest_in_band
from carril.operators.lookups import lookup_top1, thin_by_keys
from carril.operators.windows import first_per_key, keep_latest
from carril.session import new_run_dir
from carril.sources.sinks import write_table
from carril.sources.tables import Tables

DAY_SECONDS = 86_400


def estimate_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each estimate with the policies that the link table leads to; estimates without one stay.

    Policies that no link names are left out before their snapshots are shuffled.
    """
    t = Tables(spark, tables_dir)
    issued = t.operations.where(code("op_type") == "I")
    estimates = first_per_key(issued, "doc_id", [F.col("issue_ts").asc_nulls_last()]).select(
        "doc_id", F.col("product").alias("estimate_product"), F.col("premium").alias("estimate_premium"),
        F.col("issue_date").alias("estimated_on"))
    links = t.policy_links.select(F.col("estimate_id").alias("doc_id"), "policy_id").distinct()
    policies = keep_latest(thin_by_keys(t.policy_movements, links, "policy_id"), "policy_id", ["snapshot_date"]).select(
        "policy_id", F.col("product").alias("policy_product"), F.col("status").alias("policy_status"),
        F.col("premium").alias("policy_premium"), F.col("issue_date").alias("signed_on"))
    return estimates.join(links.join(policies, "policy_id"), "doc_id", "left").select(
        "doc_id", "policy_id", "estimate_product", "estimate_premium", "policy_product", "policy_status",
        "policy_premium", F.datediff("signed_on", "estimated_on").alias("days"))


ESTIMATE_OUTCOMES_SQL = """
WITH e AS (SELECT * FROM operations WHERE upper(trim(op_type)) = 'I'
           QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY issue_ts NULLS LAST) = 1),
p AS (SELECT * FROM policy_movements QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY snapshot_date DESC) = 1),
l AS (SELECT DISTINCT estimate_id, p.* FROM policy_links JOIN p USING (policy_id))
SELECT e.doc_id, l.policy_id, e.product AS estimate_product, e.premium AS estimate_premium, l.product AS policy_product,
       l.status AS policy_status, l.premium AS policy_premium, date_diff('day', e.issue_date, l.issue_date) AS days
FROM e LEFT JOIN l ON l.estimate_id = e.doc_id
"""


def last_receipt_of_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every policy of the latest snapshot with its last issued premium receipt.

    The receipt that takes effect last counts, on ties the one with the highest number. Policies
    without an issued receipt stay, with NULLs.
    """
    t = Tables(spark, tables_dir)
    policies = keep_latest(t.policy_movements, "policy_id", ["snapshot_date"]).select("policy_id", "premium")
    receipts = t.policy_entries.where((code("entry_type") == "RECI") & (code("status") == "EM"))
    return lookup_top1(policies, receipts, ["policy_id"], [F.col("effective_on").desc_nulls_last(), F.col("entry_id").desc()],
                       ["entry_id", "effective_on", "amount"])


LAST_RECEIPT_OF_POLICY_SQL = """
WITH p AS (SELECT policy_id, premium FROM policy_movements
           QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY snapshot_date DESC) = 1),
r AS (SELECT * FROM policy_entries WHERE upper(trim(entry_type)) = 'RECI' AND upper(trim(status)) = 'EM'
      QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY effective_on DESC NULLS LAST, entry_id DESC) = 1)
SELECT p.policy_id, p.premium, r.entry_id, r.effective_on, r.amount FROM p LEFT JOIN r USING (policy_id)
"""


def _backwards(ts: Column) -> Column:
    """A time mirrored at a fixed point, so that later times come first."""
    middle = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
    return middle - (ts - middle)


def last_quote_before_policy(spark: SparkSession, tables_dir: str, days: int = 89) -> DataFrame:
    """Credit each policy to the last quote that its holder got in the ``days`` before signing.

    Quote and policy share holder, company and the segment of their business. No holder's quotes are
    paired with all of its policies: seen backwards in time, the last quote is the earliest one after
    the signing, which a band lookup finds directly.
    """
    t = Tables(spark, tables_dir)
    segments = t.businesses.select("business_id", "segment")
    keys = ["holder", "company", "segment"]
    policies = keep_latest(t.policy_movements, "policy_id", ["snapshot_date"]).select(
        "policy_id", "issue_date", "premium", clean_tax_id("tax_id").alias("holder"), "company", "business_id")
    end_of_day = F.col("issue_date").cast("timestamp_ntz") + F.expr("interval 86399 seconds")
    signed = policies.join(segments, "business_id", "left").withColumn("back", _backwards(end_of_day))
    quotes = keep_latest(t.quote_requests, "quote_id", ["load_ts"]).join(segments, "business_id", "left").select(
        clean_tax_id("tax_id").alias("holder"), "company", "segment", _backwards(F.col("generated_ts")).alias("quoted_back"),
        (-F.col("quote_id")).alias("newest_first"), F.col("generated_ts").alias("quote_ts"), "channel",
        F.col("premium").alias("quoted_premium"))
    # many holders of quotes never sign a policy; their quotes go before the matching shuffles them
    holders = t.policy_movements.select(clean_tax_id("tax_id").alias("holder"))
    quotes = thin_by_keys(quotes, holders, "holder")
    last = earliest_in_band(signed, quotes, [(k, k) for k in keys], "back", "quoted_back",
                            ["newest_first", "quote_ts", "channel", "quoted_premium"], days * DAY_SECONDS, ["policy_id"])
    last = last.select("policy_id", (-F.col("newest_first")).alias("quote_id"), "quote_ts", "channel", "quoted_premium")
    return policies.select("policy_id", "issue_date", "premium").join(last, "policy_id", "left")


LAST_QUOTE_BEFORE_POLICY_SQL = """
WITH p AS (SELECT m.*, b.segment, upper(trim(m.tax_id)) AS holder, m.issue_date + INTERVAL 86399 SECOND AS signed
           FROM policy_movements m LEFT JOIN businesses b USING (business_id)
           QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY snapshot_date DESC) = 1),
q AS (SELECT r.*, b.segment, upper(trim(r.tax_id)) AS holder FROM quote_requests r LEFT JOIN businesses b USING (business_id)
      QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY load_ts DESC) = 1),
m AS (SELECT p.policy_id, q.quote_id, q.generated_ts AS quote_ts, q.channel, q.premium AS quoted_premium
      FROM p JOIN q ON q.holder = p.holder AND q.company = p.company AND q.segment = p.segment
       AND q.generated_ts BETWEEN p.signed - INTERVAL 89 DAY AND p.signed
      WHERE p.holder <> '' AND NOT starts_with(p.holder, '#')
      QUALIFY row_number() OVER (PARTITION BY p.policy_id ORDER BY q.generated_ts DESC, q.quote_id DESC) = 1)
SELECT p.policy_id, p.issue_date, p.premium, m.quote_id, m.quote_ts, m.channel, m.quoted_premium
FROM p LEFT JOIN m USING (policy_id)
"""


def _holder(row_id: str) -> Column:
    """Tax id in warehouse form; NULL where it is missing or made up."""
    tax = C.web_tax_id("tax_id", row_id)
    return F.when(~tax.startswith("#"), tax)


def build_customers(spark: SparkSession, tables_dir: str, as_of: dt.date | str = dt.date(2018, 12, 30),
                    out_dir: str | None = None) -> DataFrame:
    """Customer table over all feeds: contacts, quotes, estimates, policies in force and segment.

    One row per tax id of a quote, an estimate or a policy. The segment is the newest one valid on
    ``as_of``. The table is written to ``out_dir``.
    """
    t = Tables(spark, tables_dir)
    issued = t.operations.where(code("op_type") == "I")
    contacts = (
        t.quote_requests.select(_holder("quote_id").alias("tax_id"), F.to_date("generated_ts").alias("day"),
                                F.col("quote_id"), F.lit(None).cast("long").alias("doc_id"))
        .union(issued.select(_holder("doc_id"), "issue_date", F.lit(None).cast("long"), "doc_id"))
        .union(t.policy_movements.select(_holder("policy_id"), "issue_date", F.lit(None).cast("long"), F.lit(None).cast("long")))
        .where("tax_id is not null").groupBy("tax_id").agg(
            F.min("day").alias("first_contact"), F.max("day").alias("last_contact"),
            F.count_distinct("quote_id").alias("quotes"), F.count_distinct("doc_id").alias("estimates")))
    last_day = t.policy_movements.agg(F.max("snapshot_date")).first()[0]
    in_force = (t.policy_movements.where((F.col("snapshot_date") == date_lit(last_day)) & (code("status") == "V"))
                .dropDuplicates(["policy_id"]).groupBy(_holder("policy_id").alias("tax_id"))
                .agg(F.count("*").alias("policies"), F.sum("premium").cast("decimal(28,2)").alias("premium")))
    day = date_lit(as_date(as_of))
    held = t.customer_segments.where((F.col("valid_from") <= day) & (day <= F.col("valid_to")))
    newest = F.struct(F.datediff(day, "valid_from"), code("segment").alias("segment"))
    segments = (held.groupBy(_holder("valid_from").alias("tax_id")).agg(F.min(newest)["segment"].alias("segment")))
    customers = contacts.join(in_force, "tax_id", "left").join(segments, "tax_id", "left").select(
        "tax_id", "first_contact", "last_contact", "quotes", "estimates", F.coalesce("policies", F.lit(0)).alias("policies"),
        F.coalesce("premium", F.lit(0)).cast("decimal(28,2)").alias("premium"), F.coalesce("segment", F.lit("N/D")).alias("segment"))
    return write_table(customers, out_dir or new_run_dir(spark, "customers"))


BUILD_CUSTOMERS_SQL = """
WITH raw AS (
  SELECT tax_id AS t, CAST(generated_ts AS DATE) AS day, quote_id, NULL AS doc_id, NULL AS policy_id, NULL AS premium FROM quote_requests
  UNION ALL SELECT tax_id, issue_date, NULL, doc_id, NULL, NULL FROM operations WHERE upper(trim(op_type)) = 'I'
  UNION ALL SELECT tax_id, issue_date, NULL, NULL, NULL, NULL FROM policy_movements
  UNION ALL SELECT tax_id, NULL, NULL, NULL, policy_id, premium FROM (
    SELECT DISTINCT ON (policy_id) * FROM policy_movements WHERE upper(trim(status)) = 'V'
      AND snapshot_date = (SELECT max(snapshot_date) FROM policy_movements))),
s0 AS (SELECT trim(replace(upper(tax_id), '0X', 'X')) AS s, valid_from, upper(trim(segment)) AS segment FROM customer_segments
       WHERE DATE '2018-12-30' BETWEEN valid_from AND valid_to),
s AS (SELECT left(CASE WHEN regexp_matches(s, '^[0-9]') THEN right('000000000' || s, 9)
                       ELSE left(s, 1) || right('000000000' || substr(s, 2), 9) END, 10) AS tax_id, segment FROM s0
      QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY valid_from DESC, segment) = 1),
c0 AS (SELECT *, trim(replace(upper(t), '0X', 'X')) AS s FROM raw),
c AS (SELECT *, left(CASE WHEN regexp_matches(s, '^[0-9]') THEN right('000000000' || s, 9)
                          ELSE left(s, 1) || right('000000000' || substr(s, 2), 9) END, 10) AS tax_id
      FROM c0 WHERE s <> '' AND NOT starts_with(s, '#'))
SELECT c.tax_id, min(day) AS first_contact, max(day) AS last_contact, count(DISTINCT quote_id) AS quotes,
       count(DISTINCT doc_id) AS estimates, count(policy_id) AS policies, coalesce(sum(premium), 0) AS premium,
       coalesce(any_value(s.segment), 'N/D') AS segment
FROM c LEFT JOIN s USING (tax_id) GROUP BY c.tax_id
"""


def portfolio_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies and premium in force at every month end by company and segment, with those that came and went.

    A policy counts twice at most: in the first month at whose end it is in force, and in the month
    after the last one. Running sums over months and groups give the rest.
    """
    t = Tables(spark, tables_dir)
    last_day = t.policy_movements.agg(F.max("snapshot_date")).first()[0]
    segments = t.businesses.select(F.trim("business_id").alias("business"), "segment")
    policies = t.policy_movements.where(F.col("snapshot_date") == date_lit(last_day)).dropDuplicates(["policy_id"])
    end = F.col("effective_to")
    rows = policies.withColumn("business", F.trim("business_id")).join(segments, "business", "left").select(
        "company", "segment", "premium", F.trunc("effective_from", "month").alias("first_month"),
        F.when(end == F.last_day(end), F.add_months(F.trunc(end, "month"), 1)).otherwise(F.trunc(end, "month")).alias("gone_month"))
    rows = rows.where("gone_month is null or gone_month > first_month")
    moves = F.array(F.struct(F.col("first_month").alias("month"), F.lit(1).alias("n"), F.col("premium").alias("premium")),
                    F.struct(F.col("gone_month").alias("month"), F.lit(-1).alias("n"), (-F.col("premium")).alias("premium")))
    snapshot_month = F.trunc(date_lit(last_day), "month")
    moved = (rows.select("company", "segment", F.explode(moves).alias("m")).where(F.col("m.month") <= snapshot_month)
             .groupBy("company", "segment", F.col("m.month").alias("month"))
             .agg(F.count_if(F.col("m.n") > 0).alias("came"), F.count_if(F.col("m.n") < 0).alias("went"),
                  F.sum("m.premium").cast("decimal(28,2)").alias("moved")))
    # months without any move, so that what is in force is carried on
    months = moved.groupBy("company", "segment").agg(F.min("month").alias("first")).select(
        "company", "segment", F.explode(F.sequence("first", snapshot_month, F.expr("interval 1 month"))).alias("month"),
        F.lit(0).cast("long").alias("came"), F.lit(0).cast("long").alias("went"), F.lit(0).cast("decimal(28,2)").alias("moved"))
    filled = moved.select(months.columns).union(months).groupBy("company", "segment", "month").agg(
        F.sum("came").alias("came"), F.sum("went").alias("went"), F.sum("moved").alias("moved"))
    so_far = Window.partitionBy("company", "segment").orderBy("month")
    return filled.select(
        "month", "company", "segment", F.sum(F.col("came") - F.col("went")).over(so_far).alias("in_force"),
        F.sum("moved").over(so_far).cast("decimal(28,2)").alias("premium"), "came", "went").where("in_force <> 0 or came <> 0 or went <> 0")


# Counts the policies in force on the last day of each month one month at a time.
PORTFOLIO_BY_MONTH_SQL = """
WITH p AS (SELECT DISTINCT ON (policy_id) m.*, b.segment FROM policy_movements m
           LEFT JOIN businesses b ON trim(b.business_id) = trim(m.business_id)
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM policy_movements)),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(effective_from)), date_trunc('month', max(snapshot_date)),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM p),
f AS (SELECT month, p.*, last_day(month) BETWEEN effective_from AND coalesce(effective_to, DATE '9999-12-31') AS now,
             month - INTERVAL 1 DAY BETWEEN effective_from AND coalesce(effective_to, DATE '9999-12-31')
               AND month > (SELECT min(month) FROM months) AS before
      FROM months, p)
SELECT month, company, segment, count(*) FILTER (now) AS in_force, coalesce(sum(premium) FILTER (now), 0) AS premium,
       count(*) FILTER (now AND NOT before) AS came, count(*) FILTER (before AND NOT now) AS went
FROM f WHERE now OR before GROUP BY ALL
"""
