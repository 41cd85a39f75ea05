"""Incremental conformed tables: quotes, estimates, inspections and the policy master.

Each job recomputes only the keys touched after the watermark ``since`` in any feed that
contributes to them, and returns one cleansed row per key in a fixed schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.functions import cleansing as C
from carril.functions.codes import (
    CLOSING_AGGREGATOR,
    DEFAULT_WATERMARK,
    MIN_DOCUMENT_ID,
    WEB_ID_OFFSET,
    as_datetime,
    clean_tax_id,
    code,
    date_lit,
    rcode,
    ts_lit,
)
from carril.functions.parties import classify_parties
from carril.operators.aggregates import contract_end_date as contract_end
from carril.operators.joins import bounded_broadcast, join_asof_tiered, lookup_with_default, restrict_to_keys
from carril.operators.maintenance import refresh_late_dimension
from carril.operators.sets import changed_keys
from carril.operators.windows import keep_earliest, keep_first_or_last, keep_latest
from carril.plans.cleansing import OPENING_PRODUCT_FROM, result_code_types, vehicle_prices
from carril.plans.details import LEASE_TYPES, first_receipts, lease_months, openings, prior_insurance, with_simulation
from carril.plans.estimates import (
    estimate_scope_rows,
    inspection_scope_rows,
    qualifying_audit,
)
from carril.plans.quotes import VEHICLE_KEY, link_simulations, linked_simulations, offline_scope_rows, resolve_product
from carril.sources.tables import Tables

FIRST_DOCUMENT_YEAR = 2007
EXCLUDED_INSPECTIONS = (9733512,)   # one inspection the warehouse never loads


def _since(since) -> dt.datetime:
    return as_datetime(since)


def _business(t: Tables) -> DataFrame:
    flags = C.business_flags("business_type", "aggregator", "office")
    flags["business_channel"] = flags.pop("channel")
    return t.businesses.select("business_id", "segment", *[v.alias(k) for k, v in flags.items()])


def _models(t: Tables) -> DataFrame:
    return t.vehicle_models.select("model_id", "vehicle_type", C.catalog_price("price").alias("catalog_price"))


# ------------------------------------------------------------------------------- quotes

QUOTE_COLUMNS = ["quote_key", "source", "issued_at", "aggregator", "channel", "tax_id", "party_type",
                 "postcode", "model_id", "vehicle_type", "product", "distributor", "birth_date",
                 "licence_date", "build_date", "vehicle_value", "premium", "error_code",
                 "warning_code", "request_id", "status", "business_id", "segment", "prior_insurer",
                 "prior_years", "prior_claims", "company", "load_ts"]
NO_BUSINESS = "0"


def web_quotes(t: Tables, since: dt.datetime, as_of: dt.date) -> DataFrame:
    sims_all = t.web_simulations
    # simulations that changed, or that a changed request may be linked to; only these are linked
    changed_requests = t.quote_requests.where(F.col("load_ts") > ts_lit(since))
    keys = changed_keys([(sims_all, F.col("sim_id"))], "load_ts", since).select(F.col("key").alias("sim_id"))
    keys = keys.union(linked_simulations(sims_all, changed_requests)).distinct()
    sims = keep_latest(restrict_to_keys(sims_all, keys, "sim_id"), "sim_id", ["load_ts"])
    links = link_simulations(sims, t.quote_requests)
    sims = C.split_fixed_width_key(sims, "vehicle_code")
    models = t.vehicle_models.select(*VEHICLE_KEY, "model_id", "vehicle_type")
    sims = lookup_with_default(sims, keep_earliest(models, VEHICLE_KEY, ["model_id"]), VEHICLE_KEY)
    sims = lookup_with_default(sims, vehicle_prices(t.vehicle_models), VEHICLE_KEY)
    prods = t.products.select("product", "distributor", "product_type", "product_subtype")
    sims = resolve_product(sims, prods)
    sims = sims.join(F.broadcast(result_code_types(t.spark)), sims["error_code"] == F.col("code"), "left")
    res = C.classify_result_code("error_code", "premium", F.col("code_type"))
    sims = sims.join(links.select("sim_id", "request_id"), "sim_id", "left")
    aggregator = F.when(F.trim("aggregator") != "", F.col("aggregator"))
    out = sims.select(
        (F.col("sim_id").cast("decimal(20,0)") + F.lit(WEB_ID_OFFSET)).cast("decimal(20,0)").alias("quote_key"),
        C.parse_event_timestamp("issued_text").alias("issued_at"),
        F.coalesce(aggregator, F.lit(CLOSING_AGGREGATOR)).alias("aggregator"),
        F.when(code("aggregator") == C.MOBILE_AGGREGATOR, F.lit(C.MOBILE_CHANNEL)).otherwise(F.lit("W")).alias("channel"),
        C.web_tax_id("tax_id", "sim_id").alias("tax_id"),
        F.col("postcode"), "model_id", "vehicle_type", "product", "distributor",
        C.sanitize_birth_date("birth_text", "legacy_birth").alias("birth_date"),
        C.month_or_year_date("licence_yyyymm").alias("licence_date"),
        C.year_start("build_year", 1901, as_of.year).alias("build_date"),
        C.fill_from_fallback("vehicle_value", [C.catalog_price("catalog_price")]).cast("decimal(18,2)").alias("vehicle_value"),
        "premium", res["error_code"].alias("error_code"), res["warning_code"].alias("warning_code"),
        F.coalesce("request_id", F.lit(0)).cast("bigint").alias("request_id"),
        F.lit(None).cast("string").alias("status"), F.lit(NO_BUSINESS).alias("business_id"),
        F.lit(None).cast("int").alias("segment"), *prior_insurance(), "company", "load_ts")
    return out


def offline_quotes(t: Tables, since: dt.datetime) -> DataFrame:
    """Changed offline quotes. Prior insurance and product come from the simulation of the quote's web session."""
    q = t.quote_requests
    simulated = t.web_simulations.select("session_id", "load_ts").join(q.select("session_id", "quote_id"), "session_id")
    keys = changed_keys([(q, F.col("quote_id")), (simulated, F.col("quote_id"))], "load_ts", since).select(F.col("key").alias("quote_id"))
    q = keep_latest(restrict_to_keys(q, keys, "quote_id"), "quote_id", ["load_ts"])
    q = offline_scope_rows(q)
    models = t.vehicle_models.select(*VEHICLE_KEY, "model_id", "vehicle_type")
    q = lookup_with_default(q, keep_earliest(models, VEHICLE_KEY, ["model_id"]), VEHICLE_KEY)
    firms = _business(t).select("business_id", "segment", "business_channel", F.lit(True).alias("known"))
    q = with_simulation(lookup_with_default(q, firms, "business_id"), t.web_simulations)
    q = resolve_product(q, t.products.select("product", "distributor", "product_type", "product_subtype"))
    return q.select(
        F.col("quote_id").cast("decimal(20,0)").alias("quote_key"),
        C.parse_event_timestamp("issued_text").alias("issued_at"),
        F.lit(None).cast("string").alias("aggregator"), F.coalesce("business_channel", code("channel")).alias("channel"),
        C.offline_tax_id("tax_id", "target_id", "quote_id").alias("tax_id"),
        "postcode", "model_id", "vehicle_type", "product", "distributor", F.lit(None).cast("date").alias("birth_date"),
        F.lit(None).cast("date").alias("licence_date"),
        C.year_start(F.col("model_year").try_cast("int"), 1901, 9999).alias("build_date"),
        F.lit(None).cast("decimal(18,2)").alias("vehicle_value"), "premium", "error_code",
        F.lit(0).alias("warning_code"), F.coalesce("request_id", F.lit(0)).alias("request_id"),
        rcode("status").alias("status"),
        F.when(F.col("known"), F.col("business_id")).otherwise(F.lit(NO_BUSINESS)).alias("business_id"), "segment",
        *prior_insurance(), "company", "load_ts")


def build_quotes(spark: SparkSession, tables_dir: str, since: dt.datetime | str = DEFAULT_WATERMARK,
                 as_of: dt.date = dt.date(2018, 12, 31)) -> DataFrame:
    """Changed web and offline quotes, cleansed and enriched, in one schema and key space."""
    t = Tables(spark, tables_dir)
    since = _since(since)
    web = web_quotes(t, since, as_of).withColumn("source", F.lit("W"))
    off = offline_quotes(t, since).withColumn("source", F.lit("O"))
    out = web.unionByName(off)
    return classify_parties(out, "tax_id").select(*QUOTE_COLUMNS)


# ---------------------------------------------------------------------- estimates / inspections

DOC_COLUMNS = ["doc_id", "event_ts", "issued_at", "channel", "branch", "company", "business_id",
               "segment", "is_fleet", "office_code", "tax_id", "party_type", "operator",
               "model_id", "vehicle_type", "catalog_price", "postcode", "holder_birth_date",
               "driver_birth_date", "sex", "product", "has_glass", "glass_payment", "warranty",
               "premium", "load_ts"]


def _changed_documents(t: Tables, since: dt.datetime) -> DataFrame:
    return changed_keys([(t.operations, F.col("doc_id")), (t.inspection_requests, F.col("doc_id"))],
                        "load_ts", since).select(F.col("key").alias("doc_id"))


def _document_rows(t: Tables, rows: DataFrame) -> DataFrame:
    """Cleanse and enrich issue operations of estimates or inspections."""
    follow = (t.operations.where((code("op_type") == "F") & (code("action") == "R"))
              .groupBy("doc_id").agg(F.min("issue_ts").alias("__follow")))
    timed = rows.join(follow, "doc_id", "left").withColumn(
        "event_ts", F.when(code("action") == "F", F.col("issue_ts")).otherwise(
            F.coalesce("__follow", F.col("issue_ts") + F.expr("INTERVAL 1 SECOND")))).drop("__follow")
    d = lookup_with_default(timed, _business(t), "business_id")
    d = lookup_with_default(d, _models(t), "model_id")
    prods = t.products.select(F.col("product").alias("__p"), "cover_flags", F.col("glass_payment").alias("__gp"),
                              F.lit(True).alias("__m"))
    d = d.join(bounded_broadcast(prods), d["product"] == F.col("__p"), "left")
    cover = C.coverage_columns("product", "doc_id", "cover_flags", "__gp", F.col("__m").isNotNull())
    d = classify_parties(d.withColumn("tax_id", clean_tax_id("tax_id")), "tax_id", sex_col="sex")
    holder_birth = C.bounded_date("birth_date")
    return d.select(
        "doc_id", "event_ts", C.compose_timestamp("issue_date", "issue_ts", end_of_day=False).alias("issued_at"),
        F.coalesce("business_channel", code("channel")).alias("channel"),
        C.recode_branch("branch").alias("branch"),
        C.recode_company("company").alias("company"), "business_id", "segment", "is_fleet",
        "office_code", "tax_id", "party_type", "operator", "model_id", "vehicle_type", "catalog_price",
        "postcode", holder_birth.alias("holder_birth_date"),
        F.when(F.col("driver_flag") == 0, holder_birth).alias("driver_birth_date"), "sex", "product",
        *[v.alias(k) for k, v in cover.items()], "premium", "load_ts")


def build_estimates(spark: SparkSession, tables_dir: str,
                    since: dt.datetime | str = DEFAULT_WATERMARK) -> DataFrame:
    """Changed estimates issued from 2007 with ids from 9,000,000: earliest issue per document."""
    t = Tables(spark, tables_dir)
    scoped = estimate_scope_rows(t.operations, t.inspection_requests)
    scoped = restrict_to_keys(scoped, _changed_documents(t, _since(since)), "doc_id").where(
        (F.col("doc_id") > MIN_DOCUMENT_ID) & (F.year("issue_date") >= FIRST_DOCUMENT_YEAR))
    earliest = keep_earliest(scoped, "doc_id", ["issue_ts", "load_ts"])
    return _document_rows(t, earliest).select(*DOC_COLUMNS)


def build_inspections(spark: SparkSession, tables_dir: str,
                      since: dt.datetime | str = DEFAULT_WATERMARK) -> DataFrame:
    """Changed inspections: latest issue per document, with the assessor, operator, time and
    product at opening taken from the audit trail.

    Openings weren't recorded with their product at first, so the product is NULL for inspections
    issued before ``OPENING_PRODUCT_FROM``."""
    t = Tables(spark, tables_dir)
    scoped = inspection_scope_rows(t.operations, t.inspection_requests)
    scoped = restrict_to_keys(scoped, _changed_documents(t, _since(since)), "doc_id").where(
        (F.col("doc_id") > MIN_DOCUMENT_ID) & (F.year("issue_date") >= FIRST_DOCUMENT_YEAR)
        & ~F.col("doc_id").isin(*EXCLUDED_INSPECTIONS))
    latest = keep_latest(scoped, "doc_id", ["issue_ts", "load_ts"])
    rows = _document_rows(t, latest)
    opening = join_asof_tiered(latest.select("doc_id", "issue_ts"), t.inspection_audit, "doc_id",
                               "issue_ts", "generated_ts", "product", out_col="opening_product")
    request = keep_latest(t.inspection_requests, "doc_id", ["handled_on", "load_ts"]).select(
        "doc_id", "handled_on", F.col("request_type"), F.col("workshop"), F.col("amount"))
    assessor = qualifying_audit(t.inspection_audit).select(
        "doc_id", "handled_on", F.col("assessor"), F.col("operator").alias("assessor_operator"),
        F.col("generated_ts").alias("assessed_ts"))
    opened = openings(latest, t.inspection_requests, t.inspection_audit).select("doc_id", "opened_ts", "opened_by")
    recorded = latest.where(F.col("issue_date") >= date_lit(OPENING_PRODUCT_FROM)).select("doc_id")
    opening = opening.join(recorded, "doc_id", "left_semi")
    return (rows.join(opening.select("doc_id", "opening_product").distinct(), "doc_id", "left")
            .join(opened, "doc_id", "left")
            .join(request, "doc_id", "left").join(assessor, ["doc_id", "handled_on"], "left"))


# ---------------------------------------------------------------------------- policies

LEASE_YEARS = 4          # company-1 leases run this many years from their start


def build_policies(spark: SparkSession, tables_dir: str,
                   since: dt.datetime | str = DEFAULT_WATERMARK) -> DataFrame:
    """Policy master: one row per changed policy with its dates, channel, business, issue
    event, initial premium, contract end and party type."""
    t = Tables(spark, tables_dir)
    since = _since(since)
    keys = changed_keys([(t.policy_movements, F.col("policy_id")), (t.policy_feed, F.col("policy_id")),
                         (t.policy_entries, F.col("policy_id"))], "load_ts", since).select(F.col("key").alias("policy_id"))
    m = restrict_to_keys(t.policy_movements, keys, "policy_id")
    latest = keep_latest(m, "policy_id", ["snapshot_date"])
    first = keep_earliest(m, "policy_id", ["snapshot_date"]).select(
        "policy_id", F.col("premium").alias("initial_premium"))
    events = t.policy_feed.where(code("op") == "I").select("policy_id", "generated_ts")
    events = keep_first_or_last(events.join(latest.select("policy_id", "company"), "policy_id"),
                                "policy_id", ["generated_ts"], "company").select(
        "policy_id", F.col("generated_ts").alias("issue_event_ts"))
    p = (latest.join(first, "policy_id", "left").join(events, "policy_id", "left"))
    p = lookup_with_default(p, _business(t).withColumnRenamed("segment", "business_segment"),
                            "business_id")
    p = _with_contract_end(t, p)
    p = p.join(first_receipts(t.policy_entries), "policy_id", "left").withColumn(
        "start_date", F.coalesce("first_receipt", "effective_from"))
    products = t.products.select("product", "product_type", "distributor")
    p = lookup_with_default(p, keep_earliest(products, "product", ["product_type", "distributor"]), "product")
    contract = F.coalesce(F.col("issue_date"), F.to_date("issue_event_ts"))
    p = classify_parties(p.withColumn("tax_id", clean_tax_id("tax_id")), "tax_id")
    return p.select(
        "policy_id", F.col("business_channel").alias("channel"), contract.alias("contract_date"), "start_date",
        F.greatest(contract, F.col("start_date")).alias("booking_date"), "contract_end",
        "status", "product", "product_type", "distributor", "company", "business_id", "business_segment", "is_fleet",
        "is_affinity", "office_code", "tax_id", "party_type", "issue_event_ts", "premium",
        "initial_premium", "load_ts")


def _with_contract_end(t: Tables, policies: DataFrame) -> DataFrame:
    """Add the type and company of each policy's business, and its contract end."""
    firms = t.businesses.select("business_id", code("business_type").alias("business_type"),
                                F.col("company").alias("business_company"))
    rows = lookup_with_default(policies, firms, "business_id").join(lease_months(t.policy_entries), "policy_id", "left")
    return contract_end(rows, start_col="effective_from", stated_end_col="effective_to", stored_end_col="effective_to",
                        is_fleet=F.coalesce(F.col("business_type") == "FL", F.lit(False)),
                        is_lease=F.coalesce(F.col("business_type").isin(*LEASE_TYPES), F.lit(False)),
                        company_col="business_company", lease_years=LEASE_YEARS, months_col="lease_months")


def contract_end_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract end of every policy (latest snapshot): fleet stated end, lease start plus
    years or plus the months of its movements, else the stored end."""
    t = Tables(spark, tables_dir)
    latest = keep_latest(t.policy_movements, "policy_id", ["snapshot_date"])
    return _with_contract_end(t, latest).select(
        "policy_id", "company", "business_type", "effective_from", "effective_to", "contract_end")


def first_available_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial premium and postcode of each policy: from the earliest snapshot holding it,
    NULLs included (a later snapshot never fills a NULL of an earlier one)."""
    m = Tables(spark, tables_dir).policy_movements
    first = m.groupBy("policy_id").agg(F.min_by(
        F.struct("premium", "postcode", F.col("snapshot_date").cast("string").alias("snapshot")),
        F.struct("snapshot_date", "premium", "postcode")).alias("f"))
    return first.select("policy_id", "f.*")


def refresh_late_certificates(spark: SparkSession, tables_dir: str,
                              master_day: dt.date = dt.date(2018, 12, 28),
                              since: dt.datetime = dt.datetime(2018, 12, 29)) -> DataFrame:
    """Policy master of ``master_day`` patched with the prior-claims data that arrived after
    ``since``: the patched rows take provenance T and a new load time.

    A certificate that arrives after its policy was loaded shows as a new premium in a later
    snapshot; policies whose premium stayed the same had theirs in time and pass unchanged.
    """
    m = Tables(spark, tables_dir).policy_movements
    master = m.where(F.col("snapshot_date") == date_lit(master_day)).select(
        "policy_id", "status", "premium", F.lit("I").alias("provenance"), "load_ts")
    later = m.where(F.col("snapshot_date") > date_lit(master_day))
    later = keep_latest(later, "policy_id", ["snapshot_date"])
    rated = master.select("policy_id", F.col("premium").alias("__rated"))
    later = later.join(rated, "policy_id").where(~F.col("premium").eqNullSafe(F.col("__rated")))
    return refresh_late_dimension(master, later, "policy_id", {"status": "status", "premium": "premium"},
                                  "load_ts", since, new_load_ts=ts_lit(since + dt.timedelta(days=1)),
                                  extra={"provenance": F.lit("T")})
