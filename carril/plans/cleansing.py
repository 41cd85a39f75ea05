"""Cleansing jobs: each cleans one raw feed with the rules of ``carril.functions``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.functions import cleansing as C
from carril.functions.codes import code
from carril.operators.joins import bounded_broadcast, lookup_with_default
from carril.sources.tables import Tables, read_table


def normalize_web_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder tax id of every web simulation in warehouse form."""
    sims = read_table(spark, tables_dir, "web_simulations")
    return sims.select("sim_id", C.web_tax_id("tax_id", "sim_id").alias("tax_id"))


def normalize_offline_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing tax ids of quote requests replaced by a synthetic id."""
    q = read_table(spark, tables_dir, "quote_requests")
    return q.select("quote_id", "load_ts",
                    C.offline_tax_id("tax_id", "target_id", "quote_id").alias("tax_id"))


def split_vehicle_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web vehicle code cut into make, model, submodel, trim and model year."""
    sims = read_table(spark, tables_dir, "web_simulations").select("sim_id", "load_ts", "vehicle_code")
    return C.split_fixed_width_key(sims, "vehicle_code").drop("vehicle_code")


def parse_issue_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue times of web simulations and offline quote requests parsed from text."""
    t = Tables(spark, tables_dir)
    web = t.web_simulations.select(F.lit("W").alias("source"), F.col("sim_id").alias("id"),
                                   "issued_text", "load_ts")
    off = t.quote_requests.select(F.lit("O").alias("source"), F.col("quote_id").alias("id"),
                                  "issued_text", "load_ts")
    return C.parse_event_timestamps(web.unionByName(off), {"issued_at": "issued_text"})


def sanitize_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared birth dates of web simulations, with the bounded legacy fallback."""
    sims = read_table(spark, tables_dir, "web_simulations")
    return sims.select("sim_id", "load_ts",
                       C.sanitize_birth_date("birth_text", "legacy_birth").alias("birth_date"))


def complete_partial_dates(spark: SparkSession, tables_dir: str,
                           as_of: dt.date = dt.date(2018, 12, 31)) -> DataFrame:
    """Licence months and build years of web simulations as dates."""
    sims = read_table(spark, tables_dir, "web_simulations").select(
        "sim_id", "load_ts", "licence_yyyymm", "build_year")
    return C.complete_partial_dates(sims, "licence_yyyymm", "build_year", as_of).select(
        "sim_id", "load_ts", "licence_date", "build_date")


def compose_issue_times(spark: SparkSession, tables_dir: str, end_of_day: bool = True) -> DataFrame:
    """Issue date and time of day of each estimate operation rejoined."""
    ops = read_table(spark, tables_dir, "operations")
    return ops.select("doc_id", "op_type", "load_ts",
                      C.compose_timestamp("issue_date", "issue_ts", end_of_day).alias("issued_at"))


def recode_branch_and_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch and company of estimate operations in the warehouse's code lists."""
    ops = read_table(spark, tables_dir, "operations")
    return ops.select("doc_id", "op_type", "load_ts", C.recode_branch("branch").alias("branch"),
                      C.recode_company("company").alias("company"))


def vehicle_prices(models: DataFrame) -> DataFrame:
    """One usable catalog price per five-part vehicle key (the smallest model id wins)."""
    keys = ["make", "model", "submodel", "trim_level", "model_year"]
    return (models.groupBy(*keys)
            .agg(F.min_by("price", "model_id").alias("catalog_price")))


def vehicle_value_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared vehicle value, else the model's catalog price, else 0."""
    t = Tables(spark, tables_dir)
    sims = C.split_fixed_width_key(
        t.web_simulations.select("sim_id", "load_ts", "vehicle_code", "vehicle_value"),
        "vehicle_code")
    keys = ["make", "model", "submodel", "trim_level", "model_year"]
    priced = lookup_with_default(sims, vehicle_prices(t.vehicle_models), keys)
    value = C.fill_from_fallback("vehicle_value", [C.catalog_price("catalog_price")], empty=0)
    return priced.select("sim_id", "load_ts", value.cast("decimal(18,2)").alias("vehicle_value"))


def result_code_types(spark: SparkSession, types: dict[int, str] | None = None) -> DataFrame:
    rows = sorted((C.QUOTE_ERROR_TYPES if types is None else types).items())
    return spark.createDataFrame(rows, "code int, code_type string")


def classify_quote_errors(spark: SparkSession, tables_dir: str,
                          types: dict[int, str] | None = None) -> DataFrame:
    """Each web simulation's result code split into an error and a warning code."""
    sims = read_table(spark, tables_dir, "web_simulations")
    typed = sims.join(F.broadcast(result_code_types(spark, types)),
                      sims["error_code"] == F.col("code"), "left")
    res = C.classify_result_code("error_code", "premium", F.col("code_type"))
    return typed.select("sim_id", "load_ts", res["error_code"].alias("error_code"),
                        res["warning_code"].alias("warning_code"))


def classify_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet and affinity flags, mobile channel and office code of every business."""
    b = read_table(spark, tables_dir, "businesses")
    flags = C.business_flags("business_type", "aggregator", "office")
    return b.select("business_id", *[v.alias(k) for k, v in flags.items()])


def coverage_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Glass cover, its payment mode and warranty code of each estimate operation's product."""
    t = Tables(spark, tables_dir)
    prods = t.products.select(F.col("product").alias("__p"), "cover_flags", "glass_payment",
                              F.lit(True).alias("__matched"))
    ops = t.operations.select("doc_id", "load_ts", "product")
    joined = ops.join(bounded_broadcast(prods), ops["product"] == F.col("__p"), "left")
    cols = C.coverage_columns("product", "doc_id", "cover_flags", "glass_payment",
                              F.col("__matched").isNotNull())
    return joined.select("doc_id", "load_ts", *[v.alias(k) for k, v in cols.items()])


def prior_insurance_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior insurer, years and claims of each web simulation, taken together from one source.

    The declared triple wins when it names an insurer with some years (``T``); a partial
    declaration is completed as an estimate (``I``) from the holder's most frequent declared
    insurer, with years and claims of its newest declaration; otherwise nothing is known (``N``).
    """
    sims = read_table(spark, tables_dir, "web_simulations")
    holder = C.web_tax_id("tax_id", "sim_id")
    declared = sims.withColumn("holder", holder)
    estimated = (declared.where(F.col("prior_insurer").isNotNull())
                 .groupBy("holder", "prior_insurer").agg(
                     F.count(F.lit(1)).alias("n"),
                     F.max(F.struct("load_ts", F.col("prior_years").alias("y"),
                                    F.col("prior_claims").alias("c"))).alias("last"))
                 .groupBy("holder").agg(F.max_by(F.struct("prior_insurer", "last.y", "last.c"),
                                                 F.struct("n", "prior_insurer")).alias("est")))
    d = declared.join(estimated, "holder", "left")
    rec = C.pick_record_with_provenance([
        ("T", F.col("prior_insurer").isNotNull() & (F.coalesce("prior_years", F.lit(0)) > 0),
         [F.col("prior_insurer"), F.col("prior_years"), F.col("prior_claims")]),
        ("I", F.col("est").isNotNull() & ~code("holder").startswith("#"),
         [F.col("est.prior_insurer"), F.col("est.y"), F.col("est.c")]),
        ("T", F.col("prior_insurer").isNotNull(),
         [F.col("prior_insurer"), F.col("prior_years"), F.col("prior_claims")]),
    ], ["prior_insurer", "prior_years", "prior_claims"])
    return d.select("sim_id", "load_ts", rec["prior_insurer"].alias("prior_insurer"),
                    rec["prior_years"].alias("prior_years"),
                    rec["prior_claims"].alias("prior_claims"), rec["provenance"].alias("provenance"))


OPERATOR_SOURCE_CUTOVER = dt.datetime(2017, 6, 21)
OPENING_FIELDS_FROM = dt.date(2012, 12, 12)
OPENING_PRODUCT_FROM = dt.date(2013, 1, 28)


def apply_cutover_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator source switched on 2017-06-21 and opening fields blanked before their dates.

    Before the cut-over the operator comes from the estimate operation; from it on, from the
    inspection audit trail, but only for call-centre users (``CT``). Opening operator and
    time are NULL before 2012-12-12, the opening product before 2013-01-28.
    """
    t = Tables(spark, tables_dir)
    ops = t.operations.where(code("op_type") == "I").select(
        "doc_id", "issue_date", "issue_ts", "operator", "product", "load_ts")
    audit_first = (t.inspection_audit.groupBy("doc_id")
                   .agg(F.min_by(F.struct("operator", "product", "generated_ts"),
                                 "generated_ts").alias("a")))
    j = ops.join(audit_first, "doc_id", "left")
    audit_op = F.when(code("a.operator").startswith("CT"), F.col("a.operator"))
    return j.select(
        "doc_id", "issue_ts", "load_ts",
        C.apply_cutover("issue_ts", OPERATOR_SOURCE_CUTOVER, F.col("operator"), audit_op
                        ).alias("operator"),
        C.apply_cutover("issue_date", OPENING_FIELDS_FROM, F.lit(None).cast("string"),
                        F.col("a.operator")).alias("opening_operator"),
        C.apply_cutover("issue_date", OPENING_FIELDS_FROM, F.lit(None).cast("timestamp_ntz"),
                        F.col("a.generated_ts")).alias("opening_ts"),
        C.apply_cutover("issue_date", OPENING_PRODUCT_FROM, F.lit(None).cast("string"),
                        F.col("a.product")).alias("opening_product"))


# Reference SQL (DuckDB dialect) stating what each cleansing job returns.

NORMALIZE_WEB_TAX_IDS_SQL = """
WITH s AS (SELECT sim_id, trim(replace(upper(tax_id), '0X', 'X')) AS t FROM web_simulations)
SELECT sim_id, left(CASE WHEN t IS NULL OR t = '' THEN '#' || CAST(sim_id AS VARCHAR)
                         WHEN regexp_matches(t, '^[0-9]') THEN right('000000000' || t, 9)
                         ELSE left(t, 1) || right('000000000' || substr(t, 2), 9) END, 10) AS tax_id
FROM s
"""

NORMALIZE_OFFLINE_TAX_IDS_SQL = """
SELECT quote_id, load_ts,
       CASE WHEN tax_id IS NULL THEN left('#' || CAST(CASE WHEN target_id > 0 THEN target_id
                                                          ELSE quote_id END AS VARCHAR), 10)
            ELSE tax_id END AS tax_id
FROM quote_requests
"""

SPLIT_VEHICLE_CODE_SQL = """
WITH s AS (SELECT sim_id, load_ts, vehicle_code AS v,
                  CASE WHEN length(vehicle_code) >= 18 THEN vehicle_code
                       ELSE right(repeat('0', 18) || vehicle_code, 18) END AS p
           FROM web_simulations)
SELECT sim_id, load_ts, substr(p, 1, 5) AS make, substr(p, 6, 3) AS model,
       substr(p, 9, 3) AS submodel, substr(p, 12, 3) AS trim_level,
       CASE WHEN length(v) < 4 THEN v ELSE right(v, 4) END AS model_year
FROM s
"""

SANITIZE_BIRTH_DATES_SQL = """
WITH s AS (SELECT sim_id, load_ts, birth_text, legacy_birth, trim(birth_text) AS t FROM web_simulations),
p AS (SELECT *, CASE WHEN regexp_matches(t, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                          THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE)
                     WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                          THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS d FROM s)
SELECT sim_id, load_ts,
       CASE WHEN birth_text IS NULL THEN
                 CASE WHEN legacy_birth BETWEEN DATE '1901-01-01' AND DATE '2050-12-30' THEN legacy_birth END
            WHEN year(d) BETWEEN 1901 AND 2079 THEN d END AS birth_date
FROM p
"""

COMPLETE_PARTIAL_DATES_SQL = """
SELECT sim_id, load_ts,
       CASE WHEN licence_yyyymm BETWEEN 100000 AND 999999 AND licence_yyyymm % 100 BETWEEN 1 AND 12
                 THEN make_date(licence_yyyymm // 100, licence_yyyymm % 100, 15)
            WHEN licence_yyyymm BETWEEN 1000 AND 9999 THEN make_date(licence_yyyymm, 1, 1) END AS licence_date,
       CASE WHEN build_year BETWEEN 1901 AND 2018 THEN make_date(build_year, 1, 1) END AS build_date
FROM web_simulations
"""

COMPOSE_ISSUE_TIMES_SQL = """
SELECT doc_id, op_type, load_ts,
       CASE WHEN issue_ts IS NULL OR issue_ts = date_trunc('day', issue_ts)
                 THEN CAST(issue_date AS TIMESTAMP) + INTERVAL '23 hours 59 minutes 59 seconds'
            ELSE CAST(issue_date AS TIMESTAMP) + (issue_ts - date_trunc('day', issue_ts)) END AS issued_at
FROM operations
"""

RECODE_BRANCH_AND_COMPANY_SQL = """
SELECT doc_id, op_type, load_ts,
       CASE WHEN regexp_matches(trim(branch), '^[0-9]+$') AND trim(branch) <> '0000' THEN trim(branch)
            ELSE '2800' END AS branch,
       CASE WHEN company = 3 THEN 3 ELSE 1 END AS company
FROM operations
"""

VEHICLE_VALUE_FALLBACK_SQL = """
WITH s AS (SELECT sim_id, load_ts, vehicle_value,
                  CASE WHEN length(vehicle_code) >= 18 THEN vehicle_code
                       ELSE right(repeat('0', 18) || vehicle_code, 18) END AS p,
                  CASE WHEN length(vehicle_code) < 4 THEN vehicle_code ELSE right(vehicle_code, 4) END AS y
           FROM web_simulations),
m AS (SELECT make, model, submodel, trim_level, model_year, arg_min(price, model_id) AS price
      FROM vehicle_models GROUP BY ALL)
SELECT s.sim_id, s.load_ts,
       CAST(CASE WHEN coalesce(s.vehicle_value, 0) > 0 THEN s.vehicle_value
                 ELSE coalesce(CASE WHEN m.price <> 10000000.00 THEN m.price END, 0) END AS DECIMAL(18,2))
       AS vehicle_value
FROM s LEFT JOIN m ON m.make = substr(s.p, 1, 5) AND m.model = substr(s.p, 6, 3)
  AND m.submodel = substr(s.p, 9, 3) AND m.trim_level = substr(s.p, 12, 3) AND m.model_year = s.y
"""

CLASSIFY_QUOTE_ERRORS_SQL = """
WITH s AS (SELECT sim_id, load_ts, error_code AS c, premium,
                  CASE error_code WHEN 3031 THEN 'W' WHEN 120 THEN 'W' WHEN 17 THEN 'E'
                                  WHEN 2004 THEN 'E' WHEN 4410 THEN 'E' END AS ty
           FROM web_simulations)
SELECT sim_id, load_ts,
       CASE WHEN c IS NULL OR c = 0 THEN 0
            WHEN (ty IS NULL OR ty = 'E') AND (premium IS NULL OR premium <= 0) THEN c ELSE 0 END AS error_code,
       CASE WHEN c IS NULL OR c = 0 THEN 0
            WHEN (ty IS NULL OR ty = 'E') AND (premium IS NULL OR premium <= 0) THEN 0 ELSE c END AS warning_code
FROM s
"""

CLASSIFY_BUSINESS_SQL = """
SELECT business_id,
       coalesce(upper(trim(business_type)) = 'FL', false) AS is_fleet,
       coalesce(upper(trim(business_type)) NOT IN ('FL', 'AG', 'MK', 'IN'), true) AS is_affinity,
       CASE WHEN upper(trim(aggregator)) = 'MOVIL' THEN 'L' END AS channel,
       CASE WHEN regexp_matches(trim(office), '^[0-9]{4}$') AND trim(office) <> '0000'
            THEN CAST(trim(office) AS INTEGER) ELSE 9999998 END AS office_code
FROM businesses
"""

COVERAGE_FLAGS_SQL = """
SELECT o.doc_id, o.load_ts,
       CASE WHEN p.product IS NULL THEN NULL ELSE coalesce(substr(p.cover_flags, 4, 1) = 'S', false) END
       AS has_glass,
       CASE WHEN p.product IS NOT NULL AND substr(p.cover_flags, 4, 1) = 'S' THEN p.glass_payment END
       AS glass_payment,
       CASE WHEN o.product IN ('GM1', 'GM9') THEN 3
            WHEN o.product = 'GM0' AND o.doc_id BETWEEN 9000000 AND 9999999 THEN 2 ELSE 0 END AS warranty
FROM operations o LEFT JOIN products p ON p.product = o.product
"""
