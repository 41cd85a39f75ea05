"""Quote jobs: scope, channel union, lookups, the simulation link and monthly volume."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.functions import cleansing as C
from carril.functions.codes import UNKNOWN_PRODUCT, WEB_ID_OFFSET, code, rcode
from carril.operators.filters import rows_at_max
from carril.operators.joins import (
    bounded_broadcast,
    hot_keys,
    join_alternative_keys,
    join_valid_at,
    lookup_most_specific,
)
from carril.operators.rules import apply_rules
from carril.operators.sets import union_channels as stack_channels
from carril.operators.sets import union_unmatched
from carril.operators.windows import keep_latest
from carril.sources.tables import Tables, read_table

VEHICLE_KEY = ["make", "model", "submodel", "trim_level", "model_year"]


def offline_scope_rows(quotes: DataFrame) -> DataFrame:
    """Offline requests in scope: sold or forwarded, or unsold with policy 0; not web."""
    s = rcode("status")
    in_scope = (s.isin("S", "U") | ((s == "N") & (F.col("target_id") == 0))) & (F.col("channel") != "W")
    return quotes.where(F.coalesce(in_scope, F.lit(False)))


def offline_quote_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "quote_requests")
    return offline_scope_rows(q).select("quote_id", "status", "target_id", "channel", "load_ts")


def union_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web simulations and in-scope offline quotes in one key space."""
    t = Tables(spark, tables_dir)
    web = t.web_simulations.select("sim_id", "tax_id", "load_ts")
    off = offline_scope_rows(t.quote_requests).select("quote_id", "tax_id", "load_ts")
    stacked = stack_channels([
        (web, "W", F.col("sim_id").cast("decimal(20,0)") + F.lit(WEB_ID_OFFSET)),
        (off, "O", F.col("quote_id").cast("decimal(20,0)")),
    ])
    return stacked.select("quote_key", "source", "tax_id", "load_ts")


def vehicle_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog model of each quote request by the five-part vehicle key (exact text)."""
    t = Tables(spark, tables_dir)
    models = t.vehicle_models.select(*VEHICLE_KEY, "model_id", "vehicle_type", "price")
    q = t.quote_requests.select("quote_id", "load_ts", *VEHICLE_KEY)
    return q.join(bounded_broadcast(models), VEHICLE_KEY, "left").select(
        "quote_id", "load_ts", "model_id", "vehicle_type", "price")


def resolve_product(sims: DataFrame, products: DataFrame) -> DataFrame:
    """Product by type and subtype, else by type with an empty subtype, else ``ZZ``."""
    p_sub = code("product_subtype")
    return lookup_most_specific(
        sims, products,
        levels=[([F.col("product_type"), code("product_subtype")], [F.col("product_type"), p_sub]),
                ([F.col("product_type"), F.lit("")], [F.col("product_type"), p_sub])],
        value_cols=["product", "distributor"], defaults={"product": UNKNOWN_PRODUCT},
        order_col="product")


def product_most_specific(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sims = t.web_simulations.select("sim_id", "load_ts", "product_type", "product_subtype")
    prods = t.products.select("product", "distributor", "product_type", "product_subtype")
    return resolve_product(sims, prods).select("sim_id", "load_ts", "product", "distributor")


RULE_CONDITIONS = {"company": 1, "channel": 2, "business_id": 4}   # what each adds to a rule's priority


def product_rules(estimates: DataFrame) -> DataFrame:
    """Rules for the product of a quote, taken from what estimates were made for.

    Each rule fixes some of company, channel and business to values that an estimate has, and leaves
    the others open. Its product is the most frequent one among the estimates with those values.
    """
    names = list(RULE_CONDITIONS)
    sets = [[c for k, c in enumerate(names) if chosen >> k & 1] for chosen in range(1 << len(names))]
    cases = estimates.select("doc_id", code("product").alias("product"), "company",
                             *[F.when(code(c) != "", code(c)).alias(c) for c in names[1:]])
    # one entry for each set of conditions whose values the estimate has
    entry = [F.when(F.forall(F.array(*[F.col(c).isNotNull() for c in fixed] or [F.lit(True)]), lambda known: known), F.struct(
        *[(F.col(c) if c in fixed else F.lit(None).cast(cases.schema[c].dataType)).alias(c) for c in names],
        F.lit(sum(RULE_CONDITIONS[c] for c in fixed)).alias("priority"))) for fixed in sets]
    counted = (cases.select("doc_id", "product", F.explode(F.array_compact(F.array(*entry))).alias("rule"))
               .groupBy("rule", "product").agg(F.count_distinct("doc_id").alias("n")))
    return counted.groupBy("rule").agg(F.min_by("product", F.struct(-F.col("n"), "product")).alias("product")).select("rule.*", "product")


def resolve_products(spark: SparkSession, tables_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Product of each quote (its latest load) by the matching rule of highest priority, else ``ZZ``.

    ``rules`` has company, channel, business_id, priority and product; a NULL condition is open.
    Without it, the rules come from the estimates. Codes compare trimmed and ignoring case.
    """
    t = Tables(spark, tables_dir)
    if rules is None:
        rules = product_rules(t.operations.where(code("op_type") == "I"))
    coded = {c: code(c) for c in ("channel", "business_id")}
    latest = keep_latest(t.quote_requests.select("quote_id", "load_ts", *RULE_CONDITIONS), "quote_id", ["load_ts"])
    found = apply_rules(latest.withColumns(coded), rules.withColumns({**coded, "product": code("product")}),
                        list(RULE_CONDITIONS), ["product"])
    return found.select("quote_id", F.coalesce("product", F.lit(UNKNOWN_PRODUCT)).alias("product"), F.col("priority").cast("int"))


def segment_at_quote_date(spark: SparkSession, tables_dir: str,
                          default_label: str = "N/D") -> DataFrame:
    """Customer segment valid on each quote's own date, with a default label.

    Tax ids are hot (one leasing firm holds a tenth of all requests), so the keys holding
    a large share of the quotes are salted across tasks.
    """
    t = Tables(spark, tables_dir)
    q = t.quote_requests.select("quote_id", "load_ts", code("tax_id").alias("__tax"),
                                F.to_date("generated_ts").alias("__day"))
    seg = t.customer_segments.select(code("tax_id").alias("__seg_tax"), "valid_from", "valid_to",
                                     "segment")
    hot = hot_keys(q, "__tax")
    out = join_valid_at(q, seg, F.col("__tax"), F.col("__seg_tax"), F.col("__day"), hot=hot)
    return out.select("quote_id", "load_ts",
                      F.when(F.col("__seg_tax").isNull(), F.lit(default_label))
                      .otherwise(F.col("segment")).alias("segment"))


def _link_keys(row_id: str, prefix: str = "") -> list[Column]:
    """What links simulations and requests: the session, or the holder with the postcode, each with the company."""
    tax = C.web_tax_id("tax_id", row_id)
    keys = {"session": F.col("session_id"), "tax": F.when(~tax.startswith("#"), tax),
            "post": F.coalesce("postcode", F.lit("")), "comp": F.coalesce("company", F.lit(0))}
    return [key.alias(prefix + name) for name, key in keys.items()]


def linked_simulations(sims: DataFrame, requests: DataFrame) -> DataFrame:
    """Ids of the simulations that share a key set with any of the requests; an id may repeat."""
    s = sims.select("sim_id", *_link_keys("sim_id"))
    r = requests.where(F.col("request_id").isNotNull()).select(*_link_keys("quote_id"))
    by_session, by_holder = (s.join(r, keys, "left_semi").select("sim_id") for keys in (["session", "comp"], ["tax", "post", "comp"]))
    return by_session.union(by_holder)


def link_simulations(sims: DataFrame, requests: DataFrame) -> DataFrame:
    """Each web simulation with the newest quote request linked by either key set.

    Key set 1 is the web session with the company. Key set 2 is the holder (tax id in warehouse
    form on both sides; missing ids match nothing) with the postcode, a NULL postcode counting
    as blank, and the company, NULL counting as 0. Quotes that never became a request have no
    request id and are left out. Simulations without a link get request 0.
    """
    requests = requests.where(F.col("request_id").isNotNull())
    s = sims.select("sim_id", *_link_keys("sim_id", "s_"))
    r = requests.select(F.col("quote_id").alias("linked_quote_id"), "request_id", *_link_keys("quote_id", "r_"),
                        F.col("generated_ts").alias("request_ts"))
    matched = join_alternative_keys(
        s, r,
        key_sets=[[(s["s_session"], r["r_session"]), (s["s_comp"], r["r_comp"])],
                  [(s["s_tax"], r["r_tax"]), (s["s_post"], r["r_post"]), (s["s_comp"], r["r_comp"])]],
        left_id="sim_id",
        order=[F.col("request_ts").desc_nulls_last(), F.col("linked_quote_id").desc(),
               F.col("request_id").desc()],
        right_cols=["linked_quote_id", "request_id", "request_ts"])
    return union_unmatched(matched, sims.select("sim_id").distinct(), "sim_id",
                           {"linked_quote_id": None, "request_id": 0, "request_ts": None}).select(
        "sim_id", F.col("request_id").cast("bigint").alias("request_id"),
        F.col("linked_quote_id").cast("bigint").alias("linked_quote_id"),
        F.col("request_ts").cast("timestamp_ntz").alias("request_ts"))


def link_simulations_to_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return link_simulations(t.web_simulations, t.quote_requests)


def rows_at_max_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of each quote carrying its latest load time, ties kept."""
    q = read_table(spark, tables_dir, "quote_requests")
    return rows_at_max(q, "quote_id", "load_ts").select("quote_id", "status", "target_id", "load_ts")


def quotes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct quotes per month of generation and channel."""
    q = read_table(spark, tables_dir, "quote_requests")
    return (q.select(F.trunc(F.to_date("generated_ts"), "month").alias("month"),
                     code("channel").alias("channel"), "quote_id")
            .groupBy("month", "channel").agg(F.count_distinct("quote_id").alias("quotes")))


__all__ = ["offline_quote_scope", "union_channels", "vehicle_lookup", "product_most_specific",
           "segment_at_quote_date", "link_simulations_to_requests", "rows_at_max_load",
           "quotes_by_month"]


# Reference SQL (DuckDB dialect) stating what each quote job returns.

OFFLINE_QUOTE_SCOPE_SQL = """
SELECT quote_id, status, target_id, channel, load_ts FROM quote_requests
WHERE (upper(rtrim(status)) IN ('S', 'U') OR (upper(rtrim(status)) = 'N' AND target_id = 0))
  AND channel <> 'W'
"""

UNION_CHANNELS_SQL = """
SELECT CAST(CAST(sim_id AS DECIMAL(20,0)) + CAST('90000000000000000000' AS DECIMAL(21,0)) AS DECIMAL(20,0))
       AS quote_key, 'W' AS source, tax_id, load_ts
FROM web_simulations
UNION ALL
SELECT CAST(quote_id AS DECIMAL(20,0)), 'O', tax_id, load_ts FROM quote_requests
WHERE (upper(rtrim(status)) IN ('S', 'U') OR (upper(rtrim(status)) = 'N' AND target_id = 0))
  AND channel <> 'W'
"""

VEHICLE_LOOKUP_SQL = """
SELECT q.quote_id, q.load_ts, m.model_id, m.vehicle_type, m.price
FROM quote_requests q LEFT JOIN vehicle_models m
  ON m.make = q.make AND m.model = q.model AND m.submodel = q.submodel
 AND m.trim_level = q.trim_level AND m.model_year = q.model_year
"""

PRODUCT_MOST_SPECIFIC_SQL = """
WITH l1 AS (SELECT product_type, upper(trim(product_subtype)) AS sub, min(product) AS product
            FROM products GROUP BY 1, 2),
     l2 AS (SELECT product_type, min(product) AS product FROM products
            WHERE upper(trim(product_subtype)) = '' GROUP BY 1)
SELECT s.sim_id, s.load_ts, coalesce(l1.product, l2.product, 'ZZ') AS product, p.distributor
FROM web_simulations s
LEFT JOIN l1 ON l1.product_type = s.product_type AND l1.sub = upper(trim(s.product_subtype))
LEFT JOIN l2 ON l2.product_type = s.product_type
LEFT JOIN products p ON p.product = coalesce(l1.product, l2.product)
"""

SEGMENT_AT_QUOTE_DATE_SQL = """
SELECT q.quote_id, q.load_ts, CASE WHEN c.tax_id IS NULL THEN 'N/D' ELSE c.segment END AS segment
FROM quote_requests q LEFT JOIN customer_segments c
  ON upper(trim(c.tax_id)) = upper(trim(q.tax_id))
 AND CAST(q.generated_ts AS DATE) BETWEEN c.valid_from AND c.valid_to
"""

# Tries every rule on every distinct combination of the quotes' values.
RESOLVE_PRODUCTS_SQL = """
WITH e AS (SELECT DISTINCT doc_id, upper(trim(product)) AS product, company,
                  nullif(upper(trim(channel)), '') AS channel, nullif(upper(trim(business_id)), '') AS business_id
           FROM operations WHERE upper(trim(op_type)) = 'I'),
m AS (SELECT (k & 1) > 0 AS c, (k & 2) > 0 AS h, (k & 4) > 0 AS b, k AS priority FROM range(8) t(k)),
n AS (SELECT priority, CASE WHEN c THEN company END AS company, CASE WHEN h THEN channel END AS channel,
             CASE WHEN b THEN business_id END AS business_id, product, count(DISTINCT doc_id) AS docs
      FROM e, m WHERE (NOT c OR company IS NOT NULL) AND (NOT h OR channel IS NOT NULL) AND (NOT b OR business_id IS NOT NULL)
      GROUP BY ALL),
r AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY priority, company, channel, business_id
                                                 ORDER BY docs DESC, product) = 1),
q AS (SELECT quote_id, company, upper(trim(channel)) AS channel, upper(trim(business_id)) AS business_id FROM quote_requests
      QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY load_ts DESC NULLS LAST) = 1),
d AS (SELECT DISTINCT company, channel, business_id FROM q),
w AS (SELECT d.*, r.product, r.priority FROM d JOIN r
        ON (r.company IS NULL OR r.company = d.company) AND (r.channel IS NULL OR r.channel = d.channel)
       AND (r.business_id IS NULL OR r.business_id = d.business_id)
      QUALIFY row_number() OVER (PARTITION BY d.company, d.channel, d.business_id ORDER BY r.priority DESC) = 1)
SELECT q.quote_id, coalesce(w.product, 'ZZ') AS product, w.priority
FROM q LEFT JOIN w ON q.company IS NOT DISTINCT FROM w.company AND q.channel IS NOT DISTINCT FROM w.channel
                  AND q.business_id IS NOT DISTINCT FROM w.business_id
"""

ROWS_AT_MAX_LOAD_SQL = """
SELECT q.quote_id, q.status, q.target_id, q.load_ts FROM quote_requests q
WHERE q.load_ts = (SELECT max(r.load_ts) FROM quote_requests r WHERE r.quote_id = q.quote_id)
"""

QUOTES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', generated_ts) AS DATE) AS month, upper(trim(channel)) AS channel,
       count(DISTINCT quote_id) AS quotes
FROM quote_requests GROUP BY 1, 2
"""
