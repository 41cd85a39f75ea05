"""Columns that complete the conformed tables: sales channels, contract dates and openings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.functions.codes import code
from carril.session import cut_lineage
from carril.sources.tables import Tables

NO_OPERATOR_BEFORE = "2012-12-12"  # openings before this day have no reliable operator or time
LEASE_TYPES = ("RE", "RT")         # business types of leasing firms
BEFORE_ALL_TIMES = "-9999-01-01"   # earlier than any date in the feeds, 0001-01-01 included


def _newest(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The row of each key with the latest ``order``, a date or time; any on ties.

    A row without a time counts as the earliest; rows without a key are left out.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    time = F.coalesce(order, F.lit(BEFORE_ALL_TIMES).cast(rows.schema[order].dataType))
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(order).alias(order), F.max_by(F.struct(*others), time).alias("row"))
    return best.select(key, order, "row.*").select(*rows.columns)


def first_receipts(entries: DataFrame) -> DataFrame:
    """Day from which each policy's first valid receipt takes effect, else its first receipt of any kind."""
    valid = (code("status") == "EM") & code("situation").isin("PT", "PA", "IM")
    return entries.where(code("entry_type") == "RECI").groupBy("policy_id").agg(F.coalesce(
        F.min(F.when(valid, F.col("effective_on"))), F.min("effective_on")).alias("first_receipt"))


def lease_months(entries: DataFrame) -> DataFrame:
    """Months that the uncancelled movements of each leased policy add up to; NULL without any."""
    counted = code("entry_type").isin("ALCN", "PRTC", "PROG", "AMPL") & ~code("status").eqNullSafe("A")
    return entries.where(counted).groupBy("policy_id").agg(F.sum("months").cast("int").alias("lease_months"))


def policy_channel_and_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel, contract, start, booking and end date of every policy in its latest snapshot.

    A policy starts when its first valid receipt takes effect, else its first receipt, else as
    stated. A lease ends after the months that its movements add up to; other policies as stated.
    """
    t = Tables(spark, tables_dir)
    policies = _newest(t.policy_movements.select("policy_id", "snapshot_date", "business_id", "issue_date",
                                                 "effective_from", "effective_to"), "policy_id", "snapshot_date")
    firms = t.businesses.select("business_id", (code("aggregator") == "MOVIL").alias("mobile"),
                                (code("business_type").isin(*LEASE_TYPES) & (F.col("company") == 3)).alias("lease"))
    rows = (policies.join(first_receipts(t.policy_entries), "policy_id", "left")
            .join(lease_months(t.policy_entries), "policy_id", "left").join(firms, "business_id", "left")
            .withColumn("start_date", F.coalesce("first_receipt", "effective_from")))
    return rows.select(
        "policy_id", F.when(F.col("mobile"), F.lit("L")).alias("channel"), F.col("issue_date").alias("contract_date"), "start_date",
        F.greatest("issue_date", "start_date").alias("booking_date"),
        F.when(F.col("lease") & F.col("lease_months").isNotNull(), F.add_months("effective_from", F.col("lease_months")))
        .otherwise(F.col("effective_to")).alias("end_date"))


def openings(operations: DataFrame, requests: DataFrame, audit: DataFrame) -> DataFrame:
    """Each requested inspection among ``operations`` with the first audit row that opened it."""
    issues = _newest(operations.where(code("op_type") == "I").select("doc_id", "issue_ts", "operator"), "doc_id", "issue_ts")
    requests = requests.groupBy("doc_id").agg(F.max("handled_on").alias("handled_on"))
    named = (code("event_type") == "I") & F.col("assessor").isNotNull() & ~F.col("assessor").isin(0, 99999)
    opened = (audit.where(named | (F.col("assessor") == 67777)).where("generated_ts is not null")
              .groupBy("doc_id", "handled_on")
              .agg(F.min_by(F.struct("generated_ts", "operator", "assessor"), "generated_ts").alias("opening")))
    known = F.col("issue_ts").isNull() | (F.col("issue_ts") >= F.lit(NO_OPERATOR_BEFORE).cast("timestamp_ntz"))
    return issues.join(requests, "doc_id").join(opened, ["doc_id", "handled_on"], "left").select(
        "doc_id", "issue_ts", "operator", "handled_on", F.when(known, F.col("opening.generated_ts")).alias("opened_ts"),
        F.when(known, F.col("opening.operator")).alias("opened_by"), F.col("opening.assessor").alias("assessor"))


def inspection_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested inspection with its issue and the first audit row that opened it."""
    t = Tables(spark, tables_dir)
    return openings(t.operations, t.inspection_requests, t.inspection_audit)


def with_simulation(quotes: DataFrame, simulations: DataFrame) -> DataFrame:
    """Add what the newest simulation of each quote's web session says; NULLs without one."""
    sims = _newest(simulations.select("session_id", "aggregator", "prior_insurer", "prior_years", "prior_claims",
                                      "product_type", "product_subtype", "load_ts"), "session_id", "load_ts").drop("load_ts")
    # quotes without a session have no simulation and stay out of that join
    web = quotes.where("session_id is not null").join(sims, "session_id", "left")
    return web.unionByName(quotes.where("session_id is null"), allowMissingColumns=True)


def prior_insurance() -> list[Column]:
    """Prior insurer, years and claims; whoever names an insurer or insured years has no claims unless stated."""
    declared = (F.coalesce("prior_insurer", F.lit(0)) != 0) | (F.coalesce("prior_years", F.lit(0)) != 0)
    return [F.when(declared, F.coalesce(c, F.lit(0))).otherwise(F.col(c)).alias(c) for c in ("prior_insurer", "prior_years", "prior_claims")]


def widen_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote table with business, channel, prior insurance, product and vehicle of each quote.

    The widened table is written under the shared folder and returned as read back.
    """
    t = Tables(spark, tables_dir)
    vehicle = ["make", "model", "submodel", "trim_level", "model_year"]
    quotes = _newest(t.quote_requests.select("quote_id", "session_id", "business_id", "channel", *vehicle, "load_ts"), "quote_id", "load_ts")
    products = t.products.select("product", "product_type", F.coalesce(code("product_subtype"), F.lit("")).alias("subtype"))
    products = products.groupBy("product_type", "subtype").agg(F.min("product").alias("product"))
    exact, general = products.withColumnRenamed("product", "exact"), products.where("subtype = ''").select("product_type", F.col("product").alias("general"))
    firms = t.businesses.select("business_id", "segment", F.lit(True).alias("known"))
    models = t.vehicle_models.groupBy(*vehicle).agg(F.first(F.struct("vehicle_type", "price")).alias("vehicle"))
    rows = with_simulation(quotes, t.web_simulations).withColumn("subtype", code("product_subtype"))
    rows = (rows.join(exact, ["product_type", "subtype"], "left").join(general, "product_type", "left")
            .join(firms, "business_id", "left").join(models, vehicle, "left"))
    return cut_lineage(rows.select(
        "quote_id", F.when(F.col("known"), F.col("business_id")).otherwise("0").alias("business_id"), "segment",
        F.when(code("aggregator") == "MOVIL", "L").otherwise(F.col("channel")).alias("channel"), *prior_insurance(),
        F.when(F.col("prior_insurer").isNotNull() | F.col("prior_years").isNotNull(), "T").otherwise("N").alias("prior_source"),
        F.coalesce("exact", "general", F.lit("ZZ")).alias("product"), "vehicle.vehicle_type", "vehicle.price"), "quotes")
