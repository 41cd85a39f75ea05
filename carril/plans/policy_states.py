"""Policy histories from the change feed, and checks of a snapshot before it is loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carril.functions.codes import OPEN_END, as_date, code, date_lit
from carril.operators.history import comparable
from carril.operators.joins import exclude_quarantined
from carril.operators.maintenance import VALID_OPS
from carril.plans.policies import current_policies
from carril.session import new_run_dir
from carril.sources.sinks import write_table
from carril.sources.tables import Tables

STATE = {"status": "string", "product": "string", "premium": "number", "postcode": "string"}


def history_from_policy_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type-2 history of every policy from its change feed, in whatever order the changes arrived.

    The last change of a day counts. It opens a version if it says anything new; a deletion is a
    state of its own, and a later change revives the policy. The history is written to ``out_dir``.
    """
    feed = Tables(spark, tables_dir).policy_feed.where(code("op").isin(*VALID_OPS))
    said = F.struct(*STATE, (code("op") == "D").alias("deleted"))
    days = (feed.groupBy("policy_id", F.to_date("generated_ts").alias("valid_from"))
            .agg(F.max_by(said, F.struct("generated_ts", "load_ts")).alias("said")).select("policy_id", "valid_from", "said.*"))
    by_day = Window.partitionBy("policy_id").orderBy("valid_from")
    state = F.struct(*[comparable(F.col(c), kind).alias(c) for c, kind in STATE.items()], "deleted")
    opened = (days.withColumn("state", state).withColumn("before", F.lag("state").over(by_day))
              .where("not state <=> before"))
    history = opened.withColumns({
        "valid_to": F.coalesce(F.date_sub(F.lead("valid_from").over(by_day), 1), date_lit(OPEN_END)),
        "is_first": F.col("before").isNull()})
    return write_table(history.select("policy_id", "valid_from", "valid_to", *STATE, "deleted", "is_first"),
                       out_dir or new_run_dir(spark, "feed_history"))


HISTORY_FROM_POLICY_FEED_SQL = """
WITH d AS (SELECT *, CAST(generated_ts AS DATE) AS day, upper(trim(op)) = 'D' AS deleted FROM policy_feed
           WHERE upper(trim(op)) IN ('I', 'R', 'D')
           QUALIFY row_number() OVER (PARTITION BY policy_id, day ORDER BY generated_ts DESC, load_ts DESC) = 1),
s AS (SELECT *, upper(rtrim(coalesce(status, ''))) || '|' || upper(rtrim(coalesce(product, ''))) || '|' || coalesce(premium, 0)
                || '|' || upper(rtrim(coalesce(postcode, ''))) || '|' || deleted AS state FROM d),
v AS (SELECT *, lag(state) OVER (PARTITION BY policy_id ORDER BY day) AS before FROM s
      QUALIFY before IS NULL OR before <> state)
SELECT policy_id, day AS valid_from,
       coalesce(CAST(lead(day) OVER (PARTITION BY policy_id ORDER BY day) - 1 AS DATE), DATE '2050-12-30') AS valid_to,
       deleted, before IS NULL AS is_first
FROM v
"""


def _insured_twice(policies: DataFrame) -> DataFrame:
    """Policies in force whose vehicle another one insures on one of the same days.

    In order of their first day, a policy meets an earlier one if any of these ends late enough, and
    a later one if the next begins early enough. So no pairs are listed.
    """
    last = F.coalesce("effective_to", F.lit("9999-12-31").cast("date"))
    rows = policies.where((code("status") == "V") & (code("plate") != "")).select(
        "policy_id", code("plate").alias("plate"), F.col("effective_from").alias("first"), last.alias("last")).where("first <= last")
    in_order = Window.partitionBy("plate").orderBy("first", "policy_id")
    return rows.withColumns({
        "latest_end": F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
        "next_start": F.lead("first").over(in_order)}).where("latest_end >= first or next_start <= last").select("policy_id")


def quarantine_policies(spark: SparkSession, tables_dir: str, snapshot: dt.date | str = dt.date(2018, 12, 30),
                        out_dir: str | None = None) -> DataFrame:
    """Every fault of the policies in a snapshot: ``policy_id`` and ``fault``.

    Faults are unknown businesses, products and models, an end before the start (``DATES``), a vehicle
    insured twice at a time (``PLATE``) and policies in force that the change feed has deleted
    (``DELETED``). The faults are written to ``out_dir/quarantine``, the policies without any, ready
    to be loaded, to ``out_dir/snapshot``.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "checked_policies")
    rows = t.policy_movements.where(F.col("snapshot_date") == date_lit(as_date(snapshot))).dropDuplicates(["policy_id"])
    faults = []
    for name, known, key in (("BUSINESS", t.businesses, "business_id"), ("PRODUCT", t.products, "product")):
        keys = known.select(code(key).alias("__known"))
        faults.append((name, rows.join(keys, code(F.col(key)) == F.col("__known"), "left_anti")))
    faults.append(("MODEL", rows.join(t.vehicle_models.select("model_id"), "model_id", "left_anti")))
    faults.append(("DATES", rows.where("effective_to < effective_from")))
    faults.append(("PLATE", _insured_twice(rows)))
    deleted = current_policies(t.policy_feed).where("not is_current").select("policy_id")
    faults.append(("DELETED", rows.where(code("status").isin("V", "S")).join(deleted, "policy_id", "left_semi")))
    found = None
    for name, faulty in faults:
        part = faulty.select("policy_id", F.lit(name).alias("fault"))
        found = part if found is None else found.union(part)
    quarantine = write_table(found, f"{out_dir}/quarantine")
    write_table(exclude_quarantined(rows, quarantine.select("policy_id").distinct(), "policy_id"), f"{out_dir}/snapshot")
    return quarantine


# Compares every pair of policies on a plate.
QUARANTINE_POLICIES_SQL = """
WITH p AS (SELECT DISTINCT ON (policy_id) *, upper(trim(status)) AS st, upper(trim(plate)) AS pl,
                  coalesce(effective_to, DATE '9999-12-31') AS last
           FROM policy_movements WHERE snapshot_date = DATE '2018-12-30'),
f AS (SELECT * FROM policy_feed WHERE upper(trim(op)) IN ('I', 'R', 'D')
      QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY generated_ts DESC, load_ts DESC) = 1)
SELECT policy_id, 'BUSINESS' AS fault FROM p WHERE NOT EXISTS (
  SELECT 1 FROM businesses b WHERE upper(trim(b.business_id)) = upper(trim(p.business_id)))
UNION ALL SELECT policy_id, 'PRODUCT' FROM p WHERE NOT EXISTS (
  SELECT 1 FROM products b WHERE upper(trim(b.product)) = upper(trim(p.product)))
UNION ALL SELECT policy_id, 'MODEL' FROM p WHERE NOT EXISTS (SELECT 1 FROM vehicle_models b WHERE b.model_id = p.model_id)
UNION ALL SELECT policy_id, 'DATES' FROM p WHERE effective_to < effective_from
UNION ALL SELECT policy_id, 'PLATE' FROM p WHERE st = 'V' AND pl <> '' AND effective_from <= last AND EXISTS (
  SELECT 1 FROM p o WHERE o.pl = p.pl AND o.policy_id <> p.policy_id AND o.st = 'V' AND o.effective_from <= o.last
    AND o.effective_from <= p.last AND p.effective_from <= o.last)
UNION ALL SELECT p.policy_id, 'DELETED' FROM p JOIN f USING (policy_id) WHERE upper(trim(f.op)) = 'D' AND p.st IN ('V', 'S')
"""
