"""Estimate and inspection documents: scope, ordering, audit-trail lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.functions.codes import code
from carril.operators.aggregates import effective_event_time as event_time_of
from carril.operators.filters import filter_or_exists
from carril.operators.joins import join_asof_tiered, join_unless_superseded, missing_keys
from carril.operators.windows import first_qualifying_event, keep_earliest, keep_latest
from carril.sources.tables import Tables, read_table

SCOPE_COLUMNS = ["doc_id", "action", "issue_ts", "load_ts"]


def issue_operations(ops: DataFrame) -> DataFrame:
    """Operations of type I (issue), compared trimmed and ignoring case."""
    return ops.where(code("op_type") == "I")


def estimate_scope_rows(ops: DataFrame, requests: DataFrame) -> DataFrame:
    """Issue operations of estimates: action F, or R with a non-T request of the document."""
    issues = issue_operations(ops)
    return filter_or_exists(issues, code("action") == "F", code("action") == "R", requests,
                            code("request_type") != "T", "doc_id")


def inspection_scope_rows(ops: DataFrame, requests: DataFrame) -> DataFrame:
    """Issue operations of inspections: action R, or F with a request naming a workshop, an
    assessor, or of type T."""
    issues = issue_operations(ops)
    evidence = (F.col("workshop").isNotNull()
                | (F.col("assessor").isNotNull() & (F.col("assessor") != 0))
                | (code("request_type") == "T"))
    return filter_or_exists(issues, code("action") == "R", code("action") == "F", requests,
                            F.coalesce(evidence, F.lit(False)), "doc_id")


def estimate_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return estimate_scope_rows(t.operations, t.inspection_requests).select(*SCOPE_COLUMNS)


def inspection_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inspection_scope_rows(t.operations, t.inspection_requests).select(*SCOPE_COLUMNS)


def estimates_without_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate documents with no inspection request at all."""
    t = Tables(spark, tables_dir)
    return missing_keys(t.operations.select("doc_id").distinct(), t.inspection_requests, "doc_id")


def effective_event_times(ops: DataFrame) -> DataFrame:
    """Issue rows with their effective time (own, earliest follow-up, or own plus 1 s)."""
    follow = (code("op_type") == "F") & (code("action") == "R")
    direct = code("action") == "F"
    timed = event_time_of(ops.where(code("op_type").isin("I", "F")), "doc_id", "issue_ts",
                          direct, follow)
    return timed.where(code("op_type") == "I")


def effective_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    ops = read_table(spark, tables_dir, "operations")
    return effective_event_times(ops).select("doc_id", "load_ts", "event_ts")


def keep_earliest_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest issue of each estimate document; a missing time counts as earliest."""
    ops = issue_operations(read_table(spark, tables_dir, "operations"))
    return keep_earliest(ops, "doc_id", ["issue_ts"]).select(
        "doc_id", "issue_ts", "channel", "tax_id", "load_ts")


def keep_latest_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest inspection request per document; missing dates never win."""
    req = read_table(spark, tables_dir, "inspection_requests")
    return keep_latest(req, "doc_id", ["handled_on", "load_ts"]).select(
        "doc_id", "handled_on", "request_type", "status", "assessor", "load_ts")


# Assessor codes: 0 and 99999 name nobody; 67777 is the special desk.
NO_ASSESSOR = (0, 99999)
SPECIAL_DESK = 67777


def qualifying_audit(audit: DataFrame) -> DataFrame:
    qualifies = (((code("event_type") == "I") & F.col("assessor").isNotNull()
                  & ~F.col("assessor").isin(*NO_ASSESSOR))
                 | (F.col("assessor") == SPECIAL_DESK))
    return first_qualifying_event(audit, ["doc_id", "handled_on"],
                                  F.coalesce(qualifies, F.lit(False)), ["generated_ts"])


def first_qualifying_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit = read_table(spark, tables_dir, "inspection_audit")
    return qualifying_audit(audit).select("doc_id", "handled_on", "assessor", "operator",
                                          "generated_ts")


def inspection_product_asof(spark: SparkSession, tables_dir: str,
                            tiers_seconds: tuple[int, ...] = (1, 60)) -> DataFrame:
    """Product of each inspection at its opening, by tiered time matching on the audit."""
    t = Tables(spark, tables_dir)
    issues = issue_operations(t.operations).select("doc_id", "issue_ts", "load_ts")
    return join_asof_tiered(issues, t.inspection_audit, "doc_id", "issue_ts", "generated_ts",
                            "product", tiers_seconds).select(
        "doc_id", "issue_ts", "load_ts", "product")


def audit_unless_superseded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with all its audit rows, unless an audit row is later than the request."""
    t = Tables(spark, tables_dir)
    req = t.inspection_requests.select("doc_id", "handled_on", "load_ts")
    audit = t.inspection_audit.select("doc_id", "handled_on", "generated_ts", "assessor")
    out = join_unless_superseded(req, audit, "doc_id", "handled_on", "handled_on", prefix="audit_")
    return out.select("doc_id", "handled_on", "load_ts", "audit_handled_on",
                      "audit_generated_ts", "audit_assessor")


# Reference SQL (DuckDB dialect), written with EXISTS and correlated subqueries so that it
# is independent of the windows and joins the jobs use.

ESTIMATE_SCOPE_SQL = """
SELECT o.doc_id, o.action, o.issue_ts, o.load_ts FROM operations o
WHERE upper(trim(o.op_type)) = 'I'
  AND (upper(trim(o.action)) = 'F'
       OR (upper(trim(o.action)) = 'R' AND EXISTS (
            SELECT 1 FROM inspection_requests r
            WHERE r.doc_id = o.doc_id AND upper(trim(r.request_type)) <> 'T')))
"""

INSPECTION_SCOPE_SQL = """
SELECT o.doc_id, o.action, o.issue_ts, o.load_ts FROM operations o
WHERE upper(trim(o.op_type)) = 'I'
  AND (upper(trim(o.action)) = 'R'
       OR (upper(trim(o.action)) = 'F' AND EXISTS (
            SELECT 1 FROM inspection_requests r
            WHERE r.doc_id = o.doc_id AND (r.workshop IS NOT NULL
                  OR (r.assessor IS NOT NULL AND r.assessor <> 0)
                  OR upper(trim(r.request_type)) = 'T'))))
"""

ESTIMATES_WITHOUT_REQUEST_SQL = """
SELECT DISTINCT o.doc_id FROM operations o
WHERE NOT EXISTS (SELECT 1 FROM inspection_requests r WHERE r.doc_id = o.doc_id)
"""

EFFECTIVE_EVENT_TIME_SQL = """
SELECT o.doc_id, o.load_ts,
       CASE WHEN upper(trim(o.action)) = 'F' THEN o.issue_ts
            ELSE coalesce((SELECT min(f.issue_ts) FROM operations f
                           WHERE f.doc_id = o.doc_id AND upper(trim(f.op_type)) = 'F'
                             AND upper(trim(f.action)) = 'R'),
                          o.issue_ts + INTERVAL 1 SECOND) END AS event_ts
FROM operations o WHERE upper(trim(o.op_type)) = 'I'
"""

# Earliest issue per document (NULL first); ties make only the key and time comparable.
KEEP_EARLIEST_ESTIMATE_SQL = """
SELECT DISTINCT o.doc_id, o.issue_ts FROM operations o
WHERE upper(trim(o.op_type)) = 'I'
  AND (o.issue_ts IS NULL OR NOT EXISTS (
        SELECT 1 FROM operations p WHERE p.doc_id = o.doc_id AND upper(trim(p.op_type)) = 'I'
          AND (p.issue_ts IS NULL OR p.issue_ts < o.issue_ts)))
"""

KEEP_LATEST_REQUEST_SQL = """
SELECT doc_id, handled_on, load_ts FROM (
  SELECT doc_id, handled_on, load_ts,
         row_number() OVER (PARTITION BY doc_id ORDER BY handled_on DESC NULLS LAST,
                            load_ts DESC NULLS LAST) AS rn
  FROM inspection_requests) WHERE rn = 1
"""

FIRST_QUALIFYING_AUDIT_SQL = """
WITH q AS (SELECT * FROM inspection_audit
           WHERE (upper(trim(event_type)) = 'I' AND assessor IS NOT NULL AND assessor NOT IN (0, 99999))
              OR assessor = 67777)
SELECT DISTINCT a.doc_id, a.handled_on, a.generated_ts FROM q a
WHERE NOT EXISTS (SELECT 1 FROM q b WHERE b.doc_id = a.doc_id AND b.handled_on = a.handled_on
                  AND b.generated_ts < a.generated_ts)
"""

INSPECTION_PRODUCT_ASOF_SQL = """
WITH l AS (SELECT doc_id, issue_ts, load_ts FROM operations WHERE upper(trim(op_type)) = 'I'),
c AS (SELECT DISTINCT l.doc_id, l.issue_ts, a.product, a.generated_ts,
             CASE WHEN abs(epoch_us(a.generated_ts) - epoch_us(l.issue_ts)) <= 1000000 THEN 0
                  WHEN abs(epoch_us(a.generated_ts) - epoch_us(l.issue_ts)) <= 60000000 THEN 1
                  WHEN a.generated_ts < l.issue_ts THEN 2 END AS tier
      FROM l JOIN inspection_audit a ON a.doc_id = l.doc_id),
b AS (SELECT doc_id, issue_ts, product FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, issue_ts
                                     ORDER BY tier, generated_ts DESC, product DESC) AS rn
        FROM c WHERE tier IS NOT NULL) WHERE rn = 1)
SELECT l.doc_id, l.issue_ts, l.load_ts, b.product
FROM l LEFT JOIN b ON b.doc_id = l.doc_id AND b.issue_ts = l.issue_ts
"""

AUDIT_UNLESS_SUPERSEDED_SQL = """
SELECT r.doc_id, r.handled_on, r.load_ts, a.handled_on AS audit_handled_on,
       a.generated_ts AS audit_generated_ts, a.assessor AS audit_assessor
FROM inspection_requests r
LEFT JOIN inspection_audit a ON a.doc_id = r.doc_id
 AND NOT EXISTS (SELECT 1 FROM inspection_audit x WHERE x.doc_id = r.doc_id AND x.handled_on > r.handled_on)
"""
