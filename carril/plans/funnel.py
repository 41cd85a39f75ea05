"""The conversion funnel: nodes per stage, explicit and inferred edges, journeys with ids
that survive a full rebuild.

Stages: C quote (quote requests), R estimate and V inspection (estimate documents, which
share one id space), P policy (policy snapshots).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.functions import cleansing as C
from carril.functions.codes import (
    FUNNEL_START,
    MAX_OWN_POLICY_ID,
    MIN_DOCUMENT_ID,
    MIN_POLICY_ID,
    as_datetime,
    clean_tax_id,
    code,
    rcode,
    ts_lit,
)
from carril.operators import linkage as L
from carril.operators.joins import bounded_broadcast, salted_left_join
from carril.operators.windows import keep_earliest, keep_latest
from carril.plans.estimates import estimate_scope_rows, inspection_scope_rows, issue_operations
from carril.session import cut_lineage
from carril.sources.tables import Tables

NODE_COLUMNS = ["stage", "id", "issued_ts", "channel", "tax_id", "make", "model", "birth_month",
                "postcode", "sex", "company", "segment", "error_code"]

QUOTE_ERRORS_ALLOWED = (0, 3031)   # clean web quotes: no error, or the warning 3031
OWN_NETWORK = "MM"                 # distributor of the own network's products


class Feeds:
    """The raw tables of one funnel run, optionally as they stood at a load cut-off."""

    def __init__(self, spark: SparkSession, tables_dir: str, loaded_until: dt.datetime | None = None):
        self._t = Tables(spark, tables_dir)
        self._until = loaded_until

    def __getattr__(self, name: str) -> DataFrame:
        df = self._t[name]
        if self._until is not None and "load_ts" in df.columns:
            df = df.where(F.col("load_ts") <= ts_lit(self._until))
        return df


def _postcode(c: str) -> F.Column:
    """Postcode as a number, so that a lost leading zero does not matter."""
    return F.trim(F.col(c)).try_cast("int")


def _birth_month(d) -> F.Column:
    return F.date_format(d, "yyyyMM")


def _segments(f: Feeds) -> DataFrame:
    return bounded_broadcast(f.businesses.select("business_id", "segment"))


def latest_quotes(f: Feeds) -> DataFrame:
    return keep_latest(f.quote_requests, "quote_id", ["load_ts"])


def quote_nodes(f: Feeds, with_birth_month: bool = True) -> DataFrame:
    """Every quote (latest load of each), with the holder's birth month from its web session.

    Most quotes have no session, so the join spreads them instead of hashing NULL to one task.
    """
    q = latest_quotes(f)
    if with_birth_month:
        sims = keep_latest(f.web_simulations.select(
            F.col("session_id").alias("sim_session"), "load_ts",
            C.sanitize_birth_date("birth_text", "legacy_birth").alias("bd")),
            "sim_session", ["load_ts"]).select("sim_session", "bd")
        q = salted_left_join(q, sims, F.col("session_id"), F.col("sim_session"), None, hot=(),
                             spread_by=["quote_id"])
    else:
        q = q.withColumn("bd", F.lit(None).cast("date"))
    q = q.join(_segments(f), "business_id", "left")
    return q.select(F.lit("C").alias("stage"), F.col("quote_id").cast(L.ID_TYPE).alias("id"),
                    F.col("generated_ts").alias("issued_ts"), code("channel").alias("channel"),
                    clean_tax_id("tax_id").alias("tax_id"), "make", "model",
                    _birth_month("bd").alias("birth_month"), _postcode("postcode").alias("postcode"),
                    F.lit(None).cast("int").alias("sex"), "company", "segment", "error_code")


def _document_nodes(rows: DataFrame, stage: str, f: Feeds) -> DataFrame:
    models = bounded_broadcast(f.vehicle_models.select("model_id", "make", "model"))
    d = rows.join(models, "model_id", "left").join(_segments(f), "business_id", "left")
    return d.select(F.lit(stage).alias("stage"), F.col("doc_id").cast(L.ID_TYPE).alias("id"),
                    F.col("issue_ts").alias("issued_ts"), code("channel").alias("channel"),
                    clean_tax_id("tax_id").alias("tax_id"), "make", "model",
                    _birth_month("birth_date").alias("birth_month"),
                    _postcode("postcode").alias("postcode"), "sex", "company", "segment",
                    F.lit(None).cast("int").alias("error_code"))


def estimate_nodes(f: Feeds) -> DataFrame:
    """Estimates: the earliest in-scope issue of each document from 9,000,000."""
    rows = estimate_scope_rows(f.operations, f.inspection_requests).where(
        F.col("doc_id") >= MIN_DOCUMENT_ID)
    return _document_nodes(keep_earliest(rows, "doc_id", ["issue_ts"]), "R", f)


def inspection_nodes(f: Feeds) -> DataFrame:
    """Inspections: the latest in-scope issue of each document above 9,000,000."""
    rows = inspection_scope_rows(f.operations, f.inspection_requests).where(
        F.col("doc_id") > MIN_DOCUMENT_ID)
    return _document_nodes(keep_latest(rows, "doc_id", ["issue_ts"]), "V", f)


def policy_nodes(f: Feeds) -> DataFrame:
    """Policies: the latest snapshot row of each. The sales channel is the channel of the
    quote sold into the policy, else offline (``T``); the issue time is the issue day."""
    p = keep_latest(f.policy_movements, "policy_id", ["snapshot_date"])
    sold = (latest_quotes(f).where(rcode("status") == "S")
            .groupBy(F.col("target_id").alias("policy_id"))
            .agg(F.min_by(code("channel"), "generated_ts").alias("sold_channel")))
    models = bounded_broadcast(f.vehicle_models.select("model_id", "make", "model"))
    prods = bounded_broadcast(f.products.select("product", "distributor"))
    p = (p.join(sold, "policy_id", "left").join(models, "model_id", "left")
         .join(prods, "product", "left").join(_segments(f), "business_id", "left"))
    return p.select(F.lit("P").alias("stage"), F.col("policy_id").cast(L.ID_TYPE).alias("id"),
                    F.to_timestamp_ntz(F.col("issue_date").cast("string")).alias("issued_ts"),
                    F.coalesce("sold_channel", F.lit("T")).alias("channel"),
                    clean_tax_id("tax_id").alias("tax_id"), "make", "model",
                    _birth_month("birth_date").alias("birth_month"),
                    _postcode("postcode").alias("postcode"), F.lit(None).cast("int").alias("sex"),
                    "company", "segment", F.lit(None).cast("int").alias("error_code"),
                    "distributor", "issue_date")


POLICY_EXTRA = ["distributor", "issue_date"]


def funnel_nodes(f: Feeds) -> DataFrame:
    """All nodes of the funnel in one frame; policies also carry their product's
    distributor and their issue day (NULL for the other stages)."""
    extra = [F.lit(None).cast("string").alias("distributor"),
             F.lit(None).cast("date").alias("issue_date")]
    return (quote_nodes(f).select(*NODE_COLUMNS, *extra)
            .unionByName(estimate_nodes(f).select(*NODE_COLUMNS, *extra))
            .unionByName(inspection_nodes(f).select(*NODE_COLUMNS, *extra))
            .unionByName(policy_nodes(f).select(*NODE_COLUMNS, *POLICY_EXTRA)))


# ------------------------------------------------------------------------ explicit edges

def explicit_edge_rows(quotes: DataFrame, links: DataFrame,
                       excluded_policy_ids: tuple[int, ...] = ()) -> DataFrame:
    """C->P for sold quotes, C->R for forwarded quotes, R->P for link rows (rules 1 and 3)."""
    q = quotes.where(F.col("generated_ts") >= ts_lit(FUNNEL_START))
    s = rcode("status")
    # both kinds of link in one pass over the quotes
    sold = (s == "S") & (F.col("target_id") > MIN_POLICY_ID)
    forwarded = (s == "U") & (F.col("target_id") > MIN_DOCUMENT_ID)
    linked = q.where(sold | forwarded)
    lk = links.where((F.col("estimate_id") >= MIN_DOCUMENT_ID)
                     & (F.col("policy_id") >= MIN_POLICY_ID) & (F.col("policy_id") < MAX_OWN_POLICY_ID))
    if excluded_policy_ids:
        lk = lk.where(~F.col("policy_id").isin(*excluded_policy_ids))
    none = F.lit(None)
    return L.union_edges([
        L.edges(linked, "C", F.col("quote_id"), none, F.when(sold, "P").otherwise("R"), F.col("target_id"), none,
                L.RULE_QUOTE_TARGET, False),
        L.edges(lk, "R", F.col("estimate_id"), none, "P", F.col("policy_id"), none, L.RULE_LINK, False),
    ])


def _edge_ids(e: DataFrame) -> DataFrame:
    return e.select("src_stage", F.col("src_id").cast("bigint").alias("src_id"), "dst_stage",
                    F.col("dst_id").cast("bigint").alias("dst_id"))


def explicit_edges(spark: SparkSession, tables_dir: str,
                   excluded_policy_ids: tuple[int, ...] = ()) -> DataFrame:
    """Distinct edges stated by the sources."""
    t = Tables(spark, tables_dir)
    return _edge_ids(explicit_edge_rows(t.quote_requests, t.policy_links, excluded_policy_ids)).distinct()


NOTE_POLICY = r"^[1-4][0-9]{6}"


def note_edge_rows(requests: DataFrame) -> DataFrame:
    """V->P edges from a policy id written in the first 7 characters of a request note;
    the highest inspection per policy wins (rule 2)."""
    r = requests.where((code("request_type") == "T") & (F.upper(F.col("status")) != "C")
                       & (F.col("doc_id") >= MIN_DOCUMENT_ID) & F.col("note").rlike(NOTE_POLICY))
    r = r.withColumn("policy_id", F.substring("note", 1, 7).cast("bigint")).where(
        F.col("policy_id") > MIN_POLICY_ID)
    best = r.groupBy("policy_id").agg(F.max("doc_id").alias("doc_id"))
    none = F.lit(None)
    return L.edges(best, "V", F.col("doc_id"), none, "P", F.col("policy_id"), none, L.RULE_NOTE, False)


def edges_from_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edge_ids(note_edge_rows(Tables(spark, tables_dir).inspection_requests))


# ------------------------------------------------------------------------ inferred edges

def identity_sources(f: Feeds) -> DataFrame:
    """Clean web quotes: latest load, channel W, error code 0 or 3031."""
    return quote_nodes(f, with_birth_month=False).where(
        (F.col("channel") == "W") & F.col("error_code").isin(*QUOTE_ERRORS_ALLOWED))


def issue_nodes(f: Feeds) -> DataFrame:
    """The earliest issue of every document, whatever its scope."""
    # a row without a time never matches, so it mustn't stand for its document either
    ops = keep_earliest(issue_operations(f.operations).where("issue_ts is not null"), "doc_id", ["issue_ts"])
    return _document_nodes(ops, "R", f)


def identity_edge_rows(f: Feeds, earliest_only: bool = False) -> DataFrame:
    """Web quotes to estimates of the same tax id, company and segment within the window;
    ``earliest_only`` keeps each quote's first-ranked estimate only."""
    band = L.earliest_band_edges if earliest_only else L.band_edges
    return band(identity_sources(f), issue_nodes(f), ["tax_id", "company", "segment"], L.RULE_IDENTITY)


def _identity_columns(e: DataFrame) -> DataFrame:
    return e.select(F.col("src_id").cast("bigint").alias("quote_id"), F.col("src_ts").alias("quote_ts"),
                    F.col("dst_id").cast("bigint").alias("doc_id"), F.col("dst_ts").alias("doc_ts"))


def edges_by_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _identity_columns(identity_edge_rows(Feeds(spark, tables_dir)))


def resolve_one_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity edges reduced to one estimate per quote, then one quote per estimate.

    The first pass is computed without listing the candidate pairs: each quote's earliest
    estimate in its window comes from ``earliest_band_edges``."""
    edges = identity_edge_rows(Feeds(spark, tables_dir), earliest_only=True)
    return _identity_columns(L.resolve_one_to_one(edges))


def match_candidates_frames(f: Feeds, nodes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Sources (clean web quotes) and targets (estimates, inspections and own-network
    policies with a known vehicle model) of inferred links, from the funnel's nodes."""
    nodes = funnel_nodes(f) if nodes is None else nodes
    sources = nodes.where((F.col("stage") == "C") & (F.col("channel") == "W")
                          & F.col("error_code").isin(*QUOTE_ERRORS_ALLOWED)).select(*NODE_COLUMNS)
    docs = nodes.where(F.col("stage").isin("R", "V")).select(*NODE_COLUMNS)
    p = nodes.where(F.col("stage") == "P").where(
        (F.col("issue_date") >= F.lit(FUNNEL_START.date().isoformat()).cast("date"))
        & (F.col("id") < MAX_OWN_POLICY_ID) & (F.col("distributor") == OWN_NETWORK))
    # a policy without an issue time counts as issued at the end of its day
    p = p.withColumn("issued_ts", C.compose_timestamp("issue_date", F.lit(None).cast("timestamp_ntz")))
    targets = docs.unionByName(p.select(*NODE_COLUMNS)).where(
        F.col("make").isNotNull() & F.col("model").isNotNull())
    return sources, targets


def match_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources, targets = match_candidates_frames(Feeds(spark, tables_dir))
    return (sources.withColumn("role", F.lit("source"))
            .unionByName(targets.withColumn("role", F.lit("target"))))


FINGERPRINT = ["make", "model", "birth_month", "postcode", "company", "segment"]


def fingerprint_edge_rows(f: Feeds, nodes: DataFrame | None = None,
                          earliest_only: bool = False) -> DataFrame:
    """Inferred edges on vehicle make and model, birth month and postcode, in scope;
    ``earliest_only`` keeps each source's first-ranked edge only."""
    sources, targets = match_candidates_frames(f, nodes)
    band = L.earliest_band_edges if earliest_only else L.band_edges
    return band(sources, targets, FINGERPRINT, L.RULE_FINGERPRINT)


def identity_candidate_rows(f: Feeds, nodes: DataFrame | None = None,
                            earliest_only: bool = False) -> DataFrame:
    sources, targets = match_candidates_frames(f, nodes)
    band = L.earliest_band_edges if earliest_only else L.band_edges
    return band(sources, targets, ["tax_id", "company", "segment"], L.RULE_IDENTITY)


def session_birth_months(f: Feeds) -> DataFrame:
    """Birth months that the simulations of each web session declare."""
    text = F.trim("birth_text")
    stated = F.coalesce(F.try_to_date(text, "dd/MM/yyyy"), F.try_to_date(text, "yyyy-MM-dd"))
    born = F.when(F.col("birth_text").isNull(), F.col("legacy_birth")).otherwise(stated)
    return f.web_simulations.select("session_id", _birth_month(born).alias("birth_month")).where(
        "session_id is not null and birth_month is not null").distinct()


def edges_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean web quotes and later estimates that share vehicle, birth month, postcode, company and segment.

    Estimates sold on the web follow within a week, others within 89 days. A quote has the birth
    months declared in its web session; each pair is returned once.
    """
    f = Feeds(spark, tables_dir)
    sessions = latest_quotes(f).select(F.col("quote_id").cast(L.ID_TYPE).alias("id"), "session_id")
    born = sessions.join(session_birth_months(f), "session_id").select("id", "birth_month")
    sources = identity_sources(f).drop("birth_month").join(born, "id").select(*NODE_COLUMNS)
    return _identity_columns(L.band_edges(sources, issue_nodes(f), FINGERPRINT, L.RULE_FINGERPRINT)).distinct()


def edges_by_shared_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return L.edges_by_shared_id(estimate_nodes(f), inspection_nodes(f))


# ------------------------------------------------------------------------------ journeys

def stated_edges(f: Feeds, nodes: DataFrame) -> DataFrame:
    """Edges that the sources state: explicit links, notes and shared ids."""
    explicit = L.union_edges([explicit_edge_rows(f.quote_requests, f.policy_links),
                              note_edge_rows(f.inspection_requests)])
    # an estimate end that is really an inspection has to be relabelled before its scope is read
    repaired, _ = L.repair_edge_endpoints(explicit, nodes)
    explicit = L.edges_within_scope(repaired, nodes)
    shared = L.edges_by_shared_id(nodes.where(F.col("stage") == "R"),
                                  nodes.where(F.col("stage") == "V"))
    return L.union_edges([explicit, shared])


def inferred_edges(f: Feeds, nodes: DataFrame, earliest_only: bool = False) -> list[DataFrame]:
    """Inferred edges by rule. With ``earliest_only`` each source keeps only its
    first-ranked inferred edge per rule, which is all that one-to-one resolution can keep
    (see ``earliest_band_edges``)."""
    return [identity_candidate_rows(f, nodes, earliest_only), fingerprint_edge_rows(f, nodes, earliest_only)]


def cleaned_edges(f: Feeds, nodes: DataFrame, earliest_only: bool = False) -> DataFrame:
    """One edge per pair of nodes, with its times. Only stated edges can lack a time; the inferred
    ones, which are many more, aren't looked up again."""
    stated = L.backfill_edge_times(stated_edges(f, nodes), nodes)
    return L.dedupe_edges(L.union_edges([stated, *inferred_edges(f, nodes, earliest_only)]))


def clean_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return cleaned_edges(f, cut_lineage(funnel_nodes(f), "funnel_nodes"))


def resolved_edges(f: Feeds, nodes: DataFrame) -> DataFrame:
    cleaned = cut_lineage(cleaned_edges(f, nodes, earliest_only=True), "funnel_edges")
    return cut_lineage(L.resolve_one_to_one(cleaned), "funnel_resolved")


def chain_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = Feeds(spark, tables_dir)
    return L.chain_journeys(resolved_edges(f, cut_lineage(funnel_nodes(f), "funnel_nodes")))


def singleton_candidates(nodes: DataFrame) -> DataFrame:
    """Nodes that may stand alone: dated from 2007-09-01; inspections above 9,000,000."""
    return nodes.where((F.col("issued_ts") >= ts_lit(FUNNEL_START))
                       & ((F.col("stage") != "V") | (F.col("id") > MIN_DOCUMENT_ID)))


def run_journeys(f: Feeds) -> DataFrame:
    """Journeys of one run with a temporary id (root stage and id)."""
    nodes = cut_lineage(funnel_nodes(f), "funnel_nodes")
    chained = L.chain_journeys(resolved_edges(f, nodes))
    journeys = L.add_singleton_journeys(chained, singleton_candidates(nodes))
    return journeys.withColumn("temp_id", F.concat_ws(":", "root_stage", F.col("root_id").cast("string")))


def singleton_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = run_journeys(Feeds(spark, tables_dir))
    return j.where(F.col("root_stage") == F.col("last_stage")).where(
        F.size(F.filter(F.array("quote_id", "estimate_id", "inspection_id", "policy_id"),
                        lambda x: x.isNotNull())) == 1)


JOURNEY_COLUMNS = ["journey_id", "quote_id", "estimate_id", "inspection_id", "policy_id",
                   "first_stage", "last_stage", "inferred"]


def number_journeys(current: DataFrame, previous: DataFrame | None,
                    keep_lowest_only: bool = True) -> DataFrame:
    """Carry old ids to the rebuilt journeys and number the rest after the old maximum."""
    spark = current.sparkSession
    if previous is None:
        previous = spark.createDataFrame([], "journey_id bigint, quote_id decimal(20,0), "
                                             "estimate_id decimal(20,0), inspection_id decimal(20,0), "
                                             "policy_id decimal(20,0)")
    mapping = L.retire_merged_ids(L.carry_journey_ids(previous, current), keep_lowest_only=keep_lowest_only)
    return L.assign_new_ids(current, mapping, previous)


def build_journey_table(spark: SparkSession, tables_dir: str, previous_cutoff: dt.datetime | None,
                        run_ts: dt.datetime, previous_path: str | None = None
                        ) -> tuple[DataFrame, DataFrame | None]:
    previous = None
    if previous_path is not None:
        previous = spark.read.parquet(previous_path).select(*JOURNEY_COLUMNS)
    elif previous_cutoff is not None:
        previous = cut_lineage(number_journeys(run_journeys(Feeds(spark, tables_dir, previous_cutoff)),
                                               None).select(*JOURNEY_COLUMNS))
    current = number_journeys(run_journeys(Feeds(spark, tables_dir)), previous)
    out = current.select(*JOURNEY_COLUMNS).withColumn("load_ts", ts_lit(run_ts))
    return out, previous


DEFAULT_PREVIOUS_RUN = dt.datetime(2018, 10, 1)
DEFAULT_RUN_TS = dt.datetime(2018, 12, 31)


def build_journeys(spark: SparkSession, tables_dir: str,
                   previous_cutoff: dt.datetime | str | None = DEFAULT_PREVIOUS_RUN,
                   run_ts: dt.datetime = DEFAULT_RUN_TS,
                   previous_path: str | None = None) -> DataFrame:
    """Full rebuild of the funnel with ids carried from the previous run.

    The previous run is the journey table written by the last rebuild (``previous_path``),
    or, without one, the same rebuild over the feeds as they were loaded up to
    ``previous_cutoff``; its journeys keep their ids when they still exist.
    """
    out, _ = build_journey_table(spark, tables_dir, as_datetime(previous_cutoff), run_ts,
                                 previous_path)
    return out


def stable_journey_ids(spark: SparkSession, tables_dir: str,
                       previous_cutoff: dt.datetime | str = DEFAULT_PREVIOUS_RUN) -> DataFrame:
    """Each rebuilt journey's id and whether it was carried from the previous run."""
    out, previous = build_journey_table(spark, tables_dir, as_datetime(previous_cutoff),
                                        DEFAULT_RUN_TS)
    carried = previous.select("journey_id", F.lit(True).alias("carried"))
    return out.join(carried, "journey_id", "left").withColumn(
        "carried", F.coalesce("carried", F.lit(False))).select(
        "journey_id", "carried", "quote_id", "estimate_id", "inspection_id", "policy_id")


def journey_checks(spark: SparkSession, tables_dir: str,
                   previous_cutoff: dt.datetime | str | None = DEFAULT_PREVIOUS_RUN) -> DataFrame:
    """Integrity of the rebuilt journey table: one row per check with its violation count.

    ``duplicate_journey_id``: ids held by more than one journey (a three-way merge keeps
    two old ids on one journey, see ``retire_merged_ids``). ``node_in_several_journeys``:
    (stage, id) nodes reached by more than one journey. ``orphan_<stage>``: stage ids that
    exist in no node table of the run. ``empty_journey``: journeys with no stage id.
    """
    journeys = cut_lineage(build_journeys(spark, tables_dir, previous_cutoff), "journeys")
    nodes = funnel_nodes(Feeds(spark, tables_dir)).select("stage", "id").distinct()
    per_node = L.journey_nodes(journeys, "journey_id")
    dup_ids = journeys.groupBy("journey_id").count().where("count > 1").agg(
        F.count(F.lit(1)).alias("violations")).select(F.lit("duplicate_journey_id").alias("check"), "violations")
    shared = per_node.groupBy("stage", "id").agg(F.count_distinct("journey_id").alias("n")).where(
        "n > 1").agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("node_in_several_journeys").alias("check"), "violations")
    orphans = (per_node.join(nodes, ["stage", "id"], "left_anti")
               .groupBy(F.concat(F.lit("orphan_"), F.col("stage")).alias("check"))
               .agg(F.count(F.lit(1)).alias("violations")))
    empty = journeys.where(F.coalesce(*[F.col(c) for c in L.JOURNEY_STAGE_COLS.values()]).isNull()).agg(
        F.count(F.lit(1)).alias("violations")).select(F.lit("empty_journey").alias("check"), "violations")
    return dup_ids.unionByName(shared).unionByName(orphans).unionByName(empty)


# Reference SQL (DuckDB dialect) stating the exact funnel steps.

EXPLICIT_EDGES_SQL = """
SELECT DISTINCT 'C' AS src_stage, quote_id AS src_id, 'P' AS dst_stage, target_id AS dst_id
FROM quote_requests WHERE generated_ts >= TIMESTAMP '2007-09-01' AND upper(rtrim(status)) = 'S'
  AND target_id > 2850366
UNION
SELECT DISTINCT 'C', quote_id, 'R', target_id
FROM quote_requests WHERE generated_ts >= TIMESTAMP '2007-09-01' AND upper(rtrim(status)) = 'U'
  AND target_id > 9000000
UNION
SELECT DISTINCT 'R', estimate_id, 'P', policy_id FROM policy_links
WHERE estimate_id >= 9000000 AND policy_id >= 2850366 AND policy_id < 8000000
"""

EDGES_FROM_NOTES_SQL = """
SELECT 'V' AS src_stage, max(doc_id) AS src_id, 'P' AS dst_stage,
       CAST(substr(note, 1, 7) AS BIGINT) AS dst_id
FROM inspection_requests
WHERE upper(trim(request_type)) = 'T' AND upper(status) <> 'C' AND doc_id >= 9000000
  AND regexp_matches(note, '^[1-4][0-9]{6}') AND CAST(substr(note, 1, 7) AS BIGINT) > 2850366
GROUP BY 4
"""

EDGES_BY_IDENTITY_SQL = """
WITH q AS (SELECT * FROM quote_requests a
           WHERE NOT EXISTS (SELECT 1 FROM quote_requests b WHERE b.quote_id = a.quote_id
                             AND b.load_ts > a.load_ts)),
src AS (SELECT DISTINCT q.quote_id, q.generated_ts, upper(trim(q.tax_id)) AS tax, q.company, b.segment
        FROM q LEFT JOIN businesses b USING (business_id)
        WHERE upper(trim(q.channel)) = 'W' AND q.error_code IN (0, 3031)),
o AS (SELECT * FROM operations a WHERE upper(trim(a.op_type)) = 'I'
      AND NOT EXISTS (SELECT 1 FROM operations b WHERE b.doc_id = a.doc_id
                      AND upper(trim(b.op_type)) = 'I' AND b.issue_ts < a.issue_ts)),
tgt AS (SELECT DISTINCT o.doc_id, o.issue_ts, upper(trim(o.tax_id)) AS tax, o.company, b.segment,
               upper(trim(o.channel)) AS channel
        FROM o LEFT JOIN businesses b USING (business_id))
SELECT s.quote_id, s.generated_ts AS quote_ts, t.doc_id, t.issue_ts AS doc_ts
FROM src s JOIN tgt t ON s.tax = t.tax AND s.company = t.company AND s.segment = t.segment
WHERE s.tax <> '' AND NOT starts_with(s.tax, '#') AND t.channel IS NOT NULL
  AND t.issue_ts >= s.generated_ts
  AND t.issue_ts <= s.generated_ts + CASE WHEN t.channel = 'W' THEN INTERVAL 7 DAY ELSE INTERVAL 89 DAY END
"""

RESOLVE_ONE_TO_ONE_SQL = "WITH e AS (" + EDGES_BY_IDENTITY_SQL + """),
p1 AS (SELECT * FROM e a WHERE NOT EXISTS (
         SELECT 1 FROM e b WHERE b.quote_id = a.quote_id
           AND (coalesce(b.doc_ts, TIMESTAMP '2050-12-31') < coalesce(a.doc_ts, TIMESTAMP '2050-12-31')
                OR (coalesce(b.doc_ts, TIMESTAMP '2050-12-31') = coalesce(a.doc_ts, TIMESTAMP '2050-12-31')
                    AND b.doc_id < a.doc_id))))
SELECT * FROM p1 a WHERE NOT EXISTS (
  SELECT 1 FROM p1 b WHERE b.doc_id = a.doc_id
    AND (coalesce(b.quote_ts, TIMESTAMP '2050-12-31') < coalesce(a.quote_ts, TIMESTAMP '2050-12-31')
         OR (coalesce(b.quote_ts, TIMESTAMP '2050-12-31') = coalesce(a.quote_ts, TIMESTAMP '2050-12-31')
             AND b.quote_id < a.quote_id)))
"""


def current_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys of one rebuild, numbered from 1 (no previous run to carry ids from)."""
    return number_journeys(run_journeys(Feeds(spark, tables_dir)), None).select(*JOURNEY_COLUMNS)


def stage_facts(f: Feeds) -> DataFrame:
    """One row per (stage, id): its date, channel, business, premium, holder and product."""
    q = latest_quotes(f).select(
        F.lit("C").alias("stage"), F.col("quote_id").cast(L.ID_TYPE).alias("id"),
        F.col("generated_ts").alias("stage_ts"), code("channel").alias("channel"), "business_id",
        "premium", clean_tax_id("tax_id").alias("tax_id"), "company",
        F.lit(None).cast("string").alias("product"), F.lit(None).cast("bigint").alias("model_id"))
    docs = []
    for stage, rows in (("R", keep_earliest(estimate_scope_rows(f.operations, f.inspection_requests),
                                            "doc_id", ["issue_ts"])),
                        ("V", keep_latest(inspection_scope_rows(f.operations, f.inspection_requests),
                                          "doc_id", ["issue_ts"]))):
        docs.append(rows.select(
            F.lit(stage).alias("stage"), F.col("doc_id").cast(L.ID_TYPE).alias("id"),
            F.col("issue_ts").alias("stage_ts"), code("channel").alias("channel"), "business_id",
            "premium", clean_tax_id("tax_id").alias("tax_id"), "company", "product", "model_id"))
    p = policy_nodes(f).select("stage", "id", F.col("issued_ts").alias("stage_ts"), "channel")
    pol = keep_latest(f.policy_movements, "policy_id", ["snapshot_date"]).select(
        F.col("policy_id").cast(L.ID_TYPE).alias("id"), "business_id", "premium",
        clean_tax_id("tax_id").alias("tax_id"), "company", "product", "model_id")
    p = p.join(pol, "id")
    return q.unionByName(docs[0]).unionByName(docs[1]).unionByName(p)
