"""Funnel linkage: edges between (stage, id) nodes, one-to-one resolution, chaining into
journeys, and journey ids that survive a rebuild.

An edge is ``(src_stage, src_id, src_ts, dst_stage, dst_id, dst_ts, rule, inferred)``.
Nodes are always keyed on stage **and** id, because estimates and inspections share ids.
Stages: C quote, R estimate, V inspection, P policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carril.functions.codes import NULL_ORDER_DATE
from carril.operators.joins import earliest_in_band, join_time_band
from carril.operators.windows import first_per_key

ID_TYPE = "decimal(20,0)"
EDGE_COLUMNS = ["src_stage", "src_id", "src_ts", "dst_stage", "dst_id", "dst_ts", "rule", "inferred"]
STAGES = ("C", "R", "V", "P")

# Rules and the order in which they were inserted: explicit links beat inferred ones.
RULE_QUOTE_TARGET = 1     # quote sold (C->P) or forwarded (C->R)
RULE_NOTE = 2             # inspection note names a policy (V->P)
RULE_LINK = 3             # estimate-to-policy link row (R->P)
RULE_SHARED_ID = 10       # estimate and inspection with the same id (R<->V)
RULE_IDENTITY = 8         # same tax id within a time window (inferred)
RULE_FINGERPRINT = 9      # same vehicle and holder fingerprint (inferred)
RULE_PRIORITY = (RULE_QUOTE_TARGET, RULE_NOTE, RULE_LINK, RULE_SHARED_ID, RULE_IDENTITY,
                 RULE_FINGERPRINT)

# Time windows of inferred links: a web target within 7 days, any other within 89.
WEB_WINDOW_DAYS = 7
OTHER_WINDOW_DAYS = 89


def edges(df: DataFrame, src_stage, src_id, src_ts, dst_stage, dst_id, dst_ts, rule: int,
          inferred: bool) -> DataFrame:
    """Shape any frame into the edge schema (arguments are columns or literals)."""
    def c(v, t):
        col = v if isinstance(v, Column) else F.lit(v)
        return col.cast(t)
    return df.select(c(src_stage, "string").alias("src_stage"), c(src_id, ID_TYPE).alias("src_id"),
                     c(src_ts, "timestamp_ntz").alias("src_ts"),
                     c(dst_stage, "string").alias("dst_stage"), c(dst_id, ID_TYPE).alias("dst_id"),
                     c(dst_ts, "timestamp_ntz").alias("dst_ts"),
                     F.lit(rule).cast("smallint").alias("rule"),
                     F.lit(inferred).alias("inferred"))


def union_edges(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def edges_within_scope(e: DataFrame, nodes: DataFrame,
                       scope_cols: Sequence[str] = ("company", "segment")) -> DataFrame:
    """Edges whose two ends exist and share every scope column (NULL never matches)."""
    n = nodes.select("stage", "id", *scope_cols)
    s = n.select(F.col("stage").alias("__ss"), F.col("id").alias("__si"),
                 *[F.col(c).alias(f"__s_{c}") for c in scope_cols])
    d = n.select(F.col("stage").alias("__ds"), F.col("id").alias("__di"),
                 *[F.col(c).alias(f"__d_{c}") for c in scope_cols])
    j = (e.join(s, (e["src_stage"] == s["__ss"]) & (e["src_id"] == s["__si"]), "inner")
         .join(d, (F.col("dst_stage") == d["__ds"]) & (F.col("dst_id") == d["__di"]), "inner"))
    cond = None
    for c in scope_cols:
        eq = F.col(f"__s_{c}") == F.col(f"__d_{c}")
        cond = eq if cond is None else cond & eq
    return j.where(F.coalesce(cond, F.lit(False))).select(*e.columns)


def edges_by_shared_id(estimates: DataFrame, inspections: DataFrame,
                       scope_cols: Sequence[str] = ("company", "segment")) -> DataFrame:
    """R and V nodes with the same id and scope, from the earlier to the later.

    A tie or a NULL time gives R->V.
    """
    r = estimates.select(F.col("id"), F.col("issued_ts").alias("r_ts"),
                         *[F.col(c).alias(f"r_{c}") for c in scope_cols])
    v = inspections.select(F.col("id"), F.col("issued_ts").alias("v_ts"),
                           *[F.col(c).alias(f"v_{c}") for c in scope_cols])
    j = r.join(v, "id", "inner")
    cond = None
    for c in scope_cols:
        eq = F.col(f"r_{c}") == F.col(f"v_{c}")
        cond = eq if cond is None else cond & eq
    j = j.where(F.coalesce(cond, F.lit(False)))
    v_first = F.coalesce(F.col("v_ts") < F.col("r_ts"), F.lit(False))
    return edges(j, F.when(v_first, "V").otherwise("R"), F.col("id"),
                 F.when(v_first, F.col("v_ts")).otherwise(F.col("r_ts")),
                 F.when(v_first, "R").otherwise("V"), F.col("id"),
                 F.when(v_first, F.col("r_ts")).otherwise(F.col("v_ts")), RULE_SHARED_ID, False)


def window_seconds(channel: Column) -> Column:
    """Band width by the target's channel; a NULL channel gives NULL (never matches)."""
    return (F.when(channel == "W", F.lit(WEB_WINDOW_DAYS * 86400))
            .when(channel.isNotNull(), F.lit(OTHER_WINDOW_DAYS * 86400)))


def band_edges(sources: DataFrame, targets: DataFrame, match_cols: Sequence[str], rule: int,
               bucket_days: int = 15) -> DataFrame:
    """Inferred edges: equal ``match_cols`` (all non-NULL) and the target time inside the
    source's window. Sources and targets are node frames (stage, id, issued_ts, channel, ...).

    The join key includes a time bucket (see ``join_time_band``), so a tax id or fingerprint
    holding a large share of the rows is spread over its time range.
    """
    s = sources.select(F.col("stage").alias("s_stage"), F.col("id").alias("s_id"),
                       F.col("issued_ts").alias("s_ts"),
                       *[F.col(c).alias(f"s_{c}") for c in match_cols])
    t = targets.select(F.col("stage").alias("t_stage"), F.col("id").alias("t_id"),
                       F.col("issued_ts").alias("t_ts"), F.col("channel").alias("t_channel"),
                       *[F.col(c).alias(f"t_{c}") for c in match_cols])
    for c in match_cols:
        s = s.where(F.col(f"s_{c}").isNotNull())
        t = t.where(F.col(f"t_{c}").isNotNull())
    t = t.where(F.col("t_channel").isNotNull())
    j = join_time_band(s, t, [(f"s_{c}", f"t_{c}") for c in match_cols], "s_ts", "t_ts",
                       window_seconds(F.col("t_channel")), OTHER_WINDOW_DAYS * 86400,
                       bucket_seconds=bucket_days * 86400)
    return edges(j, F.col("s_stage"), F.col("s_id"), F.col("s_ts"), F.col("t_stage"),
                 F.col("t_id"), F.col("t_ts"), rule, True)


def earliest_band_edges(sources: DataFrame, targets: DataFrame, match_cols: Sequence[str],
                        rule: int) -> DataFrame:
    """Per source, only the edge ``band_edges`` would rank first: the earliest target by
    (time, stage, id) inside the window of its channel class.

    The first pass of ``resolve_one_to_one`` keeps exactly this edge among a rule's
    candidates of one source, so feeding it these edges instead of all candidates gives the
    same journeys, while no (source, target) pair list is ever produced.
    """
    s = sources.select(F.col("stage").alias("s_stage"), F.col("id").alias("s_id"),
                       F.col("issued_ts").alias("s_ts"),
                       *[F.col(c).alias(f"s_{c}") for c in match_cols])
    t = targets.where(F.col("channel").isNotNull()).select(
        F.col("stage").alias("t_stage"), F.col("id").alias("t_id"), F.col("issued_ts").alias("t_ts"),
        F.col("channel").alias("t_channel"), *[F.col(c).alias(f"t_{c}") for c in match_cols])
    keys = [(f"s_{c}", f"t_{c}") for c in match_cols]
    web = earliest_in_band(s, t.where(F.col("t_channel") == "W"), keys, "s_ts", "t_ts",
                           ["t_stage", "t_id"], WEB_WINDOW_DAYS * 86400, ["s_stage", "s_id"])
    other = earliest_in_band(s, t.where(F.col("t_channel") != "W"), keys, "s_ts", "t_ts",
                             ["t_stage", "t_id"], OTHER_WINDOW_DAYS * 86400, ["s_stage", "s_id"])
    best = (web.unionByName(other).groupBy("s_stage", "s_id", "s_ts")
            .agg(F.min(F.struct("t_ts", "t_stage", "t_id")).alias("__t")))
    return edges(best, F.col("s_stage"), F.col("s_id"), F.col("s_ts"), F.col("__t.t_stage"),
                 F.col("__t.t_id"), F.col("__t.t_ts"), rule, True)


def repair_edge_endpoints(e: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Relabel an R end that is no estimate but is an inspection as V, then drop edges with
    an end missing from its stage's nodes. Returns ``(edges, drop counts by side and stage)``."""
    keys = nodes.select("stage", "id").distinct()
    est = keys.where(F.col("stage") == "R").select(F.col("id").alias("__e"), F.lit(True).alias("__is_est"))
    ins = keys.where(F.col("stage") == "V").select(F.col("id").alias("__v"), F.lit(True).alias("__is_ins"))

    def relabel(frame, stage_col, id_col):
        f = (frame.join(est, frame[id_col] == est["__e"], "left")
             .join(ins, frame[id_col] == ins["__v"], "left"))
        fix = (F.col(stage_col) == "R") & F.col("__is_est").isNull() & F.col("__is_ins").isNotNull()
        return f.withColumn(stage_col, F.when(fix, F.lit("V")).otherwise(F.col(stage_col))).select(
            *frame.columns)

    fixed = relabel(relabel(e, "src_stage", "src_id"), "dst_stage", "dst_id")
    s_keys = keys.select(F.col("stage").alias("src_stage"), F.col("id").alias("src_id"))
    d_keys = keys.select(F.col("stage").alias("dst_stage"), F.col("id").alias("dst_id"))
    kept = fixed.join(s_keys, ["src_stage", "src_id"], "left_semi").join(
        d_keys, ["dst_stage", "dst_id"], "left_semi")
    bad_src = fixed.join(s_keys, ["src_stage", "src_id"], "left_anti").select(
        F.lit("src").alias("side"), F.col("src_stage").alias("stage"))
    bad_dst = fixed.join(d_keys, ["dst_stage", "dst_id"], "left_anti").select(
        F.lit("dst").alias("side"), F.col("dst_stage").alias("stage"))
    drops = bad_src.unionByName(bad_dst).groupBy("side", "stage").agg(
        F.count(F.lit(1)).alias("dropped"))
    return kept, drops


def backfill_edge_times(e: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fill only NULL edge times from the nodes; an R or V end takes the earlier time of the
    estimate and the inspection with that id."""
    n = nodes.select("stage", "id", "issued_ts")
    rv = (n.where(F.col("stage").isin("R", "V")).groupBy("id")
          .agg(F.min("issued_ts").alias("__rv_ts")))
    other = n.where(~F.col("stage").isin("R", "V"))

    def fill(frame, stage_col, id_col, ts_col):
        o = other.select(F.col("stage").alias("__os"), F.col("id").alias("__oi"),
                         F.col("issued_ts").alias("__o_ts"))
        r = rv.select(F.col("id").alias("__ri"), "__rv_ts")
        f = (frame.join(o, (frame[stage_col] == o["__os"]) & (frame[id_col] == o["__oi"]), "left")
             .join(r, (F.col(stage_col).isin("R", "V")) & (frame[id_col] == r["__ri"]), "left"))
        return f.withColumn(ts_col, F.coalesce(F.col(ts_col), F.col("__o_ts"), F.col("__rv_ts"))
                            ).select(*frame.columns)

    return fill(fill(e, "src_stage", "src_id", "src_ts"), "dst_stage", "dst_id", "dst_ts")


def rule_rank(rule: Column) -> Column:
    out = None
    for rank, r in enumerate(RULE_PRIORITY):
        out = F.when(rule == r, F.lit(rank)) if out is None else out.when(rule == r, F.lit(rank))
    return out.otherwise(F.lit(len(RULE_PRIORITY)))


def dedupe_edges(e: DataFrame) -> DataFrame:
    """One edge per pair of nodes; the rule inserted first wins (explicit before inferred)."""
    return first_per_key(e, ["src_stage", "src_id", "dst_stage", "dst_id"],
                         [rule_rank(F.col("rule")), F.col("src_ts").asc_nulls_last(),
                          F.col("dst_ts").asc_nulls_last()])


def _null_last_ts(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(NULL_ORDER_DATE.isoformat()).cast("timestamp_ntz"))


def earliest_target(e: DataFrame) -> DataFrame:
    """The link that each source keeps in the first pass of ``resolve_one_to_one``."""
    return first_per_key(e, ["src_stage", "src_id"], [_null_last_ts("dst_ts"), F.col("dst_stage"), F.col("dst_id")])


def resolve_one_to_one(e: DataFrame, src_keys: Sequence[str] = ("src_stage", "src_id"),
                       dst_keys: Sequence[str] = ("dst_stage", "dst_id")) -> DataFrame:
    """Two greedy passes: per source keep the edge with the smallest (target time, stage, id);
    then, among the survivors, per target keep the smallest (source time, stage, id).

    NULL times sort last. Losers are not rematched, so a node can end without an edge.
    """
    dst_stage, dst_id = dst_keys
    src_stage, src_id = src_keys
    dst_ts = "dst_ts" if "dst_ts" in e.columns else None
    src_ts = "src_ts" if "src_ts" in e.columns else None
    first = first_per_key(e, list(src_keys), [
        *([_null_last_ts(dst_ts)] if dst_ts else []), F.col(dst_stage), F.col(dst_id)])
    return first_per_key(first, list(dst_keys), [
        *([_null_last_ts(src_ts)] if src_ts else []), F.col(src_stage), F.col(src_id)])


JOURNEY_STAGE_COLS = {"C": "quote_id", "R": "estimate_id", "V": "inspection_id", "P": "policy_id"}


def _first_of_stage(path: str, stage: str) -> Column:
    """Id of the first node of ``stage`` along a path (NULL if the path has none)."""
    def is_stage(x):
        return x["stage"] == F.lit(stage)
    return F.try_element_at(F.filter(path, is_stage), F.lit(1))["id"]


def chain_journeys(e: DataFrame, max_hops: int = 4) -> DataFrame:
    """Follow up to ``max_hops`` resolved edges from each root into one journey row.

    A root is a source that is no edge's target. Each hop is an equi-join on (stage, id) of
    the frontier with the edges. The output holds the first id seen per stage, the first
    and last stage, and ``inferred``, set only when an inferred edge ends at a policy.
    ``root_stage``/``root_id`` identify the journey within the run.
    """
    dst = e.select(F.col("dst_stage").alias("src_stage"), F.col("dst_id").alias("src_id")).distinct()
    roots = e.join(dst, ["src_stage", "src_id"], "left_anti")
    hop = roots.select(
        F.col("src_stage").alias("root_stage"), F.col("src_id").alias("root_id"),
        F.array(F.struct(F.col("src_stage").alias("stage"), F.col("src_id").alias("id"))).alias("path"),
        F.col("dst_stage").alias("cur_stage"), F.col("dst_id").alias("cur_id"),
        (F.col("inferred") & (F.col("dst_stage") == "P")).alias("inferred"))
    hop = hop.withColumn("path", F.array_append("path", F.struct(
        F.col("cur_stage").alias("stage"), F.col("cur_id").alias("id"))))
    nxt = e.select(F.col("src_stage").alias("__ns"), F.col("src_id").alias("__ni"),
                   F.col("dst_stage").alias("__nd"), F.col("dst_id").alias("__nid"),
                   (F.col("inferred") & (F.col("dst_stage") == "P")).alias("__ninf"))
    for _ in range(max_hops - 1):
        j = hop.join(nxt, (hop["cur_stage"] == nxt["__ns"]) & (hop["cur_id"] == nxt["__ni"]), "left")
        moved = F.col("__nd").isNotNull()
        hop = j.select(
            "root_stage", "root_id",
            F.when(moved, F.array_append("path", F.struct(F.col("__nd").alias("stage"),
                                                          F.col("__nid").alias("id"))))
            .otherwise(F.col("path")).alias("path"),
            F.when(moved, F.col("__nd")).otherwise(F.col("cur_stage")).alias("cur_stage"),
            F.when(moved, F.col("__nid")).otherwise(F.col("cur_id")).alias("cur_id"),
            (F.col("inferred") | F.coalesce(F.col("__ninf"), F.lit(False))).alias("inferred"))
    return hop.select(
        "root_stage", "root_id",
        *[_first_of_stage("path", stage).alias(name) for stage, name in JOURNEY_STAGE_COLS.items()],
        F.col("root_stage").alias("first_stage"), F.col("cur_stage").alias("last_stage"),
        F.coalesce("inferred", F.lit(False)).alias("inferred"))


def add_singleton_journeys(journeys: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every node in no journey becomes its own journey (the caller filters the nodes)."""
    linked = journeys.select(F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(name).alias("id"))
        for stage, name in JOURNEY_STAGE_COLS.items()])).alias("n")).select("n.stage", "n.id").where(
        F.col("id").isNotNull())
    alone = nodes.select("stage", "id").distinct().join(linked, ["stage", "id"], "left_anti")
    single = alone.select(
        F.col("stage").alias("root_stage"), F.col("id").alias("root_id"),
        *[F.when(F.col("stage") == stage, F.col("id")).cast(ID_TYPE).alias(name)
          for stage, name in JOURNEY_STAGE_COLS.items()],
        F.col("stage").alias("first_stage"), F.col("stage").alias("last_stage"),
        F.lit(False).alias("inferred"))
    return journeys.unionByName(single)


STAGE_PRIORITY = {"C": 0, "R": 1, "V": 2, "P": 3}


def journey_nodes(journeys: DataFrame, id_col: str) -> DataFrame:
    """Unpivot a journey table to (stage, id, journey id, stage priority)."""
    return journeys.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(name).cast(ID_TYPE).alias("id"),
                 F.lit(STAGE_PRIORITY[stage]).alias("prio"))
        for stage, name in JOURNEY_STAGE_COLS.items()])).alias("n")).select(
        id_col, "n.stage", "n.id", "n.prio").where(F.col("id").isNotNull())


def carry_journey_ids(previous: DataFrame, current: DataFrame,
                      prev_id: str = "journey_id", cur_id: str = "temp_id") -> DataFrame:
    """Map each old journey id to a new journey: by its quote, else estimate, inspection,
    policy. Returns (old id, new temporary id)."""
    old = journey_nodes(previous, prev_id)
    new = journey_nodes(current, cur_id).drop("prio")
    j = old.join(new, ["stage", "id"], "inner")
    return j.groupBy(prev_id).agg(F.min_by(cur_id, F.struct("prio", cur_id)).alias(cur_id))


def retire_merged_ids(mapping: DataFrame, prev_id: str = "journey_id", cur_id: str = "temp_id",
                      keep_lowest_only: bool = False) -> DataFrame:
    """Where several old ids reach one new journey, retire only the highest by default
    (a three-way merge then keeps two ids); ``keep_lowest_only`` keeps only the lowest."""
    w = Window.partitionBy(cur_id)
    m = mapping.withColumns({"__n": F.count(F.lit(1)).over(w), "__max": F.max(prev_id).over(w),
                             "__min": F.min(prev_id).over(w)})
    if keep_lowest_only:
        return m.where(F.col(prev_id) == F.col("__min")).select(prev_id, cur_id)
    return m.where((F.col("__n") == 1) | (F.col(prev_id) != F.col("__max"))).select(prev_id, cur_id)


def assign_new_ids(current: DataFrame, mapping: DataFrame, previous: DataFrame,
                   prev_id: str = "journey_id", cur_id: str = "temp_id",
                   order: Sequence[str] = ("root_stage", "root_id"),
                   buckets: int = 1024) -> DataFrame:
    """Keep carried ids and number the other journeys consecutively from the previous
    maximum plus 1 (1 if there was none).

    The numbering is parallel and repeatable: journeys are range-split into ``buckets`` by
    their sort key, each bucket's size is counted (a small table of at most ``buckets``
    rows), and each journey's id is the sum of the earlier buckets' sizes plus its rank
    inside its own bucket.
    """
    kept = current.join(mapping, cur_id, "inner")
    fresh = current.join(mapping.select(cur_id), cur_id, "left_anti")
    key = F.struct(*[F.col(c) for c in order])
    b = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets))
    fresh = fresh.withColumn("__bucket", b)
    sizes = fresh.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    # the previous maximum enters as bucket -1, so every offset starts after it
    start = previous.agg(F.lit(-1).cast(sizes.schema["__bucket"].dataType).alias("__bucket"),
                         F.coalesce(F.max(prev_id), F.lit(0)).cast("bigint").alias("__size"))
    offsets = sizes.unionByName(start).withColumn(
        "__offset", F.sum("__size").over(Window.orderBy("__bucket").rowsBetween(
            Window.unboundedPreceding, -1))).where(F.col("__bucket") >= 0).select(
        "__bucket", "__offset")
    ranked = fresh.withColumn("__rank", F.row_number().over(
        Window.partitionBy("__bucket").orderBy(key)))
    numbered = (ranked.join(F.broadcast(offsets), "__bucket")
                .withColumn(prev_id, (F.col("__offset") + F.col("__rank")).cast("bigint"))
                .drop("__bucket", "__offset", "__rank"))
    return kept.unionByName(numbered.select(*kept.columns))
