"""Funnel linkage on hand-built edges: one-to-one resolution, chaining, singletons and
journey ids that survive a rebuild."""

from __future__ import annotations

import datetime as dt

from carril.operators import linkage as L
from carril.plans import funnel

T = dt.datetime(2018, 5, 1)
EDGE_SCHEMA = ("src_stage string, src_id decimal(20,0), src_ts timestamp_ntz, dst_stage string, "
               "dst_id decimal(20,0), dst_ts timestamp_ntz, rule smallint, inferred boolean")


def _frame(spark, rows, schema):
    """Build rows with bigint ids, then cast the id columns to the 20-digit decimal ids."""
    df = spark.createDataFrame(rows, schema.replace("decimal(20,0)", "bigint"))
    ids = [f.split()[0] for f in schema.split(", ") if f.endswith("decimal(20,0)")]
    return df.withColumns({c: df[c].cast("decimal(20,0)") for c in ids})


def _edges(spark, rows):
    return _frame(spark, rows, EDGE_SCHEMA)


def _h(h):
    return T + dt.timedelta(hours=h)


def test_one_to_one_is_two_greedy_passes(spark):
    e = _edges(spark, [
        ("C", 1, _h(0), "R", 10, _h(5), 8, True),
        ("C", 1, _h(0), "R", 11, _h(3), 8, True),    # C1 keeps R11 (earlier target)
        ("C", 2, _h(1), "R", 11, _h(3), 8, True),    # C2 also keeps R11; R11 keeps C1
        ("C", 2, _h(1), "R", 12, None, 8, True),     # NULL target time sorts last
        ("C", 3, None, "R", 13, _h(2), 8, True),
        ("C", 4, _h(0), "R", 13, _h(2), 8, True),    # R13: C4 beats C3 (NULL time last)
    ])
    got = sorted((int(r.src_id), int(r.dst_id)) for r in L.resolve_one_to_one(e).collect())
    # C2 lost R11 in the second pass and is not rematched to R12
    assert got == [(1, 11), (4, 13)]


def test_dedupe_keeps_explicit_rule_first(spark):
    e = _edges(spark, [("C", 1, _h(0), "R", 10, _h(1), 8, True),
                       ("C", 1, _h(0), "R", 10, _h(1), 1, False),
                       ("C", 1, _h(0), "R", 10, _h(1), 9, True)])
    assert [r.rule for r in L.dedupe_edges(e).collect()] == [1]


def test_chain_follows_hops_and_flags_inferred_policy_ends(spark):
    e = _edges(spark, [
        ("C", 1, _h(0), "R", 10, _h(1), 8, True),    # inferred, but not ending at a policy
        ("R", 10, _h(1), "V", 10, _h(2), 10, False),
        ("V", 10, _h(2), "P", 500, _h(3), 2, False),
        ("C", 2, _h(0), "P", 501, _h(1), 9, True),    # inferred edge ending at a policy
    ])
    rows = {int(r.root_id): r for r in L.chain_journeys(e).collect()}
    a, b = rows[1], rows[2]
    assert (a.quote_id, a.estimate_id, a.inspection_id, a.policy_id) == (1, 10, 10, 500)
    assert (a.first_stage, a.last_stage, a.inferred) == ("C", "P", False)
    assert (b.quote_id, b.policy_id, b.first_stage, b.last_stage, b.inferred) == (2, 501, "C", "P", True)
    assert len(rows) == 2


def test_singletons_cover_every_unlinked_node(spark):
    e = _edges(spark, [("C", 1, _h(0), "P", 500, _h(1), 1, False)])
    j = L.chain_journeys(e)
    nodes = _frame(spark, [("C", 1), ("P", 500), ("C", 2), ("R", 10), ("V", 10)],
                   "stage string, id decimal(20,0)")
    out = L.add_singleton_journeys(j, nodes)
    assert out.count() == 4
    linked = out.selectExpr("stack(4, 'C', quote_id, 'R', estimate_id, 'V', inspection_id, "
                            "'P', policy_id) as (stage, id)").where("id is not null")
    assert sorted((r.stage, int(r.id)) for r in linked.collect()) == [
        ("C", 1), ("C", 2), ("P", 500), ("R", 10), ("V", 10)]


JOURNEY = "quote_id decimal(20,0), estimate_id decimal(20,0), inspection_id decimal(20,0), policy_id decimal(20,0)"


def test_ids_carry_merge_and_number_after_the_maximum(spark):
    previous = _frame(spark, [
        (1, 1, None, None, None), (2, None, 10, None, None), (3, None, None, None, 500),
        (4, 4, None, None, None), (7, 7, None, None, None),
    ], "journey_id bigint, " + JOURNEY)
    current = _frame(spark, [
        ("C:1", "C", 1, 1, 10, None, 500),        # old 1, 2 and 3 merge here
        ("C:4", "C", 4, 4, None, None, None),     # old 4 carries over
        ("C:8", "C", 8, 8, None, None, None),     # new
        ("C:9", "C", 9, 9, None, None, None),     # new
    ], "temp_id string, root_stage string, root_id decimal(20,0), " + JOURNEY)
    mapping = L.carry_journey_ids(previous, current)
    kept = L.retire_merged_ids(mapping)
    # a three-way merge retires only the highest old id, so two ids survive on one journey
    assert sorted((r.journey_id, r.temp_id) for r in kept.collect()) == [
        (1, "C:1"), (2, "C:1"), (4, "C:4")]
    lowest = L.retire_merged_ids(mapping, keep_lowest_only=True)
    assert sorted((r.journey_id, r.temp_id) for r in lowest.collect()) == [(1, "C:1"), (4, "C:4")]
    out = L.assign_new_ids(current, lowest, previous, buckets=4)
    ids = {r.temp_id: r.journey_id for r in out.collect()}
    assert ids == {"C:1": 1, "C:4": 4, "C:8": 8, "C:9": 9}


def test_new_ids_are_gap_free_and_repeatable(spark):
    cur = _frame(spark, [(f"C:{i}", "C", i, i, None, None, None) for i in range(1, 300)],
                                "temp_id string, root_stage string, root_id decimal(20,0), " + JOURNEY)
    empty = _frame(spark, [], "journey_id bigint, " + JOURNEY)
    mapping = spark.createDataFrame([], "journey_id bigint, temp_id string")
    a = {r.temp_id: r.journey_id for r in L.assign_new_ids(cur, mapping, empty, buckets=16).collect()}
    b = {r.temp_id: r.journey_id for r in L.assign_new_ids(cur.repartition(7), mapping, empty,
                                                          buckets=16).collect()}
    assert sorted(a.values()) == list(range(1, 300))
    assert a == b


def test_rebuild_from_a_written_table_keeps_every_id(spark, sf_small, tmp_path):
    from carril.plans import funnel

    first = funnel.build_journeys(spark, sf_small, previous_cutoff=None)
    first.write.parquet(str(tmp_path / "journeys"))
    again = funnel.build_journeys(spark, sf_small, previous_path=str(tmp_path / "journeys"))
    cols = ["journey_id", "quote_id", "estimate_id", "inspection_id", "policy_id"]
    # the same feeds rebuilt over their own previous table change no id
    assert sorted(again.select(*cols).collect()) == sorted(first.select(*cols).collect())


def test_rebuilt_journeys_hold_each_node_once(spark, sf_small):
    from carril.plans import funnel

    checks = {r.check: r.violations for r in funnel.journey_checks(spark, sf_small).collect()}
    assert checks["node_in_several_journeys"] == 0
    assert checks["duplicate_journey_id"] == 0
    assert checks["empty_journey"] == 0
    assert not [c for c, n in checks.items() if c.startswith("orphan_") and n]


def test_only_stated_edges_are_looked_up_for_their_times(spark, monkeypatch):
    stated = _edges(spark, [("C", 1, None, "P", 500, None, 1, False)])
    inferred = _edges(spark, [("C", 1, _h(0), "R", 10, _h(1), 8, True), ("C", 1, _h(0), "P", 500, _h(9), 8, True)])
    nodes = _frame(spark, [("C", 1, _h(0)), ("R", 10, _h(1)), ("P", 500, _h(9))], "stage string, id decimal(20,0), issued_ts timestamp_ntz")
    looked_up, fill = [], L.backfill_edge_times
    monkeypatch.setattr(L, "backfill_edge_times", lambda e, n: looked_up.append(e) or fill(e, n))
    monkeypatch.setattr(funnel, "stated_edges", lambda f, n: stated)
    monkeypatch.setattr(funnel, "identity_candidate_rows", lambda f, n, earliest: inferred)
    monkeypatch.setattr(funnel, "fingerprint_edge_rows", lambda f, n, earliest: inferred.where("false"))
    got = sorted((int(r.dst_id), r.rule, r.src_ts, r.dst_ts) for r in funnel.cleaned_edges(None, nodes).collect())
    assert got == [(10, 8, _h(0), _h(1)), (500, 1, _h(0), _h(9))]
    assert [r.rule for e in looked_up for r in e.collect()] == [1]


def test_chaining_reads_stored_nodes(spark, monkeypatch):
    """Joins with nodes that aren't stored would each build them again from the feeds."""
    nodes = _frame(spark, [("C", 1)], "stage string, id decimal(20,0)")
    edges = _edges(spark, [("C", 1, _h(0), "P", 500, _h(1), 1, False)])
    seen = []
    monkeypatch.setattr(funnel, "funnel_nodes", lambda f: nodes)
    monkeypatch.setattr(funnel, "resolved_edges", lambda f, n: seen.append(n) or edges)
    assert funnel.chain_journeys(spark, "unused").count() == 1
    assert seen[0].inputFiles()


def test_links_of_quotes_take_one_pass(spark, tmp_path):
    """Sold, forwarded and other quotes, some repeated or without a status, target or time."""
    path = str(tmp_path / "quotes")
    rows = [(1, "S", 3_000_000, T), (1, "S", 3_000_000, T), (2, "u ", 9_500_000, T), (3, "U", 3_000_000, T), (4, None, 3_000_000, T),
            (5, "S", None, T), (6, "S", 3_000_001, None), (7, "s", 9_500_001, T), (8, "N", 3_000_000, T), (None, "S", 3_000_002, T)]
    spark.createDataFrame(rows, "quote_id bigint, status string, target_id bigint, generated_ts timestamp_ntz").coalesce(1).write.parquet(path)
    links = spark.createDataFrame([(9_500_000, 3_000_000)], "estimate_id bigint, policy_id bigint")
    found = funnel.explicit_edge_rows(spark.read.parquet(path), links)
    got = sorted((r.src_stage, int(r.src_id or 0), r.dst_stage, int(r.dst_id), r.rule) for r in found.collect())
    assert got == [("C", 0, "P", 3_000_002, 1), ("C", 1, "P", 3_000_000, 1), ("C", 1, "P", 3_000_000, 1), ("C", 2, "R", 9_500_000, 1),
                   ("C", 7, "P", 9_500_001, 1), ("R", 9_500_000, "P", 3_000_000, 3)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [quote_id") == 1
