"""The main rule of single jobs, on hand-built rows with hand-worked answers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from carril.operators import linkage as L
from carril.operators.quality import reconcile_ledger
from carril.plans import checks, cleansing, history, quotes

T = dt.datetime(2018, 5, 1)


def _day(n):
    return dt.date(2018, 5, n)


def test_simulations_link_by_holder_in_either_tax_id_form(spark):
    sims = spark.createDataFrame([
        (1, None, "b12345678", "28001", 1), (2, None, "0X1234567L", "28001", 1),
        (3, None, "1234567Z", "28001", 1), (4, None, None, "28001", 1), (5, 77, None, None, 1),
        (6, 77, None, None, 3),
    ], "sim_id bigint, session_id bigint, tax_id string, postcode string, company int")
    requests = spark.createDataFrame([
        (10, 100, None, "B12345678", "28001", 1, T), (11, None, None, "B12345678", "28001", 1, T + dt.timedelta(1)),
        (12, 102, None, "X1234567L", "28001", 1, T), (13, 103, None, "01234567Z", "28001", 1, T),
        (4, 104, None, None, "28001", 1, T), (15, 105, 77, "B99999999", "28002", 1, T),
    ], "quote_id bigint, request_id bigint, session_id bigint, tax_id string, postcode string, company int, "
       "generated_ts timestamp_ntz")
    got = {r.sim_id: r.request_id for r in quotes.link_simulations(sims, requests).collect()}
    # a firm, a foreigner and an id that lost its first digit; missing ids match nothing
    assert got == {1: 100, 2: 102, 3: 103, 4: 0, 5: 105, 6: 0}


def test_ledger_expects_current_plus_deleted_policies(spark):
    d = dt.timedelta(days=1)
    feed = spark.createDataFrame([
        (1, "I", T, T), (2, "I", T, T), (3, "I", T + d, T + d), (1, "D", T + d, T + d),
        (1, "D", T + 2 * d, T + 2 * d),
    ], "policy_id bigint, op string, generated_ts timestamp_ntz, load_ts timestamp_ntz")
    actual = feed.agg(F.count_distinct("policy_id"))
    row = reconcile_ledger(checks.feed_ledger(feed), actual, "policies").first()
    assert (row.expected_rows, row.actual_rows, row.ok) == (3, 3, True)


def test_estimated_prior_insurance_comes_from_one_declaration(spark, sf_small, tmp_path):
    one = spark.read.parquet(os.path.join(sf_small, "web_simulations.parquet")).limit(1)
    rows = None
    for sim, insurer, years, claims, day in ((1, 7, 9, 0, 1), (2, 7, 2, 5, 2), (3, None, None, None, 3)):
        r = one.withColumns({
            "sim_id": F.lit(sim), "tax_id": F.lit("12345678Z"), "prior_insurer": F.lit(insurer),
            "prior_years": F.lit(years), "prior_claims": F.lit(claims), "load_ts": F.lit(f"2018-05-0{day} 00:00:00")})
        r = r.select(*[F.col(f.name).cast(f.dataType) for f in one.schema])
        rows = r if rows is None else rows.unionByName(r)
    rows.write.parquet(str(tmp_path / "web_simulations.parquet"))
    got = {r.sim_id: (r.prior_insurer, r.prior_years, r.prior_claims, r.provenance)
           for r in cleansing.prior_insurance_provenance(spark, str(tmp_path)).collect()}
    assert got[1] == (7, 9, 0, "T") and got[3] == (7, 2, 5, "I")


def _edges(spark, rows):
    df = spark.createDataFrame(rows, "src_stage string, src_id bigint, src_ts timestamp_ntz, dst_stage string, "
                                     "dst_id bigint, dst_ts timestamp_ntz, rule smallint, inferred boolean")
    return df.withColumns({"src_id": F.col("src_id").cast(L.ID_TYPE), "dst_id": F.col("dst_id").cast(L.ID_TYPE)})


def test_edge_ends_are_relabelled_dropped_and_timed(spark):
    nodes = spark.createDataFrame([("C", 1, T), ("R", 10, T), ("V", 11, T), ("P", 500, T)],
                                  "stage string, id bigint, issued_ts timestamp_ntz").withColumn(
        "id", F.col("id").cast(L.ID_TYPE))
    e = _edges(spark, [("C", 1, None, "R", 10, None, 1, False), ("C", 1, None, "R", 11, None, 1, False),
                       ("C", 1, None, "R", 12, None, 1, False), ("C", 2, None, "P", 500, None, 1, False)])
    kept, drops = L.repair_edge_endpoints(e, nodes)
    out = L.backfill_edge_times(kept, nodes).collect()
    assert sorted((r.dst_stage, int(r.dst_id), r.src_ts, r.dst_ts) for r in out) == [("R", 10, T, T), ("V", 11, T, T)]
    assert sorted(tuple(r) for r in drops.collect()) == [("dst", "R", 1), ("src", "C", 1)]


VERSIONS = "k int, valid_from date, valid_to date, is_first boolean, status string, product string"


def test_loading_a_day_again_changes_nothing(spark, sf_small, tmp_path):
    first = history.load_history_day(spark, sf_small, out_dir=str(tmp_path / "a"))
    again = history.load_history_day(spark, sf_small, history_path=str(tmp_path / "a" / "history"),
                                     out_dir=str(tmp_path / "b"))
    assert sorted(first.collect(), key=str) == sorted(again.collect(), key=str)
    log = spark.read.parquet(str(tmp_path / "b" / "log"))
    assert [r.rows for r in log.collect()] == [0, 0, 0]
