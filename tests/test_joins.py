"""Joins on small hand-built rows: band, tiered as-of, superseded details, NOT IN, lookups."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carril.operators.joins import (
    earliest_in_band,
    exclude_quarantined,
    join_alternative_keys,
    join_asof_tiered,
    join_time_band,
    join_unless_superseded,
    join_valid_at,
    lookup_most_specific,
    salted_left_join,
)

T0 = dt.datetime(2018, 1, 1, 12, 0, 0)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_band_join_equals_brute_force(spark):
    rnd = random.Random(7)
    left = [(i, rnd.choice(["a", "b", None]), T0 + dt.timedelta(days=rnd.randint(0, 200),
                                                                 seconds=rnd.randint(0, 86399)))
            for i in range(150)]
    left.append((999, "a", None))  # a missing time never matches
    right = [(j, rnd.choice(["a", "b", "c"]), T0 + dt.timedelta(days=rnd.randint(0, 220)),
              rnd.choice([7, 89])) for j in range(150)]
    l_df = spark.createDataFrame(left, "lid int, lk string, lts timestamp_ntz")
    r_df = spark.createDataFrame(right, "rid int, rk string, rts timestamp_ntz, width int")
    got = join_time_band(l_df, r_df, [("lk", "rk")], "lts", "rts",
                         F.col("width") * 86400, 89 * 86400, bucket_seconds=15 * 86400)
    want = sorted((li, ri) for li, lk, lt in left for ri, rk, rt, w in right
                  if lk is not None and lt is not None and lk == rk
                  and lt <= rt <= lt + dt.timedelta(days=w))
    assert _rows(got, "lid", "rid") == want
    assert want  # the case is not empty


def test_earliest_in_band_equals_brute_force(spark):
    rnd = random.Random(5)
    src = [(i, rnd.choice(["a", "b", None]),
            T0 + dt.timedelta(days=rnd.randint(0, 100), hours=rnd.randint(0, 23))) for i in range(300)]
    src.append((999, "a", None))
    tgt = [(rnd.choice("RVP"), j, rnd.choice(["a", "b", "c"]),
            T0 + dt.timedelta(days=rnd.randint(0, 110), hours=rnd.choice([0, rnd.randint(0, 23)])))
           for j in range(300)]
    # targets at exactly a source's time count, and equal times are settled by stage and id
    tgt += [("R", 1000 + i, s[1] or "a", s[2]) for i, s in enumerate(src[:20])]
    tgt += [("P", 2000 + i, s[1] or "a", s[2]) for i, s in enumerate(src[:5])]
    # copies: repeated targets and sources sharing a key and a time
    tgt += tgt[:30]
    src += [(500 + i, s[1], s[2]) for i, s in enumerate(src[:30])]
    s_df = spark.createDataFrame(src, "sid int, k string, sts timestamp_ntz")
    t_df = spark.createDataFrame(tgt, "stage string, tid int, tk string, tts timestamp_ntz")
    for days, bucket_hours in ((7, 1), (7, 6), (89, 6), (89, 24 * 40), (7, 24 * 7)):
        got = earliest_in_band(s_df, t_df, [("k", "tk")], "sts", "tts", ["stage", "tid"],
                               days * 86400, ["sid"], bucket_seconds=bucket_hours * 3600)
        want = []
        for sid, k, sts in src:
            c = [(tts, st, tid) for st, tid, tk, tts in tgt
                 if k is not None and sts is not None and k == tk
                 and sts <= tts <= sts + dt.timedelta(days=days)]
            if c:
                want.append((sid, min(c)[1], min(c)[2]))
        assert _rows(got, "sid", "stage", "tid") == sorted(want)
        assert want


def test_earliest_in_band_takes_bucket_minima_from_the_rows_it_has_dealt(spark):
    """A second way to the minima would shuffle all targets once more."""
    sources = spark.createDataFrame([(1, "a", T0)], "sid int, k string, sts timestamp_ntz").repartition(2)
    targets = spark.createDataFrame([(7, "a", T0 + dt.timedelta(days=3))], "tid int, tk string, tts timestamp_ntz").repartition(2)
    got = earliest_in_band(sources, targets, [("k", "tk")], "sts", "tts", ["tid"], 7 * 86400, ["sid"])
    assert _rows(got, "sid", "tid") == [(1, 7)]
    # sources and targets without copies, the minima, and the lookup's own copies of the first two
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 5


def test_asof_tiers_prefer_close_then_latest(spark):
    left = spark.createDataFrame([(1, T0), (2, T0), (3, T0), (4, T0), (5, None)],
                                 "k int, ts timestamp_ntz")
    s = dt.timedelta(seconds=1)
    hist = spark.createDataFrame([
        (1, T0 - 30 * s, "far"), (1, T0 + s, "tier1"), (1, T0 - s, "tier1_early"),
        (2, T0 + 50 * s, "tier2_late"), (2, T0 - 50 * s, "tier2_early"), (2, T0 - 3600 * s, "old"),
        (3, T0 - 3600 * s, "older"), (3, T0 - 600 * s, "old"), (3, T0 + 3600 * s, "future"),
        (4, T0 + 3600 * s, "future_only"), (5, T0, "no_probe_time"),
    ], "k int, hts timestamp_ntz, v string")
    got = join_asof_tiered(left, hist, "k", "ts", "hts", "v")
    assert _rows(got, "k", "v") == [(1, "tier1"), (2, "tier2_late"), (3, "old"), (4, None), (5, None)]


def test_details_attach_unless_one_is_later(spark):
    ev = spark.createDataFrame([(1, T0), (2, T0), (3, T0)], "k int, ets timestamp_ntz")
    det = spark.createDataFrame([
        (1, T0 - dt.timedelta(hours=1), "x"), (1, T0, "y"),
        (2, T0 - dt.timedelta(hours=1), "x"), (2, T0 + dt.timedelta(seconds=1), "z"),
    ], "k int, dts timestamp_ntz, v string")
    got = join_unless_superseded(ev, det, "k", "ets", "dts", prefix="d_")
    assert _rows(got, "k", "d_v") == [(1, "x"), (1, "y"), (2, None), (3, None)]


def test_not_in_with_a_null_drops_everything(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    q_clean = spark.createDataFrame([(2,)], "k int")
    q_null = spark.createDataFrame([(2,), (None,)], "k int")
    assert _rows(exclude_quarantined(df, q_clean, "k"), "k") == [(1,)]
    assert exclude_quarantined(df, q_null, "k").count() == 0


def test_interval_join_keeps_overlaps_and_misses(spark):
    fact = spark.createDataFrame([(1, "A", dt.date(2018, 1, 10)), (2, "A", dt.date(2018, 3, 1)),
                                  (3, "B", dt.date(2018, 1, 1))], "id int, tax string, d date")
    ver = spark.createDataFrame([("A", dt.date(2018, 1, 1), dt.date(2018, 1, 31), "X"),
                                 ("A", dt.date(2018, 1, 5), dt.date(2050, 12, 30), "Y")],
                                "tax string, valid_from date, valid_to date, seg string")
    for hot in ([], ["A"]):
        got = join_valid_at(fact, ver, fact["tax"], ver["tax"], fact["d"], hot=hot)
        assert _rows(got, "id", "seg") == [(1, "X"), (1, "Y"), (2, "Y"), (3, None)]


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(3)
    left = spark.createDataFrame([(i, rnd.choice(["hot"] * 5 + ["a", "b"])) for i in range(300)],
                                 "id int, k string")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("a", 3)], "k string, v int")
    plain = left.join(right, "k", "left")
    salted = salted_left_join(left, right.withColumnRenamed("k", "rk"), left["k"], F.col("rk"),
                              None, ["hot"], salt_buckets=8)
    assert _rows(salted, "id", "v") == _rows(plain, "id", "v")


def test_most_specific_level_wins_per_row(spark):
    fact = spark.createDataFrame([(1, 10, "A"), (2, 10, "Q"), (3, 99, "A"), (4, None, None)],
                                 "id int, ptype int, sub string")
    dim = spark.createDataFrame([(10, "A", "P10A"), (10, "", "P10"), (20, "", "P20")],
                                "ptype int, sub string, product string")
    levels = [([F.col("ptype"), F.col("sub")], [F.col("ptype"), F.col("sub")]),
              ([F.col("ptype")], [F.col("ptype")])]
    got = lookup_most_specific(fact, dim, levels, ["product"], {"product": "ZZ"},
                               order_col="product")
    # type 10 alone has two rows (P10, P10A); the smallest product is taken at that level
    assert _rows(got, "id", "product") == [(1, "P10A"), (2, "P10"), (3, "ZZ"), (4, "ZZ")]


def test_alternative_keys_pick_the_newest_match_per_row(spark):
    rnd = random.Random(11)
    # one hot holder shares key set 2 with most rows on both sides
    left = [(i, rnd.choice(["s1", "s2", None]), rnd.choice(["hot", "hot", "x", None])) for i in range(80)]
    right = [(j, rnd.choice(["s1", "s2", "s3", None]), rnd.choice(["hot", "hot", "y", None]),
              T0 + dt.timedelta(hours=rnd.choice([1, 2, 3])) if j % 7 else None) for j in range(60)]
    l_df = spark.createDataFrame(left, "lid int, ses string, tax string")
    r_df = spark.createDataFrame(right, "rid int, r_ses string, r_tax string, ts timestamp_ntz")
    got = join_alternative_keys(
        l_df, r_df, [[(l_df["ses"], r_df["r_ses"])], [(l_df["tax"], r_df["r_tax"])]], "lid",
        [F.col("ts").desc_nulls_last(), F.col("rid").desc()], ["rid", "ts"])
    want = []
    for lid, ses, tax in left:
        cands = [(ts is not None, ts or T0, rid) for rid, rs, rt, ts in right
                 if (ses is not None and ses == rs) or (tax is not None and tax == rt)]
        if cands:
            want.append((lid, max(cands)[2]))
    assert _rows(got, "lid", "rid") == sorted(want)


def test_salted_join_spreads_missing_keys(spark):
    """Most rows without a key would otherwise meet in one task."""
    left = spark.range(4_000).select("id", F.when(F.col("id") % 4 == 0, F.col("id")).alias("lk"))
    right = spark.range(0, 4_000, 8).select(F.col("id").alias("rk"), F.lit("x").alias("found"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put so few rows into one task
    try:
        out = salted_left_join(left, right.hint("merge"), F.col("lk"), F.col("rk"), None, hot=())
        tasks = out.where("lk is null").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert max(row["count"] for row in tasks) < 1_000
    assert out.count() == 4_000
    assert out.where("found is not null").count() == 500


def test_salted_join_reads_only_what_is_asked_for(spark, tmp_path):
    path = str(tmp_path / "left")
    spark.range(9).select("id", F.when(F.col("id") > 5, F.col("id")).alias("lk"), F.lit("x").alias("unasked")).write.parquet(path)
    right = spark.range(7, 9).select(F.col("id").alias("rk"), F.lit("y").alias("found"))
    out = salted_left_join(spark.read.parquet(path), right, F.col("lk"), F.col("rk"), None, hot=(), spread_by=["id"]).select("id", "found")
    assert _rows(out, "id", "found") == [(i, "y" if i > 6 else None) for i in range(9)]
    assert "unasked" not in out._jdf.queryExecution().executedPlan().toString()
