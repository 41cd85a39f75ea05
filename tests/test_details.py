"""Channels, contract dates and openings on hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carril.functions.cleansing import DISCOUNT_TIERS, discount_tier, expand_discount_tier, normalize_sentinels
from carril.plans import conformed, details
from carril.sources.tables import SCHEMAS

DAY, TIME = dt.date, dt.datetime
LOADED = TIME(2018, 12, 28, 6)


def policy(policy_id: int, business: str, day: int = 28, ends: dt.date | None = DAY(2019, 1, 31)) -> dict:
    return {"policy_id": policy_id, "snapshot_date": DAY(2018, 12, day), "effective_from": DAY(2018, 1, 31),
            "effective_to": ends, "business_id": business, "issue_date": DAY(2018, 2, 10), "company": 1, "load_ts": LOADED}


def entry(policy_id: int, kind: str, status: str, situation: str = "", on: dt.date | None = None, months: int | None = None) -> dict:
    return {"policy_id": policy_id, "entry_type": kind, "status": status, "situation": situation,
            "effective_on": on, "months": months, "load_ts": LOADED}


ROWS = {
    "policy_movements": [policy(1, "mobile", 27, DAY(2000, 1, 1)), policy(1, "mobile"), policy(2, "lease3"),
                         policy(3, "lease3"), policy(4, "lease1"), policy(5, "fleet", ends=DAY(2021, 5, 5))],
    "policy_entries": [
        entry(1, "RECI", "AN", "PT", DAY(2018, 1, 1)), entry(1, "RECI", "em ", "PT", DAY(2018, 3, 1)),
        entry(1, "PROG", "V", months=7),  # no lease, so its months don't count
        entry(2, "RECI", "AN", "DV", DAY(2018, 2, 1)), entry(2, "ALCN", "V", months=12),
        entry(2, "AMPL", "P", months=1), entry(2, "PROG", "A", months=50), entry(3, "BAJA", "V", months=9)],
    "businesses": [
        {"business_id": "mobile", "business_type": "XX", "company": 1, "aggregator": "movil "},
        {"business_id": "lease3", "business_type": "RE", "company": 3},
        {"business_id": "lease1", "business_type": "RT", "company": 1},
        {"business_id": "fleet", "business_type": "FL", "company": 1}],
    "operations": [
        {"doc_id": 9_500_001, "op_type": "I", "issue_ts": TIME(2018, 5, 2), "operator": "new"},
        {"doc_id": 9_500_001, "op_type": "I", "issue_ts": TIME(2018, 5, 1), "operator": "old"},
        {"doc_id": 9_500_002, "op_type": "I", "issue_ts": TIME(2012, 12, 11), "operator": "early"},
        {"doc_id": 9_500_003, "op_type": "I", "issue_ts": TIME(2018, 5, 1), "operator": "unrequested"}],
    "inspection_requests": [
        {"doc_id": 9_500_001, "handled_on": DAY(2018, 5, 1)}, {"doc_id": 9_500_001, "handled_on": DAY(2018, 5, 3)},
        {"doc_id": 9_500_002, "handled_on": DAY(2012, 12, 11)}],
    "inspection_audit": [
        {"doc_id": 9_500_001, "handled_on": DAY(2018, 5, 1), "event_type": "I", "assessor": 5, "operator": "a", "generated_ts": TIME(2018, 5, 1)},
        {"doc_id": 9_500_001, "handled_on": DAY(2018, 5, 3), "event_type": "I", "assessor": 99999, "operator": "b", "generated_ts": TIME(2018, 5, 2)},
        {"doc_id": 9_500_001, "handled_on": DAY(2018, 5, 3), "event_type": "M", "assessor": 67777, "operator": "c", "generated_ts": TIME(2018, 5, 3)},
        {"doc_id": 9_500_001, "handled_on": DAY(2018, 5, 3), "event_type": "I", "assessor": 7, "operator": "d", "generated_ts": TIME(2018, 5, 4)},
        {"doc_id": 9_500_002, "handled_on": DAY(2012, 12, 11), "event_type": "I", "assessor": 8, "operator": "e", "generated_ts": TIME(2012, 12, 11)}],
    "policy_feed": [],
    "products": [],
}
ENTRIES = "policy_id bigint, entry_type string, status string, situation string, effective_on date, months int, load_ts timestamp_ntz"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("details")
    for name, rows in ROWS.items():
        schema = spark.createDataFrame([], SCHEMAS.get(name, ENTRIES)).schema
        values = [tuple(row.get(field) for field in schema.names) for row in rows]
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_channel_and_dates(spark, tables):
    got = {row.policy_id: tuple(row)[1:] for row in details.policy_channel_and_dates(spark, tables).collect()}
    issued, stated, ends = DAY(2018, 2, 10), DAY(2018, 1, 31), DAY(2019, 1, 31)
    assert got == {
        1: ("L", issued, DAY(2018, 3, 1), DAY(2018, 3, 1), ends),
        2: (None, issued, DAY(2018, 2, 1), issued, DAY(2019, 2, 28)),
        3: (None, issued, stated, issued, ends),
        4: (None, issued, stated, issued, ends),
        5: (None, issued, stated, issued, DAY(2021, 5, 5))}


def test_newest_row_of_each_key(spark):
    """Keys with repeated rows, with a missing time beside others or alone, and no key at all."""
    early, late = TIME(2018, 5, 1), TIME(2018, 5, 1, 0, 0, 0, 500_000)
    rows = spark.createDataFrame([(1, early, "old"), (1, late, "new"), (2, late, "same"), (2, late, "same"), (3, None, "undated"),
                                  (3, early, None), (4, None, "alone"), (None, late, "keyless"),
                                  (5, TIME(1, 1, 1), "unknown day"), (5, None, "undated")], "k int, at timestamp_ntz, v string")
    found = details._newest(rows, "k", "at")
    assert found.columns == ["k", "at", "v"]
    assert sorted(map(tuple, found.collect())) == [(1, late, "new"), (2, late, "same"), (3, early, None), (4, None, "alone"), (5, TIME(1, 1, 1), "unknown day")]
    # times are compared and shuffled as they are: as texts they would outweigh the rows
    assert "as string" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_contract_ends(spark, tables):
    want = {1: DAY(2019, 1, 31), 2: DAY(2019, 2, 28), 3: DAY(2019, 1, 31), 4: DAY(2022, 1, 31), 5: DAY(2021, 5, 5)}
    assert {row.policy_id: row.contract_end for row in conformed.contract_end_date(spark, tables).collect()} == want
    master = {row.policy_id: row for row in conformed.build_policies(spark, tables).collect()}
    assert {key: row.contract_end for key, row in master.items()} == want
    assert (master[1].channel, master[1].start_date, master[2].channel) == ("L", DAY(2018, 3, 1), None)


def test_openings(spark, tables):
    got = {row.doc_id: tuple(row)[1:] for row in details.inspection_openings(spark, tables).collect()}
    assert got == {
        9_500_001: (TIME(2018, 5, 2), "new", DAY(2018, 5, 3), TIME(2018, 5, 3), "c", 67777),
        9_500_002: (TIME(2012, 12, 11), "early", DAY(2012, 12, 11), None, None, 8)}


def test_quotes_carry_business_and_prior_insurance(spark, sf_small):
    quotes = conformed.build_quotes(spark, sf_small).cache()
    offline, web = quotes.where("source = 'O'"), quotes.where("source = 'W'")
    firms = spark.read.parquet(f"{sf_small}/businesses.parquet").select("business_id", "aggregator", F.col("segment").alias("own"), F.lit(True).alias("listed"))
    known = offline.drop("aggregator").where("business_id <> '0'").join(firms, "business_id", "left")
    assert known.count() > 0
    assert known.where("listed is null or not segment <=> own").count() == 0
    assert known.where("upper(trim(aggregator)) = 'MOVIL' and not channel <=> 'L'").count() == 0
    declared = "coalesce(prior_insurer, 0) <> 0 or coalesce(prior_years, 0) <> 0"
    assert web.where(declared).count() > 0
    assert web.where(declared).where("prior_insurer is null or prior_years is null or prior_claims is null").count() == 0
    assert web.where("business_id <> '0'").count() == 0


def test_sentinels_become_null_or_a_default(spark):
    rows = spark.createDataFrame([(0, " ", None, "x"), (7, "a", 3, "y"), (None, None, None, None)], "n int, blank string, gap int, swap string")
    got = normalize_sentinels(rows, {"n": ("nullif", 0), "blank": ("blank_null", None), "gap": ("default", 9), "swap": ("replace", ("x", "z"))})
    assert [tuple(row) for row in got.collect()] == [(None, None, 9, "z"), (7, "a", 3, "y"), (None, None, 9, None)]


def test_discount_tier_is_the_first_with_an_amount(spark):
    rows = spark.createDataFrame([(0, 5, 5), (1, 0, 0), (None, None, 2), (0, None, 0)], "a int, b int, c int")
    tiers = rows.select(discount_tier(dict(zip(DISCOUNT_TIERS, map(F.col, "abc"), strict=True))).alias("tier"))
    assert [tuple(row) for row in tiers.collect()] == [(30,), (20,), (40,), (0,)]
    flags = tiers.select(*[flag.alias(name) for name, flag in expand_discount_tier("tier").items()])
    assert [tuple(row) for row in flags.collect()] == [(0, 1, 0), (1, 0, 0), (0, 0, 1), (0, 0, 0)]
