"""Rules with open conditions, one-row lookups, key filters, day ranges, checksums and fingerprints on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from carril.operators.joins import join_valid_at
from carril.operators.lookups import lookup_top1, thin_by_keys
from carril.operators.rules import apply_rules
from carril.plans.customers import last_quote_before_policy
from carril.plans.funnel import edges_by_fingerprint
from carril.plans.metadata import overlapping_key_lists
from carril.sources.tables import SCHEMAS


def test_rules_equal_trying_every_rule_on_every_row(spark):
    draw = random.Random(5)

    def values(missing):
        return [None if draw.random() < missing else draw.randrange(3) for _ in range(3)]

    rules = [(*values(0.5), draw.choice([None, 1, 2, 3]), f"p{draw.randrange(9)}") for _ in range(60)]
    rows = [(k, *values(0.2)) for k in range(200)]
    found = apply_rules(spark.createDataFrame(rows, "k int, a int, b int, c int"),
                        spark.createDataFrame(rules, "a int, b int, c int, priority int, product string"), ["a", "b", "c"], ["product"])
    expected = []
    for row in rows:
        fitting = [(-(rule[3] or 0), rule[4], rule[3]) for rule in rules if all(x is None or x == y for x, y in zip(rule, row[1:]))]
        best = min(fitting, default=(0, None, None))
        expected.append((*row, best[1], best[2]))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_top1_keeps_every_row_once(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (None, "z")], "k int, amount string")
    details = spark.createDataFrame([(1, 5, "old"), (1, 9, "new"), (3, 1, "other"), (None, 1, "none")], "k int, at int, name string")
    found = lookup_top1(rows, details, ["k"], [F.col("at").desc()], ["name"])
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (1, "x", "new"), (1, "x", "new"), (2, "y", None), (None, "z", None)]))


def test_key_filter_keeps_all_keys_and_few_others(spark):
    rows = spark.range(100_000).select(F.col("id").alias("k"), F.lit("v").alias("v"))
    keys = spark.createDataFrame([(k * 997,) for k in range(100)] + [(None,)], "k int")
    kept = {row.k for row in thin_by_keys(rows, keys, "k", bits=1 << 16).collect()}
    assert {k * 997 for k in range(100)} <= kept and len(kept) < 1000


def test_hot_keys_meet_only_valid_versions(spark):
    draw = random.Random(7)
    start = dt.date(2018, 1, 1)

    def day(low, high):
        return start + dt.timedelta(days=draw.randint(low, high))

    versions = [(draw.choice("ab"), day(0, 300), None if draw.random() < 0.1 else day(0, 900), k) for k in range(80)]
    versions.append(("a", dt.date(1, 1, 1), dt.date(9999, 12, 31), 99))
    facts = [(k, draw.choice(["a", "b", "c", None]), None if draw.random() < 0.1 else day(-5, 950)) for k in range(150)]
    fact = spark.createDataFrame(facts, "k int, tax string, __day date")  # a name that other jobs use
    version = spark.createDataFrame(versions, "holder string, valid_from date, valid_to date, v int")
    expected = []
    for k, tax, d in facts:
        fitting = [v for holder, a, b, v in versions if holder == tax and d and b and a <= d <= b]
        expected += [(k, v) for v in fitting or [None]]
    for hot in ((), ("a",), ("a", "b", "c")):
        found = join_valid_at(fact, version, fact["tax"], version["holder"], fact["__day"], hot=hot)
        assert sorted(map(str, ((r.k, r.v) for r in found.collect()))) == sorted(map(str, expected)), hot


def _table(spark, folder, name, rows):
    """Write rows that name only the columns they need."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def test_fingerprints_match_on_every_attribute_and_window(spark, tmp_path):
    at = dt.datetime(2018, 3, 1, 12)
    quote = {"quote_id": 1, "session_id": "s", "company": 1, "channel": "W", "generated_ts": at, "postcode": "1234",
             "business_id": "b", "make": "m", "model": "n", "error_code": 0, "load_ts": at}
    _table(spark, tmp_path, "quote_requests", [quote, {**quote, "quote_id": 2, "session_id": "other"}])
    _table(spark, tmp_path, "web_simulations", [
        {"session_id": "s", "birth_text": " 05/06/1980"}, {"session_id": "s", "legacy_birth": dt.date(1970, 1, 1)},
        {"session_id": "other", "birth_text": "00/00/0000", "legacy_birth": dt.date(1980, 6, 5)}])
    _table(spark, tmp_path, "businesses", [{"business_id": "b", "segment": 4}])
    _table(spark, tmp_path, "vehicle_models", [{"model_id": 9, "make": "m", "model": "n"}])
    issue = {"op_type": "I", "issue_ts": at + dt.timedelta(days=7), "channel": "W", "company": 1, "business_id": "b", "model_id": 9,
             "postcode": "01234", "birth_date": dt.date(1980, 6, 30)}
    changes = [{}, {"birth_date": dt.date(1980, 7, 1)}, {"channel": None}, {"issue_ts": at + dt.timedelta(days=7, seconds=1)},
               {"channel": "T", "issue_ts": at + dt.timedelta(days=89)}, {"channel": "T", "issue_ts": at + dt.timedelta(days=90)},
               {"company": 3}, {"postcode": "1235"}, {"birth_date": dt.date(1970, 1, 2)}, {"issue_ts": at - dt.timedelta(seconds=1)}]
    _table(spark, tmp_path, "operations", [{**issue, "doc_id": k, **change} for k, change in enumerate(changes)])
    found = edges_by_fingerprint(spark, str(tmp_path))
    assert found.columns == ["quote_id", "quote_ts", "doc_id", "doc_ts"]
    assert sorted((r.quote_id, r.doc_id) for r in found.collect()) == [(1, 0), (1, 4), (1, 8)]


def test_keys_without_column_names_do_not_count(spark, tmp_path):
    columns = [("ix_1", "A", 1, False), ("IX_2", "a ", 1, None), ("IX_2", "B", 2, False), ("IX_1", None, 2, False),
               ("IX_1", "C", 3, True), ("PK_1", "A", 1, False)]
    spark.createDataFrame([(1, "p", "TABLE", columns)], "object_id long, path string, object_type string, key_columns array<struct<"
                          "key_name: string, column_name: string, position: int, included: boolean>>").write.parquet(
        str(tmp_path / "lineage_objects.parquet"))
    assert list(map(tuple, overlapping_key_lists(spark, str(tmp_path)).collect())) == [(1, "IX_1", "IX_2", 1, "A", 1, 2)]


def test_policies_get_the_last_quote_of_their_holder(spark, tmp_path):
    """Holders with and without a policy, repeated quotes, and tax ids that are missing or made up."""
    day, loaded = dt.date(2018, 5, 10), dt.datetime(2018, 6, 1)

    def quote(quote_id, tax_id, on, load=loaded):
        return {"quote_id": quote_id, "tax_id": tax_id, "generated_ts": dt.datetime(2018, 5, on), "load_ts": load, "company": 1, "business_id": "a", "channel": "W"}

    def policy(policy_id, tax_id):
        return {"policy_id": policy_id, "tax_id": tax_id, "issue_date": day, "snapshot_date": day, "company": 1, "business_id": "a"}

    tables = {
        "businesses": [{"business_id": "a", "segment": 1}],
        "quote_requests": [quote(1, "12345678A", 1), quote(2, " 12345678a", 3), quote(2, "12345678A", 3), quote(3, "12345678A", 11),
                           quote(4, "99999999Z", 2), quote(5, None, 2), quote(6, "#6", 2), quote(7, "", 2),
                           quote(8, "99999999Z", 4), quote(8, "87654321B", 4, loaded + dt.timedelta(days=1))],
        "policy_movements": [policy(1, "12345678a "), policy(2, "87654321B"), policy(3, "11111111C"), policy(4, None), policy(5, "#6"), policy(6, "")]}
    for name, rows in tables.items():
        schema = spark.createDataFrame([], SCHEMAS[name]).schema
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = last_quote_before_policy(spark, str(tmp_path))
    assert {r.policy_id: r.quote_id for r in found.collect()} == {1: 2, 2: 8, 3: None, 4: None, 5: None, 6: None}
    # quotes of people without a policy are dropped by a key filter before they are matched
    assert "bit_or" in found._jdf.queryExecution().optimizedPlan().toString()
