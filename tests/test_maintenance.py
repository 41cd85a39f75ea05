"""Table maintenance on hand-built rows: upserts, change feeds, checked merges, deletes with
audit and late dimension patches."""

from __future__ import annotations

import datetime as dt
from carril.operators.windows import keep_earliest, keep_first_or_last, keep_latest

T = dt.datetime(2018, 1, 1)


def _h(h):
    return T + dt.timedelta(hours=h)


def test_earliest_and_latest_null_rules(spark):
    df = spark.createDataFrame([(1, None, "n"), (1, _h(1), "a"), (2, _h(1), "a"), (2, None, "n")],
                               "k int, ts timestamp_ntz, v string")
    assert sorted((r.k, r.v) for r in keep_earliest(df, "k", ["ts"]).collect()) == [(1, "n"), (2, "n")]
    assert sorted((r.k, r.v) for r in keep_latest(df, "k", ["ts"]).collect()) == [(1, "a"), (2, "a")]


def test_first_or_last_by_company_drops_others(spark):
    df = spark.createDataFrame([(1, 1, _h(0)), (1, 1, _h(1)), (2, 3, _h(0)), (2, 3, _h(1)),
                                (3, 7, _h(0))], "k int, company int, ts timestamp_ntz")
    out = sorted((r.k, r.ts) for r in keep_first_or_last(df, "k", ["ts"], "company").collect())
    assert out == [(1, _h(0)), (2, _h(1))]
