"""Type-2 policy history: invariants of a multi-day replay, rollback, and the diff's rules
on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from carril.plans import history as PH


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replay(request, spark, data_root):
    tables_dir = os.path.join(data_root, request.param)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {request.param} tables")
    history, loads = PH.replay_history(spark, tables_dir)
    return tables_dir, history, loads


def test_versions_never_overlap(replay):
    _, history, _ = replay
    w = Window.partitionBy("policy_id").orderBy("valid_from")
    h = history.withColumn("next_from", F.lead("valid_from").over(w))
    assert h.where(F.col("valid_from") > F.col("valid_to")).count() == 0
    assert h.where(F.col("next_from") <= F.col("valid_to")).count() == 0
    assert history.groupBy("policy_id", "valid_from").count().where("count > 1").count() == 0


def test_every_policy_has_one_open_and_one_first_version(replay):
    _, history, _ = replay
    per_key = history.groupBy("policy_id").agg(
        F.count_if(F.col("valid_to") >= F.lit("2050-12-30").cast("date")).alias("open"),
        F.count_if("is_first").alias("first"))
    assert per_key.where((F.col("open") != 1) | (F.col("first") != 1)).count() == 0


def test_rerun_of_a_day_changes_nothing(spark, replay):
    tables_dir, history, loads = replay
    m = PH.read_table(spark, tables_dir, "policy_movements")
    day, bd = loads[-1]
    again = PH.apply_snapshot(history, PH.snapshot(m, day), bd, PH.load_stamp(day))
    cols = ["policy_id", "valid_from", "valid_to", "status", "product", "premium"]
    assert sorted(again.select(*cols).collect()) == sorted(history.select(*cols).collect())
