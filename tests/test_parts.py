"""Tables made of parts: history loads that leave old versions alone, and levelled merging of updates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carril.plans import history as PH
from carril.sources.parts import newest_parts
from carril.sources.tables import read_table
from carril.streaming.change_feed import add_batch, current_table

CHANGES = "k int, v string, ts int"


def _files(folder) -> dict[str, tuple]:
    return {os.path.join(at, name): (os.stat(os.path.join(at, name)).st_mtime_ns, os.path.getsize(os.path.join(at, name)))
            for at, _, names in os.walk(folder) for name in names}


def test_a_load_leaves_older_versions_untouched(spark, sf_small, tmp_path):
    movements = read_table(spark, sf_small, "policy_movements")
    days = PH.snapshot_days(movements)
    whole = PH.load_history_day(spark, sf_small, days[-1], out_dir=str(tmp_path / "whole"))
    PH.load_history_day(spark, sf_small, days[-2], out_dir=str(tmp_path / "steps"))
    path = str(tmp_path / "steps" / "history")
    before, old_parts = _files(path), newest_parts(spark, path)[1]
    day_before = PH.read_history(spark, path).where(F.col("valid_from") < PH.date_lit(days[-1])).count()
    loaded = PH.load_history_day(spark, sf_small, days[-1], history_path=path, out_dir=str(tmp_path / "log"))
    assert before.items() <= _files(path).items()
    assert {part for part in old_parts if part.tag != PH.OPEN} < set(newest_parts(spark, path)[1])
    assert sorted(loaded.collect(), key=str) == sorted(whole.collect(), key=str) and day_before
    state = newest_parts(spark, path)
    PH.load_history_day(spark, sf_small, days[-1], history_path=path, out_dir=str(tmp_path / "again"))
    assert newest_parts(spark, path) == state


def test_versions_of_a_day_need_no_older_parts(spark, sf_small, tmp_path):
    PH.load_history_day(spark, sf_small, out_dir=str(tmp_path))
    path = str(tmp_path / "history")
    for day in (dt.date(2018, 12, 26), dt.date(2018, 12, 28), dt.date(2018, 12, 31)):
        valid = PH.read_history(spark, path, valid_on=day)
        every = PH.read_history(spark, path).where(f"date'{day}' between valid_from and valid_to")
        assert valid.count() and valid.exceptAll(every).count() == every.exceptAll(valid).count() == 0
    assert len(valid.inputFiles()) < len(PH.read_history(spark, path).inputFiles())


def test_updates_are_merged_by_levels(spark, tmp_path):
    table, expected, most = str(tmp_path), {}, 0
    for batch in range(30):
        rows = [(batch % 5, f"v{batch}", batch), (100 + batch, "once", 0), (7, f"late{batch}", -batch)]
        add_batch(spark.createDataFrame(rows, CHANGES), batch, table, "k", ["ts"], fan_in=3)
        for k, v, ts in rows:
            expected[k] = max(expected.get(k, (ts, v)), (ts, v), key=lambda x: x[0])
        most = max(most, len(newest_parts(spark, table)[1]))
    found = {r.k: (r.ts, r.v) for r in current_table(spark, table, CHANGES, "k", ["ts"]).collect()}
    assert found == expected
    assert most <= 2 * 4  # two parts on each of the levels that 30 batches fill


@pytest.mark.parametrize("stopped_at", ["commit_parts", "_latest"])
def test_a_stop_during_a_merge_loses_nothing(spark, tmp_path, monkeypatch, stopped_at):
    from carril.streaming import change_feed

    def add(batch):
        add_batch(spark.createDataFrame([(batch, "v", batch), (0, "w", batch)], CHANGES), batch, str(tmp_path), "k", ["ts"], fan_in=2)

    def state():
        return sorted(map(tuple, current_table(spark, str(tmp_path), CHANGES, "k", ["ts"]).collect()))

    def stop(*args):
        raise RuntimeError("stopped")

    for batch in range(3):
        add(batch)
    before = state()
    with monkeypatch.context() as patched:
        patched.setattr(change_feed, stopped_at, stop)
        with pytest.raises(RuntimeError):
            add(3)
    assert state() == before
    add(3)
    after = state()
    assert {row[0] for row in after} == {0, 1, 2, 3}
    add(3)  # repeated after its commit, before the stream noted it
    assert state() == after
