"""Type-2 history of the policy portfolio, built from daily full snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carril.functions.codes import as_date, date_lit
from carril.operators import history as H
from carril.operators.checksums import diff_stored, write_with_checksums
from carril.operators.quality import check_history as check_versions
from carril.operators.joins import snapshot_at
from carril.session import cut_lineage, new_run_dir
from carril.sources.parts import Part, commit_parts, new_part, newest_parts, read_parts
from carril.sources.sinks import count_on_write, log_step_counts
from carril.sources.tables import read_table

# Columns compared between the open state and a snapshot (the cancellation cause is not).
TRACKED = {
    "status": "string", "product": "string", "tax_id": "string", "postcode": "string",
    "birth_date": "date", "plate": "string", "model_id": "number", "company": "number",
    "business_id": "string", "effective_from": "date", "effective_to": "date", "premium": "number",
}


def snapshot(movements: DataFrame, day: dt.date) -> DataFrame:
    return movements.where(F.col("snapshot_date") == date_lit(day))


def diff_policy_snapshot(spark: SparkSession, tables_dir: str,
                         prev_day: dt.date | str = dt.date(2018, 12, 28),
                         cur_day: dt.date | str = dt.date(2018, 12, 30)) -> DataFrame:
    """Label each policy new, changed or vanished between two full snapshots."""
    m = read_table(spark, tables_dir, "policy_movements")
    diff = H.diff_snapshot(snapshot(m, as_date(cur_day)), snapshot(m, as_date(prev_day)),
                           "policy_id", TRACKED)
    return diff.select("policy_id", "change")


def diff_policy_snapshot_by_hash(spark: SparkSession, tables_dir: str,
                                 prev_day: dt.date | str = dt.date(2018, 12, 28),
                                 cur_day: dt.date | str = dt.date(2018, 12, 30)) -> DataFrame:
    """Label each policy new, changed or vanished between two full snapshots by comparing
    one checksum of the tracked columns per row (strict: no NULL sentinels, case counts)."""
    m = read_table(spark, tables_dir, "policy_movements")
    return H.diff_by_hash(snapshot(m, as_date(cur_day)), snapshot(m, as_date(prev_day)),
                          "policy_id", list(TRACKED))


def diff_policy_snapshot_by_ranges(spark: SparkSession, tables_dir: str,
                                   prev_day: dt.date | str = dt.date(2018, 12, 28),
                                   cur_day: dt.date | str = dt.date(2018, 12, 30), range_size: int = 10_000,
                                   out_dir: str | None = None) -> DataFrame:
    """The result of ``diff_policy_snapshot_by_hash``, from snapshots stored with checksums.

    Both snapshots are stored by ranges of policy ids under ``out_dir``; only ranges whose checksums
    differ are read again.
    """
    out_dir = out_dir or new_run_dir(spark, "stored_snapshots")
    m = read_table(spark, tables_dir, "policy_movements")
    paths = [f"{out_dir}/{name}" for name in ("previous", "current")]
    for day, path in zip((prev_day, cur_day), paths, strict=True):
        write_with_checksums(snapshot(m, as_date(day)), path, "policy_id", list(TRACKED), range_size)
    return diff_stored(spark, *paths, "policy_id", list(TRACKED))


DIFF_POLICY_SNAPSHOT_SQL = """
WITH p AS (SELECT * FROM policy_movements WHERE snapshot_date = DATE '2018-12-28'),
c AS (SELECT * FROM policy_movements WHERE snapshot_date = DATE '2018-12-30')
SELECT c.policy_id, 'new' AS change FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.policy_id = c.policy_id)
UNION ALL
SELECT p.policy_id, 'vanished' FROM p
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.policy_id = p.policy_id)
  AND upper(rtrim(p.status)) IN ('V', 'S') AND p.product <> '0XXX'
UNION ALL
SELECT c.policy_id, 'changed' FROM c JOIN p USING (policy_id)
WHERE upper(rtrim(coalesce(c.status, ''))) <> upper(rtrim(coalesce(p.status, '')))
   OR upper(rtrim(coalesce(c.product, ''))) <> upper(rtrim(coalesce(p.product, '')))
   OR upper(rtrim(coalesce(c.tax_id, ''))) <> upper(rtrim(coalesce(p.tax_id, '')))
   OR upper(rtrim(coalesce(c.postcode, ''))) <> upper(rtrim(coalesce(p.postcode, '')))
   OR coalesce(c.birth_date, DATE '1900-01-01') <> coalesce(p.birth_date, DATE '1900-01-01')
   OR upper(rtrim(coalesce(c.plate, ''))) <> upper(rtrim(coalesce(p.plate, '')))
   OR coalesce(c.model_id, 0) <> coalesce(p.model_id, 0)
   OR coalesce(c.company, 0) <> coalesce(p.company, 0)
   OR upper(rtrim(coalesce(c.business_id, ''))) <> upper(rtrim(coalesce(p.business_id, '')))
   OR coalesce(c.effective_from, DATE '1900-01-01') <> coalesce(p.effective_from, DATE '1900-01-01')
   OR coalesce(c.effective_to, DATE '1900-01-01') <> coalesce(p.effective_to, DATE '1900-01-01')
   OR coalesce(c.premium, 0) <> coalesce(p.premium, 0)
"""

# Checksum diff: any difference in a tracked value, NULL counting as its own value.
DIFF_POLICY_SNAPSHOT_BY_HASH_SQL = """
WITH p AS (SELECT * FROM policy_movements WHERE snapshot_date = DATE '2018-12-28'),
c AS (SELECT * FROM policy_movements WHERE snapshot_date = DATE '2018-12-30')
SELECT c.policy_id, 'new' AS change FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.policy_id = c.policy_id)
UNION ALL
SELECT p.policy_id, 'vanished' FROM p WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.policy_id = p.policy_id)
UNION ALL
SELECT c.policy_id, 'changed' FROM c JOIN p USING (policy_id)
WHERE c.status IS DISTINCT FROM p.status OR c.product IS DISTINCT FROM p.product
   OR c.tax_id IS DISTINCT FROM p.tax_id OR c.postcode IS DISTINCT FROM p.postcode
   OR c.birth_date IS DISTINCT FROM p.birth_date OR c.plate IS DISTINCT FROM p.plate
   OR c.model_id IS DISTINCT FROM p.model_id OR c.company IS DISTINCT FROM p.company
   OR c.business_id IS DISTINCT FROM p.business_id OR c.effective_from IS DISTINCT FROM p.effective_from
   OR c.effective_to IS DISTINCT FROM p.effective_to OR c.premium IS DISTINCT FROM p.premium
"""


# ------------------------------------------------------------------ daily history load

HISTORY_VALUES = ["status", "product", "cancel_cause", "tax_id", "postcode", "birth_date", "plate",
                  "model_id", "company", "business_id", "effective_from", "effective_to",
                  "issue_date", "premium"]
# Columns that accept a new NULL; the others keep their old value when the new one is NULL.
NULLABLE = ("birth_date", "cancel_cause", "effective_to")
HISTORY_SCHEMA = (
    "policy_id bigint, valid_from date, valid_to date, is_first boolean, is_new_business boolean, "
    "status string, product string, cancel_cause string, tax_id string, postcode string, "
    "birth_date date, plate string, model_id bigint, company int, business_id string, "
    "effective_from date, effective_to date, issue_date date, premium decimal(18,2), "
    "load_ts timestamp_ntz, closed_ts timestamp_ntz")


def booking_date() -> F.Column:
    """A policy is booked on the later of its contract (issue) date and its start date."""
    return F.greatest(F.col("issue_date"), F.col("effective_from"))


def load_stamp(day: dt.date) -> F.Column:
    return F.lit(f"{day.isoformat()} 23:00:00").cast("timestamp_ntz")


def apply_snapshot(history: DataFrame, snap: DataFrame, day: dt.date, stamp: F.Column) -> DataFrame:
    """One daily load: the history after applying a full snapshot on business date ``day``.

    Policies booked after ``day`` stay out of the snapshot; policies signed before their
    start get a future (F) version.
    """
    key = "policy_id"
    snap = snap.select(key, *HISTORY_VALUES, booking_date().alias("booking"))
    booked = snap.where(F.col("booking") <= H._d(day))
    open_rows = history.where(F.col("valid_to") >= H._d(H.OPEN_END)).select(key, *HISTORY_VALUES)
    diff = H.diff_snapshot(booked, open_rows, key, TRACKED)
    opened = H.open_versions(diff, key, day, HISTORY_VALUES, NULLABLE, "booking", "effective_from",
                             load_ts=stamp)
    unseen = snap.join(history.select(key).distinct(), key, "left_anti")
    future = H.future_versions(unseen, opened, key, day, "issue_date", "effective_from",
                               HISTORY_VALUES, load_ts=stamp)
    batch = H.repair_first_flag(opened.unionByName(future), key)
    return H.close_versions(history, batch, key, stamp)


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def snapshot_days(movements: DataFrame) -> list[dt.date]:
    """The distinct snapshot days, in order (one small row per day)."""
    return [r[0] for r in movements.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def load_business_date(movements: DataFrame, history: DataFrame, as_of: dt.date) -> dt.date:
    return H.business_date(movements.where(F.col("snapshot_date") <= H._d(as_of)), history,
                           as_of).first()["day"]


def replay_history(spark: SparkSession, tables_dir: str, through: dt.date | None = None
                   ) -> tuple[DataFrame, list[tuple[dt.date, dt.date]]]:
    """Replay every snapshot up to ``through`` day by day from an empty history.

    Each day's result is checkpointed in the shared folder, so the plan never grows with
    the number of days and a lost executor recomputes from the last day. Returns the
    history and the (snapshot day, business date) of each load.
    """
    m = read_table(spark, tables_dir, "policy_movements")
    history = empty_history(spark)
    loads = []
    for d in snapshot_days(m):
        if through is not None and d > through:
            break
        bd = load_business_date(m, history, d)
        history = cut_lineage(apply_snapshot(history, snapshot(m, d), bd, load_stamp(d)))
        loads.append((d, bd))
    return history, loads


def build_policy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type-2 policy history after every daily snapshot has been applied."""
    history, _ = replay_history(spark, tables_dir)
    return history


def business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business date the latest snapshot's load applies, given the history before it."""
    m = read_table(spark, tables_dir, "policy_movements")
    days = snapshot_days(m)
    history, _ = replay_history(spark, tables_dir, through=days[-2] if len(days) > 1 else None)
    if len(days) < 2:
        history = empty_history(spark)
    last = days[-1]
    return H.business_date(m, history, last).select(
        F.lit(last.isoformat()).cast("date").alias("snapshot_date"), F.col("day").alias("business_date"))


def future_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Future (F) versions of the first load: policies signed before their start."""
    m = read_table(spark, tables_dir, "policy_movements")
    first = snapshot_days(m)[0]
    hist = empty_history(spark)
    bd = load_business_date(m, hist, first)
    snap = snapshot(m, first).select("policy_id", *HISTORY_VALUES, booking_date().alias("booking"))
    booked = snap.where(F.col("booking") <= H._d(bd))
    diff = H.diff_snapshot(booked, hist.select("policy_id", *HISTORY_VALUES), "policy_id", TRACKED)
    opened = H.open_versions(diff, "policy_id", bd, HISTORY_VALUES, NULLABLE, "booking",
                             "effective_from", load_ts=load_stamp(first))
    return H.future_versions(snap, opened, "policy_id", bd, "issue_date", "effective_from",
                             HISTORY_VALUES, load_ts=load_stamp(first))


def check_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies of the built history with no open version or not exactly one first version."""
    return check_versions(build_policy_history(spark, tables_dir), "policy_id", "valid_to",
                          "is_first", H.OPEN_END)


DAY_COLUMNS = ["policy_id", "valid_from", "valid_to", "status", "product", "postcode", "premium", "is_first"]


STORED_SCHEMA = ("policy_id bigint, change string, valid_from date, valid_to date, is_first boolean, status string, "
                 "product string, tax_id string, postcode string, birth_date date, plate string, model_id bigint, "
                 "company int, business_id string, effective_from date, effective_to date, premium decimal(18,2)")
OPEN = "open"   # tag of the part with the open versions; others carry the day on which theirs ended


def read_history(spark: SparkSession, history_path: str, valid_on: dt.date | str | None = None) -> DataFrame:
    """A stored policy history, or only the versions valid on one day.

    Versions that ended before that day lie in parts that aren't read.
    """
    _, parts = newest_parts(spark, history_path)
    if valid_on is None:
        return read_parts(spark, history_path, parts, STORED_SCHEMA).drop("change")
    day = as_date(valid_on)
    parts = [part for part in parts if part.tag == OPEN or part.tag >= day.isoformat()]
    return snapshot_at(read_parts(spark, history_path, parts, STORED_SCHEMA).drop("change"), day)


def load_day(movements: DataFrame, day: dt.date, history_path: str, log_path: str) -> None:
    """Load one day's snapshot onto a stored history and log how many policies were new, changed and vanished.

    The load writes the open versions and those that it closed, counting while it writes. Versions
    closed by earlier loads aren't touched. A load that changes nothing leaves the history as it was.
    """
    spark = movements.sparkSession
    number, parts = newest_parts(spark, history_path)
    open_rows = read_parts(spark, history_path, [part for part in parts if part.tag == OPEN], STORED_SCHEMA)
    snap = snapshot(movements, day).withColumn("booking", booking_date()).where(
        F.col("booking") <= date_lit(day)).dropDuplicates(["policy_id"])
    is_open = F.col("valid_to") == H._d(H.OPEN_END)
    loaded = H.load_snapshot(open_rows, snap, "policy_id", TRACKED, "booking", day).withColumn(
        "part", F.when(is_open, F.lit(OPEN)).otherwise(F.lit("closed")))
    changes = ("new", "changed", "vanished")
    path, part = new_part(history_path, OPEN)
    counts = count_on_write(loaded, path, {
        **{change: F.count_if(is_open & (F.col("change") == change)) for change in changes},
        "open": F.count_if(is_open), "closed": F.count_if(~is_open)}, partition_by=["part"])
    if any(counts[change] for change in changes):
        ended = (day - dt.timedelta(days=1)).isoformat()
        kept = [old for old in parts if old.tag != OPEN]
        added = [Part(f"{part.path}/part={name}", tag) for name, tag in (("open", OPEN), ("closed", ended)) if counts[name]]
        commit_parts(spark, history_path, number + 1, kept + added)
    log_step_counts(spark, [("policy_history", f"{day} {change}", counts[change]) for change in changes], log_path)


def load_history_day(spark: SparkSession, tables_dir: str, day: dt.date | str = dt.date(2018, 12, 30),
                     history_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The policy history after loading the full snapshot of ``day``.

    The snapshot is loaded onto the stored history at ``history_path``; without one, a history is
    begun in ``out_dir/history`` with the earlier snapshots, in date order. Counts are logged in
    ``out_dir/log``. Loading a day again changes nothing.
    """
    day = as_date(day)
    out_dir = out_dir or new_run_dir(spark, "policy_history")
    m = read_table(spark, tables_dir, "policy_movements")
    days = [d for d in snapshot_days(m) if d <= day]
    if day not in days:
        raise ValueError(f"no snapshot of {day}")
    for d in [day] if history_path else days:
        load_day(m, d, history_path or f"{out_dir}/history", f"{out_dir}/log")
    return read_history(spark, history_path or f"{out_dir}/history").select(DAY_COLUMNS)


def tombstone_deleted_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History up to the second-to-last snapshot, with policies missing from the last one
    closed and reopened with status B on the last load's business date."""
    m = read_table(spark, tables_dir, "policy_movements")
    days = snapshot_days(m)
    history, _ = replay_history(spark, tables_dir, through=days[-2])
    bd = load_business_date(m, history, days[-1])
    return H.tombstone_versions(history, snapshot(m, days[-1]), "policy_id", bd,
                                load_stamp(days[-1]))


def rollback_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full history with its last load undone (equal to the history before that load)."""
    history, loads = replay_history(spark, tables_dir)
    return H.rollback_load(history, "policy_id", load_stamp(loads[-1][0]))


def redate_versions_after_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History where versions opened by the first load after a skipped day start on the
    later of issue and effective date when that falls inside the skipped days."""
    history, loads = replay_history(spark, tables_dir)
    out = history
    for (_, prev_bd), (_, bd) in zip(loads, loads[1:]):
        if (bd - prev_bd).days > 1:
            out = H.redate_versions(out, "policy_id", prev_bd, bd, "issue_date", "effective_from")
    return out


def backfill_history_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History whose missing birth dates and plates are filled from the snapshot row valid
    at each version's end."""
    m = read_table(spark, tables_dir, "policy_movements")
    return H.backfill_history(build_policy_history(spark, tables_dir), m, "policy_id",
                              ["birth_date", "plate"], mode="at_end")
