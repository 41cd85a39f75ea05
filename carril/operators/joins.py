"""Joins: lookups, semi/anti joins, interval, band and tiered as-of joins.

Dimension lookups broadcast a side only after checking its size with a bounded count
(``limit(n + 1).count()``), and fall back to a shuffle join beyond it. Joins on keys that can
be hot (tax ids) split the hot keys with salt or a time bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carril.operators.intervals import versions_on_days

# A side broadcast to every task must stay well below executor memory.
BROADCAST_MAX_ROWS = 2_000_000


_BROADCAST_CHECKS: dict[tuple, bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however large ``df`` is,
    and runs once per distinct plan and set of input files in a session (a table that gains
    files is checked again).
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(),
           tuple(sorted(df.inputFiles())), max_rows)
    small = _BROADCAST_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _BROADCAST_CHECKS[key] = small
    return F.broadcast(df) if small else df


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_with_default(fact: DataFrame, dim: DataFrame, keys: str | Sequence[str] | Mapping[str, str],
                        defaults: Mapping[str, object] | None = None,
                        max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left lookup; a miss gives NULL or the default of each dimension column.

    ``keys`` is a column list shared by both sides or a mapping fact column to dim column.
    The dimension must be unique on its key for the fact not to multiply.
    """
    mapping = dict(keys) if isinstance(keys, Mapping) else {k: k for k in _keys(keys)}
    dim_cols = [c for c in dim.columns if c not in mapping.values()]
    d = dim.select(*[F.col(v).alias(f"__k{i}") for i, v in enumerate(mapping.values())],
                   *dim_cols)
    cond = [fact[k] == d[f"__k{i}"] for i, k in enumerate(mapping)]
    out = fact.join(bounded_broadcast(d, max_rows), cond, "left").drop(
        *[f"__k{i}" for i in range(len(mapping))])
    if defaults:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    return out


def lookup_by_role(fact: DataFrame, dim: DataFrame, key: str,
                   roles: Mapping[str, tuple[str, Column | None]],
                   value_cols: Sequence[str], max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join one dimension several times under different roles.

    ``roles`` maps a role prefix to ``(fact key column, optional filter on the dimension)``.
    Each role adds ``<role>_<value>`` columns.
    """
    out = fact
    for role, (fact_key, condition) in roles.items():
        d = dim if condition is None else dim.where(condition)
        d = d.select(F.col(key).alias(f"__{role}_key"),
                     *[F.col(v).alias(f"{role}_{v}") for v in value_cols])
        out = out.join(bounded_broadcast(d, max_rows), out[fact_key] == d[f"__{role}_key"],
                       "left").drop(f"__{role}_key")
    return out


def lookup_most_specific(fact: DataFrame, dim: DataFrame,
                         levels: Sequence[tuple[Sequence[Column], Sequence[Column]]],
                         value_cols: Sequence[str], defaults: Mapping[str, object],
                         order_col: str | None = None,
                         max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Look values up at the most specific level that has a match, else the defaults.

    ``levels`` lists, from most to least specific, pairs of (fact key expressions, dimension
    key expressions). Each level is reduced to one dimension row per key (the smallest
    ``order_col``), so the fact never multiplies; the values of a level come from one row.
    """
    order = F.col(order_col or value_cols[0])
    out = fact
    picked = []
    for i, (fact_keys, dim_keys) in enumerate(levels):
        names = [f"__l{i}_k{j}" for j in range(len(dim_keys))]
        d = (dim.select(*[k.alias(n) for k, n in zip(dim_keys, names)],
                        F.struct(*[F.col(v) for v in value_cols]).alias("__v"), order.alias("__o"))
             .groupBy(*names)
             .agg(F.min_by("__v", "__o").alias(f"__l{i}")))
        out = out.withColumns({f"__f{i}_k{j}": k for j, k in enumerate(fact_keys)})
        cond = [F.col(f"__f{i}_k{j}") == d[n] for j, n in enumerate(names)]
        out = out.join(bounded_broadcast(d, max_rows), cond, "left").drop(
            *names, *[f"__f{i}_k{j}" for j in range(len(fact_keys))])
        picked.append(F.col(f"__l{i}"))
    best = F.coalesce(*picked)
    out = out.withColumns({v: F.coalesce(best[v], F.lit(defaults.get(v))) if v in defaults
                           else best[v] for v in value_cols})
    return out.drop(*[f"__l{i}" for i in range(len(levels))])


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key appears in ``keys`` (EXISTS); never multiplies rows."""
    return df.join(keys.select(*_keys(on)), _keys(on), "left_semi")


def missing_keys(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key is absent from ``other`` (NOT EXISTS)."""
    return df.join(other.select(*_keys(on)), _keys(on), "left_anti")


def exclude_quarantined(df: DataFrame, quarantine: DataFrame, key: str,
                        quarantine_key: str | None = None) -> DataFrame:
    """``key NOT IN (quarantine)`` with SQL semantics: one NULL in the list drops every row,
    and a NULL key never passes."""
    qk = quarantine_key or key
    q = quarantine.select(F.col(qk).alias("__q"))
    has_null = q.where(F.col("__q").isNull()).limit(1).select(F.lit(True).alias("__has_null"))
    kept = df.where(F.col(key).isNotNull()).join(q.where(F.col("__q").isNotNull()),
                                                 F.col(key) == F.col("__q"), "left_anti")
    return kept.join(has_null, how="left_anti")


def snapshot_at(versions: DataFrame, day, from_col: str = "valid_from",
                to_col: str = "valid_to") -> DataFrame:
    """Versions whose closed interval contains ``day``; a NULL end never matches."""
    d = F.lit(str(day)).cast("date") if not isinstance(day, Column) else day
    return versions.where((F.col(from_col) <= d) & (d <= F.col(to_col)))


def hot_keys(df: DataFrame, key: str, min_share: float = 0.001) -> list:
    """Keys holding at least ``min_share`` of the rows.

    The count is a partial aggregation; at most ``1 / min_share`` keys can qualify, so the
    list brought to the driver has a proven bound.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(int(total * min_share), 1)
    rows = (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= threshold).collect())
    return [r[0] for r in rows]


def salted_left_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                     residual: Column | None, hot: Sequence, salt_buckets: int = 16,
                     how: str = "left", spread_by: Sequence[str] | None = None) -> DataFrame:
    """Equi-join that spreads hot keys over ``salt_buckets`` tasks.

    Left rows of a hot key get a random-free salt from a hash of the whole row; right rows
    of a hot key are replicated once per salt. Other keys keep salt 0, so only the hot keys'
    right rows grow. Left rows with a NULL key match nothing and are spread over all tasks.
    ``spread_by`` names columns that tell the left rows apart; hashing only those leaves the
    columns that nobody asks for out of the scan and the shuffles.
    ``residual`` is an extra join condition over the two sides.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in spread_by or left.columns])
    l_salt = F.when(left_key.isNull(), row_hash)
    # always 0, but no literal: the optimizer would take that out of the join's keys, and NULL keys into one task
    rgt = right.withColumn("__salt_r", F.pmod(F.xxhash64(right_key), F.lit(1)))
    if hot:
        l_salt = l_salt.when(left_key.isin(*hot), F.pmod(row_hash, F.lit(salt_buckets)))
        salts = F.when(right_key.isin(*hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
        rgt = right.withColumn("__salt_r", F.explode(F.coalesce(salts, F.array(F.lit(0)))))
    lft = left.withColumn("__salt_l", l_salt.otherwise(F.lit(0)))
    cond = (left_key == right_key) & (lft["__salt_l"] == rgt["__salt_r"])
    out = lft.join(rgt, cond if residual is None else cond & residual, how)
    return out.drop("__salt_l", "__salt_r")


def join_valid_at(fact: DataFrame, versions: DataFrame, fact_key: Column, version_key: Column,
                  date_col: Column, from_col: str = "valid_from", to_col: str = "valid_to",
                  hot: Sequence = ()) -> DataFrame:
    """Left interval join: each fact row with every version valid on its own date.

    Overlapping versions multiply the fact row; no match leaves the version columns NULL. For the
    keys in ``hot`` the versions are looked up once per day, by day ranges, so that no fact is
    compared with all versions of such a key.
    """
    residual = (date_col >= versions[from_col]) & (date_col <= versions[to_col])
    if not hot:
        return salted_left_join(fact, versions, fact_key, version_key, residual, hot)
    is_hot = F.coalesce(fact_key.isin(*hot), F.lit(False))
    others = salted_left_join(fact.where(~is_hot), versions, fact_key, version_key, residual, ())
    asked = fact.where(is_hot).withColumns({"__hot_key": fact_key, "__hot_day": date_col})
    days = asked.select(F.col("__hot_key").alias("__valid_key"), F.col("__hot_day").alias("__valid_day")).distinct()
    valid = versions_on_days(days, versions.where(version_key.isin(*hot)), version_key, from_col, to_col)
    same = (F.col("__hot_key") == F.col("__valid_key")) & (F.col("__hot_day") == F.col("__valid_day"))
    return others.union(asked.join(valid, same, "left").drop("__hot_key", "__hot_day", "__valid_key", "__valid_day"))


def join_time_band(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                   left_ts: str, right_ts: str, width_seconds: Column, max_width_seconds: int,
                   bucket_seconds: int | None = None) -> DataFrame:
    """Inner band join: right rows with ``left_ts <= right_ts <= left_ts + width``.

    The width may depend on the right row (``width_seconds`` is an expression over it).
    A time bucket joins the equality keys, so one hot key is split over its time range:
    right rows fall in one bucket, left rows are repeated over the buckets their band
    reaches (``max_width / bucket + 2`` at most). Each pair is produced exactly once.
    """
    bucket = int(bucket_seconds or max_width_seconds)
    bucket_us = bucket * 1_000_000
    lb = F.floor(F.unix_micros(F.col(left_ts).cast("timestamp")) / bucket_us)
    hb = F.floor((F.unix_micros(F.col(left_ts).cast("timestamp")) + max_width_seconds * 1_000_000)
                 / bucket_us)
    lft = left.where(F.col(left_ts).isNotNull()).withColumn(
        "__bucket", F.explode(F.sequence(lb, hb)))
    rgt = right.where(F.col(right_ts).isNotNull()).withColumn(
        "__bucket", F.floor(F.unix_micros(F.col(right_ts).cast("timestamp")) / bucket_us))
    cond = [lft["__bucket"] == rgt["__bucket"]]
    cond += [lft[lk] == rgt[rk] for lk, rk in keys]
    cond += [rgt[right_ts] >= lft[left_ts],
             rgt[right_ts] <= lft[left_ts] + F.make_dt_interval(secs=width_seconds)]
    return lft.join(rgt, cond, "inner").drop(lft["__bucket"]).drop(rgt["__bucket"])


def join_asof_tiered(left: DataFrame, history: DataFrame, key: str, left_ts: str,
                     history_ts: str, value_col: str, tiers_seconds: Sequence[int] = (1, 60),
                     earlier_fallback: bool = True, out_col: str | None = None) -> DataFrame:
    """Attach one history value per left row by tiered time matching.

    Tier i holds history rows within ``tiers_seconds[i]`` of the left time (either way); the
    last tier holds any earlier row. The first non-empty tier is used, and inside it the
    **latest** history time wins, not the nearest. No candidate, or a NULL left time, gives
    NULL. Equal times are settled by the larger value, so the result is repeatable. The
    match depends only on (key, left time), so it is computed once per distinct
    pair with a partial aggregation and joined back; left repeats are kept.
    """
    out_col = out_col or value_col
    probes = left.select(key, left_ts).where(F.col(left_ts).isNotNull()).distinct()
    h = history.select(F.col(key).alias("__hk"), F.col(history_ts).alias("__hts"),
                       F.col(value_col).alias("__hv"))
    diff = (F.unix_micros(F.col("__hts").cast("timestamp"))
            - F.unix_micros(F.col(left_ts).cast("timestamp")))
    tier = None
    for i, secs in enumerate(tiers_seconds):
        cond = F.abs(diff) <= secs * 1_000_000
        tier = F.when(cond, F.lit(i)) if tier is None else tier.when(cond, F.lit(i))
    if earlier_fallback:
        tier = tier.when(diff < 0, F.lit(len(tiers_seconds)))
    cands = (probes.join(h, probes[key] == h["__hk"], "inner")
             .withColumn("__tier", tier).where(F.col("__tier").isNotNull()))
    best = (cands.groupBy(key, left_ts)
            .agg(F.max_by("__hv", F.struct((-F.col("__tier")).alias("t"),
                                           F.col("__hts").alias("ts"),
                                           F.col("__hv").alias("v"))).alias(out_col)))
    return left.join(best, [key, left_ts], "left")


def join_unless_superseded(events: DataFrame, details: DataFrame, key: str, event_ts: str,
                           detail_ts: str, prefix: str = "") -> DataFrame:
    """Attach all of a key's detail rows unless one is later than the event; else none.

    An event with nothing attached keeps one row with NULL detail columns. The per-key
    maximum is a partial aggregation, so a key with many details never sits in one task
    before the final join.
    """
    latest = details.groupBy(key).agg(F.max(detail_ts).alias("__latest"))
    ev = events.join(latest, key, "left").withColumn(
        "__attach", F.coalesce(F.col("__latest") <= F.col(event_ts), F.lit(False)))
    d = details.select(*[F.col(c).alias(f"__d_{c}") for c in details.columns])
    cond = (ev[key] == d[f"__d_{key}"]) & ev["__attach"]
    out = ev.join(d, cond, "left").drop("__latest", "__attach", f"__d_{key}")
    return out.withColumnsRenamed({f"__d_{c}": f"{prefix}{c}" for c in details.columns if c != key})


def join_alternative_keys(left: DataFrame, right: DataFrame,
                          key_sets: Sequence[Sequence[tuple[Column, Column]]],
                          left_id: str, order: Sequence[Column], right_cols: Sequence[str]
                          ) -> DataFrame:
    """Match each left row to right rows by any of several composite keys; keep the best.

    Each key set is a list of (left expression, right expression) pairs. Per left id, the
    first match by ``order`` (over right columns), then by key set, wins. Left rows without a
    match are not returned (see ``union_unmatched``).

    ``order`` depends on the right row only, so the best right row of each key is found
    first (``row_number() == 1`` per key, limited on both sides of the shuffle) and each left
    row meets at most one candidate per key set: a key shared by many rows on both sides
    never produces their pairs.
    """
    matches = None
    for i, pairs in enumerate(key_sets):
        rk = [f"__rk{i}_{j}" for j in range(len(pairs))]
        r = right.withColumns({name: rc for name, (_, rc) in zip(rk, pairs)})
        for name in rk:
            r = r.where(F.col(name).isNotNull())
        best = (r.withColumn("__rn", F.row_number().over(Window.partitionBy(*rk).orderBy(*order)))
                .where("__rn = 1").select(*rk, *right_cols))
        cond = None
        for (lc, _), name in zip(pairs, rk):
            c = lc == best[name]
            cond = c if cond is None else cond & c
        m = left.join(best, cond, "inner").select(
            left[left_id].alias(left_id), *[best[c] for c in right_cols],
            F.lit(i).alias("__key_set"))
        matches = m if matches is None else matches.unionByName(m)
    w = Window.partitionBy(left_id).orderBy(*order, F.col("__key_set"))
    return (matches.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
            .drop("__rn", "__key_set"))


def earliest_in_band(sources: DataFrame, targets: DataFrame, keys: Sequence[tuple[str, str]],
                     source_ts: str, target_ts: str, target_order: Sequence[str],
                     width_seconds: int, source_id: Sequence[str], bucket_seconds: int = 6 * 3600
                     ) -> DataFrame:
    """Per source row, the first target (by ``target_ts`` then ``target_order``) with equal
    keys and ``source_ts <= target_ts <= source_ts + width``; sources without one are left out.

    It gives the same winner as a band join followed by a per-source minimum, without
    producing the pairs. Time is cut into buckets of ``bucket_seconds``:

    * Inside the source's own bucket, sources and targets of one (key, bucket) are sorted by
      descending time and a running minimum over the targets seen so far gives each source
      the earliest target at or after it. A hot key is spread over its buckets.
    * For the later buckets, the targets are reduced to one minimum per (key, bucket) (a
      partial aggregation), and a range window over each key's buckets gives every bucket
      the smallest minimum of the buckets the band can reach after it. That table has at
      most one row per key and bucket, and each source looks up one row in it.

    Copies are collapsed first: sources to distinct (key, time) probes, targets to the
    smallest per (key, time). Every target of a later bucket is later than every target of
    the source's own bucket, so the first candidate found, if inside the band, is the
    answer. ``source_id`` columns
    identify a source row; the output holds them, ``source_ts`` and the winning target's
    ``target_ts`` and ``target_order`` columns.
    """
    bucket_us = max(int(bucket_seconds) * 1_000_000, 1)
    reach = -(-int(width_seconds) * 1_000_000 // bucket_us)   # buckets after the source's own
    s_keys = [sk for sk, _ in keys]
    t_keys = [tk for _, tk in keys]
    order = [target_ts, *target_order]

    def bucket(c: Column) -> Column:
        return F.floor(F.unix_micros(c.cast("timestamp")) / bucket_us)

    rows = sources.where(F.col(source_ts).isNotNull()).select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(s_keys)], *source_id, source_ts)
    tgt = targets.where(F.col(target_ts).isNotNull()).select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(t_keys)],
        F.struct(*[F.col(c) for c in order]).alias("__t"))
    kcols = [f"__k{i}" for i in range(len(keys))]
    for k in kcols:
        rows = rows.where(F.col(k).isNotNull())
        tgt = tgt.where(F.col(k).isNotNull())
    # copies collapse before any shuffle: the answer depends only on (key, source time), and
    # of the targets sharing a key and a time only the smallest can win
    src = rows.select(*kcols, source_ts).distinct()
    tgt = tgt.groupBy(*kcols, F.col("__t")[target_ts].alias("__tt")).agg(
        F.min("__t").alias("__t")).drop("__tt")

    # candidates inside the source's own bucket: running minimum over descending time,
    # targets placed before sources of the same time so that they count
    stacked = (src.select(*kcols, F.lit(None).cast(tgt.schema["__t"].dataType).alias("__t"),
                          F.col(source_ts).alias("__time"), F.lit(1).alias("__kind"))
               .unionByName(tgt.withColumns({"__time": F.col("__t")[target_ts], "__kind": F.lit(0)}))
               .withColumn("__b", bucket(F.col("__time"))))
    w = (Window.partitionBy(*kcols, "__b").orderBy(F.col("__time").desc(), F.col("__kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = stacked.withColumn("__cand", F.min("__t").over(w))
    own = seen.where(F.col("__kind") == 1).select(*kcols, F.col("__time").alias(source_ts), "__b", "__cand")

    # candidates in the later buckets: per (key, bucket) the smallest target minimum of the next
    # ``reach`` buckets. The smallest running minimum is the bucket's own, so the rows need no
    # second shuffle; only buckets that hold sources are asked for theirs.
    minima = seen.groupBy(*kcols, "__b").agg(F.min("__cand").alias("__bmin"), F.max("__kind").alias("__asked"))
    ahead = Window.partitionBy(*kcols).orderBy("__b").rangeBetween(1, reach)
    later = (minima.withColumn("__later", F.min("__bmin").over(ahead)).where(F.col("__asked") == 1)
             .select(*kcols, "__b", "__later"))

    best = own.join(later, [*kcols, "__b"], "left").withColumn(
        "__best", F.coalesce(F.col("__cand"), F.col("__later")))
    limit = F.col(source_ts) + F.make_dt_interval(secs=F.lit(width_seconds))
    best = best.where(F.col("__best").isNotNull() & (F.col("__best")[target_ts] <= limit))
    answer = rows.join(best.select(*kcols, source_ts, "__best"), [*kcols, source_ts], "inner")
    return answer.select(*source_id, source_ts, *[F.col("__best")[c].alias(c) for c in order])
