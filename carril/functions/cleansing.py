"""Cleansing rules for the raw feeds, as native column expressions.

Each public function either builds a ``Column`` or cleans whole DataFrames; none uses a
Python UDF, so every rule stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carril.functions.codes import (
    NO_USABLE_OFFICE,
    UNKNOWN_PRICE,
    code,
    date_lit,
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _left_pad_keep_right(c: Column, width: int, fill: str = "0") -> Column:
    """Pad on the left and keep the last ``width`` characters (``lpad`` would cut the right)."""
    return F.substring(F.concat(F.lit(fill * width), c), -width, width)


# ---------------------------------------------------------------------------------- tax ids

def web_tax_id(tax_id: Column | str, row_id: Column | str) -> Column:
    """Warehouse form of a web tax id.

    Upper-case, turn ``0X`` into ``X``, trim. Missing ids become ``#<row id>``. A leading digit
    is zero-padded to nine characters; otherwise the first character is kept and the rest is
    zero-padded to nine. The result holds at most ten characters.
    """
    s = F.trim(F.replace(F.upper(_c(tax_id)), F.lit("0X"), F.lit("X")))
    synthetic = F.concat(F.lit("#"), _c(row_id).cast("string"))
    digit_first = _left_pad_keep_right(s, 9)
    letter_first = F.concat(F.substring(s, 1, 1),
                            _left_pad_keep_right(F.substring(s, 2, 1 << 30), 9))
    shaped = (F.when(s.isNull() | (s == ""), synthetic)
              .when(s.rlike("^[0-9]"), digit_first)
              .otherwise(letter_first))
    return F.substring(shaped, 1, 10)


def offline_tax_id(tax_id: Column | str, policy_id: Column | str, row_id: Column | str) -> Column:
    """Offline tax ids pass unchanged; only NULL becomes ``#`` plus the policy id, else row id."""
    fallback = F.when(_c(policy_id) > 0, _c(policy_id)).otherwise(_c(row_id)).cast("string")
    return F.when(_c(tax_id).isNull(),
                  F.substring(F.concat(F.lit("#"), fallback), 1, 10)).otherwise(_c(tax_id))


# ------------------------------------------------------------------------ fixed-width keys

# Vehicle code layout: make (5), model (3), submodel (3), trim (3), padded to 18.
VEHICLE_CODE_PARTS = (("make", 5), ("model", 3), ("submodel", 3), ("trim_level", 3))
VEHICLE_CODE_WIDTH = 18


def split_fixed_width_key(df: DataFrame, col: str,
                          parts: Sequence[tuple[str, int]] = VEHICLE_CODE_PARTS,
                          width: int = VEHICLE_CODE_WIDTH,
                          year_col: str | None = "model_year", year_width: int = 4) -> DataFrame:
    """Cut a run-together code into fixed-width parts after left-padding it with zeros.

    Codes longer than ``width`` are kept whole. The year is taken from the end of the
    unpadded code.
    """
    raw = F.col(col)
    padded = F.when(F.length(raw) >= width, raw).otherwise(_left_pad_keep_right(raw, width))
    out = {}
    pos = 1
    for name, size in parts:
        out[name] = F.substring(padded, pos, size)
        pos += size
    if year_col:
        out[year_col] = F.substring(raw, -year_width, year_width)
        # substring with a negative start on a shorter text returns the tail that exists
        out[year_col] = F.when(F.length(raw) < year_width, raw).otherwise(out[year_col])
    return df.withColumns(out)


# ------------------------------------------------------------------------------ timestamps

def _num(c: Column) -> Column:
    return c.cast("int")


def parse_event_timestamp(text: Column | str) -> Column:
    """Parse an issue time after dropping dashes and keeping 20 characters.

    Recognised shapes after that step: ``yyyyMMdd HH:mm:ss[.ff]``, ``yyyyMMddTHH:mm:ss[.ff]``
    and ``yyyyMMddHH.mm.ss[.fff]``. Keeping 20 characters truncates ISO text to hundredths
    of a second. Anything else (zeros, empty, impossible dates) gives NULL.
    """
    s = F.substring(F.replace(_c(text), F.lit("-"), F.lit("")), 1, 20)
    pattern = r"^(\d{4})(\d{2})(\d{2})[ T]?(\d{2})[:.](\d{2})[:.](\d{2})(\.\d+)?$"
    frac = F.coalesce(F.regexp_extract(s, pattern, 7), F.lit(""))
    seconds = F.concat(F.regexp_extract(s, pattern, 6), frac)
    seconds = F.when(s.rlike(pattern), seconds.cast("decimal(8,6)"))
    return F.when(
        s.rlike(pattern),
        F.try_make_timestamp_ntz(
            _num(F.regexp_extract(s, pattern, 1)), _num(F.regexp_extract(s, pattern, 2)),
            _num(F.regexp_extract(s, pattern, 3)), _num(F.regexp_extract(s, pattern, 4)),
            _num(F.regexp_extract(s, pattern, 5)), seconds))


def parse_event_timestamps(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Add parsed timestamp columns: ``cols`` maps output name to text column."""
    return df.withColumns({out: parse_event_timestamp(src) for out, src in cols.items()})


# ----------------------------------------------------------------------------------- dates

def parse_day(text: Column | str, min_year: int = 1901, max_year: int = 2079) -> Column:
    """A trimmed ``dd/MM/yyyy`` or ``yyyy-MM-dd`` text as a date; impossible dates and years
    outside ``[min_year, max_year]`` give NULL."""
    s = F.trim(_c(text))
    d = (F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "dd/MM/yyyy"))
         .when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd")))
    return F.when(F.year(d).between(min_year, max_year), d)


def bounded_date(c: Column | str, low: dt.date = dt.date(1901, 1, 1),
                 high: dt.date = dt.date(2050, 12, 30)) -> Column:
    """A date kept only inside ``[low, high]``."""
    return F.when(_c(c).between(date_lit(low), date_lit(high)), _c(c))


def sanitize_birth_date(text: Column | str, legacy: Column | str) -> Column:
    """Declared birth date; only a NULL text falls back to the bounded legacy column."""
    return F.when(_c(text).isNull(), bounded_date(legacy)).otherwise(parse_day(text))


def month_or_year_date(value: Column | str) -> Column:
    """yyyyMM gives the 15th of that month, yyyy gives 1 January; anything else NULL."""
    v = _c(value)
    six = (v >= 100000) & (v <= 999999)
    four = (v >= 1000) & (v <= 9999)
    return (F.when(six & (v % 100).between(1, 12),
                   F.make_date(F.floor(v / 100).cast("int"), (v % 100).cast("int"), F.lit(15)))
            .when(four, F.make_date(v.cast("int"), F.lit(1), F.lit(1))))


def year_start(year: Column | str, min_year: int, max_year: int | Column) -> Column:
    """1 January of a year inside ``[min_year, max_year]``, else NULL."""
    y = _c(year)
    hi = max_year if isinstance(max_year, Column) else F.lit(max_year)
    return F.when((y >= min_year) & (y <= hi), F.make_date(y.cast("int"), F.lit(1), F.lit(1)))


def complete_partial_dates(df: DataFrame, licence_col: str, build_year_col: str,
                           as_of: dt.date, min_build_year: int = 1901,
                           max_build_offset: int = 0) -> DataFrame:
    """Licence month to a date and build year to a date.

    The allowed build years are ``min_build_year`` to the year of ``as_of`` plus
    ``max_build_offset`` (web quotes: 1901 to this year; estimates: 1900 to next year).
    """
    return df.withColumns({
        "licence_date": month_or_year_date(licence_col),
        "build_date": year_start(build_year_col, min_build_year, as_of.year + max_build_offset),
    })


def compose_timestamp(date_col: Column | str, ts_col: Column | str,
                      end_of_day: bool = True) -> Column:
    """The date of ``date_col`` with the time of day of ``ts_col``.

    With ``end_of_day`` a missing or exactly-midnight time becomes 23:59:59 so that same-day
    events still order after the day's quotes; without it a missing time is midnight.
    """
    d = F.to_timestamp_ntz(_c(date_col).cast("string"))
    ts = _c(ts_col)
    time_of_day = ts - F.date_trunc("DAY", ts)
    joined = d + time_of_day
    if end_of_day:
        lost = ts.isNull() | (ts == F.date_trunc("DAY", ts))
        return F.when(lost, d + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")).otherwise(joined)
    return F.when(ts.isNull(), d).otherwise(joined)


# -------------------------------------------------------------------------- keys and tenure

def date_key(c: Column | str) -> Column:
    """yyyyMMdd as an integer."""
    d = _c(c)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def tenure_years(since: Column | str, at: Column | str) -> Column:
    """Whole years between two dates by the yyyyMMdd difference; 0 if missing or later."""
    diff = date_key(at) - date_key(since)
    return F.when(_c(since).isNull() | (_c(since) > _c(at)), F.lit(0)).otherwise(
        F.floor(diff / 10000).cast("int"))


# ---------------------------------------------------------------------------- sentinels

def normalize_sentinels(df: DataFrame, rules: Mapping[str, tuple[str, object]]) -> DataFrame:
    """Map magic values to NULL or a default.

    ``rules`` maps a column to ``(kind, arg)``: ``("nullif", v)`` turns v into NULL,
    ``("blank_null", None)`` turns blank text into NULL, ``("default", v)`` fills NULL with v,
    ``("replace", (old, new))`` swaps one value.
    """
    out = {}
    for name, (kind, arg) in rules.items():
        c = F.col(name)
        if kind == "nullif":
            out[name] = F.when(c != F.lit(arg), c)
        elif kind == "blank_null":
            out[name] = F.when(F.trim(c) != "", c)
        elif kind == "default":
            out[name] = F.coalesce(c, F.lit(arg))
        elif kind == "replace":
            old, new = arg
            out[name] = F.when(c == F.lit(old), F.lit(new)).otherwise(c)
        else:
            raise ValueError(f"unknown sentinel rule {kind!r}")
    return df.withColumns(out)


# ------------------------------------------------------------------------------- recoding

DEFAULT_BRANCH = "2800"


def recode_branch(branch: Column | str) -> Column:
    """Blank, ``0000`` or non-numeric branches become 2800; others are kept trimmed."""
    b = F.trim(_c(branch))
    return F.when(b.rlike("^[0-9]+$") & (b != "0000"), b).otherwise(F.lit(DEFAULT_BRANCH))


def recode_company(company: Column | str) -> Column:
    """Company 3 stays 3; anything else, NULL included, is company 1."""
    return F.when(_c(company) == 3, F.lit(3)).otherwise(F.lit(1))


# ---------------------------------------------------------------------------- fallbacks

def fill_from_fallback(primary: Column | str, fallbacks: Sequence[Column], empty=0,
                       zero_is_missing: bool = True, null_is_zero: bool = True) -> Column:
    """First usable value: ``primary`` if positive, else each fallback that is not a sentinel,
    else ``empty``."""
    p = _c(primary)
    if null_is_zero:
        p = F.coalesce(p, F.lit(0))
    usable = p > 0 if zero_is_missing else p.isNotNull()
    return F.when(usable, p).otherwise(F.coalesce(*fallbacks, F.lit(empty)))


def catalog_price(price: Column | str) -> Column:
    """Catalog price with the unknown sentinel removed."""
    return F.when(_c(price) != F.lit(UNKNOWN_PRICE), _c(price))


# ------------------------------------------------------------------------- provenance

def pick_record_with_provenance(candidates: Sequence[tuple[str, Column, Sequence[Column]]],
                                names: Sequence[str], none_tag: str = "N") -> Column:
    """Take several fields together from the first usable source, tagged with its letter.

    ``candidates`` is an ordered list of ``(tag, usable_condition, values)``. The result is a
    struct of ``names`` plus ``provenance``; the fields never mix sources.
    """
    def record(tag, values):
        return F.struct(*[v.alias(n) for v, n in zip(values, names)], F.lit(tag).alias("provenance"))

    none = F.struct(*[F.lit(None).alias(n) for n in names], F.lit(none_tag).alias("provenance"))
    out = None
    for tag, usable, values in candidates:
        out = F.when(usable, record(tag, values)) if out is None else out.when(usable, record(tag, values))
    return none if out is None else out.otherwise(none)


# ------------------------------------------------------------------ result codes (quotes)

# Types of web result codes: W is a warning, E an error; other codes are unknown.
QUOTE_ERROR_TYPES = {3031: "W", 120: "W", 17: "E", 2004: "E", 4410: "E"}


def classify_result_code(code_col: Column | str, premium: Column | str, code_type: Column) -> Column:
    """Struct(error_code, warning_code) for a result code.

    Code 0 or NULL gives (0, 0). An error is type E or unknown without a positive premium;
    any other code is a warning.
    """
    c = _c(code_col)
    is_error = (code_type.isNull() | (code_type == "E")) & (
        _c(premium).isNull() | (_c(premium) <= 0))
    none = c.isNull() | (c == 0)
    return F.struct(
        F.when(none, 0).when(is_error, c).otherwise(0).alias("error_code"),
        F.when(none, 0).when(is_error, 0).otherwise(c).alias("warning_code"))


# ------------------------------------------------------------------------ business rules

FLEET_TYPE = "FL"
NON_AFFINITY_TYPES = ("FL", "AG", "MK", "IN")
MOBILE_AGGREGATOR = "MOVIL"
MOBILE_CHANNEL = "L"


def office_code(office: Column | str) -> Column:
    """Office as an integer when it is four digits other than 0000; else 9999998."""
    o = F.trim(_c(office))
    return F.when(o.rlike("^[0-9]{4}$") & (o != "0000"), o.cast("int")).otherwise(
        F.lit(NO_USABLE_OFFICE))


def business_flags(business_type: Column | str, aggregator: Column | str,
                   office: Column | str) -> dict[str, Column]:
    t = code(business_type)
    return {
        "is_fleet": F.coalesce(t == FLEET_TYPE, F.lit(False)),
        "is_affinity": F.coalesce(~t.isin(*NON_AFFINITY_TYPES), F.lit(True)),
        "channel": F.when(code(aggregator) == MOBILE_AGGREGATOR, F.lit(MOBILE_CHANNEL)),
        "office_code": office_code(office),
    }


# ------------------------------------------------------------------------ coverage

GLASS_FLAG_POSITION = 4
WARRANTY_FULL_PRODUCTS = ("GM1", "GM9")   # warranty code 3
WARRANTY_PARTIAL_PRODUCT = "GM0"          # warranty code 2 for document ids 9,000,000-9,999,999


def coverage_columns(product: Column | str, doc_id: Column | str, cover_flags: Column | str,
                     glass_payment: Column | str, matched: Column) -> dict[str, Column]:
    has_glass = F.when(matched, F.coalesce(
        F.substring(_c(cover_flags), GLASS_FLAG_POSITION, 1) == "S", F.lit(False)))
    return {
        "has_glass": has_glass,
        "glass_payment": F.when(has_glass, _c(glass_payment)),
        "warranty": (F.when(_c(product).isin(*WARRANTY_FULL_PRODUCTS), 3)
                     .when((_c(product) == WARRANTY_PARTIAL_PRODUCT)
                           & _c(doc_id).between(9000000, 9999999), 2)
                     .otherwise(0)),
    }


# ---------------------------------------------------------------------- discount tiers

# Amount column pairs collapsed to the first positive tier.
DISCOUNT_TIERS = ((20, 30), (30, 50), (40, 60))


def discount_tier(amounts: Mapping[tuple[int, int], Column]) -> Column:
    """The first tier whose amount is positive, encoded as its first percentage; else 0."""
    out = None
    for tier in DISCOUNT_TIERS:
        cond = F.coalesce(amounts[tier], F.lit(0)) > 0
        out = F.when(cond, F.lit(tier[0])) if out is None else out.when(cond, F.lit(tier[0]))
    return out.otherwise(F.lit(0))


def expand_discount_tier(tier: Column | str) -> dict[str, Column]:
    """Reverse of ``discount_tier``: one 0/1 column per tier."""
    return {f"tier_{a}_{b}": (_c(tier) == a).cast("int") for a, b in DISCOUNT_TIERS}


# ----------------------------------------------------------------------- cut-over rules

def apply_cutover(ts: Column | str, cutover: dt.datetime | dt.date, before: Column,
                  after: Column) -> Column:
    """``before`` for events earlier than the cut-over, ``after`` from it on."""
    lit = F.lit(cutover.isoformat()).cast("timestamp_ntz" if isinstance(cutover, dt.datetime)
                                          else "date")
    return F.when(_c(ts) < lit, before).otherwise(after)
