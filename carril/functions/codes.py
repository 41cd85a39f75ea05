"""Code normalisation and the warehouse's sentinel values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels of the warehouse.
FULL_LOAD_WATERMARK = dt.datetime(1901, 1, 1)      # watermark meaning "reload everything"
DEFAULT_WATERMARK = dt.datetime(2017, 1, 2)        # first load when the target is empty
OPEN_END = dt.date(2050, 12, 30)                   # valid_to of an open version
NULL_ORDER_DATE = dt.date(2050, 12, 31)            # stands for NULL when ordering dates
NULL_COMPARE_DATE = dt.date(1900, 1, 1)            # equals NULL in change detection
FUNNEL_START = dt.datetime(2007, 9, 1)             # first day the funnel links
UNKNOWN_PRICE = Decimal("10000000.00")             # catalog price unknown
NO_BUSINESS_OFFICE = 9999999                       # fact without a business
NO_USABLE_OFFICE = 9999998                         # business without a usable office
UNKNOWN_DISCOUNT = 255
UNKNOWN_PRODUCT = "ZZ"
CLOSING_AGGREGATOR = "ZZZZZZZX"
WEB_ID_OFFSET = Decimal("90000000000000000000")     # web quote ids live above 9 x 10^19
MIN_POLICY_ID = 2850366                            # policy ids above this are real
MAX_OWN_POLICY_ID = 8000000                        # policies of the own network lie below
MIN_DOCUMENT_ID = 9000000                          # estimate / inspection ids from here


def code(c: Column | str) -> Column:
    """A code compared trimmed and ignoring case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def rcode(c: Column | str) -> Column:
    """A code compared ignoring case and trailing blanks (leading blanks count)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.rtrim(c))


def clean_tax_id(c: Column | str) -> Column:
    """Tax id as a join key: trimmed, upper-cased; NULL when empty or synthetic (``#``)."""
    k = code(c)
    return F.when((k != "") & ~k.startswith("#"), k)


def ts_lit(value: dt.datetime | None) -> Column:
    """A timestamp_ntz literal (never shifted by the session time zone)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date | None) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    return F.lit(value.isoformat()).cast("date")


def as_datetime(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value) -> dt.date | None:
    if value is None or (isinstance(value, dt.date) and not isinstance(value, dt.datetime)):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))
