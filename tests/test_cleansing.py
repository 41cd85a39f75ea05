"""Column cleansing rules on dirty values: tax ids, vehicle codes, timestamps and dates.

The tax ids, codes and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carril.functions import cleansing as C
from carril.functions.parties import party_type


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_web_tax_ids(spark):
    rows = [(" 12345678z ", 1), ("0x1234567l", 2), ("", 3), (None, 4), ("2345678Z", 5),
            ("b1234567", 6), ("123456789012Z", 7)]
    got = _one(spark, C.web_tax_id("t", "id"), rows, "t string, id bigint")
    assert got == ["12345678Z", "X01234567L", "#3", "#4", "02345678Z", "B001234567", "56789012Z"]


def test_offline_tax_ids_fill_only_nulls(spark):
    rows = [(None, 77, 1), (None, 0, 2), (" abc ", 5, 3), ("", 5, 4)]
    got = _one(spark, C.offline_tax_id("t", "p", "id"), rows, "t string, p bigint, id bigint")
    assert got == ["#77", "#2", " abc ", ""]


def test_party_types(spark):
    got = _one(spark, party_type("t"), [("12345678Z",), ("X1234567L",), ("B12345678",), (None,)],
               "t string")
    assert got == ["F", "E", "J", "F"]


def test_event_timestamps_from_both_text_forms(spark):
    rows = [("2018-03-04 05:06:07",), ("20180304 05:06:07",), ("0000-00-00 00:00:00",), ("",),
            (None,), ("2018-02-30 10:00:00",)]
    got = _one(spark, C.parse_event_timestamp("t"), rows, "t string")
    assert got[:2] == [dt.datetime(2018, 3, 4, 5, 6, 7)] * 2
    assert got[2:] == [None, None, None, None]


def test_birth_dates_reject_impossible_and_bound_the_fallback(spark):
    rows = [("31/03/1926", None), ("1922-07-18", None), (None, dt.date(1950, 1, 1)),
            (None, dt.date(1800, 1, 1)), ("00/00/0000", dt.date(1950, 1, 1)), ("31/02/1990", None),
            ("01/01/1850", None)]
    got = _one(spark, C.sanitize_birth_date("t", "legacy"), rows, "t string, legacy date")
    assert got[:3] == [dt.date(1926, 3, 31), dt.date(1922, 7, 18), dt.date(1950, 1, 1)]
    # only a NULL text falls back; an unreadable text stays NULL
    assert got[3:] == [None, None, None, None]


def test_partial_dates(spark):
    got = _one(spark, C.month_or_year_date("v"), [(201803,), (2015,), (0,), (201813,), (None,)],
               "v int")
    assert got == [dt.date(2018, 3, 15), dt.date(2015, 1, 1), None, None, None]


def test_issue_time_moves_lost_times_to_end_of_day(spark):
    rows = [(dt.date(2018, 1, 2), dt.datetime(2018, 1, 2, 0, 0)),
            (dt.date(2018, 1, 2), None), (dt.date(2018, 1, 2), dt.datetime(2018, 1, 2, 9, 30))]
    got = _one(spark, C.compose_timestamp("d", "ts"), rows, "d date, ts timestamp_ntz")
    assert got == [dt.datetime(2018, 1, 2, 23, 59, 59)] * 2 + [dt.datetime(2018, 1, 2, 9, 30)]


def test_vehicle_code_split(spark):
    df = spark.createDataFrame([("3533530220182007",), ("",), (None,)], "code string")
    out = C.split_fixed_width_key(df, "code").collect()
    # padded to 18: 00353 353 022 018 2007; the year is the unpadded code's last four
    assert (out[0].make, out[0].model, out[0].submodel, out[0].trim_level) == ("00353", "353", "022", "018")
    assert out[0].model_year == "2007"
    assert out[2].make is None


def test_branch_recoding(spark):
    got = _one(spark, C.recode_branch("b"), [("0000",), ("",), ("12a4",), (None,), ("0815",)],
               "b string")
    assert got == ["2800", "2800", "2800", "2800", "0815"]
