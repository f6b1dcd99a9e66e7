"""Field typing, key normalisation and UTC calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions import (
    format_process_time,
    is_missing,
    parse_event_time,
    parse_flag,
    parse_integral,
    parse_process_time,
    strip_key_prefix,
    utc_date,
    utc_hour,
    utc_week_start,
)


def one_col(spark, values, expr, data_type="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {data_type}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integral_rules(spark):
    got = one_col(spark, [" 12 ", "12.7", "U100", "Invalid", "+5", "-3", "", None, "99999999999"], parse_integral)
    assert got == [12, None, None, None, 5, -3, None, None, 99999999999]
    tiny = one_col(spark, ["9", "300", "0"], lambda c: parse_integral(c, T.ByteType()))
    assert tiny == [9, None, 0]


def test_flags(spark):
    got = one_col(spark, ["TRUE", " yes ", "t", "1", "N", "false", "0", "maybe", None, "null"], parse_flag)
    assert got == [True, True, True, True, False, False, False, None, None, None]


def test_missing(spark):
    got = one_col(spark, [None, "", "  ", "null", " null ", "NULL", "x"], is_missing)
    assert got == [True, True, True, True, True, False, False]


def test_event_time(spark):
    values = [
        "01/09/2025 11:20:49",
        "2025-09-01 11:20:49.123",
        "31/02/2025 00:00:00",
        "1/9/2025 1:2:3",
        "4/9/2025 05:10",
        " 2025-09-01 11:20:49 ",
        "2025-09-01T11:20:49",
        None,
    ]
    got = one_col(spark, values, parse_event_time)
    utc = dt.timezone.utc
    expected = [
        dt.datetime(2025, 9, 1, 11, 20, 49, tzinfo=utc),
        dt.datetime(2025, 9, 1, 11, 20, 49, 123000, tzinfo=utc),
        None,
        None,
        None,
        dt.datetime(2025, 9, 1, 11, 20, 49, tzinfo=utc),
        None,
        None,
    ]
    got = [g.astimezone(utc) if g is not None else None for g in got]
    assert got == expected


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = one_col(spark, ["01/09/2025 00:00:00"], lambda c: F.unix_seconds(parse_event_time(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1756684800]


def test_key_prefix(spark):
    got = one_col(spark, ["CH7012", "ST7012", " u1000123 ", "US1000123", "A5000456", "7", "X12Y", "", None, "CH"],
                  strip_key_prefix)
    assert got == [7012, 7012, 1000123, 1000123, 5000456, 7, None, None, None, None]


def test_utc_calendar(spark):
    ts = [dt.datetime(2025, 9, 7, 23, 59, 59, tzinfo=dt.timezone.utc), dt.datetime(2025, 9, 8, 0, 0, tzinfo=dt.timezone.utc)]
    assert one_col(spark, ts, utc_date, "timestamp") == [dt.date(2025, 9, 7), dt.date(2025, 9, 8)]
    # 2025-09-07 is a Sunday; 2025-09-08 a Monday.
    assert one_col(spark, ts, utc_week_start, "timestamp") == [dt.date(2025, 9, 1), dt.date(2025, 9, 8)]
    hours = one_col(spark, ts, utc_hour, "timestamp")
    assert [h.astimezone(dt.timezone.utc).hour for h in hours] == [23, 0]


def test_process_time_text_round_trip(spark):
    got = one_col(spark, [1764547200, 1756685707], lambda c: parse_process_time(format_process_time(c)), "bigint")
    assert got == [1764547200, 1756685707]
    text = one_col(spark, [1756685707], format_process_time, "bigint")
    assert text == ["01/09/2025 00:15:07"]
