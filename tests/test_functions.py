"""Column functions on small hand-built rows (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from farebox.functions import columns as C


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_payment_description_codes_and_fallback(spark):
    df = one_col(spark, [1, 2, 3, 4, 5, 6, 0, 7, None], "bigint")
    got = [r[0] for r in df.select(C.payment_description("v")).collect()]
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip",
                   "EMPTY", "EMPTY", "EMPTY"]


def test_base_code(spark):
    df = one_col(spark, ["B02884", "B00003", "B04096", None, "BX1234", "B", "b00007", "B0001A"])
    got = [r[0] for r in df.select(C.base_code("v")).collect()]
    assert got == ["s/b44", "a/003", "e/1000", None, None, None, "s/007", None]


def test_parse_int_accepts_integral_decimals_only(spark):
    df = one_col(spark, ["1.0", "7", " 12 ", "1.5", "n/a", "", None, "-3", "2.00"])
    got = [r[0] for r in df.select(C.parse_int("v")).collect()]
    assert got == [1, 7, 12, None, None, None, None, -3, 2]


def test_parse_double_rejects_nan_and_words(spark):
    df = one_col(spark, ["2.5", "NaN", "n/a", "1e3", ".5", "", "Infinity"])
    got = [r[0] for r in df.select(C.parse_double("v")).collect()]
    assert got == [2.5, None, None, 1000.0, 0.5, None, None]


def test_parse_time_is_strict(spark):
    df = one_col(spark, ["2019-03-04 10:11:12", "2019-03-04T10:11:12Z", "2019-02-30 00:00:00",
                         "2019-03-04", None])
    got = [r[0] for r in df.select(C.parse_time("v")).collect()]
    assert got == [dt.datetime(2019, 3, 4, 10, 11, 12), None, None, None, None]


def test_surrogate_key_is_md5_of_dash_joined_text(spark):
    df = spark.createDataFrame([(2, dt.datetime(2019, 10, 1, 0, 0, 5))],
                               "v bigint, t timestamp_ntz")
    got = df.select(C.surrogate_key("v", C.time_text("t"))).first()[0]
    assert got == hashlib.md5(b"2-2019-10-01 00:00:05").hexdigest()


def test_row_fingerprint_joins_without_separator_and_nulls_as_empty(spark):
    df = spark.createDataFrame([("1", None, "23")], "a string, b string, c string")
    hexed = df.select(C.row_fingerprint([F.col("a"), F.col("b"), F.col("c")])).first()[0]
    raw = df.select(C.row_fingerprint([F.col("a"), F.col("b"), F.col("c")], binary=True)).first()[0]
    assert hexed == hashlib.md5(b"123").hexdigest()
    assert bytes(raw) == hashlib.md5(b"123").digest()


def test_trip_seconds_is_signed(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 10, 0, 0), dt.datetime(2020, 1, 1, 9, 59, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(C.trip_seconds("a", "b")).first()[0] == -60


def test_month_and_day_ranges(spark):
    rows = [(dt.datetime(2024, 10, 15, 0, 0, 0),), (dt.datetime(2024, 10, 15, 23, 59, 59),),
            (dt.datetime(2024, 10, 16, 0, 0, 0),), (dt.datetime(2024, 9, 30, 23, 0, 0),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert df.where(C.day_range("t", "2024-10-15")).count() == 2
    assert df.where(C.month_range("t", "2024-10")).count() == 3
    assert df.where(C.month_range("t", "2024-09", "2024-10")).count() == 4


def test_only_a_whole_json_object_decodes(spark):
    from farebox.streaming.codecs import with_json_object
    # The broken values are made up for the test.
    values = ['{"a": 1}', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', "{'a': 1}", '{"a": ', "[]", "", None]
    rows = with_json_object(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [r.doc for r in rows] == [{"a": "1"}] + [None] * 8
