"""Property tests: decoding undoes encoding (rows generated for the tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.jobs.publish import ride_csv_messages, ride_json_messages
from farebox.schemas import YELLOW_SCHEMA
from farebox.streaming import codecs as K

DAY = dt.datetime(2020, 6, 30)

times = st.integers(0, 2 * 86400 - 1).map(lambda s: DAY + dt.timedelta(seconds=s))
money = st.one_of(st.none(), st.integers(-50_000, 50_000).map(lambda c: c / 100))
small = st.one_of(st.none(), st.integers(0, 9))
rides = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(1, 6)), times, times, small, money, small,
    st.sampled_from([None, "Y", "N"]), st.integers(1, 265), st.integers(1, 265), small,
    money, money, money, money, money, money, money, money), min_size=1, max_size=25)


def yellow(spark, rows):
    return spark.createDataFrame(rows, YELLOW_SCHEMA)


@settings(max_examples=8, deadline=None)
@given(rows=rides)
def test_delimited_messages_decode_to_their_rows(spark, rows):
    df = yellow(spark, rows)
    msgs = ride_csv_messages(df)
    decoded = K.decode_delimited(msgs.select(F.col("value").cast("binary").alias("value")))
    got = decoded.select("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                         "passenger_count", "payment_type",
                         F.col("total_amount").cast("double").alias("total_amount"))
    want = df.select(F.col("VendorID").alias("vendor_id"), "tpep_pickup_datetime",
                     "tpep_dropoff_datetime", F.col("passenger_count").cast("int"),
                     F.col("payment_type").cast("int"),
                     F.col("total_amount").cast("float").cast("double"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@settings(max_examples=8, deadline=None)
@given(rows=rides)
def test_json_messages_decode_to_their_rows(spark, rows):
    df = yellow(spark, rows)
    msgs = ride_json_messages(df).select(F.col("key").cast("binary").alias("key"),
                                         F.col("value").cast("binary").alias("value"))
    decoded = K.decode_rides(msgs)
    assert decoded.where(~F.col("ok")).count() == 0
    cols = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount",
            "total_amount", "PULocationID"]
    got = decoded.select(F.col("VendorID"), F.col("payment_type"), *cols)
    want = df.select(F.col("VendorID").cast("string"), F.col("payment_type").cast("string"),
                     *cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
