"""Publishing trip rows as topic messages: each job takes (spark, tables_dir).

Messages go to a topic folder under the job's work folder (see
:mod:`farebox.streaming.topics`); each job returns what it published, read
back from that folder.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.schemas import YELLOW_COLUMNS
from farebox.session import work_dir
from farebox.sources.tables import read_table
from farebox.streaming import codecs as K

log = logging.getLogger(__name__)

TIME = "yyyy-MM-dd HH:mm:ss"


def _write_topic(spark: SparkSession, messages: DataFrame, name: str) -> DataFrame:
    folder = f"{work_dir(spark, name)}/topic"
    messages.write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def green_trip_messages(green: DataFrame, month: str = "2019-10", topic: str = "green-trips") -> DataFrame:
    """One JSON message per green trip of the month: seven fields, no key.

    Null passenger counts, distances and tips are sent as 0; rows are never
    dropped.
    """
    trips = green.where(C.month_range("lpep_pickup_datetime", month))
    value = K.json_value({
        "lpep_pickup_datetime": F.date_format("lpep_pickup_datetime", TIME),
        "lpep_dropoff_datetime": F.date_format("lpep_dropoff_datetime", TIME),
        "PULocationID": F.col("PULocationID").cast("int"),
        "DOLocationID": F.col("DOLocationID").cast("int"),
        "passenger_count": F.coalesce(F.col("passenger_count").cast("int"), F.lit(0)),
        "trip_distance": F.coalesce(F.col("trip_distance"), F.lit(0.0)),
        "tip_amount": F.coalesce(F.col("tip_amount"), F.lit(0.0)),
    })
    return K.messages_of(trips, topic, F.lit(None), value, key_binary=True)


def publish_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips of 2019-10 published as JSON messages to 'green-trips'."""
    started = time.monotonic()
    out = _write_topic(spark, green_trip_messages(read_table(spark, tables_dir, "green_trips")),
                       "green_trips_topic")
    log.info("published green trips in %.1f s", time.monotonic() - started)
    return out


def _in_days(trips: DataFrame, first_day: str, last_day: str) -> DataFrame:
    start = F.lit(first_day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz")
    t = F.col("tpep_pickup_datetime")
    return trips.where((t >= start) & (t < end))


def ride_csv_messages(yellow: DataFrame, first_day: str = "2020-06-30",
                      last_day: str = "2020-07-01") -> DataFrame:
    """Yellow rides as ', '-delimited messages keyed by vendor, seven positions each."""
    rides = _in_days(yellow, first_day, last_day)
    value = K.delimited_value([
        F.col("VendorID"), F.date_format("tpep_pickup_datetime", TIME),
        F.date_format("tpep_dropoff_datetime", TIME), F.col("passenger_count"),
        F.col("trip_distance"), F.col("payment_type"), F.col("total_amount")])
    return K.messages_of(rides, "rides_csv", F.col("VendorID").cast("string"), value)


def publish_rides_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow rides of 2020-06-30 .. 2020-07-01 published to 'rides_csv'."""
    msgs = ride_csv_messages(read_table(spark, tables_dir, "yellow_trips"))
    return _write_topic(spark, msgs, "rides_csv_topic")


def ride_json_messages(yellow: DataFrame, first_day: str = "2020-06-30",
                       last_day: str = "2020-07-01") -> DataFrame:
    """Yellow rides as JSON messages keyed by pickup location (all 18 fields).

    VendorID and payment_type are sent as text, times as
    'yyyy-MM-dd HH:mm:ss', nulls as JSON null.
    """
    rides = _in_days(yellow, first_day, last_day)
    fields = {}
    for name, _ in YELLOW_COLUMNS:
        c = F.col(name)
        if name in ("VendorID", "payment_type"):
            c = c.cast("string")
        elif name.endswith("_datetime"):
            c = F.date_format(c, TIME)
        fields[name] = c
    return K.messages_of(rides, "rides", F.col("PULocationID").cast("string"),
                         K.json_value(fields))


def publish_rides_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow rides of 2020-06-30 .. 2020-07-01 published to 'rides'."""
    msgs = ride_json_messages(read_table(spark, tables_dir, "yellow_trips"))
    return _write_topic(spark, msgs, "rides_topic")
