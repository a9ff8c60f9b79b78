"""How late messages arrive relative to event time: data for sizing watermarks.

A watermarked stream job drops a message when its event time is older than
the largest event time already seen minus the watermark delay.  This batch
report replays each topic in arrival order (broker timestamp, then
partition and offset) and measures, per topic and arrival hour, how many
messages arrive behind the running maximum event time and by how much.  The
lag quantiles are the delays a watermark needs to keep that share of the
messages.

The running maximum is computed with :func:`farebox.operators.prefix.max_before`,
so a topic that holds most of the messages is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import columns as C
from farebox.operators.prefix import max_before

#: Event time of each topic's messages: the JSON field holding it, or the
#: token position in comma-and-space delimited messages.  These are the
#: times the stream jobs window and sessionize on.
EVENT_TIME_FIELDS = {
    "rides": "tpep_pickup_datetime",
    "pickup_locations": "tpep_pickup_datetime",
    "green-trips": "lpep_dropoff_datetime",
    "rides_csv": 1,
}

#: Topics whose event time is a JSON field of epoch milliseconds.
EPOCH_MILLIS_FIELDS = {"test_events": "event_timestamp"}

#: Quantiles of the lag reported per topic and hour (relative rank error 1e-4).
LAG_QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def event_time(topic: Column, value: Column) -> Column:
    """The event time of a message as epoch microseconds; null when absent or unreadable."""
    doc = F.from_json(value.cast("string"), T.MapType(T.StringType(), T.StringType()))
    parts = F.split(value.cast("string"), ", ", -1)
    choice = None
    for name, field in EVENT_TIME_FIELDS.items():
        text = F.get(parts, field) if isinstance(field, int) else doc[field]
        micros = F.unix_micros(C.parse_time(text).cast("timestamp"))
        choice = (F.when(topic == name, micros) if choice is None
                  else choice.when(topic == name, micros))
    for name, field in EPOCH_MILLIS_FIELDS.items():
        millis = F.floor(C.parse_double(doc[field])).cast("bigint")
        choice = choice.when(topic == name, millis * 1000)
    return choice


def late_message_share(messages: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per topic and arrival hour: messages, how many arrive behind the running
    maximum event time, the share, and the lag quantiles and maximum in seconds."""
    timed = messages.select(
        "topic", "partition", "offset",
        F.unix_micros("timestamp").alias("arrival_us"),
        event_time(F.col("topic"), F.col("value")).alias("event_us"))
    ordered = max_before(timed, "topic", ["arrival_us", "partition", "offset"], "event_us",
                         out="max_before_us", ranges=ranges)
    lag = F.when(F.col("event_us").isNotNull(), F.greatest(
        F.coalesce(F.col("max_before_us") - F.col("event_us"), F.lit(0)), F.lit(0)) / 1e6)
    behind = F.col("event_us") < F.col("max_before_us")
    per_hour = ordered.groupBy(
        "topic", F.date_trunc("hour", F.timestamp_micros("arrival_us")).alias("arrival_hour"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("event_us").alias("timed_messages"),
        F.count(F.when(behind, 1)).alias("behind_messages"),
        F.max(lag).alias("max_lag_seconds"),
        F.percentile_approx(lag, LAG_QUANTILES, QUANTILE_ACCURACY).alias("_q"),
    )
    return per_hour.select(
        "topic", "arrival_hour", "messages", "timed_messages", "behind_messages",
        F.try_divide(F.col("behind_messages"), F.col("timed_messages")).alias("behind_share"),
        F.col("_q")[0].alias("p50_lag_seconds"), F.col("_q")[1].alias("p90_lag_seconds"),
        F.col("_q")[2].alias("p99_lag_seconds"), "max_lag_seconds",
    ).orderBy("topic", "arrival_hour")


def behind_watermark(events: DataFrame, time_col: str, window: str, delay_seconds: int, ranges: int | None = None) -> DataFrame:
    """Messages whose window had closed when they arrived, with its ``window_end`` and the ``watermark`` then in force.

    The watermark at a message is the largest event time that arrived before it, less the delay;
    a window is closed once the watermark has reached its end.  ``events`` are the messages of one
    topic with an event time, in the order of (timestamp, partition, offset).
    """
    timed = events.withColumns({"_arrival": F.unix_micros("timestamp"), "_event": F.unix_micros(time_col)})
    ordered = max_before(timed, "topic", ["_arrival", "partition", "offset"], "_event", out="_latest", ranges=ranges)
    watermark = F.timestamp_micros(F.col("_latest") - delay_seconds * 1_000_000)
    judged = ordered.withColumns({"window_end": F.window(time_col, window).end, "watermark": watermark})
    return judged.where("window_end <= watermark").drop("_arrival", "_event", "_latest")
