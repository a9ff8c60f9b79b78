"""Runnable stream jobs over the broker messages: each takes (spark, tables_dir).

Each job streams its topic out of the ``broker_messages`` table (read in
place, or first published in arrival slices when a job replays the topic
in several runs), runs a Structured Streaming query with a checkpoint and a
replay-safe sink, and returns the sink's table.  Replays use
``availableNow``: the query processes everything published and stops;
restarting on the same checkpoint resumes after the last committed
micro-batch.

Counts and sessions are computed per micro-batch and merged in the sink
(see :mod:`farebox.streaming.windows`), so the result does not depend on
how the stream was cut into batches or how late a message arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.jobs.publish import green_trip_messages
from farebox.operators import relational as R
from farebox.session import work_dir
from farebox.sources.tables import read_table, table_path
from farebox.streaming import codecs as K
from farebox.streaming import topics as TP
from farebox.streaming import windows as WN
from farebox.streaming import distinct as DS
from farebox.streaming.changelog import Changelog
from farebox.streaming.lateness import behind_watermark
from farebox.streaming.sinks import (BatchFolders, DayTable, MergedTable, RunningMax, latest_by_key,
                                     one_at_a_time, run_stream, sum_by_key)

#: Micro-batches between compactions of a merged result (see MergedTable).
COMPACT_EVERY = 50


# --------------------------------------------------------------------------
# plumbing
# --------------------------------------------------------------------------

class Replay:
    """Source, checkpoint and sink folders of one stream job.

    With one arrival slice the job streams the ``broker_messages`` table in
    place; with several (or ``stage=False``, for jobs that publish their own
    slices) the topic is published to a topic folder under the job's work
    folder first.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, name: str, topics,
                 slices: int = 1, stage: bool = True):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.topic_dir = f"{self.root}/topic"
        self.glob = None
        self.checkpoint = f"{self.root}/checkpoint"
        self.topics = [topics] if isinstance(topics, str) else list(topics)
        self.messages = read_table(spark, tables_dir, "broker_messages")
        if stage and slices > 1:
            TP.stage_topic(self.messages, self.topic_dir, self.topics, slices)
        elif stage:
            self.topic_dir, self.glob = TP.table_source(
                spark, table_path(tables_dir, "broker_messages"))

    def stream(self, topic: str | None = None, starting: str = "earliest",
               max_files: int | None = None) -> DataFrame:
        return TP.read_topic(self.spark, self.topic_dir, topic or self.topics[0], starting,
                             max_files, glob=self.glob)

    def table(self, name: str, partition_by=None) -> BatchFolders:
        return BatchFolders(f"{self.root}/{name}", partition_by)


def _partials_job(replay: Replay, decoded: DataFrame, per_batch, merge,
                  keep=None) -> MergedTable:
    """Run ``per_batch`` on every micro-batch's decodable rows; quarantine the rest.

    The partial results are merged by ``merge`` on read and compacted every
    :data:`COMPACT_EVERY` micro-batches.
    """
    partials = replay.table("partials")
    quarantine = replay.table("quarantine")
    merged = MergedTable(partials, merge)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = K.split_decoded(batch, F.col("ok"))
        if keep is not None:
            good = good.where(keep)
        partials.write(per_batch(good), batch_id)
        quarantine.write(bad, batch_id)
        batch.unpersist()
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            merged.compact(replay.spark)

    run_stream(decoded, replay.checkpoint, handle)
    return merged


def _summed(keys: list[str], counts: list[str]):
    return lambda df: sum_by_key(df, keys, counts)


def _touched_totals(merged: MergedTable, part: DataFrame, keys: list[str]) -> DataFrame:
    """Current totals of the windows one micro-batch touched.

    Reads only windows starting at or after the earliest touched one (a
    filter Parquet statistics can use on the window-sorted snapshots), then
    keeps the touched keys with a semi-join.
    """
    earliest = part.agg(F.min("window_start")).first()[0]
    if earliest is None:
        return merged.read(part.sparkSession).limit(0)
    recent = merged.read(part.sparkSession).where(F.col("window_start") >= F.lit(earliest))
    touched = part.select(*[F.col(k).alias(f"_{k}") for k in keys])
    # Null-safe, so that windows without a vendor are published too.
    return recent.join(touched, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi")


class CurrentWindows:
    """A table with one current row per key and window, ``closed`` once no more messages are expected.

    A window is closed when the latest event is ``delay_seconds`` past its end; a later message
    still corrects it.  Each batch rewrites only the days that it changes or closes windows on.
    """

    def __init__(self, root: str, merged: MergedTable, delay_seconds: int):
        self.merged, self.delay = merged, dt.timedelta(seconds=delay_seconds)
        self.latest = RunningMax(f"{root}/latest")
        self.table = DayTable(f"{root}/current", "window_start")

    def update(self, part: DataFrame, newest: dt.datetime | None, batch_id: int) -> None:
        """Take in a batch: its windows (already among the merged partials) and its largest event time."""
        before, now = self.latest.advance(part.sparkSession, batch_id, newest)
        if now is None:
            return
        totals = self.merged.read(part.sparkSession)
        end = F.col("window_end").cast("timestamp_ntz")
        newly = end <= now - self.delay
        if before:
            newly = newly & (end > before - self.delay)
        day = F.to_date("window_start").alias("day")
        days = [r.day for r in part.select(day).union(totals.where(newly).select(day)).distinct().collect()]
        self.table.replace(totals.withColumn("closed", end <= now - self.delay), days)


# --------------------------------------------------------------------------
# delimited rides (topic rides_csv)
# --------------------------------------------------------------------------

def vendor_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of delimited ride messages per vendor over the whole stream."""
    rp = Replay(spark, tables_dir, "vendor_running_count", "rides_csv")
    merged = _partials_job(rp, K.decode_delimited(rp.stream()),
                           lambda b: WN.key_counts(b, ["vendor_id"]),
                           _summed(["vendor_id"], ["count"]))
    return merged.read(spark)


def _sliding(rp: Replay, publish_to: BatchFolders | None = None) -> MergedTable:
    keys = ["window_start", "window_end", "vendor_id"]
    partials = rp.table("partials")
    quarantine = rp.table("quarantine")
    merged = MergedTable(partials, _summed(keys, ["count"]), cluster_by=["window_start"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = K.split_decoded(batch, F.col("ok"))
        good = good.where(F.col("tpep_pickup_datetime").isNotNull())
        part = WN.window_counts(good, "tpep_pickup_datetime", ["vendor_id"], "10 minutes",
                                "5 minutes")
        partials.write(part, batch_id)
        quarantine.write(bad, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            merged.compact(rp.spark)
        if publish_to is not None:
            publish_to.write(_vendor_count_messages(_touched_totals(merged, part, keys)),
                             batch_id)
        batch.unpersist()

    run_stream(K.decode_delimited(rp.stream()), rp.checkpoint, handle)
    return merged


def vendor_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delimited ride messages per vendor in 10-minute windows sliding by 5 minutes."""
    rp = Replay(spark, tables_dir, "vendor_sliding_counts", "rides_csv")
    return _sliding(rp).read(spark)


def _vendor_count_messages(totals: DataFrame) -> DataFrame:
    value = K.delimited_value([
        F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"),
        F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"),
        F.col("vendor_id"), F.col("count")])
    return totals.select(F.lit("vendor_counts_windowed").alias("topic"),
                         F.col("vendor_id").cast("string").alias("key"),
                         value.alias("value"), "window_start", "vendor_id")


def publish_vendor_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding per-vendor counts published as delimited messages keyed by vendor.

    Every micro-batch publishes the new totals of the windows it touched;
    the topic's compacted content (last message per vendor and window) is
    returned.
    """
    rp = Replay(spark, tables_dir, "publish_vendor_window_counts", "rides_csv")
    out = rp.table("vendor_counts_windowed")
    _sliding(rp, publish_to=out)
    latest = latest_by_key(out.read(spark), ["window_start", "vendor_id"])
    return latest.select("topic", "key", "value")


def live_vendor_summary(spark: SparkSession, tables_dir: str, name: str = "live_rides_csv",
                        trigger: str = "availableNow") -> DataFrame:
    """The delimited ride stream as a live SQL table, summarized with SQL.

    The stream keeps a per-vendor count (bounded by the number of vendors)
    in an in-memory table named ``name``, refreshed every 5 seconds when
    run continuously; the summary is plain SQL over that table.
    """
    rp = Replay(spark, tables_dir, "live_vendor_summary", "rides_csv")
    decoded = K.decode_delimited(rp.stream()).where(F.col("ok"))
    per_vendor = decoded.groupBy("vendor_id").count()
    run_stream(per_vendor, rp.checkpoint, trigger=trigger, interval="5 seconds",
               output_mode="complete", query_name=name, sink_format="memory")
    return spark.sql(f"SELECT CAST(COALESCE(SUM(count), 0) AS BIGINT) AS messages, "
                     f"COUNT(vendor_id) AS distinct_vendors FROM {name}")


# --------------------------------------------------------------------------
# JSON rides (topic rides)
# --------------------------------------------------------------------------

def ride_counts_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of JSON ride messages per vendor."""
    rp = Replay(spark, tables_dir, "ride_counts_by_vendor", "rides")
    merged = _partials_job(rp, K.decode_rides(rp.stream()),
                           lambda b: WN.key_counts(b.withColumnRenamed("VendorID", "vendor_id"),
                                                   ["vendor_id"], "trips"),
                           _summed(["vendor_id"], ["trips"]))
    return merged.read(spark)


def payment_type_counts(spark: SparkSession, tables_dir: str,
                        types=("1", "2")) -> DataFrame:
    """Running count of JSON ride messages per payment type, card and cash only."""
    rp = Replay(spark, tables_dir, "payment_type_counts", "rides")
    merged = _partials_job(rp, K.decode_rides(rp.stream()),
                           lambda b: WN.key_counts(b, ["payment_type"], "trips"),
                           _summed(["payment_type"], ["trips"]),
                           keep=F.col("payment_type").isin(list(types)))
    return merged.read(spark)


def payment_type_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Sessions of ride messages per payment type on record time, 60-second gap."""
    rp = Replay(spark, tables_dir, "payment_type_sessions", "rides")
    merged = _partials_job(rp, K.decode_rides(rp.stream()),
                           lambda b: WN.sessions(b, ["payment_type"], "timestamp", gap_seconds,
                                                 "trips"),
                           lambda df: WN.merge_sessions(df, ["payment_type"], gap_seconds,
                                                        "trips")).read(spark)
    return merged.select("payment_type", F.col("session_start").alias("window_start"),
                         F.col("session_last").alias("window_end"), "trips")


def dropoff_location_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every ride message, the running count of messages with its key so far.

    Two queries over the same topic, each with its own checkpoint: the
    stateful changelog, and a stateless one that quarantines undecodable
    messages.
    """
    rp = Replay(spark, tables_dir, "count_changelog", "rides")
    decoded = K.decode_rides(rp.stream())
    out = Changelog(f"{rp.root}/changelog")
    run_stream(decoded.where(F.col("ok") & F.col("key_text").isNotNull()), rp.checkpoint,
               out.write)
    quarantine = rp.table("quarantine")
    bad = K.split_decoded(K.decode_rides(rp.stream()), F.col("ok"))[1]
    run_stream(bad, f"{rp.checkpoint}_quarantine", quarantine.write)
    return out.read(spark)


def location_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride messages per message key in 10-second tumbling windows of record time.

    Each micro-batch also publishes the new totals of the windows it
    touched to the ``location_counts`` topic.  The kept table marks windows as closed
    5 seconds after their end.
    """
    rp = Replay(spark, tables_dir, "location_window_counts", "rides")
    keys = ["key", "window_start", "window_end"]
    partials = rp.table("partials")
    quarantine = rp.table("quarantine")
    published = rp.table("location_counts")
    merged = MergedTable(partials, _summed(keys, ["count"]), cluster_by=["window_start"])
    current = CurrentWindows(rp.root, merged, delay_seconds=5)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = K.split_decoded(batch, F.col("ok"))
        good = good.where(F.col("key_text").isNotNull()).drop("key") \
            .withColumnRenamed("key_text", "key")
        part = WN.window_counts(good, "timestamp", ["key"], "10 seconds")
        partials.write(part, batch_id)
        quarantine.write(bad, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            merged.compact(rp.spark)
        totals = _touched_totals(merged, part, keys)
        published.write(totals.select(
            F.lit("location_counts").alias("topic"), F.col("key"),
            K.json_value({"window_start": F.col("window_start").cast("string"),
                          "window_end": F.col("window_end").cast("string"),
                          "count": F.col("count")}).alias("value"),
            "window_start"), batch_id)
        current.update(part, good.agg(F.max("timestamp").cast("timestamp_ntz")).first()[0], batch_id)
        batch.unpersist()

    run_stream(K.decode_rides(rp.stream()), rp.checkpoint, handle)
    return current.table.read(spark, "key string, window_start timestamp, window_end timestamp, count bigint, closed boolean").drop("closed")


def vendor_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride messages per vendor in one-minute tumbling windows of record time."""
    rp = Replay(spark, tables_dir, "vendor_minute_counts", "rides")
    keys = ["vendor_id", "window_start", "window_end"]
    merged = _partials_job(rp, K.decode_rides(rp.stream()),
                           lambda b: WN.window_counts(b.withColumnRenamed("VendorID", "vendor_id"),
                                                      "timestamp", ["vendor_id"], "1 minute"),
                           _summed(keys, ["count"]))
    return merged.read(spark).select(
        "vendor_id", "window_start", "window_end", "count")


def route_by_amount(spark: SparkSession, tables_dir: str, threshold: float = 40.0) -> DataFrame:
    """Forward each ride message unchanged to a high or low amount topic."""
    rp = Replay(spark, tables_dir, "route_by_amount", "rides")
    routed = rp.table("routed", partition_by=["target_topic"])
    quarantine = rp.table("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = F.col("ok") & F.col("total_amount").isNotNull()
        good, bad = K.split_decoded(batch, ok)
        target = F.when(F.col("total_amount") >= threshold, F.lit("rides.high_amount")) \
            .otherwise(F.lit("rides.low_amount"))
        routed.write(good.select(target.alias("target_topic"),
                                 F.col("partition").alias("source_partition"),
                                 F.col("offset").alias("source_offset"), "key", "value"),
                     batch_id)
        quarantine.write(bad, batch_id)
        batch.unpersist()

    run_stream(K.decode_rides(rp.stream()), rp.checkpoint, handle)
    schema = ("source_partition int, source_offset bigint, key binary, value binary, "
              "target_topic string")
    return routed.read(spark, schema).select("target_topic", "source_partition", "source_offset",
                                     "key", "value")


RIDE_TABLE_COLUMNS = [
    ("VendorID", "string"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "int"),
    ("trip_distance", "double"), ("RatecodeID", "int"), ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"), ("DOLocationID", "int"), ("payment_type", "string"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"),
]


def land_rides(rp: Replay, max_files: int | None = None) -> BatchFolders:
    """Land decoded ride messages (typed, with partition and offset) exactly once."""
    table = rp.table("trips")
    quarantine = rp.table("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = K.split_decoded(batch, F.col("ok"))
        table.write(good.select("partition", "offset",
                                *[F.col(n).cast(t).alias(n) for n, t in RIDE_TABLE_COLUMNS]),
                    batch_id)
        quarantine.write(bad, batch_id)
        batch.unpersist()

    run_stream(K.decode_rides(rp.stream(max_files=max_files)), rp.checkpoint, handle)
    return table


def rides_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON ride topic decoded into a typed, append-only, exactly-once trips table."""
    rp = Replay(spark, tables_dir, "rides_topic_to_table", "rides")
    return land_rides(rp).read(spark).drop("batch_id")


def live_distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different trips on the ride topic per hour of record time and since its start.

    A trip is a vendor and a pickup time, however often it is sent.  The numbers of trips are
    within 2 % of the exact ones; those of messages are exact.
    """
    rp = Replay(spark, tables_dir, "distinct_trips", "rides")
    trip = ["VendorID", "tpep_pickup_datetime"]
    merged = _partials_job(rp, K.decode_rides(rp.stream()), lambda b: DS.hourly_sketches(b, trip), DS.merge_sketches,
                           keep=F.col(trip[0]).isNotNull() & F.col(trip[1]).isNotNull())
    return DS.distinct_so_far(merged.read(spark))


ZONE_REVENUE = "zone string, window_start timestamp_ntz, trips bigint, revenue double, closed boolean"


def keep_zone_revenue(rp: Replay, zones: DataFrame, delay_seconds: int = 5, max_files: int | None = None) -> DayTable:
    """Keep hourly revenue per pickup zone up to date from the ride topic; returns the table.

    Redelivered copies of a ride are recognised by their key and value, in whatever batch
    they come: the stream's state holds a digest of every ride seen (use the RocksDB state
    store for long streams).  A batch rewrites only the days with hours that it changes or
    closes.  An hour is closed once the latest dropoff is ``delay_seconds`` past its end; a
    later ride still corrects it.
    """
    partials = rp.table("partials")
    quarantine = rp.table("quarantine")
    merged = MergedTable(partials, lambda df: df.groupBy("zone", "window_start").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(38,10)").alias("revenue")), cluster_by=["window_start"])
    latest = RunningMax(f"{rp.root}/latest")
    table = DayTable(f"{rp.root}/zone_revenue", "window_start")
    names = zones.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("zone"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        good, bad = K.split_decoded(batch, F.col("ok"))
        quarantine.write(bad, batch_id)
        good = good.where(F.col("tpep_dropoff_datetime").isNotNull())
        hours = good.join(R.broadcast_if_small(names), "PULocationID", "left").groupBy(
            F.coalesce("zone", F.lit("Unknown")).alias("zone"),
            F.date_trunc("hour", "tpep_dropoff_datetime").cast("timestamp_ntz").alias("window_start"))
        partials.write(hours.agg(F.count("*").alias("trips"), F.coalesce(
            F.sum(F.col("total_amount").cast("decimal(28,10)")), F.lit(0)).cast("decimal(38,10)").alias("revenue")), batch_id)
        before, now = latest.advance(spark, batch_id, good.agg(F.max("tpep_dropoff_datetime")).first()[0])
        batch.unpersist()
        if now is None:
            return
        last_closed = now - dt.timedelta(hours=1, seconds=delay_seconds)
        parts, _ = merged.unmerged(spark, batch_id, ZONE_REVENUE)
        totals = merged.read(spark)
        newly = F.col("window_start") <= last_closed
        if before:
            newly = newly & (F.col("window_start") > before - dt.timedelta(hours=1, seconds=delay_seconds))
        day = F.to_date("window_start").alias("day")
        # Days, not rows: as many as the batch has dropoff dates or closes.
        days = [r.day for r in parts.where(F.col("batch_id") == batch_id).select(day).union(
            totals.where(newly).select(day)).distinct().collect()]
        table.replace(totals.select("zone", "window_start", "trips", F.col("revenue").cast("double"),
                                    (F.col("window_start") <= last_closed).alias("closed")), days)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            merged.compact(spark)

    def digest(*columns: str) -> Column:
        return F.sha2(F.concat_ws(",", *[F.coalesce(F.sha2(c, 256), F.lit("null")) for c in columns]), 256)

    position = F.concat_ws(",", "partition", "offset")
    rides = K.decode_rides(rp.stream(max_files=max_files))
    run_stream(rides.withColumn("ride", F.when(F.col("ok"), digest("key", "value")).otherwise(position)).dropDuplicates(["ride"]),
               rp.checkpoint, handle)
    return table


def live_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue per pickup zone from the ride topic, every ride counted once."""
    table = keep_zone_revenue(Replay(spark, tables_dir, "live_zone_revenue", "rides"), read_table(spark, tables_dir, "taxi_zones"))
    return table.read(spark, ZONE_REVENUE)


def read_topic_from_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the ride topic from the latest offset.

    The first half of the topic (by record time) is published before the
    job starts; the job subscribes from the latest offsets, the second half
    is published, and only that half is processed.
    """
    rp = Replay(spark, tables_dir, "read_topic_from_latest", "rides", stage=False)
    rides = rp.messages.where(F.col("topic") == "rides")
    cut = rides.select(F.percentile_approx(F.unix_micros("timestamp"), 0.5).alias("m")).first()["m"]
    if cut is None:
        TP.publish(rides, rp.topic_dir)
        return rides.limit(0).select("partition", "offset", "timestamp")
    TP.publish(rides.where(F.unix_micros("timestamp") < cut), rp.topic_dir)
    stream = rp.stream(starting="latest")
    TP.publish(rides.where(F.unix_micros("timestamp") >= cut), rp.topic_dir)
    out = rp.table("consumed")
    run_stream(stream.select("topic", "partition", "offset", "timestamp",
                             K.key_text().alias("key"), K.value_text().alias("value")),
               rp.checkpoint, out.write)
    return out.read(spark, "topic string, partition int, offset long, timestamp timestamp, "
                           "key string, value string").drop("batch_id")


#: Ride and pickup messages as kept for later batches.
MATCHABLE = ("side string, key string, time timestamp, VendorID string, PULocationID bigint, "
             "trip_time timestamp_ntz")


def _near_pairs(rides: DataFrame, pickups: DataFrame, within: int, max_payload_seconds: int) -> DataFrame:
    """Rides and pickups of one key, at most ``within`` seconds of record time apart.

    Both are dealt by key and time bucket, a pickup also to the buckets beside
    its own, so a busy location is spread over its buckets.
    """
    bucket = F.floor(F.unix_seconds("time") / within)
    left = rides.select("key", "VendorID", bucket.alias("bucket"), F.col("time").alias("r_time"),
                        F.col("trip_time").alias("lastDropoffTime"))
    right = pickups.select("key", "PULocationID", F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket"),
                           F.col("time").alias("p_time"), F.col("trip_time").alias("pickupTime"))
    return (left.join(right, ["key", "bucket"])
            .where(F.abs(F.unix_micros("r_time") - F.unix_micros("p_time")) <= within * 1_000_000)
            .where(F.abs(F.timestamp_diff("SECOND", "lastDropoffTime", "pickupTime")) < max_payload_seconds))


def dropoff_pickup_matches(spark: SparkSession, tables_dir: str,
                           within: int = 20 * 60, grace: int = 5 * 60,
                           max_payload_seconds: int = 660) -> DataFrame:
    """Ride dropoffs joined to pickups at the same location within 20 minutes.

    Every batch is matched with itself and with the messages kept from earlier
    batches, of which only those near its record times are read.  So every pair
    is found however late a message arrives.  ``final_at`` in the pairs table
    says when a ride has all pairs of messages at most ``grace`` seconds late.
    Pairs whose payload times are under 11 whole minutes apart are published
    as JSON.
    """
    rp = Replay(spark, tables_dir, "dropoff_pickup_matches", ["rides", "pickup_locations"])
    rides = K.decode_rides(rp.stream("rides")).where("ok AND key_text IS NOT NULL").select(
        F.lit("ride").alias("side"), F.col("key_text").alias("key"), F.col("timestamp").alias("time"), "VendorID",
        F.lit(None).cast("bigint").alias("PULocationID"), F.col("tpep_dropoff_datetime").alias("trip_time"))
    pickups = K.decode_pickups(rp.stream("pickup_locations")).where("ok AND key_text IS NOT NULL").select(
        F.lit("pickup").alias("side"), F.col("key_text").alias("key"), F.col("timestamp").alias("time"),
        F.lit(None).cast("string").alias("VendorID"), F.col("PULocationID").cast("bigint"),
        F.col("tpep_pickup_datetime").alias("trip_time"))
    kept, table, topic = rp.table("kept"), rp.table("pairs"), rp.table("vendor_info")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        kept.write(batch, batch_id)
        every = kept.read(session, MATCHABLE)
        new = every.where(F.col("batch_id") == batch_id)
        span = new.agg(F.min("time").alias("low"), F.max("time").alias("high")).first()
        reach = dt.timedelta(seconds=within)
        earlier = every.where(F.col("batch_id") < batch_id).where(
            F.col("time").between(span.low - reach, span.high + reach) if span.low else F.lit(False))
        ride, pickup = F.col("side") == "ride", F.col("side") == "pickup"
        pairs = _near_pairs(new.where(ride), new.unionByName(earlier).where(pickup), within, max_payload_seconds).unionByName(
            _near_pairs(earlier.where(ride), new.where(pickup), within, max_payload_seconds))
        table.write(pairs.select(
            "key", "VendorID", "PULocationID", "pickupTime", "lastDropoffTime",
            F.timestamp_add("SECOND", F.lit(within + grace), "r_time").alias("final_at")), batch_id)
        written = session.read.parquet(f"{table.path}/batch_id={batch_id}")
        topic.write(written.select(
            F.lit("vendor_info").alias("topic"), F.col("key"),
            K.json_value({"VendorID": F.col("VendorID"),
                          "PULocationID": F.col("PULocationID"),
                          "pickupTime": F.date_format("pickupTime", "yyyy-MM-dd HH:mm:ss"),
                          "lastDropoffTime": F.date_format("lastDropoffTime",
                                                           "yyyy-MM-dd HH:mm:ss")})
            .alias("value")), batch_id)

    run_stream(rides.unionByName(pickups), rp.checkpoint, handle)
    return table.read(spark, "key string, VendorID string, PULocationID bigint, "
                             "pickupTime timestamp_ntz, lastDropoffTime timestamp_ntz, "
                             "final_at timestamp").drop("batch_id", "final_at")


# --------------------------------------------------------------------------
# green trips (topic green-trips)
# --------------------------------------------------------------------------

GREEN_LANDING = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "pickup_date",
                 "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
                 "tip_amount"]


def land_green_trip_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trip messages decoded into a typed landing table with their pickup date.

    The landing table is replaced (emptied) when the job starts; every
    micro-batch then appends into its own folder, so a replayed batch
    replaces its own rows instead of adding them twice.
    """
    rp = Replay(spark, tables_dir, "land_green_trip_events", "green-trips")
    table = rp.table("landing")
    quarantine = rp.table("quarantine")
    empty = spark.createDataFrame([], "lpep_pickup_datetime string, lpep_dropoff_datetime string, "
                                      "pickup_date date, PULocationID int, DOLocationID int, "
                                      "passenger_count int, trip_distance double, "
                                      "tip_amount double")
    empty.write.mode("overwrite").parquet(f"{table.path}/batch_id=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = K.split_decoded(batch, F.col("ok"))
        table.write(good.select(*GREEN_LANDING), batch_id)
        quarantine.write(bad, batch_id)
        batch.unpersist()

    run_stream(K.decode_green_trips(rp.stream()), rp.checkpoint, handle)
    return table.read(spark).drop("batch_id")


class PairSessions:
    """Sessions of green trip messages per pickup and dropoff zone on dropoff time.

    The sink table gets a session once the largest dropoff time seen is ``delay_seconds``
    past its end.  A later message that extends or joins written sessions replaces them: the
    table keeps what each batch changed, and the latest row of a session counts.
    """

    keys = ["PULocationID", "DOLocationID"]
    schema = ("PULocationID int, DOLocationID int, session_start timestamp_ntz, "
              "session_last timestamp_ntz, total_trips long")

    def __init__(self, rp: Replay, gap_seconds: int = 300, delay_seconds: int = 5):
        self.rp, self.gap_seconds = rp, gap_seconds
        self.gap, self.delay = dt.timedelta(seconds=gap_seconds), dt.timedelta(seconds=delay_seconds)
        self.partials, self.quarantine, self.table = rp.table("partials"), rp.table("quarantine"), rp.table("sessions")
        self.merged = MergedTable(self.partials, lambda df: WN.merge_sessions(df, self.keys, gap_seconds, "total_trips"),
                                  cluster_by=["session_last"])
        self.latest = RunningMax(f"{rp.root}/latest")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch and write the closed sessions that it changes."""
        spark = batch.sparkSession
        batch = batch.persist()
        good, bad = K.split_decoded(batch, F.col("ok"))
        good = good.where("dropoff_time IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
        self.partials.write(WN.sessions(good, self.keys, "dropoff_time", self.gap_seconds, "total_trips"), batch_id)
        self.quarantine.write(bad, batch_id)
        seen = self.latest.advance(spark, batch_id, good.agg(F.max("dropoff_time")).first()[0])
        batch.unpersist()
        self._write_changes(batch_id, *[time and time - self.delay for time in seen])
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            self.merged.compact(spark, self.schema)

    def _write_changes(self, batch_id: int, before: dt.datetime | None, now: dt.datetime | None) -> None:
        """Write the sessions that batch ``batch_id`` changed or that ended between the times ``before`` and ``now``."""
        parts, snapshot = self.merged.unmerged(self.rp.spark, batch_id, self.schema)
        if snapshot is not None:
            # Sessions that ended before all newer ones began are written and can't change.
            first = parts.agg(F.min("session_start")).first()[0]
            since = min((t for t in (first, before) if t is not None), default=dt.datetime.min + self.gap) - self.gap
            parts = parts.unionByName(snapshot.where(F.col("session_last") >= since), allowMissingColumns=True)
        found = WN.merge_sessions(parts, self.keys, self.gap_seconds, "total_trips", F.max("batch_id").alias("changed"),
                                  F.collect_set("session_start").alias("starts"))
        end = F.col("session_last") + F.lit(self.gap)
        closed = end <= F.lit(now) if now else F.lit(False)
        newly = closed & (end > F.lit(before)) if before else closed
        # Every start within a changed session may have been written as a session's own: all but the first are withdrawn.
        rows = found.where((F.col("changed") == batch_id) | newly).select(
            *self.keys, F.explode("starts").alias("window_start"), end.alias("window_end"),
            F.when(closed & (F.col("window_start") == F.col("session_start")), F.col("total_trips")).alias("total_trips"))
        self.table.write(rows, batch_id)

    def run(self, max_files: int | None = None, **options) -> StreamingQuery:
        """Process what the topic holds, or run on with ``trigger='processingTime'``; see ``stop``."""
        handle, self.running = one_at_a_time(self.handle)
        return run_stream(K.decode_green_trips(self.rp.stream(max_files=max_files)), self.rp.checkpoint, handle,
                          **{"interval": "10 seconds", **options})

    def stop(self, query: StreamingQuery) -> None:
        """Stop a running query, also within a batch, and wait until nothing writes any more."""
        query.stop()
        with self.running:
            pass

    def close_all(self) -> None:
        """At the stream's end, write the sessions that are still open; a later run would reopen them."""
        spark = self.rp.spark
        if self.partials.exists(spark):
            last = self.partials.read(spark, self.schema).agg(F.max("batch_id")).first()[0]
            if last is not None:
                seen = self.latest.after(spark, last)
                self._write_changes(last + 1, seen and seen - self.delay, dt.datetime.max)

    def read(self) -> DataFrame:
        """The sessions in the sink table, each once."""
        rows = self.table.read(self.rp.spark, "PULocationID int, DOLocationID int, window_start timestamp_ntz, "
                                              "window_end timestamp_ntz, total_trips long")
        return latest_by_key(rows, [*self.keys, "window_start"]).where("total_trips IS NOT NULL").select(
            *self.keys, "window_start", "window_end", "total_trips")


def pair_dropoff_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trip messages sessionized per zone pair on dropoff time, 5-minute gap."""
    sessions = PairSessions(Replay(spark, tables_dir, "pair_dropoff_sessions", "green-trips"))
    sessions.run()
    sessions.close_all()
    return sessions.read()


def longest_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair sessions with both zones named, most trips first."""
    sessions = pair_dropoff_sessions(spark, tables_dir)
    zones = read_table(spark, tables_dir, "taxi_zones")
    roles = {"pu": ("PULocationID", {"Zone": "pickup_zone"}),
             "do": ("DOLocationID", {"Zone": "dropoff_zone"})}
    named = R.join_roles(sessions, zones, "LocationID", roles)
    return (named.select("PULocationID", "DOLocationID", "window_start", "total_trips",
                         "pickup_zone", "dropoff_zone")
            .orderBy(F.col("total_trips").desc(), "window_start", "PULocationID",
                     "DOLocationID"))


def resume_sessions_after_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair-session job stopped part-way and restarted from its checkpoint.

    The topic is published in three arrival slices.  Run 1 consumes the
    first; after the second is published a run is stopped right after it
    starts (possibly mid-batch); run 3 resumes from the checkpoint; the
    last slice is published and run 4 finishes.  The sink then holds the
    same sessions as one uninterrupted run.
    """
    rp = Replay(spark, tables_dir, "resume_sessions", "green-trips", stage=False)
    sessions = PairSessions(rp)
    slices = TP.time_slices(rp.messages, "green-trips", 3)
    TP.publish(slices[0], rp.topic_dir)
    sessions.run(max_files=1)
    TP.publish(slices[1], rp.topic_dir)
    sessions.stop(sessions.run(max_files=1, trigger="processingTime", wait=False))
    sessions.run(max_files=1)
    TP.publish(slices[2], rp.topic_dir)
    sessions.run(max_files=1)
    sessions.close_all()
    return sessions.read()


def green_month_streaks(spark: SparkSession, tables_dir: str, month: str = "2019-10", topic: str = "green-trips") -> DataFrame:
    """Each zone pair's longest unbroken streak of trips, from a month of green trips sent to a live topic.

    The session job reads the topic while the trips are still being published to it.
    """
    rp = Replay(spark, tables_dir, "green_month_streaks", topic, stage=False)
    sessions = PairSessions(rp)
    trips = TP.with_positions(green_trip_messages(read_table(spark, tables_dir, "green_trips"), month, topic))
    slices = [trips.where(F.pmod(F.xxhash64("value"), F.lit(3)) == i) for i in range(3)]
    TP.publish(slices[0], rp.topic_dir)
    query = sessions.run(trigger="processingTime", interval="1 second", wait=False)
    for part in slices[1:]:
        TP.publish(part, rp.topic_dir)
    query.processAllAvailable()
    sessions.stop(query)
    sessions.close_all()
    streaks = sessions.read().groupBy("PULocationID", "DOLocationID").agg(
        F.min(F.struct((-F.col("total_trips")).alias("less"), "window_start")).alias("best"))
    roles = {"pu": ("PULocationID", {"Zone": "pickup_zone"}), "do": ("DOLocationID", {"Zone": "dropoff_zone"})}
    named = R.join_roles(streaks, read_table(spark, tables_dir, "taxi_zones"), "LocationID", roles)
    return (named.select("PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone",
                         (-F.col("best.less")).alias("longest_streak"), F.col("best.window_start").alias("streak_start"))
            .orderBy(F.desc("longest_streak"), "streak_start", "PULocationID", "DOLocationID"))


# --------------------------------------------------------------------------
# test events (topic test_events)
# --------------------------------------------------------------------------

def land_test_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test events appended, with their epoch-millisecond time as an instant."""
    rp = Replay(spark, tables_dir, "land_test_events", "test_events")
    table = rp.table("landing")
    quarantine = rp.table("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = K.split_decoded(batch, F.col("ok"))
        table.write(good.select("test_data", "event_timestamp"), batch_id)
        quarantine.write(bad, batch_id)
        batch.unpersist()

    run_stream(K.decode_test_events(rp.stream()), rp.checkpoint, handle)
    return table.read(spark, "test_data int, event_timestamp timestamp").drop("batch_id")


def keep_minute_hits(rp: Replay, max_files: int | None = None) -> DayTable:
    """Keep the number of test events per minute and value up to date; returns the table, one row for each."""
    partials, quarantine = rp.table("partials"), rp.table("quarantine")
    merged = MergedTable(partials, _summed(["window_start", "window_end", "test_data"], ["num_hits"]), cluster_by=["window_start"])
    current = CurrentWindows(rp.root, merged, delay_seconds=1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = K.split_decoded(batch, F.col("ok"))
        quarantine.write(bad, batch_id)
        good = good.where(F.col("event_timestamp").isNotNull() & F.col("test_data").isNotNull())
        part = WN.window_counts(good, "event_timestamp", ["test_data"], "1 minute", None, "num_hits")
        partials.write(part, batch_id)
        current.update(part, good.agg(F.max("event_timestamp").cast("timestamp_ntz")).first()[0], batch_id)
        batch.unpersist()
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            merged.compact(rp.spark)

    run_stream(K.decode_test_events(rp.stream(max_files=max_files)), rp.checkpoint, handle)
    return current.table


MINUTE_HITS = "window_start timestamp, test_data int, num_hits bigint, closed boolean"


def minute_hits_per_test_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test events per one-minute event-time window and test value (upserted table)."""
    return keep_minute_hits(Replay(spark, tables_dir, "minute_hits", "test_events")).read(spark, MINUTE_HITS).drop("closed")


def late_events_dropped(spark: SparkSession, tables_dir: str, delay_seconds: int = 1, window: str = "1 minute") -> DataFrame:
    """Test events that arrive after their one-minute window has closed, with the watermark in force at each."""
    messages = read_table(spark, tables_dir, "broker_messages").where("topic = 'test_events'")
    events = K.decode_test_events(messages).where(F.col("ok") & F.col("event_timestamp").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "test_data", "event_timestamp")
    return behind_watermark(events, "event_timestamp", window, delay_seconds)
