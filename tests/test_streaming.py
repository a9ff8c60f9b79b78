"""Stream operators: windows, sessions, changelog, codecs, join and restart.

Messages and rides below are made up for the tests, except where a test
reads the shared test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid

import pytest

from pyspark.sql import functions as F

from farebox.jobs import streams as S
from farebox.schemas import MESSAGE_SCHEMA
from farebox.streaming import codecs as K
from farebox.streaming import topics as TP
from farebox.streaming import windows as WN
from farebox.streaming.changelog import Changelog, count_changelog, number_batch
from farebox.streaming.sinks import BatchFolders, run_stream
from tests.conftest import data_dir

BASE = dt.datetime(2020, 6, 30, 10, 0, 0)


def scratch(spark, name):
    from farebox.session import checkpoint_root
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def messages(spark, rows, topic="rides"):
    """rows: (key, value, partition, offset, record time)."""
    data = [((k.encode() if k is not None else None), (v.encode() if v is not None else None),
             topic, p, o, t, 0) for k, v, p, o, t in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def test_sessions_join_at_exactly_the_gap(spark):
    times = [BASE, BASE + dt.timedelta(minutes=5), BASE + dt.timedelta(minutes=10, seconds=1)]
    df = spark.createDataFrame([(1, t) for t in times], "k int, t timestamp_ntz")
    out = sorted((r["session_start"], r["session_last"], r["count"])
                 for r in WN.sessions(df, ["k"], "t", 300).collect())
    assert out == [(times[0], times[1], 2), (times[2], times[2], 1)]


def sequential_sessions(events, gap_seconds):
    """events: (key, time); sessions by a sort and a scan, a null time alone."""
    out, open_ = [], {}
    ordered = sorted(events, key=lambda e: (e[0] is not None, e[0] or 0,
                                           e[1] is not None, e[1] or BASE))
    for k, t in ordered:
        if t is None:
            out.append((k, None, None, 1))
            continue
        cur = open_.get(k)
        if cur and (t - cur[2]).total_seconds() <= gap_seconds:
            cur[2], cur[3] = t, cur[3] + 1
        else:
            if cur:
                out.append(tuple(cur))
            open_[k] = [k, t, t, 1]
    out.extend(tuple(v) for v in open_.values())
    return sorted(out, key=repr)


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp"])
def test_sessions_of_a_hot_key_over_many_ranges_and_small_batches(spark, time_type):
    rng = random.Random(11)
    events = []
    for i in range(2500):
        # one key holds most events; null keys, null times and exact-gap steps mixed in
        k = 5 if i % 10 < 8 else rng.choice([1, 2, None])
        t = None if rng.random() < 0.02 else BASE + dt.timedelta(seconds=rng.choice(
            [rng.randint(0, 40000), 60 * rng.randint(0, 600)]))
        events.append((k, t))
    df = spark.createDataFrame(events, f"k int, t {time_type}")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = WN.sessions(df, ["k"], "t", 60, ranges=13).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)

    # naive datetimes go in and come out in the same (process) zone for both types
    got_rows = [(r.k, r.session_start, r.session_last, r["count"]) for r in got]
    assert sorted(got_rows, key=repr) == sequential_sessions(events, 60)


def test_merged_partial_sessions_equal_sessions_of_all_events(spark):
    rng = random.Random(7)
    events = [(rng.randint(1, 3), BASE + dt.timedelta(seconds=rng.randint(0, 7200)))
              for _ in range(300)]
    batches = [[], [], [], []]
    for e in events:
        batches[rng.randint(0, 3)].append(e)
    schema = "k int, t timestamp_ntz"
    partials = None
    for b in batches:
        part = WN.sessions(spark.createDataFrame(b, schema), ["k"], "t", 120)
        partials = part if partials is None else partials.unionByName(part)
    merged = WN.merge_sessions(partials, ["k"], 120)
    whole = WN.sessions(spark.createDataFrame(events, schema), ["k"], "t", 120)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_sliding_window_puts_a_row_in_two_windows(spark):
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1, 0, 7))], "v int, t timestamp_ntz")
    out = sorted((r["window_start"], r["window_end"])
                 for r in WN.window_counts(df, "t", ["v"], "10 minutes", "5 minutes").collect())
    assert out == [(dt.datetime(2020, 1, 1, 0, 0), dt.datetime(2020, 1, 1, 0, 10)),
                   (dt.datetime(2020, 1, 1, 0, 5), dt.datetime(2020, 1, 1, 0, 15))]


def _changelog_stream(spark, rows):
    folder = scratch(spark, "changelog")
    TP.publish(messages(spark, rows), folder)
    decoded = K.decode_rides(TP.read_topic(spark, folder, "rides"))
    out = Changelog(f"{folder}-out")
    run_stream(decoded.where(F.col("ok")), f"{folder}-ck", out.write)
    return sorted((r["key"], r["running_count"]) for r in out.read(spark).collect())


def test_changelog_one_record(spark):
    assert _changelog_stream(spark, [("7", "{}", 0, 0, BASE)]) == [("7", 1)]


def test_changelog_two_keys(spark):
    rows = [("7", "{}", 0, 0, BASE), ("8", "{}", 0, 1, BASE + dt.timedelta(seconds=1))]
    assert _changelog_stream(spark, rows) == [("7", 1), ("8", 1)]


def test_changelog_one_key_twice(spark):
    rows = [("7", "{}", 0, 0, BASE), ("7", "{}", 0, 1, BASE + dt.timedelta(seconds=1))]
    assert _changelog_stream(spark, rows) == [("7", 1), ("7", 2)]


def test_changelog_sink_over_batches_with_a_replay_and_snapshots(spark):
    rows = [(str(k), "{}", p, o, BASE + dt.timedelta(seconds=o))
            for o in range(60) for p, k in ((0, 7), (1, 7 if o % 3 else 8))]
    decoded = K.decode_rides(messages(spark, rows))
    sink = Changelog(scratch(spark, "changelog-sink"), compact_every=2)
    cuts = [(0, 20), (20, 45), (45, 60)]
    for batch_id, (lo, hi) in enumerate(cuts):
        part = decoded.where((F.col("offset") >= lo) & (F.col("offset") < hi))
        sink.write(part, batch_id)
        if batch_id == 1:
            sink.write(part, batch_id)  # a replayed batch rewrites the same rows
    got = sink.read(spark)
    whole = count_changelog(decoded)
    assert got.count() == 120
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0
    ranged = number_batch(decoded, None, ranges=5)
    assert ranged.exceptAll(whole).count() == 0 and whole.exceptAll(ranged).count() == 0


def test_changelog_counts_follow_record_time_in_any_batches(spark):
    draw = random.Random(5)
    rows = [(draw.choice("778"), "{}", o % 2, o, BASE + dt.timedelta(seconds=o // 3)) for o in range(60)]
    decoded = K.decode_rides(messages(spark, rows))
    places = draw.sample(range(60), 60)
    sink = Changelog(scratch(spark, "changelog-late"), compact_every=2)
    for batch_id, part in enumerate([places[:25], places[25:30], [], places[30:]]):
        for _ in range(1 + (batch_id == 1)):  # the second batch is replayed
            sink.write(decoded.where(F.col("offset").isin(part)), batch_id)
    got, whole = sink.read(spark), count_changelog(decoded)
    assert got.count() == 60
    assert got.exceptAll(whole).count() == 0


def test_changelog_stream_equals_batch_on_the_topic(spark):
    msgs = S.read_table(spark, data_dir(), "broker_messages").where("topic = 'rides'")
    decoded = K.decode_rides(msgs).where(F.col("ok") & F.col("key_text").isNotNull())
    batch = count_changelog(decoded)
    streamed = S.dropoff_location_count_changelog(spark, data_dir())
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def test_delimited_decode_keeps_positions(spark):
    rows = [("1", "1, 2020-06-30 10:00:00, 2020-06-30 10:05:00, , 1.5, 2, 9.75", 0, 0, BASE),
            ("2", "2, 2020-06-30 10:00:00, 2020-06-30 10:05:00, 3", 0, 1, BASE),
            ("3", None, 0, 2, BASE)]
    out = K.decode_delimited(messages(spark, rows, "rides_csv")).orderBy("offset").collect()
    assert out[0]["passenger_count"] is None and out[0]["payment_type"] == 2
    assert out[1]["passenger_count"] == 3 and out[1]["total_amount"] is None
    assert out[2]["ok"] is False


def test_delimited_encode_round_trips(spark):
    from farebox.jobs.publish import ride_csv_messages
    from farebox.sources.tables import read_table
    yellow = read_table(spark, data_dir(), "yellow_trips")
    msgs = ride_csv_messages(yellow)
    decoded = K.decode_delimited(msgs.select(F.col("key").cast("binary").alias("key"),
                                             F.col("value").cast("binary").alias("value")))
    assert decoded.where(F.col("value").isNotNull()).count() == msgs.count()
    assert msgs.where(F.size(F.split("value", ", ")) != 7).count() == 0


def test_json_decode_absent_versus_null_and_vendor_alias(spark):
    rows = [("1", json.dumps({"VendorId": "2", "total_amount": 39.99}), 0, 0, BASE),
            ("1", json.dumps({"VendorID": None, "total_amount": "40.00"}), 0, 1, BASE),
            ("1", '{"VendorID": "1", "total', 0, 2, BASE)]
    out = K.decode_rides(messages(spark, rows)).orderBy("offset").collect()
    assert out[0]["VendorID"] == "2" and out[0]["total_amount"] == 39.99
    assert out[1]["VendorID"] is None and out[1]["total_amount"] == 40.0
    assert out[2]["ok"] is False


def test_route_threshold(spark):
    rows = [("1", json.dumps({"total_amount": 39.99}), 0, 0, BASE),
            ("1", json.dumps({"total_amount": 40.0}), 0, 1, BASE)]
    decoded = K.decode_rides(messages(spark, rows))
    target = F.when(F.col("total_amount") >= 40.0, "high").otherwise("low")
    assert [r[0] for r in decoded.orderBy("offset").select(target).collect()] == ["low", "high"]


def _pairs(spark, rides, pickups):
    """Run the dropoff-pickup join on made-up ride and pickup messages."""
    rp = S.Replay.__new__(S.Replay)
    rp.spark = spark
    rp.root = scratch(spark, "pairs")
    rp.topic_dir, rp.glob = f"{rp.root}/topic", None
    rp.checkpoint = f"{rp.root}/checkpoint"
    rp.topics = ["rides", "pickup_locations"]
    TP.publish(messages(spark, rides, "rides").unionByName(
        messages(spark, pickups, "pickup_locations")), rp.topic_dir)
    return rp


def test_join_matches_on_payload_minutes_and_record_window(spark, monkeypatch):
    def ride(drop, rec):
        return ("42", json.dumps({"VendorID": "2", "tpep_dropoff_datetime": drop}), 0, 0, rec)

    def pickup(pick, rec, offset):
        return ("42", json.dumps({"PULocationID": 42, "tpep_pickup_datetime": pick}), 0, offset, rec)

    rides = [ride("2020-06-30 10:00:00", BASE)]
    pickups = [pickup("2020-06-30 10:10:59", BASE, 0),                           # 10:59 apart
               pickup("2020-06-30 10:11:00", BASE, 1),                           # 11:00 apart
               pickup("2020-06-30 10:00:00", BASE + dt.timedelta(minutes=20, seconds=1), 2)]
    rp = _pairs(spark, rides, pickups)
    monkeypatch.setattr(S, "Replay", lambda *a, **k: rp)
    out = S.dropoff_pickup_matches(spark, data_dir()).collect()
    assert [(r["key"], r["pickupTime"]) for r in out] == [("42", dt.datetime(2020, 6, 30, 10, 10, 59))]


def test_join_finds_pairs_of_late_messages(spark, monkeypatch):
    """Made-up messages: the second run brings a ride and a pickup from before the first run's."""
    def ride(minute):
        return ("42", json.dumps({"VendorID": str(minute), "tpep_dropoff_datetime": "2020-06-30 10:00:00"}), 0, minute,
                BASE + dt.timedelta(minutes=minute))

    def pickup(minute):
        return ("42", json.dumps({"PULocationID": 42, "tpep_pickup_datetime": f"2020-06-30 10:00:{minute:02d}"}), 0, minute,
                BASE + dt.timedelta(minutes=minute))

    rp = _pairs(spark, [ride(20), ride(59)], [pickup(39), pickup(58)])
    monkeypatch.setattr(S, "Replay", lambda *a, **k: rp)

    def found():
        return sorted((int(r.VendorID), r.pickupTime.second) for r in S.dropoff_pickup_matches(spark, data_dir()).collect())

    assert found() == [(20, 39), (59, 39), (59, 58)]
    TP.publish(messages(spark, [ride(1)], "rides").unionByName(
        messages(spark, [pickup(0), pickup(21)], "pickup_locations")), rp.topic_dir)
    assert found() == [(1, 0), (1, 21), (20, 0), (20, 21), (20, 39), (59, 39), (59, 58)]


def test_landing_is_exactly_once_across_runs(spark):
    msgs = S.read_table(spark, data_dir(), "broker_messages")
    rp = S.Replay.__new__(S.Replay)
    rp.spark, rp.messages = spark, msgs
    rp.root = scratch(spark, "landing")
    rp.topic_dir, rp.checkpoint, rp.topics = f"{rp.root}/topic", f"{rp.root}/ck", ["rides"]
    rp.glob = None
    parts = TP.time_slices(msgs, "rides", 3)
    TP.publish(parts[0], rp.topic_dir)
    S.land_rides(rp, max_files=1)
    TP.publish(parts[1], rp.topic_dir)
    query = run_stream(K.decode_rides(rp.stream(max_files=1)).where("false"), f"{rp.root}/other",
                       trigger="processingTime", wait=False, sink_format="noop")
    query.stop()
    S.land_rides(rp, max_files=1)
    TP.publish(parts[2], rp.topic_dir)
    table = S.land_rides(rp, max_files=1).read(spark).drop("batch_id")
    once = S.rides_topic_to_table(spark, data_dir())
    assert table.exceptAll(once).count() == 0 and once.exceptAll(table).count() == 0
    assert table.select("partition", "offset").distinct().count() == table.count()


def test_stream_counts_equal_batch_counts(spark):
    msgs = S.read_table(spark, data_dir(), "broker_messages").where("topic = 'rides_csv'")
    batch = (K.decode_delimited(msgs).where("ok").groupBy("vendor_id").count())
    streamed = S.vendor_running_count(spark, data_dir())
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def test_resumed_sessions_equal_one_run(spark):
    one = S.pair_dropoff_sessions(spark, data_dir())
    resumed = S.resume_sessions_after_restart(spark, data_dir())
    assert one.exceptAll(resumed).count() == 0 and resumed.exceptAll(one).count() == 0


def test_compacted_snapshots_read_like_all_partials(spark):
    from farebox.streaming.sinks import MergedTable, sum_by_key
    parts = BatchFolders(scratch(spark, "partials"))
    table = MergedTable(parts, lambda df: sum_by_key(df, ["k"], ["count"]))
    for batch_id, rows in enumerate([[("a", 1), ("b", 2)], [("a", 3)], [("c", 1), ("a", 1)]]):
        parts.write(spark.createDataFrame(rows, "k string, count long"), batch_id)
        if batch_id == 1:
            assert table.compact(spark) == 1
    got = sorted(tuple(r) for r in table.read(spark).collect())
    assert got == [("a", 5), ("b", 2), ("c", 1)]
    assert table.compact(spark) == 2
    assert sorted(tuple(r) for r in table.read(spark).collect()) == got


def test_compacted_sessions_merge_across_the_snapshot(spark):
    from farebox.streaming.sinks import MergedTable
    parts = BatchFolders(scratch(spark, "sessions"))
    table = MergedTable(parts, lambda df: WN.merge_sessions(df, ["k"], 300))
    schema = "k int, t timestamp_ntz"
    first = [(1, BASE), (1, BASE + dt.timedelta(minutes=10))]
    later = [(1, BASE + dt.timedelta(minutes=5))]          # bridges the two sessions
    parts.write(WN.sessions(spark.createDataFrame(first, schema), ["k"], "t", 300), 0)
    table.compact(spark)
    parts.write(WN.sessions(spark.createDataFrame(later, schema), ["k"], "t", 300), 1)
    out = table.read(spark).collect()
    assert [(r["session_start"], r["session_last"], r["count"]) for r in out] == \
        [(BASE, BASE + dt.timedelta(minutes=10), 3)]


def test_multi_batch_stream_with_compaction_equals_batch(spark, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 1)
    rp = S.Replay(spark, data_dir(), "compaction", "rides_csv", slices=4)
    decoded = K.decode_delimited(rp.stream(max_files=1))
    merged = S._partials_job(rp, decoded, lambda b: WN.key_counts(b, ["vendor_id"]),
                             S._summed(["vendor_id"], ["count"]))
    assert merged._latest_snapshot(spark) is not None
    msgs = S.read_table(spark, data_dir(), "broker_messages").where("topic = 'rides_csv'")
    batch = K.decode_delimited(msgs).where("ok").groupBy("vendor_id").count()
    got = merged.read(spark)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_reading_from_latest_skips_what_was_already_published(spark):
    consumed = S.read_topic_from_latest(spark, data_dir())
    rides = S.read_table(spark, data_dir(), "broker_messages").where("topic = 'rides'")
    cut = rides.select(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    before = rides.where(F.unix_micros("timestamp") < cut)
    after = rides.where(F.unix_micros("timestamp") >= cut)
    got = consumed.select("partition", "offset")
    assert got.join(before.select("partition", "offset"), ["partition", "offset"]).count() == 0
    assert got.exceptAll(after.select("partition", "offset")).count() == 0
    assert after.select("partition", "offset").exceptAll(got).count() == 0
