"""Live tables: closed sessions and zone revenue are the same for any batches and restarts.

All messages are made up for the tests, except where a test reads the shared tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

from pyspark.sql import functions as F

from farebox.jobs import streams as S
from farebox.schemas import MESSAGE_SCHEMA
from farebox.session import checkpoint_root
from farebox.streaming import codecs as K
from farebox.streaming import distinct as DS
from farebox.streaming import topics as TP
from farebox.streaming.sinks import BatchFolders, MergedTable, sum_by_key
from tests.conftest import data_dir

NOON = dt.datetime(2019, 10, 1, 12)


def replay(spark, topic):
    rp = S.Replay.__new__(S.Replay)
    rp.spark, rp.glob, rp.topics = spark, None, [topic]
    rp.root = f"{checkpoint_root(spark)}/tests/live-{uuid.uuid4().hex[:8]}"
    rp.topic_dir, rp.checkpoint = f"{rp.root}/topic", f"{rp.root}/checkpoint"
    return rp


def publish(rp, values, first=0, key=b"k"):
    rows = [(key, value.encode(), rp.topics[0], 0, first + i, NOON, 0) for i, value in enumerate(values)]
    TP.publish(rp.spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1), rp.topic_dir)


def trip(minute, pickup=1):
    return json.dumps({"lpep_dropoff_datetime": str(NOON + dt.timedelta(minutes=minute)), "PULocationID": pickup, "DOLocationID": 2})


def sessions_in(job):
    return sorted((r.PULocationID, (r.window_start - NOON).seconds // 60, (r.window_end - NOON).seconds // 60, r.total_trips)
                  for r in job.read().collect())


def test_sessions_are_written_when_closed_and_replaced_when_late_messages_change_them(spark, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    job = S.PairSessions(replay(spark, "green-trips"))
    steps = [([trip(0), trip(3), "torn"], []), ([trip(12), trip(9, 7)], [(1, 0, 8, 2)]),
             ([trip(30)], [(1, 0, 8, 2), (1, 12, 17, 1), (7, 9, 14, 1)]),
             ([trip(8)], [(1, 0, 17, 4), (7, 9, 14, 1)]), ([trip(34)], [(1, 0, 17, 4), (7, 9, 14, 1)])]
    for i, (values, expected) in enumerate(steps):
        publish(job.rp, values, 10 * i)
        job.run()
        assert sessions_in(job) == expected
    job.close_all()
    assert sessions_in(job) == [(1, 0, 17, 4), (1, 30, 39, 2), (7, 9, 14, 1)]
    publish(job.rp, [trip(36)], 90)
    job.run()
    assert sessions_in(job) == [(1, 0, 17, 4), (7, 9, 14, 1)]
    job.close_all()
    assert sessions_in(job) == [(1, 0, 17, 4), (1, 30, 41, 3), (7, 9, 14, 1)]


def test_zone_revenue_for_any_batches(spark, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 3)
    draw = random.Random(5)
    zones = spark.createDataFrame([(1, "Mill"), (2, "Mill"), (3, "Port")], "LocationID int, Zone string")
    rides = []
    for i in range(60):
        ended = NOON + dt.timedelta(minutes=draw.randrange(0, 3000))
        rides.append((str(ended), draw.choice([1, 2, 3, 9, None]), draw.choice([None, 0.1, 12.35]), i))
    rides += [(None, 1, 5.0, 99), (str(NOON + dt.timedelta(days=3)), 3, None, 100)]
    values = [json.dumps({"tpep_dropoff_datetime": t, "PULocationID": z, "total_amount": a, "VendorID": i}) for t, z, a, i in rides]
    expected = {}
    for ended, zone, amount, _ in rides:
        if ended:
            row = expected.setdefault(({1: "Mill", 2: "Mill", 3: "Port"}.get(zone, "Unknown"), ended[:13]), [0, 0])
            row[0], row[1] = row[0] + 1, round(row[1] + (amount or 0), 2)
    closed_until = str(NOON + dt.timedelta(days=3) - dt.timedelta(hours=1, seconds=5))
    expected = sorted((zone, hour, *row, f"{hour}:00:00" <= closed_until) for (zone, hour), row in expected.items())

    for n_batches in (1, 5):
        rp = replay(spark, "rides")
        stream = values + draw.sample(values, 20) + ["torn", "torn"]
        draw.shuffle(stream)
        for i in range(n_batches):
            publish(rp, stream[i::n_batches], 100 * i)
            table = S.keep_zone_revenue(rp, zones)
        rows = table.read(spark, S.ZONE_REVENUE).collect()
        assert sorted((r.zone, str(r.window_start)[:13], r.trips, r.revenue, r.closed) for r in rows) == expected
        assert rp.table("quarantine").read(spark).count() == 2


def test_live_streaks_equal_sessions_of_the_month(spark):
    found = S.green_month_streaks(spark, data_dir(), topic="other-topic").collect()
    trips = (S.read_table(spark, data_dir(), "green_trips").where("date_format(lpep_pickup_datetime, 'yyyy-MM') = '2019-10'")
             .select("PULocationID", "DOLocationID", "lpep_dropoff_datetime").collect())
    zones = {r.LocationID for r in S.read_table(spark, data_dir(), "taxi_zones").collect()}
    best = {}
    for pair in {(t.PULocationID, t.DOLocationID) for t in trips if {t.PULocationID, t.DOLocationID} <= zones}:
        times = sorted(t.lpep_dropoff_datetime for t in trips if (t.PULocationID, t.DOLocationID) == pair)
        streaks = []
        for before, time in zip([dt.datetime.min, *times], times):
            if time - before > dt.timedelta(minutes=5):
                streaks.append([0, time])
            streaks[-1][0] -= 1
        best[pair] = min(streaks)
    assert [(-r.longest_streak, r.streak_start, r.PULocationID, r.DOLocationID) for r in found] == sorted(
        (*streak, *pair) for pair, streak in best.items())


def test_only_whole_json_objects_are_decoded(spark):
    texts = ['{"a":1}', ' {"a":1} ', "{}", '{"a":1}] x', '{"a":1} x', '{"a":1},{"a":2}', '[{"a":1}]', '{"a":1}]', "", None, "1"]
    rows = K.with_json_object(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string"))
    assert sorted(r.i for r in rows.where(F.col("doc").isNotNull()).collect()) == [0, 1, 2]


def test_distinct_trips_in_any_batches(spark):
    """Trips return in later hours, and one batch brings an early hour late."""
    draw = random.Random(8)
    rows = [(NOON + dt.timedelta(minutes=draw.randrange(4000)), str(draw.randrange(3)), NOON + dt.timedelta(seconds=draw.randrange(900)))
            for _ in range(6000)]
    parts = None
    for i in range(4):
        frame = spark.createDataFrame(rows[i::4], "timestamp timestamp, VendorID string, pickup timestamp_ntz")
        part = DS.hourly_sketches(frame, ["VendorID", "pickup"])
        parts = part if parts is None else DS.merge_sketches(parts.unionByName(part))
    found = sorted(DS.distinct_so_far(parts).collect())
    hours = sorted({t.replace(minute=0) for t, _, _ in rows})
    assert len(found) == len(hours)
    for row, hour in zip(found, hours):
        inside = [r for r in rows if r[0].replace(minute=0) == hour]
        exact = len({r[1:] for r in inside}), len({r[1:] for r in rows if r[0].replace(minute=0) <= hour})
        assert row.messages == len(inside)
        assert all(abs(a - b) <= max(1, 0.02 * b) for a, b in zip((row.distinct_trips, row.distinct_so_far), exact))


def test_distinct_trips_of_the_topic(spark):
    rides = K.decode_rides(spark.read.parquet(f"{data_dir()}/broker_messages.parquet").where("topic = 'rides'")).where(
        "ok AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL")
    found = S.live_distinct_trips(spark, data_dir()).collect()
    assert sum(r.messages for r in found) == rides.count()
    exact = rides.select("VendorID", "tpep_pickup_datetime").distinct().count()
    assert abs(max(r.distinct_so_far for r in found) - exact) <= max(1, 0.02 * exact)


def test_minute_hits_have_one_current_row_per_minute_and_value(spark, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    rp = replay(spark, "test_events")

    def event(second, value=1):
        at = int((NOON + dt.timedelta(seconds=second)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        return json.dumps({"test_data": value, "event_timestamp": at})

    # Values, and the rows afterwards: minute, value, hits, closed.
    steps = [([event(5), event(50), "torn"], [(0, 1, 2, False)]),
             ([event(60.9), event(7, 2)], [(0, 1, 2, False), (0, 2, 1, False), (1, 1, 1, False)]),
             ([event(61.5)], [(0, 1, 2, True), (0, 2, 1, True), (1, 1, 2, False)]),
             ([event(1)], [(0, 1, 3, True), (0, 2, 1, True), (1, 1, 2, False)])]
    sent = 0
    for values, wanted in steps:
        publish(rp, values, sent)
        sent += len(values)
        table = S.keep_minute_hits(rp)
        assert sorted(((r.window_start - NOON).seconds // 60, r.test_data, r.num_hits, r.closed)
                      for r in table.read(spark, S.MINUTE_HITS).collect()) == wanted


def test_an_unfinished_snapshot_is_ignored(spark):
    root = f"{checkpoint_root(spark)}/tests/snapshots-{uuid.uuid4().hex[:8]}"
    table = MergedTable(BatchFolders(root), lambda df: sum_by_key(df, ["k"], ["n"]))
    table.partials.write(spark.createDataFrame([(1, 2)], "k int, n long"), 0)
    os.makedirs(f"{table.snapshots.removeprefix('file:')}/upto=0/_temporary")
    assert table.read(spark).collect() == [(1, 2)]
    table.partials.write(spark.createDataFrame([(1, 3)], "k int, n long"), 1)
    assert table.compact(spark) == 1
    assert table._latest_snapshot(spark) == 1 and table.read(spark).collect() == [(1, 5)]
