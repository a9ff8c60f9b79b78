"""Running maximum before each row, and the late-message report built on it,
checked against sequential scans written in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re

import pytest
from pyspark.sql import types as T

from farebox.operators.prefix import count_before, max_before
from farebox.schemas import MESSAGE_SCHEMA
from farebox.sources.tables import read_table
from farebox.streaming.lateness import behind_watermark, late_message_share
from tests.conftest import data_dir

EPOCH = dt.datetime(1970, 1, 1)
TIME_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def sequential_max_before(rows):
    """rows: (group, order, value); the max of value over earlier rows of the group."""
    best, out = {}, {}
    for g, o, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        out[(g, o)] = best.get(g)
        if v is not None:
            best[g] = v if best.get(g) is None else max(best[g], v)
    return out


def test_max_before_matches_a_sequential_scan_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # one group holds most rows; a null group and null values are mixed in
        g = "hot" if i % 10 < 7 else rng.choice(["a", "b", None])
        v = None if rng.random() < 0.05 else rng.randrange(-10**12, 10**12)
        rows.append((g, i, v))
    schema = T.StructType([T.StructField("g", T.StringType()), T.StructField("o", T.LongType()),
                           T.StructField("v", T.LongType())])
    df = spark.createDataFrame(rows, schema)
    got = {(r.g, r.o): r.max_before for r in max_before(df, "g", ["o"], "v", ranges=9).collect()}
    assert got == sequential_max_before(rows)


def test_max_before_with_one_range_and_with_more_ranges_than_rows(spark):
    rows = [("x", 1, 5), ("x", 2, None), ("x", 3, 4), ("x", 4, 9), ("y", 1, None)]
    schema = "g string, o long, v long"
    df = spark.createDataFrame(rows, schema)
    expected = sequential_max_before(rows)
    for ranges in (1, 20):
        got = {(r.g, r.o): r.max_before for r in max_before(df, "g", ["o"], "v", ranges=ranges).collect()}
        assert got == expected


def test_count_before_matches_a_sequential_count_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.7 else rng.choice(["a", None]), i, None) for i in range(2000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, o long, v long")
    seen, expected = {}, {}
    for g, o, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        expected[(g, o)] = seen.get(g, 0)
        seen[g] = seen.get(g, 0) + 1
    got = {(r.g, r.o): r.count_before for r in count_before(df, "g", ["o"], ranges=7).collect()}
    assert got == expected


def _time_micros(text):
    if not isinstance(text, str) or not TIME_TEXT.match(text.strip()):
        return None
    try:
        t = dt.datetime.strptime(text.strip(), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def _event_micros(topic, value):
    if value is None:
        return None
    text = value.decode("utf-8", "replace") if isinstance(value, bytes) else value
    if topic == "rides_csv":
        parts = text.split(", ")
        return _time_micros(parts[1]) if len(parts) > 1 else None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    field = {"rides": "tpep_pickup_datetime", "pickup_locations": "tpep_pickup_datetime",
             "green-trips": "lpep_dropoff_datetime", "test_events": "event_timestamp"}.get(topic)
    if field is None or doc.get(field) is None:
        return None
    raw = doc[field]
    if topic == "test_events":
        raw = raw if isinstance(raw, str) else json.dumps(raw)
        if not DECIMAL_TEXT.match(raw.strip()):
            return None
        return math.floor(float(raw)) * 1000
    return _time_micros(raw) if isinstance(raw, str) else None


def brute_force_report(messages):
    """(topic, arrival hour) -> [messages, timed, behind, max lag seconds, lags]."""
    rows = sorted(messages, key=lambda m: (m["topic"], m["timestamp"], m["partition"], m["offset"]))
    best, report = {}, {}
    for m in rows:
        arrival = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        hour = arrival.replace(minute=0, second=0, microsecond=0)
        cell = report.setdefault((m["topic"], hour), [0, 0, 0, None, []])
        cell[0] += 1
        ev = _event_micros(m["topic"], m["value"])
        prior = best.get(m["topic"])
        if ev is not None:
            cell[1] += 1
            lag = max(prior - ev, 0) / 1e6 if prior is not None else 0.0
            cell[2] += int(prior is not None and ev < prior)
            cell[3] = lag if cell[3] is None else max(cell[3], lag)
            cell[4].append(lag)
            best[m["topic"]] = ev if prior is None else max(prior, ev)
    return report


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def assert_report(result, expected):
    assert {(r.topic, _utc(r.arrival_hour)) for r in result} == set(expected)
    for r in result:
        n, timed, behind, max_lag, lags = expected[(r.topic, _utc(r.arrival_hour))]
        assert (r.messages, r.timed_messages, r.behind_messages) == (n, timed, behind)
        if timed:
            assert r.behind_share == pytest.approx(behind / timed)
            assert r.max_lag_seconds == pytest.approx(max_lag)
            ordered = sorted(lags)
            for q, got in ((0.5, r.p50_lag_seconds), (0.9, r.p90_lag_seconds),
                           (0.99, r.p99_lag_seconds)):
                # approximate quantile: the value of a rank within one of q * timed
                rank = max(math.ceil(q * timed) - 1, 0)
                window = ordered[max(rank - 1, 0):min(rank + 2, timed)]
                assert min(window) - 1e-6 <= got <= max(window) + 1e-6
        else:
            assert r.behind_share is None and r.max_lag_seconds is None


def _message(topic, value, partition, offset, at):
    return {"key": None, "value": None if value is None else value.encode(), "topic": topic,
            "partition": partition, "offset": offset,
            "timestamp": at.replace(tzinfo=dt.timezone.utc), "timestampType": 0}


def test_late_message_share_on_built_messages(spark):
    # made-up messages for the test, with odd rows: a null value, text that is
    # not JSON, an impossible date, equal arrival times in two partitions and
    # a topic without a known event time
    t0 = dt.datetime(2024, 3, 9, 14, 0, 0)

    def at(seconds):
        return t0 + dt.timedelta(seconds=seconds)

    msgs = [
        _message("green-trips", '{"lpep_dropoff_datetime": "2024-03-09 13:00:10"}', 0, 0, at(1)),
        _message("green-trips", '{"lpep_dropoff_datetime": "2024-03-09 13:00:05"}', 1, 0, at(1)),
        _message("green-trips", '{"lpep_dropoff_datetime": "2024-03-09 13:00:20"}', 0, 1, at(2)),
        _message("green-trips", None, 0, 2, at(3)),
        _message("green-trips", "not json", 1, 1, at(4)),
        _message("green-trips", '{"lpep_dropoff_datetime": "2024-02-30 13:00:00"}', 1, 2, at(5)),
        _message("green-trips", '{"lpep_dropoff_datetime": "2024-03-09 12:59:00"}', 2, 0, at(3700)),
        _message("rides_csv", "1, 2020-06-30 10:00:00, 2020-06-30 10:10:00", 0, 0, at(1)),
        _message("rides_csv", "1, 2020-06-30 09:00:00", 0, 1, at(2)),
        _message("rides_csv", "1", 0, 2, at(3)),
        _message("test_events", '{"test_data": 1, "event_timestamp": 1710000000500.7}', 0, 0, at(1)),
        _message("test_events", '{"test_data": 2, "event_timestamp": 1710000000000}', 0, 1, at(2)),
        _message("unknown", '{"x": 1}', 0, 0, at(1)),
    ]
    df = spark.createDataFrame([tuple(m[f.name] for f in MESSAGE_SCHEMA.fields) for m in msgs],
                               MESSAGE_SCHEMA)
    result = late_message_share(df, ranges=4).collect()
    expected = brute_force_report(msgs)
    assert_report(result, expected)
    first_hour = expected[("green-trips", t0)]
    assert first_hour[:3] == [6, 3, 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_message_share_on_the_message_table(spark, scale):
    messages = read_table(spark, data_dir(scale), "broker_messages")
    rows = [r.asDict() for r in messages.collect()]
    for r in rows:
        r["timestamp"] = r["timestamp"].astimezone(dt.timezone.utc)
    result = late_message_share(messages, ranges=5).collect()
    assert_report(result, brute_force_report(rows))


def test_events_behind_the_watermark_one_by_one(spark):
    draw = random.Random(2)
    start = dt.datetime(2020, 1, 1)
    rows = [("t", i % 2, i, start + dt.timedelta(seconds=i // 2), start + dt.timedelta(seconds=i * 2 - draw.randrange(200)))
            for i in range(300)]
    events = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, at timestamp")
    wanted, latest = set(), None
    for _, _, offset, _, at in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        end = at.replace(second=0) + dt.timedelta(minutes=1)
        if latest and end <= latest - dt.timedelta(seconds=1):
            wanted.add((offset, end, latest - dt.timedelta(seconds=1)))
        latest = max(latest or at, at)
    late = behind_watermark(events, "at", "1 minute", 1, ranges=5)
    assert wanted and {(r.offset, r.window_end, r.watermark) for r in late.collect()} == wanted
