"""Reference SQL (DuckDB dialect) stating what the stream jobs end up with.

Each constant computes, from the whole ``broker_messages`` table at once,
the final table a stream job holds after consuming its topic.  The test
suite compares them with the streaming results, which are built batch by
batch.
"""

# Messages of a topic whose value is a JSON object, with the value as text.
_OBJECTS = """
  SELECT key, value, partition, "offset", "timestamp", decode(value) AS v
  FROM broker_messages
  WHERE topic = '{topic}' AND value IS NOT NULL
    AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
"""


def objects(topic: str) -> str:
    return _OBJECTS.format(topic=topic)


# Text of a JSON field as Spark's map<string,string> parse gives it: strings
# unquoted, numbers and literals as written, JSON null as null.
def _field(name: str) -> str:
    return (f"CASE WHEN json_type(v, '$.\"{name}\"') = 'NULL' THEN NULL "
            f"ELSE json_extract_string(v, '$.\"{name}\"') END")


_VENDOR = (f"CASE WHEN json_exists(v, '$.\"VendorID\"') THEN {_field('VendorID')} "
           f"ELSE {_field('VendorId')} END")

_CSV = """
  SELECT *, string_split(decode(value), ', ') AS f FROM broker_messages
  WHERE topic = 'rides_csv' AND value IS NOT NULL
"""


def _tok(i: int) -> str:
    return f"NULLIF(trim(f[{i}]), '')"


VENDOR_RUNNING_COUNT = f"""
SELECT TRY_CAST({_tok(1)} AS INTEGER) AS vendor_id, count(*) AS count
FROM ({_CSV}) GROUP BY 1
"""

VENDOR_SLIDING_COUNTS = f"""
WITH r AS (
  SELECT TRY_CAST({_tok(1)} AS INTEGER) AS vendor_id,
         TRY_STRPTIME({_tok(2)}, '%Y-%m-%d %H:%M:%S') AS t
  FROM ({_CSV})),
w AS (
  SELECT vendor_id, time_bucket(INTERVAL 5 MINUTE, t) AS s FROM r WHERE t IS NOT NULL
  UNION ALL
  SELECT vendor_id, time_bucket(INTERVAL 5 MINUTE, t) - INTERVAL 5 MINUTE FROM r WHERE t IS NOT NULL)
SELECT s AS window_start, s + INTERVAL 10 MINUTE AS window_end, vendor_id, count(*) AS count
FROM w GROUP BY 1, 2, 3
"""

RIDE_COUNTS_BY_VENDOR = f"""
SELECT {_VENDOR} AS vendor_id, count(*) AS trips FROM ({objects('rides')}) GROUP BY 1
"""

PAYMENT_TYPE_COUNTS = f"""
SELECT payment_type, count(*) AS trips
FROM (SELECT {_field('payment_type')} AS payment_type FROM ({objects('rides')}))
WHERE payment_type IN ('1', '2') GROUP BY 1
"""

PAYMENT_TYPE_SESSIONS = f"""
WITH m AS (SELECT {_field('payment_type')} AS payment_type, "timestamp" AS t, partition, "offset"
           FROM ({objects('rides')})),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 60 SECOND
                     THEN 1 ELSE 0 END AS new
      FROM m WINDOW w AS (PARTITION BY payment_type ORDER BY t, partition, "offset")),
s AS (SELECT *, sum(new) OVER (PARTITION BY payment_type ORDER BY t, partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT payment_type, min(t) AS window_start, max(t) AS window_end, count(*) AS trips
FROM s GROUP BY payment_type, sid
"""

VENDOR_MINUTE_COUNTS = f"""
SELECT {_VENDOR} AS vendor_id, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       count(*) AS count
FROM ({objects('rides')}) GROUP BY 1, 2, 3
"""

LOCATION_WINDOW_COUNTS = f"""
SELECT decode(key) AS key,
       time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start,
       time_bucket(INTERVAL 10 SECOND, "timestamp") + INTERVAL 10 SECOND AS window_end,
       count(*) AS count
FROM ({objects('rides')}) WHERE key IS NOT NULL GROUP BY 1, 2, 3
"""

DROPOFF_LOCATION_COUNT_CHANGELOG = f"""
SELECT decode(key) AS key, partition, "offset",
       row_number() OVER (PARTITION BY key ORDER BY "timestamp", partition, "offset") AS running_count
FROM ({objects('rides')}) WHERE key IS NOT NULL
"""

ROUTE_BY_AMOUNT = f"""
SELECT CASE WHEN amount >= 40.0 THEN 'rides.high_amount' ELSE 'rides.low_amount' END AS target_topic,
       partition AS source_partition, "offset" AS source_offset, key, value
FROM (SELECT *, TRY_CAST({_field('total_amount')} AS DOUBLE) AS amount FROM ({objects('rides')}))
WHERE amount IS NOT NULL AND NOT isnan(amount)
"""

LAND_TEST_EVENTS = f"""
SELECT CASE WHEN regexp_full_match(coalesce({_field('test_data')}, ''), '[+-]?[0-9]+(\\.0*)?')
            THEN TRY_CAST(TRY_CAST({_field('test_data')} AS DOUBLE) AS INTEGER) END AS test_data,
       make_timestamptz(CAST(floor(TRY_CAST({_field('event_timestamp')} AS DOUBLE)) AS BIGINT) * 1000)
         AS event_timestamp
FROM ({objects('test_events')})
"""

MINUTE_HITS_PER_TEST_VALUE = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, event_timestamp) AS window_start, test_data,
       count(*) AS num_hits
FROM ({LAND_TEST_EVENTS}) WHERE event_timestamp IS NOT NULL AND test_data IS NOT NULL
GROUP BY 1, 2
"""

LAND_GREEN_TRIP_EVENTS = f"""
SELECT {_field('lpep_pickup_datetime')} AS lpep_pickup_datetime,
       {_field('lpep_dropoff_datetime')} AS lpep_dropoff_datetime,
       CAST(TRY_STRPTIME({_field('lpep_pickup_datetime')}, '%Y-%m-%d %H:%M:%S') AS DATE) AS pickup_date,
       TRY_CAST({_field('PULocationID')} AS INTEGER) AS PULocationID,
       TRY_CAST({_field('DOLocationID')} AS INTEGER) AS DOLocationID,
       TRY_CAST({_field('passenger_count')} AS INTEGER) AS passenger_count,
       TRY_CAST({_field('trip_distance')} AS DOUBLE) AS trip_distance,
       TRY_CAST({_field('tip_amount')} AS DOUBLE) AS tip_amount
FROM ({objects('green-trips')})
"""

PAIR_DROPOFF_SESSIONS = f"""
WITH m AS (
  SELECT TRY_CAST({_field('PULocationID')} AS INTEGER) AS PULocationID,
         TRY_CAST({_field('DOLocationID')} AS INTEGER) AS DOLocationID,
         TRY_STRPTIME({_field('lpep_dropoff_datetime')}, '%Y-%m-%d %H:%M:%S') AS t,
         partition, "offset"
  FROM ({objects('green-trips')})),
k AS (SELECT * FROM m WHERE t IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 5 MINUTE
                     THEN 1 ELSE 0 END AS new
      FROM k WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY t, partition, "offset")),
s AS (SELECT *, sum(new) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY t, partition, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT PULocationID, DOLocationID, min(t) AS window_start,
       max(t) + INTERVAL 5 MINUTE AS window_end, count(*) AS total_trips
FROM s GROUP BY PULocationID, DOLocationID, sid
"""

LONGEST_STREAKS = f"""
SELECT s.PULocationID, s.DOLocationID, s.window_start, s.total_trips,
       p.Zone AS pickup_zone, d.Zone AS dropoff_zone
FROM ({PAIR_DROPOFF_SESSIONS}) s
JOIN taxi_zones p ON s.PULocationID = p.LocationID
JOIN taxi_zones d ON s.DOLocationID = d.LocationID
ORDER BY s.total_trips DESC, s.window_start, s.PULocationID, s.DOLocationID
"""

DROPOFF_PICKUP_MATCHES = f"""
WITH r AS (
  SELECT decode(key) AS k, "timestamp" AS rt, {_VENDOR} AS vendor,
         TRY_STRPTIME({_field('tpep_dropoff_datetime')}, '%Y-%m-%d %H:%M:%S') AS dropoff
  FROM ({objects('rides')}) WHERE key IS NOT NULL),
p AS (
  SELECT CAST(TRY_CAST({_field('PULocationID')} AS BIGINT) AS VARCHAR) AS k, "timestamp" AS pt,
         TRY_CAST({_field('PULocationID')} AS BIGINT) AS loc,
         TRY_STRPTIME({_field('tpep_pickup_datetime')}, '%Y-%m-%d %H:%M:%S') AS pickup
  FROM ({objects('pickup_locations')}))
SELECT r.k AS key, r.vendor AS VendorID, p.loc AS PULocationID, p.pickup AS pickupTime,
       r.dropoff AS lastDropoffTime
FROM r JOIN p ON r.k = p.k
 AND p.pt BETWEEN r.rt - INTERVAL 20 MINUTE AND r.rt + INTERVAL 20 MINUTE
WHERE abs(date_diff('second', r.dropoff, p.pickup)) < 660
"""

ALL = {
    "vendor_running_count": VENDOR_RUNNING_COUNT,
    "vendor_sliding_counts": VENDOR_SLIDING_COUNTS,
    "ride_counts_by_vendor": RIDE_COUNTS_BY_VENDOR,
    "payment_type_counts": PAYMENT_TYPE_COUNTS,
    "payment_type_sessions": PAYMENT_TYPE_SESSIONS,
    "vendor_minute_counts": VENDOR_MINUTE_COUNTS,
    "location_window_counts": LOCATION_WINDOW_COUNTS,
    "dropoff_location_count_changelog": DROPOFF_LOCATION_COUNT_CHANGELOG,
    "route_by_amount": ROUTE_BY_AMOUNT,
    "land_test_events": LAND_TEST_EVENTS,
    "minute_hits_per_test_value": MINUTE_HITS_PER_TEST_VALUE,
    "land_green_trip_events": LAND_GREEN_TRIP_EVENTS,
    "pair_dropoff_sessions": PAIR_DROPOFF_SESSIONS,
    "resume_sessions_after_restart": PAIR_DROPOFF_SESSIONS,
    "longest_streaks": LONGEST_STREAKS,
    "dropoff_pickup_matches": DROPOFF_PICKUP_MATCHES,
}
