"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant computes one query's result directly from the raw tables,
registered as views under their table names.  The test suite runs them in
DuckDB and compares with the Spark plans; they are a second, independent
statement of the semantics, not a way of running the queries.
"""

_GREEN_REST = ("lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, "
               "DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, "
               "tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, "
               "payment_type, trip_type, congestion_surcharge")
_YELLOW_REST = ("tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
                "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
                "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
                "total_amount, congestion_surcharge")


def _nulls_first(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(","))


_PAYMENT = """CASE TRY_CAST(payment_type AS BIGINT) WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
    WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
    WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"""

STAGED_GREEN = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime
                               ORDER BY {_nulls_first(_GREEN_REST)}) AS rn
  FROM green_trips WHERE VendorID IS NOT NULL)
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
       CAST(VendorID AS BIGINT) AS vendorid, CAST(RatecodeID AS BIGINT) AS ratecodeid,
       CAST(PULocationID AS BIGINT) AS pickup_locationid,
       CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,4)) AS trip_distance, CAST(trip_type AS BIGINT) AS trip_type,
       CAST(fare_amount AS DECIMAL(18,4)) AS fare_amount, CAST(extra AS DECIMAL(18,4)) AS extra,
       CAST(mta_tax AS DECIMAL(18,4)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,4)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,4)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(18,4)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,4)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,4)) AS total_amount,
       COALESCE(CAST(payment_type AS BIGINT), 0) AS payment_type,
       {_PAYMENT} AS payment_type_description
FROM ranked WHERE rn = 1
"""

STAGED_YELLOW = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime
                               ORDER BY {_nulls_first(_YELLOW_REST)}) AS rn
  FROM yellow_trips WHERE VendorID IS NOT NULL)
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
       CAST(VendorID AS BIGINT) AS vendorid, CAST(RatecodeID AS BIGINT) AS ratecodeid,
       CAST(PULocationID AS BIGINT) AS pickup_locationid,
       CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,4)) AS trip_distance, CAST(1 AS BIGINT) AS trip_type,
       CAST(fare_amount AS DECIMAL(18,4)) AS fare_amount, CAST(extra AS DECIMAL(18,4)) AS extra,
       CAST(mta_tax AS DECIMAL(18,4)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,4)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,4)) AS tolls_amount, CAST(0 AS DECIMAL(18,4)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,4)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,4)) AS total_amount,
       COALESCE(CAST(payment_type AS BIGINT), 0) AS payment_type,
       {_PAYMENT} AS payment_type_description
FROM ranked WHERE rn = 1
"""

STAGED_FHV = """
SELECT dispatching_base_num, CAST(PUlocationID AS BIGINT) AS pickup_locationid,
       CAST(DOlocationID AS BIGINT) AS dropoff_locationid, pickup_datetime,
       dropOff_datetime AS dropoff_datetime, CAST(SR_Flag AS BIGINT) AS sr_flag,
       Affiliated_base_number AS affiliated_base_num
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

ZONE_DIMENSION = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

FACT_TRIPS = f"""
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM ({STAGED_GREEN})
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({STAGED_YELLOW})),
z AS (SELECT * FROM ({ZONE_DIMENSION}) WHERE borough <> 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid,
       p.borough AS pickup_borough, p.zone AS pickup_zone, t.dropoff_locationid,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime,
       CAST(year(t.pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(t.pickup_datetime) AS BIGINT) AS pickup_month,
       CAST(quarter(t.pickup_datetime) AS BIGINT) AS pickup_quarter,
       year(t.pickup_datetime) || '-Q' || quarter(t.pickup_datetime) AS pickup_quarter_year,
       t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type, t.fare_amount,
       t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee, t.improvement_surcharge,
       t.total_amount, t.payment_type, t.payment_type_description
FROM trips t JOIN z p ON t.pickup_locationid = p.locationid
             JOIN z d ON t.dropoff_locationid = d.locationid
"""

MONTHLY_ZONE_REVENUE = f"""
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DOUBLE) AS revenue_monthly_fare,
       CAST(sum(extra) AS DOUBLE) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DOUBLE) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DOUBLE) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DOUBLE) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DOUBLE) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DOUBLE) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DOUBLE) AS revenue_monthly_total_amount,
       count(tripid) AS total_monthly_trips,
       CAST(avg(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count,
       CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS}) GROUP BY 1, 2, 3
"""

QUARTERLY_REVENUE_YOY = f"""
WITH q AS (
  SELECT pickup_year, pickup_quarter, service_type, sum(total_amount) AS revenue
  FROM ({FACT_TRIPS}) WHERE pickup_year IN (2019, 2020) GROUP BY 1, 2, 3)
SELECT c.pickup_year, c.pickup_quarter, c.service_type,
       CAST(c.revenue AS DOUBLE) AS current_quarter_revenue,
       CAST(p.revenue AS DOUBLE) AS previous_quarter_revenue,
       CAST(c.revenue - p.revenue AS DOUBLE) AS revenue_growth,
       CASE WHEN p.revenue = 0 THEN NULL
            ELSE CAST(c.revenue - p.revenue AS DOUBLE) * 100 / CAST(p.revenue AS DOUBLE) END AS yoy_growth_percentage
FROM q c JOIN q p ON c.pickup_year = p.pickup_year + 1 AND c.pickup_quarter = p.pickup_quarter
                 AND c.service_type = p.service_type
ORDER BY 1, 2, 3
"""

FARE_PERCENTILES = f"""
SELECT service_type, '2020-04' AS year_month,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS p97,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS p95,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS p90
FROM ({FACT_TRIPS})
WHERE fare_amount > 0 AND trip_distance > 0
  AND lower(payment_type_description) IN ('cash', 'credit card')
  AND strftime(pickup_datetime, '%Y-%m') = '2020-04'
GROUP BY 1
"""

_FHV_FACT = f"""
WITH z AS (SELECT * FROM ({ZONE_DIMENSION}) WHERE borough <> 'Unknown')
SELECT f.*, CAST(year(f.pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(f.pickup_datetime) AS BIGINT) AS pickup_month,
       p.zone AS pickup_zone, d.zone AS dropoff_zone, p.borough AS pickup_borough,
       d.borough AS dropoff_borough
FROM ({STAGED_FHV}) f JOIN z p ON f.pickup_locationid = p.locationid
                      JOIN z d ON f.dropoff_locationid = d.locationid
"""

TRAVEL_TIME_P90 = f"""
WITH t AS (
  SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS trip_duration
  FROM ({_FHV_FACT})
  WHERE pickup_year = 2019 AND pickup_month = 11
    AND pickup_zone IN ('Saltmarsh Airfield', 'Gallery Row', 'Eastbank North')
    AND pickup_zone <> dropoff_zone),
g AS (
  SELECT pickup_year, pickup_month, pickup_locationid, dropoff_locationid, dropoff_zone,
         pickup_zone, quantile_cont(CAST(trip_duration AS DOUBLE), 0.9) AS p90
  FROM t GROUP BY 1, 2, 3, 4, 5, 6)
SELECT *, CAST(rank() OVER (PARTITION BY pickup_zone ORDER BY p90 DESC NULLS LAST) AS INTEGER) AS p90_rank
FROM g
"""

DISTANCE_BANDS = """
WITH t AS (SELECT trip_distance AS d FROM green_trips
           WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01'
             AND lpep_pickup_datetime < TIMESTAMP '2019-11-01')
SELECT band, trips FROM (
  SELECT 0 AS pos, '<=1' AS band, count_if(d <= 1) AS trips FROM t
  UNION ALL SELECT 1, '(1,3]', count_if(d > 1 AND d <= 3) FROM t
  UNION ALL SELECT 2, '(3,7]', count_if(d > 3 AND d <= 7) FROM t
  UNION ALL SELECT 3, '(7,10]', count_if(d > 7 AND d <= 10) FROM t
  UNION ALL SELECT 4, '>10', count_if(d > 10) FROM t) ORDER BY pos
"""

LONGEST_DISTANCE_DAY = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, max(trip_distance) AS max_trip_distance
FROM green_trips WHERE trip_distance IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 1
"""

TOP_PICKUP_ZONES_ON_DAY = """
SELECT COALESCE(z.Zone, 'Unknown') AS pickup_zone, sum(g.total_amount) AS total_price_ride
FROM green_trips g LEFT JOIN taxi_zones z ON g.PULocationID = z.LocationID
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2019-10-18'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC
"""

LARGEST_TIPS_FROM_ZONE = """
SELECT g.lpep_pickup_datetime, g.lpep_dropoff_datetime, g.tip_amount,
       p.Zone AS pickup_zone, d.Zone AS dropoff_zone
FROM green_trips g JOIN taxi_zones p ON g.PULocationID = p.LocationID
                   JOIN taxi_zones d ON g.DOLocationID = d.LocationID
WHERE p.Zone = 'Millbrook North'
ORDER BY g.tip_amount DESC NULLS LAST
"""

TRIPS_ON_DAY = """
SELECT count(*) AS trips_started,
       count_if(CAST(tpep_dropoff_datetime AS DATE) = DATE '2024-10-15') AS trips_started_and_ended
FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2024-10-15'
"""

LONGEST_DURATION_BY_DAY = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       max(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)) AS max_duration_seconds,
       max(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)) / 3600.0 AS max_duration_hours
FROM yellow_trips GROUP BY 1 ORDER BY 3 DESC, 1 ASC
"""

LEAST_FREQUENT_PICKUP_ZONES = """
SELECT COALESCE(z.Zone, 'Unknown') AS pickup_zone, count(*) AS trips
FROM yellow_trips y LEFT JOIN taxi_zones z ON y.PULocationID = z.LocationID
GROUP BY 1 ORDER BY 2 ASC, 1 ASC
"""

ZERO_FARE_TRIPS = """
SELECT count(*) AS zero_fare_trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-07-01'
  AND fare_amount = 0
"""

ACTIVE_VENDORS_IN_RANGE = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
"""

PICKUP_ZONE_COUNTS = """
SELECT count(*) AS total_rows, count(PULocationID) AS pickup_ids,
       count(DISTINCT PULocationID) AS distinct_pickup_ids
FROM yellow_trips
"""

ZONE_NAMES_PER_BOROUGH = """
SELECT Borough AS borough, count(*) AS zone_count,
       string_agg(Zone, '; ' ORDER BY Zone) AS zone_names
FROM taxi_zones GROUP BY 1
"""

LAST_TRIP_ROWS = """
SELECT * FROM green_trips
WHERE lpep_pickup_datetime = (SELECT max(lpep_pickup_datetime) FROM green_trips)
"""

HVFHV_BASE_CODES = """
WITH t AS (SELECT *, substr(dispatching_base_num, 2) AS rest FROM hvfhv_trips
           WHERE hvfhs_license_num = 'HV0003'),
n AS (SELECT *, CASE WHEN regexp_full_match(rest, '[0-9]+') THEN TRY_CAST(rest AS BIGINT) END AS num
      FROM t)
SELECT CASE WHEN num IS NULL THEN NULL
            ELSE (CASE WHEN num % 7 = 0 THEN 's/' WHEN num % 3 = 0 THEN 'a/' ELSE 'e/' END)
                 || lpad(lower(to_hex(num)), CAST(greatest(3, length(to_hex(num))) AS INTEGER), '0') END AS base_id,
       CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM n
"""

PARTITION_STATS = """
SELECT strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d') AS partition_id, count(*) AS total_rows
FROM yellow_trips GROUP BY 1 ORDER BY 2 DESC, 1 ASC
"""

CHECK_UNIQUE_TRIPID = f"""
SELECT tripid, count(*) AS n_records FROM ({STAGED_GREEN})
WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_RELATIONSHIP_ZONES = f"""
SELECT pickup_locationid AS location_id, count(*) AS failures FROM ({STAGED_GREEN}) s
WHERE pickup_locationid IS NOT NULL
  AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1
"""

CHECK_ACCEPTED_PAYMENT_TYPES = f"""
SELECT payment_type, count(*) AS n_records FROM ({STAGED_GREEN})
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1
"""

ALL = {
    "stage_green": STAGED_GREEN,
    "stage_yellow": STAGED_YELLOW,
    "stage_fhv": STAGED_FHV,
    "dim_zones": ZONE_DIMENSION,
    "fact_trips": FACT_TRIPS,
    "monthly_zone_revenue": MONTHLY_ZONE_REVENUE,
    "quarterly_revenue_yoy": QUARTERLY_REVENUE_YOY,
    "fare_percentiles": FARE_PERCENTILES,
    "travel_time_p90": TRAVEL_TIME_P90,
    "distance_bands": DISTANCE_BANDS,
    "longest_distance_day": LONGEST_DISTANCE_DAY,
    "top_pickup_zones_on_day": TOP_PICKUP_ZONES_ON_DAY,
    "largest_tips_from_zone": LARGEST_TIPS_FROM_ZONE,
    "trips_on_day": TRIPS_ON_DAY,
    "longest_duration_by_day": LONGEST_DURATION_BY_DAY,
    "least_frequent_pickup_zones": LEAST_FREQUENT_PICKUP_ZONES,
    "zero_fare_trips": ZERO_FARE_TRIPS,
    "active_vendors_in_range": ACTIVE_VENDORS_IN_RANGE,
    "pickup_zone_counts": PICKUP_ZONE_COUNTS,
    "zone_names_per_borough": ZONE_NAMES_PER_BOROUGH,
    "last_trip_rows": LAST_TRIP_ROWS,
    "hvfhv_base_codes": HVFHV_BASE_CODES,
    "partition_stats": PARTITION_STATS,
    "check_unique_tripid": CHECK_UNIQUE_TRIPID,
    "check_relationship_zones": CHECK_RELATIONSHIP_ZONES,
    "check_accepted_payment_types": CHECK_ACCEPTED_PAYMENT_TYPES,
}


# --------------------------------------------------------------------------
# landed CSV lines
# --------------------------------------------------------------------------

_YELLOW_KINDS = [
    ("VendorID", "int"), ("tpep_pickup_datetime", "ts"), ("tpep_dropoff_datetime", "ts"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "text"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"),
    ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("congestion_surcharge", "double")]
_GREEN_KINDS = [
    ("VendorID", "bigint"), ("lpep_pickup_datetime", "ts"), ("lpep_dropoff_datetime", "ts"),
    ("store_and_fwd_flag", "text"), ("RatecodeID", "bigint"), ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"), ("passenger_count", "bigint"), ("trip_distance", "double"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("ehail_fee", "double"),
    ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("payment_type", "bigint"), ("trip_type", "bigint"), ("congestion_surcharge", "double")]
_SQL_TYPE = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE"}


def _typed(i: int, kind: str) -> str:
    g = f"g[{i + 1}]"
    if kind == "text":
        return g
    if kind in _SQL_TYPE:
        if kind == "double":
            return (f"CASE WHEN regexp_full_match({g}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)"
                    f"([eE][+-]?[0-9]+)?') THEN TRY_CAST({g} AS DOUBLE) END")
        return (f"CASE WHEN regexp_full_match({g}, '[+-]?[0-9]+(\\.0*)?') "
                f"THEN TRY_CAST(regexp_replace({g}, '\\.0*$', '') AS {_SQL_TYPE[kind]}) END")
    return (f"CASE WHEN regexp_full_match({g}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_STRPTIME({g}, '%Y-%m-%d %H:%M:%S') END")


def parsed_lines(service: str, month_pattern: str, kinds, overrides=None) -> str:
    """Parsed data lines of a service's files whose month matches a regex.

    ``overrides`` change column kinds (e.g. ids kept as text).  Lines that
    do not parse are left out; ``file_month`` comes from the file name.
    """
    kinds = [(n, (overrides or {}).get(n, k)) for n, k in kinds]
    typed = ",\n       ".join(f"{_typed(i, k)} AS {n}" for i, (n, k) in enumerate(kinds))
    bad = " OR ".join(f"(g[{i + 1}] IS NOT NULL AND ({_typed(i, k)}) IS NULL)"
                      for i, (n, k) in enumerate(kinds) if k != "text")
    return f"""
SELECT file_name, line_number, regexp_extract(file_name, '_tripdata_([0-9]{{4}}-[0-9]{{2}})_', 1) AS file_month,
       {typed}
FROM (SELECT *, list_transform(string_split(line, ','), lambda x: NULLIF(trim(x), '')) AS g
      FROM trip_csv_lines
      WHERE regexp_full_match(file_name, '{service}_tripdata_{month_pattern}_.*\\.csv')
        AND line_number > 1)
WHERE len(g) >= {len(kinds)} AND NOT ({bad})
"""


_TEXT_IDS = {"VendorID": "text", "RatecodeID": "text", "PULocationID": "text",
             "DOLocationID": "text", "passenger_count": "int", "payment_type": "int",
             "trip_type": "int"}
_YELLOW_NAMES = ", ".join(n for n, _ in _YELLOW_KINDS)
_GREEN_NAMES = ", ".join(n for n, _ in _GREEN_KINDS)


def _db_fingerprint(pickup: str, dropoff: str) -> str:
    return (f"md5(coalesce(VendorID, '') || coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S'), '') "
            f"|| coalesce(strftime({dropoff}, '%Y-%m-%d %H:%M:%S'), '') || coalesce(PULocationID, '') "
            f"|| coalesce(DOLocationID, '') || coalesce(printf('%.2f', fare_amount), '') "
            f"|| coalesce(printf('%.2f', trip_distance), ''))")


INGEST_MONTH_TO_DATABASE = f"""
SELECT {_YELLOW_NAMES} FROM ({parsed_lines('yellow', '2021-01', _YELLOW_KINDS)})
"""

DATABASE_DAY_COUNTS = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, count(*) AS trips
FROM ({INGEST_MONTH_TO_DATABASE}) GROUP BY 1
"""

LOAD_MONTH = f"""
SELECT {_db_fingerprint('lpep_pickup_datetime', 'lpep_dropoff_datetime')} AS unique_row_id,
       file_name AS filename, {_GREEN_NAMES}
FROM ({parsed_lines('green', '2019-10', _GREEN_KINDS, _TEXT_IDS)})
"""


def _backfill(service: str, kinds, names, pickup, dropoff, months: str) -> str:
    return f"""
WITH s AS (
  SELECT {_db_fingerprint(pickup, dropoff)} AS unique_row_id, file_name AS filename,
         file_month, {names}
  FROM ({parsed_lines(service, months, kinds, _TEXT_IDS)}))
SELECT unique_row_id, filename, {names} FROM s
WHERE file_month = (SELECT min(file_month) FROM s s2 WHERE s2.unique_row_id = s.unique_row_id)
"""


BACKFILL_MONTHS = _backfill("yellow", _YELLOW_KINDS, _YELLOW_NAMES, "tpep_pickup_datetime",
                            "tpep_dropoff_datetime", "2020-[0-9]{2}")

LOAD_AUDIT = f"""
SELECT service, filename, count(*) AS rows FROM (
  SELECT 'yellow' AS service, filename FROM ({_backfill('yellow', _YELLOW_KINDS, _YELLOW_NAMES,
                                                        'tpep_pickup_datetime',
                                                        'tpep_dropoff_datetime',
                                                        '[0-9]{4}-[0-9]{2}')})
  UNION ALL
  SELECT 'green', filename FROM ({_backfill('green', _GREEN_KINDS, _GREEN_NAMES,
                                            'lpep_pickup_datetime', 'lpep_dropoff_datetime',
                                            '[0-9]{4}-[0-9]{2}')}))
WHERE filename LIKE '%2020_03%' GROUP BY 1, 2
"""

NORMALIZE_TO_PARQUET = f"""
SELECT file_month, {_YELLOW_NAMES}
FROM ({parsed_lines('yellow', '[0-9]{4}-[0-9]{2}', _YELLOW_KINDS)})
"""

LOAD_MONTH_WAREHOUSE = f"""
SELECT unhex(md5(coalesce(CAST(VendorID AS VARCHAR), '')
                 || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
                 || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
                 || coalesce(CAST(PULocationID AS VARCHAR), '')
                 || coalesce(CAST(DOLocationID AS VARCHAR), ''))) AS unique_row_id,
       file_name AS filename, {_YELLOW_NAMES}
FROM ({parsed_lines('yellow', '2019-01', _YELLOW_KINDS,
                    {'RatecodeID': 'int', 'payment_type': 'bigint'})})
"""

REWRITE_MONTH_FILES = """
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-10-01' AND tpep_pickup_datetime < TIMESTAMP '2024-11-01'
"""

HVFHV_TO_PARQUET = """
SELECT * FROM hvfhv_trips
WHERE pickup_datetime >= TIMESTAMP '2021-01-01' AND pickup_datetime < TIMESTAMP '2021-02-01'
"""

PARTITION_BY_PICKUP_DAY = """
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips
"""

ALL.update({
    "ingest_month_to_database": INGEST_MONTH_TO_DATABASE,
    "database_day_counts": DATABASE_DAY_COUNTS,
    "load_month": LOAD_MONTH,
    "backfill_months": BACKFILL_MONTHS,
    "load_audit": LOAD_AUDIT,
    "normalize_to_parquet": NORMALIZE_TO_PARQUET,
    "load_month_warehouse": LOAD_MONTH_WAREHOUSE,
    "rewrite_month_files": REWRITE_MONTH_FILES,
    "hvfhv_to_parquet": HVFHV_TO_PARQUET,
    "partition_by_pickup_day": PARTITION_BY_PICKUP_DAY,
})

AVERAGE_PRICE_BY_BRAND = """
WITH p AS (
  SELECT unnest(CAST(json_extract(body, '$.products') AS JSON[])) AS prod
  FROM product_feeds
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.products') = 'ARRAY'),
k AS (
  SELECT CASE WHEN NOT json_exists(prod, '$.brand') THEN 'N/A'
              WHEN json_type(prod, '$.brand') = 'NULL' THEN NULL
              ELSE json_extract_string(prod, '$.brand') END AS brand,
         CASE WHEN regexp_full_match(trim(json_extract_string(prod, '$.price')),
                                     '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(prod, '$.price')) AS DECIMAL(38,10)) END AS price
  FROM p WHERE json_type(prod) = 'OBJECT')
SELECT brand, CAST(round(avg(price), 2) AS DOUBLE) AS avg_price
FROM k GROUP BY brand ORDER BY avg_price DESC NULLS LAST, brand
"""

ALL["average_price_by_brand"] = AVERAGE_PRICE_BY_BRAND

MONTH_OVER_MONTH_ZONE_REVENUE = f"""
WITH m AS (
  SELECT revenue_zone, service_type, revenue_month,
         year(revenue_month) * 12 + month(revenue_month) AS month_index,
         revenue_monthly_total_amount AS revenue
  FROM ({MONTHLY_ZONE_REVENUE}))
SELECT c.revenue_zone, c.service_type, c.revenue_month, c.revenue,
       p.revenue AS previous_month_revenue, c.revenue - p.revenue AS revenue_change,
       CASE WHEN p.revenue <> 0 THEN (c.revenue - p.revenue) * 100 / p.revenue END AS change_percentage
FROM m c JOIN m p ON c.month_index = p.month_index + 1 AND c.revenue_zone = p.revenue_zone
                 AND c.service_type = p.service_type
"""

PARTIAL_RECORD_SHARE = """
SELECT service, year_month, count(*) AS trips,
       count_if(passenger_count IS NULL AND RatecodeID IS NULL) AS partial_trips,
       count_if(passenger_count IS NULL AND RatecodeID IS NULL) / count(*) AS partial_share
FROM (SELECT 'yellow' AS service, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
             passenger_count, RatecodeID FROM yellow_trips
      UNION ALL
      SELECT 'green', strftime(lpep_pickup_datetime, '%Y-%m'), passenger_count, RatecodeID
      FROM green_trips)
GROUP BY 1, 2
"""

ALL["month_over_month_zone_revenue"] = MONTH_OVER_MONTH_ZONE_REVENUE
ALL["partial_record_share"] = PARTIAL_RECORD_SHARE

SERVICE_SHARE_BY_ZONE = f"""
WITH z AS (SELECT * FROM taxi_zones WHERE Borough <> 'Unknown'),
t AS (
  SELECT pickup_zone, pickup_datetime, service_type FROM ({FACT_TRIPS})
  UNION ALL SELECT pickup_zone, pickup_datetime, 'FHV' FROM ({_FHV_FACT})
  UNION ALL SELECT p.Zone, h.pickup_datetime, 'HVFHV'
  FROM hvfhv_trips h JOIN z p ON h.PULocationID = p.LocationID JOIN z d ON h.DOLocationID = d.LocationID),
c AS (
  SELECT pickup_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS trip_month, service_type, count(*) AS trips
  FROM t GROUP BY ALL)
SELECT *, CAST(sum(trips) OVER w AS BIGINT) AS zone_trips, trips / sum(trips) OVER w AS share
FROM c WINDOW w AS (PARTITION BY pickup_zone, trip_month)
"""

ZONE_WEEK_PROFILE = f"""
WITH f AS MATERIALIZED (SELECT * FROM ({FACT_TRIPS})),
days AS (
  SELECT isodow(d) AS weekday, count(*) AS n
  FROM (SELECT unnest(generate_series(DATE '2019-10-01', DATE '2019-10-31', INTERVAL 1 DAY)) AS d) GROUP BY 1),
p AS (
  SELECT pickup_locationid AS id, isodow(pickup_datetime) AS weekday, hour(pickup_datetime) AS hour, count(*) AS n
  FROM f WHERE pickup_datetime >= '2019-10-01' AND pickup_datetime < '2019-11-01' GROUP BY ALL),
d AS (
  SELECT dropoff_locationid AS id, isodow(dropoff_datetime) AS weekday, hour(dropoff_datetime) AS hour, count(*) AS n
  FROM f WHERE dropoff_datetime >= '2019-10-01' AND dropoff_datetime < '2019-11-01' GROUP BY ALL)
SELECT CAST(z.LocationID AS BIGINT) AS location_id, z.Zone AS zone, days.weekday, h.hour,
       coalesce(p.n, 0) / days.n AS mean_pickups, coalesce(d.n, 0) / days.n AS mean_dropoffs,
       coalesce(d.n, 0) / days.n - coalesce(p.n, 0) / days.n AS net_arrivals
FROM taxi_zones z CROSS JOIN days CROSS JOIN (SELECT unnest(range(24)) AS hour) h
LEFT JOIN p ON p.id = z.LocationID AND p.weekday = days.weekday AND p.hour = h.hour
LEFT JOIN d ON d.id = z.LocationID AND d.weekday = days.weekday AND d.hour = h.hour
WHERE z.Borough <> 'Unknown'
"""

PRODUCT_PRICE_HISTORY = """
WITH pages AS (
  SELECT doc_id, fetched_at, CAST(json_extract(body, '$.products') AS JSON[]) AS products
  FROM product_feeds
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.products') = 'ARRAY'),
p AS (
  SELECT doc_id, fetched_at, unnest(products) AS prod, generate_subscripts(products, 1) AS position FROM pages),
k AS (
  SELECT doc_id, fetched_at, position, TRY_CAST(json_extract_string(prod, '$.id') AS BIGINT) AS product_id,
         TRY_CAST(trim(json_extract_string(prod, '$.price')) AS DECIMAL(38,10)) AS price
  FROM p WHERE json_type(prod) = 'OBJECT'),
s AS (
  SELECT product_id, fetched_at, price FROM k WHERE product_id IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, fetched_at ORDER BY doc_id DESC, position DESC) = 1),
r AS (
  SELECT * FROM s
  QUALIFY lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at) IS DISTINCT FROM price)
SELECT product_id, CAST(price AS DOUBLE) AS price, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at) AS valid_to
FROM r
"""

ALL["service_share_by_zone"] = SERVICE_SHARE_BY_ZONE
ALL["zone_week_profile"] = ZONE_WEEK_PROFILE
ALL["product_price_history"] = PRODUCT_PRICE_HISTORY
