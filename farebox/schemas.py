"""Declared schemas of the trip services, topics and landed files.

Column names and order follow the monthly trip files each service publishes.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Yellow cab trips, 18 columns in file order.
YELLOW_COLUMNS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]

# Green cab trips, 20 columns in file order.
GREEN_COLUMNS = [
    ("VendorID", T.LongType()),
    ("lpep_pickup_datetime", T.TimestampNTZType()),
    ("lpep_dropoff_datetime", T.TimestampNTZType()),
    ("store_and_fwd_flag", T.StringType()),
    ("RatecodeID", T.LongType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("ehail_fee", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.LongType()),
    ("trip_type", T.LongType()),
    ("congestion_surcharge", T.DoubleType()),
]

FHV_COLUMNS = [
    ("dispatching_base_num", T.StringType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropOff_datetime", T.TimestampNTZType()),
    ("PUlocationID", T.LongType()),
    ("DOlocationID", T.LongType()),
    ("SR_Flag", T.LongType()),
    ("Affiliated_base_number", T.StringType()),
]

HVFHV_COLUMNS = [
    ("hvfhs_license_num", T.StringType()),
    ("dispatching_base_num", T.StringType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("SR_Flag", T.StringType()),
]

ZONE_COLUMNS = [
    ("LocationID", T.IntegerType()),
    ("Borough", T.StringType()),
    ("Zone", T.StringType()),
    ("service_zone", T.StringType()),
]

# Kafka's consumer record columns; topic folders store messages in this shape.
MESSAGE_COLUMNS = [
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", T.StringType()),
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("timestampType", T.IntegerType()),
]

CSV_LINE_COLUMNS = [
    ("file_name", T.StringType()),
    ("line_number", T.LongType()),
    ("line", T.StringType()),
]


def struct(columns) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


YELLOW_SCHEMA = struct(YELLOW_COLUMNS)
GREEN_SCHEMA = struct(GREEN_COLUMNS)
FHV_SCHEMA = struct(FHV_COLUMNS)
HVFHV_SCHEMA = struct(HVFHV_COLUMNS)
ZONE_SCHEMA = struct(ZONE_COLUMNS)
MESSAGE_SCHEMA = struct(MESSAGE_COLUMNS)
CSV_LINE_SCHEMA = struct(CSV_LINE_COLUMNS)

SERVICE_COLUMNS = {"yellow": YELLOW_COLUMNS, "green": GREEN_COLUMNS}

# Pickup and dropoff time columns of each cab service.
SERVICE_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

# Column of the staged trip models (staging, fact input), in output order.
STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount",
]

#: Exact money type used by the models: cents survive and sums stay exact.
MONEY = T.DecimalType(18, 4)
