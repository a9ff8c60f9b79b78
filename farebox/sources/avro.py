"""Avro records: typed key/value ride records and schema evolution on read.

Writes use an explicit writer schema; reads may supply a newer reader
schema, which Avro resolves against the writer's: an added field with a
default is filled in, a renamed field is found through its aliases, and an
incompatible type change fails the read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: The Avro source's short name, and its class for sessions where the short
#: name is not registered.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _format(spark: SparkSession) -> str:
    try:
        spark.read.format(AVRO_FORMATS[0]).schema("x int").load(
            spark.conf.get("spark.sql.warehouse.dir", "/nonexistent") + "/__absent__")
    except AnalysisException as e:
        if "Failed to find data source" in str(e) or "DATA_SOURCE_NOT_FOUND" in str(e):
            return AVRO_FORMATS[1]
    except Exception:
        pass
    return AVRO_FORMATS[0]


def record_schema(name: str, fields: list[tuple[str, str]], namespace: str = "farebox") -> dict:
    """An Avro record schema from (field, Avro type) pairs; types may be unions."""
    return {"type": "record", "name": name, "namespace": namespace,
            "fields": [{"name": n, "type": t} for n, t in fields]}


def write_avro(df: DataFrame, path: str, schema: dict, mode: str = "overwrite") -> None:
    """Write ``df`` as Avro files with the given writer schema."""
    fmt = _format(df.sparkSession)
    df.write.format(fmt).mode(mode).option("avroSchema", json.dumps(schema)).save(path)


def read_avro(spark: SparkSession, path: str, reader_schema: dict | None = None) -> DataFrame:
    """Read Avro files, resolving them against ``reader_schema`` when given."""
    reader = spark.read.format(_format(spark))
    if reader_schema is not None:
        reader = reader.option("avroSchema", json.dumps(reader_schema))
    return reader.load(path)


def read_checked(spark: SparkSession, path: str, reader_schema: dict):
    """Read with a reader schema and verify it resolves: (rows, None) or (None, error).

    Resolution happens when records are decoded, so the rows are counted
    once to surface an incompatible schema before anything consumes them.
    """
    df = read_avro(spark, path, reader_schema)
    try:
        df.count()
    except Exception as e:
        return None, e
    return df, None


def split_complete(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every ``required`` column set, the rest for the quarantine)."""
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    return df.where(complete), df.where(~complete)


# Ride records: a key record holding the vendor, a value record with the
# ride's vendor, passengers, distance, payment type and amount, none nullable.
RIDE_KEY = record_schema("RideKey", [("vendor_id", "int")])
RIDE_VALUE = record_schema("RideValue", [
    ("vendor_id", "int"), ("passenger_count", "int"), ("trip_distance", "float"),
    ("payment_type", "int"), ("total_amount", "float")])
RIDE_MESSAGE = record_schema("RideMessage", [("key", RIDE_KEY), ("value", RIDE_VALUE)])
RIDE_VALUE_FIELDS = [f["name"] for f in RIDE_VALUE["fields"]]


def write_ride_records(rides: DataFrame, path: str, quarantine: str | None = None) -> DataFrame:
    """Write rides as typed Avro key and value records; rows with nulls go to the quarantine.

    ``rides`` has the value record's columns with Spark types int, int,
    float, int, float.  Returns the quarantined rows.
    """
    good, bad = split_complete(rides, RIDE_VALUE_FIELDS)
    records = good.select(F.struct(F.col("vendor_id")).alias("key"),
                          F.struct(*[F.col(c) for c in RIDE_VALUE_FIELDS]).alias("value"))
    write_avro(records, path, RIDE_MESSAGE)
    if quarantine:
        bad.write.mode("overwrite").parquet(quarantine)
    return bad


def read_ride_values(spark: SparkSession, path: str) -> DataFrame:
    """The value records of a ride record folder, as columns."""
    return read_avro(spark, path, RIDE_MESSAGE).select("value.*")


# Ride record versions: the base schema, a compatible newer reader (vendor
# renamed with an alias, an added nullable location), and an incompatible
# one (the vendor becomes an int).
RIDE_V1 = record_schema("RideRecord", [
    ("vendor_id", "string"), ("passenger_count", "int"), ("trip_distance", "double")])
RIDE_V2 = {"type": "record", "name": "RideRecord", "namespace": "farebox", "fields": [
    {"name": "vendorId", "type": "string", "aliases": ["vendor_id"]},
    {"name": "passenger_count", "type": "int"},
    {"name": "trip_distance", "type": "double"},
    {"name": "pu_location_id", "type": ["null", "long"], "default": None}]}
RIDE_V2_INCOMPATIBLE = {"type": "record", "name": "RideRecord", "namespace": "farebox",
                        "fields": [
                            {"name": "vendorId", "type": "int", "aliases": ["vendor_id"]},
                            {"name": "passenger_count", "type": "int"},
                            {"name": "trip_distance", "type": "double"}]}
