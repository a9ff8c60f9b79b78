"""Runnable report jobs over the raw tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators import layout
from farebox.plans import prices
from farebox.plans import reports as P
from farebox.session import work_dir
from farebox.sources import feeds
from farebox.sources.tables import read_table


def distance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green pickups of 2019-10 in five distance bands."""
    return P.distance_bands(read_table(spark, tables_dir, "green_trips"))


def longest_distance_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup day holding the longest green trip."""
    return P.longest_distance_day(read_table(spark, tables_dir, "green_trips"))


def top_pickup_zones_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green revenue per pickup zone on 2019-10-18, largest first."""
    return P.top_pickup_zones_on_day(read_table(spark, tables_dir, "green_trips"),
                                     read_table(spark, tables_dir, "taxi_zones"))


def largest_tips_from_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips from 'Millbrook North' by tip, largest first."""
    return P.largest_tips_from_zone(read_table(spark, tables_dir, "green_trips"),
                                    read_table(spark, tables_dir, "taxi_zones"))


def trips_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips starting, and starting and ending, on 2024-10-15."""
    return P.trips_on_day(read_table(spark, tables_dir, "yellow_trips"))


def longest_duration_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest yellow trip per pickup date."""
    return P.longest_duration_by_day(read_table(spark, tables_dir, "yellow_trips"))


def least_frequent_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips per pickup zone name, fewest first."""
    return P.least_frequent_pickup_zones(read_table(spark, tables_dir, "yellow_trips"),
                                         read_table(spark, tables_dir, "taxi_zones"))


def zero_fare_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-fare yellow trips in 2024-01 .. 2024-06."""
    return P.zero_fare_trips(read_table(spark, tables_dir, "yellow_trips"))


def active_vendors_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors with yellow dropoffs between 2024-03-01 and 2024-03-15."""
    return P.active_vendors_in_range(read_table(spark, tables_dir, "yellow_trips"))


def pickup_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, pickup-id and distinct pickup-id counts of the yellow table."""
    return P.pickup_zone_counts(read_table(spark, tables_dir, "yellow_trips"))


def zone_names_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone names per borough, sorted and joined."""
    return P.zone_names_per_borough(read_table(spark, tables_dir, "taxi_zones"))


def last_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All green rows at the latest pickup time."""
    return P.last_trip_rows(read_table(spark, tables_dir, "green_trips"))


def hvfhv_base_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded base ids of HV0003 high-volume trips."""
    return P.hvfhv_base_codes(read_table(spark, tables_dir, "hvfhv_trips"))


def partition_by_pickup_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips rewritten partitioned by pickup date and clustered by vendor."""
    yellow = read_table(spark, tables_dir, "yellow_trips")
    dest = f"{work_dir(spark, 'yellow_by_day')}/yellow_by_day"
    out = layout.write_by_day(yellow, "tpep_pickup_datetime", dest, "pickup_date",
                              cluster_by=["VendorID"])
    return out.select(*yellow.columns, "pickup_date")


def partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per pickup-date partition of the day-partitioned yellow table."""
    return P.partition_stats(partition_by_pickup_day(spark, tables_dir))


def average_price_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean product price per brand from catalog pages.

    Keeps only brand and price of every product of every parseable page,
    writes them as a JSON file, and averages the exact decimal prices per
    brand, rounded half up to cents.
    """
    pages = read_table(spark, tables_dir, "product_feeds")
    records = feeds.explode_records(pages)
    kept = records.select(feeds.keep_field(F.col("record"), "brand", "N/A").alias("brand"),
                          feeds.keep_field(F.col("record"), "price", None).alias("price"))
    dest = f"{work_dir(spark, 'products')}/brand_price.json"
    kept.write.mode("overwrite").json(dest)
    schema = T.StructType([T.StructField("brand", T.StringType()),
                           T.StructField("price", T.StringType())])
    back = spark.read.schema(schema).json(dest)
    price = feeds.decimal_text(F.col("price"))
    return (back.groupBy("brand")
            .agg(F.round(F.avg(price), 2).cast("double").alias("avg_price"))
            .orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_last()))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price of every product in the catalog pages, with the time it was valid."""
    return prices.product_price_history(read_table(spark, tables_dir, "product_feeds"))


def apply_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's Python function applied to yellow trip columns.

    The example function gives the fare per mile, or null for trips without
    distance; it runs as a vectorized pandas UDF over every row.
    """
    def fare_per_mile(fare, distance):
        return (fare / distance).where(distance > 0)

    yellow = read_table(spark, tables_dir, "yellow_trips")
    return P.apply_user_function(yellow, fare_per_mile, T.DoubleType(),
                                 ["fare_amount", "trip_distance"], "fare_per_mile",
                                 vectorized=True)


def partial_record_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of partial records per cab service and pickup month."""
    return P.partial_record_share({"yellow": read_table(spark, tables_dir, "yellow_trips"),
                                   "green": read_table(spark, tables_dir, "green_trips")})


def late_message_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and arrival hour, the share of messages arriving behind the
    running maximum event time and the watermark delays that would keep them."""
    from farebox.streaming.lateness import late_message_share as lateness
    return lateness(read_table(spark, tables_dir, "broker_messages"))
