"""Trip reports: ad-hoc questions over raw trips and the zone lookup.

Reports that end in a per-zone answer aggregate the trips by zone *id*
first and join the 265-row lookup afterwards, so the large side is reduced
map-side (a hot pickup zone becomes one partial row per task) before any
join or shuffle by name.  Date filters are written as ranges on the raw
timestamp so that Parquet statistics can skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.operators import relational as R


def distance_bands(trips: DataFrame, first_day: str = "2019-10-01", end_day: str = "2019-11-01",
                   edges=(1, 3, 7, 10), pickup_col: str = "lpep_pickup_datetime",
                   distance_col: str = "trip_distance") -> DataFrame:
    """Trips picked up in [first_day, end_day) per distance band, in one pass.

    Bands are (-inf, e1], (e1, e2], ..., (e_last, inf); an edge belongs to
    the band it closes; a null distance is in no band.  Every band appears,
    with 0 when empty.
    """
    start = F.lit(first_day).cast("date").cast("timestamp_ntz")
    end = F.lit(end_day).cast("date").cast("timestamp_ntz")
    trips = trips.where((F.col(pickup_col) >= start) & (F.col(pickup_col) < end))
    d = F.col(distance_col)
    labels, conds = [], []
    labels.append(f"<={edges[0]}")
    conds.append(d <= edges[0])
    for lo, hi in zip(edges, edges[1:]):
        labels.append(f"({lo},{hi}]")
        conds.append((d > lo) & (d <= hi))
    labels.append(f">{edges[-1]}")
    conds.append(d > edges[-1])
    counts = trips.agg(*[F.count_if(c).alias(f"b{i}") for i, c in enumerate(conds)])
    stack_args = ", ".join(f"{i}, '{lab}', b{i}" for i, lab in enumerate(labels))
    return (counts.selectExpr(f"stack({len(labels)}, {stack_args}) as (position, band, trips)")
            .orderBy("position").select("band", F.col("trips").cast("bigint")))


def longest_distance_day(trips: DataFrame, pickup_col: str = "lpep_pickup_datetime") -> DataFrame:
    """The pickup day with the longest single trip; the earliest such day on ties."""
    per_day = (trips.where(F.col("trip_distance").isNotNull())
               .groupBy(F.to_date(pickup_col).alias("pickup_day"))
               .agg(F.max("trip_distance").alias("max_trip_distance")))
    return per_day.orderBy(F.col("max_trip_distance").desc(), F.col("pickup_day").asc()).limit(1)


def _zone_totals(by_id: DataFrame, zones: DataFrame, id_col: str, measure: str,
                 label: str) -> DataFrame:
    """Re-key per-id partial results by zone name ('Unknown' when unmatched)."""
    named = R.lookup_left(by_id, zones, id_col, "LocationID", "Zone", label)
    return named.groupBy(label).agg(F.sum(measure).alias(measure))


def top_pickup_zones_on_day(trips: DataFrame, zones: DataFrame, day: str = "2019-10-18",
                            pickup_col: str = "lpep_pickup_datetime") -> DataFrame:
    """Sum of total_amount per pickup zone name on one day, largest first."""
    by_id = (trips.where(C.day_range(pickup_col, day))
             .groupBy("PULocationID").agg(F.sum("total_amount").alias("total_price_ride")))
    named = _zone_totals(by_id, zones, "PULocationID", "total_price_ride", "pickup_zone")
    return named.select("pickup_zone", "total_price_ride") \
        .orderBy(F.col("total_price_ride").desc(), F.col("pickup_zone").asc())


def largest_tips_from_zone(trips: DataFrame, zones: DataFrame,
                           pickup_zone: str = "Millbrook North",
                           pickup_col: str = "lpep_pickup_datetime",
                           dropoff_col: str = "lpep_dropoff_datetime") -> DataFrame:
    """Trips from one named zone with both zone names, by tip descending (nulls last)."""
    roles = {
        "pu": ("PULocationID", {"Zone": "pickup_zone"}),
        "do": ("DOLocationID", {"Zone": "dropoff_zone"}),
    }
    start_ids = zones.where(F.col("Zone") == pickup_zone).select("LocationID")
    trips = trips.join(
        R.broadcast_if_small(start_ids.withColumnRenamed("LocationID", "PULocationID")),
        "PULocationID", "left_semi")
    named = R.join_roles(trips, zones, "LocationID", roles)
    return (named.where(F.col("pickup_zone") == pickup_zone)
            .select(pickup_col, dropoff_col, "tip_amount", "pickup_zone", "dropoff_zone")
            .orderBy(F.col("tip_amount").desc_nulls_last()))


def trips_on_day(trips: DataFrame, day: str = "2024-10-15",
                 pickup_col: str = "tpep_pickup_datetime",
                 dropoff_col: str = "tpep_dropoff_datetime") -> DataFrame:
    """Trips starting on ``day`` and, of those, the ones that also end on it."""
    started = trips.where(C.day_range(pickup_col, day))
    return started.agg(F.count(F.lit(1)).alias("trips_started"),
                       F.count_if(C.day_range(dropoff_col, day)).alias("trips_started_and_ended"))


def longest_duration_by_day(trips: DataFrame, pickup_col: str = "tpep_pickup_datetime",
                            dropoff_col: str = "tpep_dropoff_datetime") -> DataFrame:
    """Longest trip per pickup date in seconds and hours; longest first, then by date."""
    per_day = (trips.groupBy(F.to_date(pickup_col).alias("pickup_date"))
               .agg(F.max(C.trip_seconds(pickup_col, dropoff_col)).alias("max_duration_seconds")))
    return (per_day.withColumn("max_duration_hours",
                               F.col("max_duration_seconds").cast("double") / 3600.0)
            .select("pickup_date", F.col("max_duration_seconds").cast("bigint"),
                    "max_duration_hours")
            .orderBy(F.col("max_duration_hours").desc_nulls_last(), F.col("pickup_date").asc()))


def least_frequent_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone name, fewest first; zones without trips are absent."""
    by_id = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    named = _zone_totals(by_id, zones, "PULocationID", "trips", "pickup_zone")
    return (named.select("pickup_zone", F.col("trips").cast("bigint"))
            .orderBy(F.col("trips").asc(), F.col("pickup_zone").asc()))


def zero_fare_trips(trips: DataFrame, first_month: str = "2024-01", last_month: str = "2024-06",
                    pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips picked up in the month range whose fare is exactly zero."""
    return (trips.where(C.month_range(pickup_col, first_month, last_month)
                        & (F.col("fare_amount") == 0))
            .agg(F.count(F.lit(1)).alias("zero_fare_trips")))


def active_vendors_in_range(trips: DataFrame, first_day: str = "2024-03-01",
                            last_day: str = "2024-03-15",
                            dropoff_col: str = "tpep_dropoff_datetime") -> DataFrame:
    """Distinct vendors with a dropoff dated in [first_day, last_day]; null is a vendor too."""
    start = F.lit(first_day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz")
    d = F.col(dropoff_col)
    return trips.where((d >= start) & (d < end)).select("VendorID").distinct()


def pickup_zone_counts(trips: DataFrame) -> DataFrame:
    """Row count, non-null pickup ids and distinct pickup ids."""
    return trips.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count("PULocationID").alias("pickup_ids"),
                     F.count_distinct("PULocationID").alias("distinct_pickup_ids"))


def zone_names_per_borough(zones: DataFrame) -> DataFrame:
    """Per borough: number of zones and their names sorted and joined with '; '."""
    return zones.groupBy(F.col("Borough").alias("borough")).agg(
        F.count(F.lit(1)).alias("zone_count"),
        F.array_join(F.array_sort(F.collect_list("Zone")), "; ").alias("zone_names"))


def last_trip_rows(trips: DataFrame, pickup_col: str = "lpep_pickup_datetime") -> DataFrame:
    """Every row holding the latest pickup time, repeats included.

    The maximum is an uncorrelated scalar subquery: one global aggregate,
    then a filter that Parquet can push down.
    """
    latest = trips.agg(F.max(pickup_col).alias("_latest"))
    return trips.where(F.col(pickup_col) == latest.select("_latest").scalar())


def hvfhv_base_codes(trips: DataFrame, licence: str = "HV0003") -> DataFrame:
    """Coded base id, trip dates and zones of one licence's high-volume trips."""
    return trips.where(F.col("hvfhs_license_num") == licence).select(
        C.base_code("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID", "DOLocationID")


def partition_stats(partitioned: DataFrame, day_col: str = "pickup_date") -> DataFrame:
    """Rows per day partition as 'yyyyMMdd', largest first, then by id."""
    return (partitioned.groupBy(F.date_format(day_col, "yyyyMMdd").alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("total_rows"))
            .orderBy(F.col("total_rows").desc(), F.col("partition_id").asc()))


def apply_user_function(df: DataFrame, fn, return_type, cols: list[str],
                        name: str = "result", vectorized: bool = False) -> DataFrame:
    """Apply a user's Python function to ``cols`` and add its values as ``name``.

    With ``vectorized`` the function takes and returns pandas Series (a
    pandas UDF); otherwise it is called per row through Arrow batches.
    """
    from farebox.functions.python import portable
    fn = portable(fn)
    if vectorized:
        udf = F.pandas_udf(fn, return_type)
    else:
        udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def partial_record_share(trips: dict[str, DataFrame]) -> DataFrame:
    """Share of partial records per service and pickup month.

    A partial record lacks its passenger count and rate code (the monthly
    files leave both empty for such trips).  ``trips`` maps a service name
    to its raw trips; pickup time is the service's pickup column.
    """
    pickup = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
    frames = []
    for service, df in trips.items():
        partial = F.col("passenger_count").isNull() & F.col("RatecodeID").isNull()
        frames.append(df.groupBy(F.lit(service).alias("service"),
                                 F.date_format(pickup[service], "yyyy-MM").alias("year_month"))
                      .agg(F.count(F.lit(1)).alias("trips"),
                           F.count_if(partial).alias("partial_trips")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("partial_share", F.col("partial_trips") / F.col("trips"))
