"""Where trips begin and end: shares of the services and a typical week per zone."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.operators import relational as R


def service_share_by_zone(services: dict[str, DataFrame]) -> DataFrame:
    """Trips per pickup zone name, month and service, with the service's share of them.

    ``services`` maps a service to its trips (``pickup_zone``, ``pickup_datetime``).
    Each service is counted on its own, so only counts are shuffled by zone.
    """
    counts = R.union_tagged({
        service: trips.groupBy("pickup_zone", C.month_start("pickup_datetime").alias("trip_month")).agg(
            F.count(F.lit(1)).alias("trips")) for service, trips in services.items()}, "service_type")
    zone_trips = F.sum("trips").over(Window.partitionBy("pickup_zone", "trip_month"))
    return (counts.withColumn("zone_trips", zone_trips)
            .select("pickup_zone", "trip_month", "service_type", "trips", "zone_trips",
                    (F.col("trips") / F.col("zone_trips")).alias("share")))


def zone_week_profile(fact: DataFrame, zones: DataFrame, month: str = "2019-10") -> DataFrame:
    """Mean pickups and dropoffs per zone, weekday (1: Monday) and hour of one month ('yyyy-MM').

    Each end of a trip counts by its own time.  All 168 hours of a week appear
    for every zone with a known borough; an hour without trips counts as 0.
    """
    year, number = map(int, month.split("-"))
    first, n_days = calendar.monthrange(year, number)
    days = [sum((first + day) % 7 == weekday for day in range(n_days)) for weekday in range(7)]

    ends = fact.select(F.inline(F.array(*[
        F.struct(F.col(f"{end}_locationid").alias("location_id"), F.col(f"{end}_datetime").alias("time"),
                 F.lit(end).alias("end")) for end in ("pickup", "dropoff")]))).where(C.month_range("time", month))
    counts = (ends.groupBy("location_id", (F.weekday("time") + 1).alias("weekday"), F.hour("time").alias("hour"))
              .agg(F.count_if(F.col("end") == "pickup").alias("pickups"),
                   F.count_if(F.col("end") == "dropoff").alias("dropoffs")))
    week = (zones.where("Borough <> 'Unknown'")
            .select(F.col("LocationID").cast("bigint").alias("location_id"), F.col("Zone").alias("zone"),
                    F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    n = F.element_at(F.array(*map(F.lit, days)), F.col("weekday"))
    means = week.join(counts, ["location_id", "weekday", "hour"], "left").select(
        "location_id", "zone", "weekday", "hour",
        (F.coalesce("pickups", F.lit(0)) / n).alias("mean_pickups"),
        (F.coalesce("dropoffs", F.lit(0)) / n).alias("mean_dropoffs"))
    return means.withColumn("net_arrivals", F.col("mean_dropoffs") - F.col("mean_pickups"))
