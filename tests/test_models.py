"""Warehouse models on small hand-built trips (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import quality as Q
from farebox.plans import models as M
from farebox.schemas import GREEN_SCHEMA, YELLOW_SCHEMA, ZONE_SCHEMA

T0 = dt.datetime(2020, 4, 1, 8, 0, 0)


def green_row(vendor=2, pickup=T0, dropoff=None, pu=1, do=2, fare=10.0, distance=1.0,
              payment=1, passengers=1, ehail=None):
    dropoff = dropoff or pickup + dt.timedelta(minutes=10)
    return (vendor, pickup, dropoff, "N", 1, pu, do, passengers, distance, fare, 0.5, 0.5,
            1.0, 0.0, ehail, 0.3, fare + 2.3, payment, 1, 0.0)


def zones(spark):
    rows = [(1, "Alder", "Alpha Park", "Boro Zone"), (2, "Alder", "Beta Row", "Yellow Zone"),
            (3, "Birch", "Beta Row", "Boro Zone"), (4, "Unknown", "NV", "N/A")]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def test_stage_drops_null_vendor_keeps_first_of_repeated_key(spark):
    rows = [green_row(vendor=None),
            green_row(dropoff=T0 + dt.timedelta(minutes=30)),
            green_row(dropoff=T0 + dt.timedelta(minutes=5)),
            green_row(dropoff=T0 + dt.timedelta(minutes=5)),
            green_row(pickup=T0 + dt.timedelta(hours=1), payment=None)]
    staged = M.stage_green(spark.createDataFrame(rows, GREEN_SCHEMA))
    out = {r["pickup_datetime"]: r for r in staged.collect()}
    assert len(out) == 2
    assert out[T0]["dropoff_datetime"] == T0 + dt.timedelta(minutes=5)
    late = out[T0 + dt.timedelta(hours=1)]
    assert late["payment_type"] == 0 and late["payment_type_description"] == "EMPTY"
    assert staged.columns[0] == "tripid" and len(staged.columns) == 21


def test_stage_first_survivor_orders_nulls_first(spark):
    with_time = green_row(dropoff=T0 + dt.timedelta(minutes=5))
    without_time = with_time[:2] + (None,) + with_time[3:]
    df = spark.createDataFrame([with_time, without_time], GREEN_SCHEMA)
    staged = M.stage_green(df).collect()
    assert len(staged) == 1 and staged[0]["dropoff_datetime"] is None


def test_stage_yellow_sets_trip_type_and_ehail(spark):
    row = (1, T0, T0 + dt.timedelta(minutes=3), 1, 0.5, 1, "N", 1, 2, None, 5.0, 0.0, 0.5, 0.0,
           0.0, 0.3, 5.8, 2.5)
    staged = M.stage_yellow(spark.createDataFrame([row], YELLOW_SCHEMA)).first()
    assert staged["trip_type"] == 1 and float(staged["ehail_fee"]) == 0.0
    assert staged["payment_type"] == 0


def test_fact_drops_unknown_and_orphan_zones_but_relationship_flags_only_orphan(spark):
    green = M.stage_green(spark.createDataFrame(
        [green_row(pu=1, do=2), green_row(pickup=T0 + dt.timedelta(1), pu=4, do=2),
         green_row(pickup=T0 + dt.timedelta(2), pu=99, do=2),
         green_row(pickup=T0 + dt.timedelta(3), pu=None, do=2)], GREEN_SCHEMA))
    yellow = M.stage_yellow(spark.createDataFrame([], YELLOW_SCHEMA))
    fact = M.fact_trips(green, yellow, M.dim_zones(zones(spark)))
    assert [r["pickup_locationid"] for r in fact.collect()] == [1]
    assert fact.first()["pickup_quarter_year"] == "2020-Q2"
    orphans = Q.check_relationship(green, "pickup_locationid", zones(spark), "LocationID").collect()
    assert [(r["location_id"], r["failures"]) for r in orphans] == [(99, 1)]


def test_dim_zones_renames_boro(spark):
    out = {r["locationid"]: r["service_zone"] for r in M.dim_zones(zones(spark)).collect()}
    assert out == {1: "Green Zone", 2: "Yellow Zone", 3: "Green Zone", 4: "N/A"}


def test_monthly_revenue_merges_ids_sharing_a_name_and_keeps_null_sums(spark):
    green = M.stage_green(spark.createDataFrame(
        [green_row(pu=2, do=1, fare=10.0), green_row(pickup=T0 + dt.timedelta(1), pu=3, do=1,
                                                     fare=20.0)], GREEN_SCHEMA))
    yellow = M.stage_yellow(spark.createDataFrame([], YELLOW_SCHEMA))
    fact = M.fact_trips(green, yellow, M.dim_zones(zones(spark)))
    mart = M.monthly_zone_revenue(fact).collect()
    assert len(mart) == 1
    r = mart[0]
    assert r["revenue_zone"] == "Beta Row" and r["revenue_monthly_fare"] == 30.0
    assert r["revenue_monthly_ehail_fee"] is None and r["total_monthly_trips"] == 2
    assert r["revenue_month"] == dt.datetime(2020, 4, 1)


def test_yoy_needs_prior_year_and_guards_zero(spark):
    def fact_row(year, quarter, service, amount):
        return (year, quarter, service, amount)
    fact = spark.createDataFrame(
        [fact_row(2019, 1, "Green", 0.0), fact_row(2020, 1, "Green", 50.0),
         fact_row(2020, 2, "Green", 10.0), fact_row(2019, 1, "Yellow", 100.0),
         fact_row(2020, 1, "Yellow", 150.0)],
        "pickup_year bigint, pickup_quarter bigint, service_type string, total_amount double") \
        .withColumn("total_amount", F.col("total_amount").cast("decimal(18,4)"))
    out = {(r["pickup_quarter"], r["service_type"]): r
           for r in M.quarterly_revenue_yoy(fact).collect()}
    assert set(out) == {(1, "Green"), (1, "Yellow")}
    assert out[(1, "Green")]["yoy_growth_percentage"] is None
    assert out[(1, "Yellow")]["yoy_growth_percentage"] == pytest.approx(50.0)


def test_continuous_percentile_interpolates(spark):
    base = [green_row(pickup=T0 + dt.timedelta(minutes=i), fare=float(f), distance=1.0)
            for i, f in enumerate([1, 2, 3, 4])]
    green = M.stage_green(spark.createDataFrame(base, GREEN_SCHEMA))
    fact = M.fact_trips(green, M.stage_yellow(spark.createDataFrame([], YELLOW_SCHEMA)),
                        M.dim_zones(zones(spark)))
    out = M.fare_percentiles(fact, "2020-04", (0.9,)).first()
    assert out["p90"] == pytest.approx(3.7)


def test_travel_time_keeps_ids_with_one_name_apart(spark):
    rows = [("B1", 1, 2, dt.datetime(2019, 11, 1, 8), dt.datetime(2019, 11, 1, 8, 10), None, None),
            ("B1", 1, 3, dt.datetime(2019, 11, 1, 9), dt.datetime(2019, 11, 1, 9, 20), None, None),
            ("B1", 1, 3, dt.datetime(2019, 11, 1, 9), None, None, None)]
    fhv = spark.createDataFrame(rows, "dispatching_base_num string, PUlocationID bigint, "
                                      "DOlocationID bigint, pickup_datetime timestamp_ntz, "
                                      "dropOff_datetime timestamp_ntz, SR_Flag bigint, "
                                      "Affiliated_base_number string")
    fact = M.fhv_trips_fact(M.stage_fhv(fhv), M.dim_zones(zones(spark)))
    out = M.travel_time_p90(fact, 2019, 11, ("Alpha Park",)).collect()
    got = sorted((r["dropoff_locationid"], r["p90"], r["p90_rank"]) for r in out)
    assert got == [(2, 600.0, 2), (3, 1200.0, 1)]
