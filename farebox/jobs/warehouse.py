"""Runnable warehouse jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the raw tables as ``{name}.parquet``.  Jobs that
materialize write under a fresh folder below the session's shared
checkpoint root (see :mod:`farebox.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.operators import layout
from farebox.operators import quality as Q
from farebox.operators import relational as R
from farebox.plans import demand
from farebox.plans import models as M
from farebox.session import work_dir
from farebox.sources.tables import read_table


def _raw(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def staged(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    """A staging model by name: stage_green, stage_yellow or stage_fhv."""
    if model == "stage_green":
        return M.stage_green(_raw(spark, tables_dir, "green_trips"))
    if model == "stage_yellow":
        return M.stage_yellow(_raw(spark, tables_dir, "yellow_trips"))
    if model == "stage_fhv":
        return M.stage_fhv(_raw(spark, tables_dir, "fhv_trips"))
    raise ValueError(f"unknown staging model {model!r}")


def stage_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged green trips (deduplicated, typed, with trip id)."""
    return staged(spark, tables_dir, "stage_green")


def stage_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged yellow trips, same shape as green."""
    return staged(spark, tables_dir, "stage_yellow")


def stage_fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged for-hire trips."""
    return staged(spark, tables_dir, "stage_fhv")


def staging_test_run(spark: SparkSession, tables_dir: str, model: str = "stage_green",
                     cap: int = 100) -> DataFrame:
    """A staging model in test-run mode: at most ``cap`` rows of its full output."""
    return staged(spark, tables_dir, model).limit(cap)


def dim_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone dimension."""
    return M.dim_zones(_raw(spark, tables_dir, "taxi_zones"))


def build_fact(spark: SparkSession, tables_dir: str, materialize_to: str | None = None) -> DataFrame:
    """fact_trips from the raw tables; written as a table when a path is given."""
    fact = M.fact_trips(stage_green(spark, tables_dir), stage_yellow(spark, tables_dir),
                        dim_zones(spark, tables_dir))
    return layout.materialize(fact, materialize_to) if materialize_to else fact


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_trips, materialized as a Parquet table and read back."""
    return build_fact(spark, tables_dir, f"{work_dir(spark, 'fact_trips')}/fact_trips")


def fhv_trips_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire fact, materialized as a Parquet table and read back."""
    fact = M.fhv_trips_fact(stage_fhv(spark, tables_dir), dim_zones(spark, tables_dir))
    return layout.materialize(fact, f"{work_dir(spark, 'fhv_trips_fact')}/fhv_trips_fact")


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly zone revenue mart, materialized as a table."""
    mart = M.monthly_zone_revenue(build_fact(spark, tables_dir))
    return layout.materialize(mart, f"{work_dir(spark, 'revenue')}/monthly_zone_revenue")


def quarterly_revenue_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly revenue against the year before (a view over the fact)."""
    # A range on the raw column reaches the trip files, which a year computed from it doesn't.
    fact = build_fact(spark, tables_dir).where(C.month_range("pickup_datetime", "2019-01", "2020-12"))
    return M.quarterly_revenue_yoy(fact, years=(2019, 2020))


def fare_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact fare percentiles per service for 2020-04 (a view over the fact)."""
    return M.fare_percentiles(build_fact(spark, tables_dir))


def approx_fare_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fare percentiles per service and month (bounded memory)."""
    return M.approx_fare_percentiles(build_fact(spark, tables_dir))


def travel_time_p90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire p90 travel time per route for 2019-11 from three zones."""
    fact = M.fhv_trips_fact(stage_fhv(spark, tables_dir), dim_zones(spark, tables_dir))
    return M.travel_time_p90(fact)


def service_share_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips per pickup zone and service, cabs and for-hire vehicles, with each service's share."""
    zones = dim_zones(spark, tables_dir)
    cabs = build_fact(spark, tables_dir)
    named = {"pickup": ("PULocationID", {"zone": "pickup_zone"}), "dropoff": ("DOLocationID", {})}
    return demand.service_share_by_zone({
        "Green": cabs.where("service_type = 'Green'"), "Yellow": cabs.where("service_type = 'Yellow'"),
        "FHV": M.fhv_trips_fact(stage_fhv(spark, tables_dir), zones),
        "HVFHV": R.join_roles(_raw(spark, tables_dir, "hvfhv_trips"), zones.where("borough <> 'Unknown'"), "locationid", named)})


def zone_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cab pickups and dropoffs per zone, weekday and hour in 2019-10."""
    return demand.zone_week_profile(build_fact(spark, tables_dir), _raw(spark, tables_dir, "taxi_zones"))


# --------------------------------------------------------------------------
# data tests and the full build
# --------------------------------------------------------------------------

def check_unique_tripid(spark: SparkSession, tables_dir: str, model: str = "stage_green") -> DataFrame:
    """Trip ids held by more than one row of a staged model."""
    return Q.check_unique(staged(spark, tables_dir, model), "tripid")


def check_not_null(spark: SparkSession, tables_dir: str, model: str = "stage_green",
                   column: str = "tripid") -> DataFrame:
    """Rows of a model whose column is null, as one count."""
    if model == "monthly_zone_revenue":
        df = M.monthly_zone_revenue(build_fact(spark, tables_dir))
    else:
        df = staged(spark, tables_dir, model)
    return Q.count_not_null_failures(df, column).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures")


def check_relationship_zones(spark: SparkSession, tables_dir: str, model: str = "stage_green",
                             column: str = "pickup_locationid") -> DataFrame:
    """Zone ids of a staged model missing from the raw zone lookup, with row counts."""
    return Q.check_relationship(staged(spark, tables_dir, model), column,
                                _raw(spark, tables_dir, "taxi_zones"), "LocationID")


def check_accepted_payment_types(spark: SparkSession, tables_dir: str,
                                 model: str = "stage_green",
                                 values=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Payment types outside the accepted list, with row counts."""
    return Q.check_accepted_values(staged(spark, tables_dir, model), "payment_type", values)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven declared data tests with failures and pass/warn/error status."""
    models = {"stage_green": stage_green(spark, tables_dir),
              "stage_yellow": stage_yellow(spark, tables_dir)}
    mart = M.monthly_zone_revenue(build_fact(spark, tables_dir))
    return M.quality_report(models, _raw(spark, tables_dir, "taxi_zones"), mart)


def model_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse in dependency order, run the data tests, report each relation.

    Tables are written under a fresh folder and later models read them back;
    views are registered as temporary views.  Every relation reports its row
    count, and ``build_failed`` is true when an error-severity test fails.
    """
    root = work_dir(spark, "model_build")
    built = []

    def table(name, df):
        out = layout.materialize(df, f"{root}/{name}")
        built.append((name, "table", out))
        return out

    def view(name, df):
        layout.keep_as_view(df, name)
        built.append((name, "view", df))
        return df

    seed = table("taxi_zones_seed", _raw(spark, tables_dir, "taxi_zones"))
    green = view("stage_green", M.stage_green(_raw(spark, tables_dir, "green_trips")))
    yellow = view("stage_yellow", M.stage_yellow(_raw(spark, tables_dir, "yellow_trips")))
    fhv = view("stage_fhv", M.stage_fhv(_raw(spark, tables_dir, "fhv_trips")))
    dim = table("dim_zones", M.dim_zones(seed))
    fact = table("fact_trips", M.fact_trips(green, yellow, dim))
    fhv_fact = table("fhv_trips_fact", M.fhv_trips_fact(fhv, dim))
    mart = table("monthly_zone_revenue", M.monthly_zone_revenue(fact))
    view("quarterly_revenue_yoy", M.quarterly_revenue_yoy(fact))
    view("fare_percentiles", M.fare_percentiles(fact))
    view("travel_time_p90", M.travel_time_p90(fhv_fact))

    tests = layout.materialize(
        M.quality_report({"stage_green": green, "stage_yellow": yellow}, seed, mart),
        f"{root}/_data_tests")
    failed = tests.where(F.col("status") == "error").limit(1).count() > 0

    counts = None
    for name, kind, df in built:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts.withColumn("build_failed", F.lit(failed))


def month_over_month_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly zone revenue against the previous month, per service."""
    return M.month_over_month_revenue(M.monthly_zone_revenue(build_fact(spark, tables_dir)))
