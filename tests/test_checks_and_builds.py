"""Data tests, the full build, the capped staging run and approximate percentiles."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from farebox.jobs import reports, warehouse
from farebox.operators import layout
from farebox.plans import reference_sql
from farebox.sources.tables import read_table
from tests.conftest import data_dir, duck


def test_quality_report_agrees_with_the_individual_checks(spark):
    d = data_dir()
    report = {r["test_name"]: r for r in warehouse.quality_report(spark, d).collect()}
    assert len(report) == 11
    for model, name in [("stage_green", "stg_green_tripdata"), ("stage_yellow", "stg_yellow_tripdata")]:
        unique = warehouse.check_unique_tripid(spark, d, model).count()
        assert report[f"unique_{name}_tripid"]["failures"] == unique
        for col in ("pickup_locationid", "dropoff_locationid"):
            rel = warehouse.check_relationship_zones(spark, d, model, col) \
                .agg(F.coalesce(F.sum("failures"), F.lit(0))).first()[0]
            assert report[f"relationships_{name}_{col}"]["failures"] == rel
        accepted = warehouse.check_accepted_payment_types(spark, d, model).count()
        assert report[f"accepted_values_{name}_payment_type"]["failures"] == accepted
        nulls = warehouse.check_not_null(spark, d, model).first()["failures"]
        assert report[f"not_null_{name}_tripid"]["failures"] == nulls
    for r in report.values():
        assert r["status"] == ("pass" if r["failures"] == 0 else r["severity"])
    assert report["relationships_stg_green_tripdata_dropoff_locationid"]["severity"] == "error"


def test_model_build_counts_match_reference_sql(spark):
    d = data_dir()
    built = {r["relation"]: r for r in warehouse.model_build(spark, d).collect()}
    con = duck(d)
    for name in ["stage_green", "stage_yellow", "stage_fhv", "dim_zones", "fact_trips",
                 "monthly_zone_revenue", "quarterly_revenue_yoy", "fare_percentiles",
                 "travel_time_p90"]:
        n = con.execute(f"SELECT count(*) FROM ({reference_sql.ALL[name]})").fetchone()[0]
        assert built[name]["row_count"] == n, name
    assert built["taxi_zones_seed"]["row_count"] == 265
    kinds = {k: v["kind"] for k, v in built.items()}
    assert kinds["stage_green"] == "view" and kinds["travel_time_p90"] == "view"
    assert kinds["fact_trips"] == "table" and kinds["taxi_zones_seed"] == "table"
    failed = {r["build_failed"] for r in built.values()}
    errors = warehouse.quality_report(spark, d).where("status = 'error'").count()
    assert failed == {errors > 0}


def test_staging_test_run_caps_rows_of_the_full_model(spark):
    d = data_dir()
    capped = warehouse.staging_test_run(spark, d, "stage_yellow", 100)
    full = warehouse.stage_yellow(spark, d)
    assert capped.count() == 100
    assert capped.exceptAll(full).count() == 0
    assert capped.distinct().count() == 100


def test_approximate_percentiles_are_within_the_stated_rank_error(spark):
    d = data_dir()
    approx = warehouse.approx_fare_percentiles(spark, d).collect()
    fact = warehouse.build_fact(spark, d)
    paid = (fact.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                       & F.lower("payment_type_description").isin("cash", "credit card"))
            .select("service_type", F.date_format("pickup_datetime", "yyyy-MM").alias("ym"),
                    F.col("fare_amount").cast("double").alias("fare")))
    groups = {}
    for r in paid.collect():
        groups.setdefault((r["service_type"], r["ym"]), []).append(r["fare"])
    assert {(r["service_type"], r["year_month"]) for r in approx} == set(groups)
    for r in approx:
        fares = sorted(groups[(r["service_type"], r["year_month"])])
        n = len(fares)
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p95", 0.95), ("p97", 0.97)]:
            value = r[name]
            positions = [i + 1 for i, f in enumerate(fares) if f == value]
            target = math.ceil(p * n)
            assert positions, (r, name)
            assert min(abs(pos - target) for pos in positions) <= 0.01 * n, (r, name)


def test_pickup_counts_same_on_files_and_materialized_copy(spark, tmp_path):
    d = data_dir()
    yellow = read_table(spark, d, "yellow_trips")
    copy = layout.materialize(yellow, str(tmp_path / "yellow_copy"))
    from farebox.plans.reports import pickup_zone_counts
    assert pickup_zone_counts(copy).collect() == reports.pickup_zone_counts(spark, d).collect()
