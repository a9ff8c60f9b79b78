"""Each batch query agrees with its reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from farebox.jobs import loading, reports, warehouse
from farebox.plans import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

JOBS = {
    "stage_green": warehouse.stage_green,
    "stage_yellow": warehouse.stage_yellow,
    "stage_fhv": warehouse.stage_fhv,
    "dim_zones": warehouse.dim_zones,
    "fact_trips": warehouse.fact_trips,
    "monthly_zone_revenue": warehouse.monthly_zone_revenue,
    "quarterly_revenue_yoy": warehouse.quarterly_revenue_yoy,
    "fare_percentiles": warehouse.fare_percentiles,
    "travel_time_p90": warehouse.travel_time_p90,
    "check_unique_tripid": warehouse.check_unique_tripid,
    "check_relationship_zones": warehouse.check_relationship_zones,
    "check_accepted_payment_types": warehouse.check_accepted_payment_types,
    "distance_bands": reports.distance_bands,
    "longest_distance_day": reports.longest_distance_day,
    "top_pickup_zones_on_day": reports.top_pickup_zones_on_day,
    "largest_tips_from_zone": reports.largest_tips_from_zone,
    "trips_on_day": reports.trips_on_day,
    "longest_duration_by_day": reports.longest_duration_by_day,
    "least_frequent_pickup_zones": reports.least_frequent_pickup_zones,
    "zero_fare_trips": reports.zero_fare_trips,
    "active_vendors_in_range": reports.active_vendors_in_range,
    "pickup_zone_counts": reports.pickup_zone_counts,
    "zone_names_per_borough": reports.zone_names_per_borough,
    "last_trip_rows": reports.last_trip_rows,
    "hvfhv_base_codes": reports.hvfhv_base_codes,
    "partition_stats": reports.partition_stats,
    "partition_by_pickup_day": reports.partition_by_pickup_day,
    "ingest_month_to_database": loading.ingest_month_to_database,
    "database_day_counts": loading.database_day_counts,
    "load_month": loading.load_month,
    "backfill_months": loading.backfill_months,
    "load_audit": loading.load_audit,
    "normalize_to_parquet": loading.normalize_to_parquet,
    "load_month_warehouse": loading.load_month_warehouse,
    "rewrite_month_files": loading.rewrite_month_files,
    "hvfhv_to_parquet": loading.hvfhv_to_parquet,
    "average_price_by_brand": reports.average_price_by_brand,
    "month_over_month_zone_revenue": warehouse.month_over_month_zone_revenue,
    "partial_record_share": reports.partial_record_share,
    "service_share_by_zone": warehouse.service_share_by_zone,
    "zone_week_profile": warehouse.zone_week_profile,
    "product_price_history": reports.product_price_history,
}

ORDERED = {"distance_bands", "quarterly_revenue_yoy", "least_frequent_pickup_zones",
           "top_pickup_zones_on_day", "partition_stats"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = JOBS[name](spark, folder)
    expected = rows_of_sql(duck(folder), reference_sql.ALL[name], df.columns)
    assert_same_rows(rows_of_spark(df), expected, ordered=name in ORDERED)


def test_every_reference_has_a_job():
    assert set(reference_sql.ALL) == set(JOBS)
