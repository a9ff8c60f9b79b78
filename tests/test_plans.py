"""Physical plans keep the intended shape: pushdown, pruning, broadcast, partial aggregation."""

from __future__ import annotations

from farebox.jobs import reports, warehouse
from farebox.plans import models as M
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_fact_joins_broadcast_zones_and_stay_in_the_jvm(spark):
    fact = warehouse.build_fact(spark, data_dir())
    plan = plan_of(fact)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_revenue_aggregates_partially_before_the_shuffle(spark):
    mart = M.monthly_zone_revenue(warehouse.build_fact(spark, data_dir()))
    plan = plan_of(mart)
    assert "partial_sum" in plan and "partial_count" in plan


def test_range_filters_and_columns_reach_the_scan(spark):
    text = formatted(reports.zero_fare_trips(spark, data_dir()))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in text
    assert "EqualTo(fare_amount,0.0)" in text
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,fare_amount:double>" in text


def test_per_zone_report_aggregates_by_id_before_the_lookup(spark):
    plan = plan_of(reports.least_frequent_pickup_zones(spark, data_dir()))
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_count" in plan[join_at:]
    assert "EvalPython" not in plan


def test_user_function_is_the_only_python_step(spark):
    plan = plan_of(reports.apply_user_function(spark, data_dir()))
    assert "ArrowEvalPython" in plan
