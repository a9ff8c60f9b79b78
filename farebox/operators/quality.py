"""Declarative data tests: each returns the failing rows or values of a model.

A test passes when its result is empty (or its failure count is zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.relational import broadcast_if_small


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` held by two or more rows, with their row count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def count_not_null_failures(df: DataFrame, col: str) -> DataFrame:
    """One row: the number of rows whose ``col`` is null."""
    return df.agg(F.count_if(F.col(col).isNull()).alias("failures"))


def check_relationship(df: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``col`` missing from ``parent[key]``, with row counts.

    The child is aggregated by value first, so only one row per distinct
    id meets the (broadcast, size-checked) parent.
    """
    per_value = (df.where(F.col(col).isNotNull()).groupBy(col)
                 .agg(F.count(F.lit(1)).alias("failures")))
    keys = broadcast_if_small(parent.select(F.col(key).cast("bigint").alias("_key")).distinct())
    return (per_value.join(keys, per_value[col].cast("bigint") == keys["_key"], "left_anti")
            .select(F.col(col).cast("bigint").alias("location_id"), "failures"))


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Distinct non-null values of ``col`` outside ``values``, with row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records")))
