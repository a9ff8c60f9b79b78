"""Relational building blocks: deduplication, dimension joins, unions, set logic.

All operators are compositions of DataFrame primitives.  The choices that
matter at scale:

* first-row-per-key is a grouped ``min`` of a struct, so a hot key is
  reduced map-side before the shuffle instead of being sorted in one task;
* a dimension is broadcast only after its row count is checked against a
  bound, otherwise the join is left to the planner (sort-merge, AQE skew
  handling);
* joins of a large fact to a small dimension pre-aggregate the fact first
  whenever only aggregates are needed (see the report plans).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest dimension (in rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The bound is checked with a bounded ``limit`` count, so the check costs
    at most ``max_rows + 1`` rows however large the input turns out to be.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def first_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` ascending, nulls first.

    Implemented as ``min(struct(order_by..., rest...))`` per key: Spark
    orders structs field by field with nulls first, and the aggregate is
    computed partially before the shuffle, so even a key holding a large
    share of all rows never lands whole in one task.  Exact repeats give the
    same survivor.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_first")
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + rest]) \
        .select(*df.columns)


def rank_within(df: DataFrame, partition_by: list[str], order_by: list[Column],
                name: str = "rank") -> DataFrame:
    """Rank rows within each partition, with gaps after ties."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*partition_by).orderBy(*order_by)))


def union_tagged(frames: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """UNION ALL of frames, each tagged with its name in ``tag_col``."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def join_roles(fact: DataFrame, dim: DataFrame, key: str,
               roles: dict[str, tuple[str, dict[str, str]]],
               how: str = "inner") -> DataFrame:
    """Join one dimension several times, once per role.

    ``roles`` maps a role name to (fact column, {dim column: output name}).
    The dimension is broadcast after a size check.
    """
    small = broadcast_if_small(dim)
    out = fact
    for role, (fact_col, names) in roles.items():
        d = small.select(F.col(key).alias(f"_{role}_key"),
                         *[F.col(c).alias(n) for c, n in names.items()])
        out = out.join(d, out[fact_col] == d[f"_{role}_key"], how).drop(f"_{role}_key")
    return out


def lookup_left(fact: DataFrame, dim: DataFrame, fact_col: str, key: str,
                label: str, alias: str, default: str = "Unknown") -> DataFrame:
    """Left join a label; an unmatched key or a null label becomes ``default``."""
    d = broadcast_if_small(dim).select(F.col(key).alias("_lk"), F.col(label).alias("_lv"))
    return (fact.join(d, fact[fact_col] == d["_lk"], "left")
            .withColumn(alias, F.coalesce(F.col("_lv"), F.lit(default)))
            .drop("_lk", "_lv"))


def join_prior_period(df: DataFrame, keys: list[str], period: str, value: str,
                      offset: int = 1) -> DataFrame:
    """Attach the value of the same keys ``offset`` periods earlier.

    An inner self-join on ``period = previous.period + offset``: rows whose
    predecessor is missing drop out (a bare ``lag`` would pair a year with
    the wrong one when a year is missing).
    """
    prev = df.select(*[F.col(k).alias(f"_p_{k}") for k in keys],
                     (F.col(period) + offset).alias("_p_period"),
                     F.col(value).alias(f"previous_{value}"))
    cond = [df[period] == prev["_p_period"]] + [df[k] == prev[f"_p_{k}"] for k in keys]
    return df.join(prev, reduce(lambda a, b: a & b, cond), "inner") \
        .drop("_p_period", *[f"_p_{k}" for k in keys])


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` on ``keys``."""
    return left.join(right.select(*keys), keys, "left_anti")


def string_aggregate(df: DataFrame, keys: list[str], value: str, sep: str = "; ",
                     alias: str | None = None) -> DataFrame:
    """Per group, the non-null values sorted by code point and joined with ``sep``.

    Only for groups whose size is bounded (such as zone names per borough):
    the values of one group are collected into one array.
    """
    return df.groupBy(*keys).agg(
        F.array_join(F.array_sort(F.collect_list(value)), sep).alias(alias or value))


def fill_defaults(df: DataFrame, defaults: dict, types: dict[str, str] | None = None) -> DataFrame:
    """Replace nulls by per-column defaults and cast columns; no row is dropped."""
    out = df.fillna(defaults)
    if types:
        out = out.withColumns({c: F.col(c).cast(t) for c, t in types.items()})
    return out


def top_k(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order_by`` (add a tie-breaker for a stable answer).

    Spark plans ``orderBy().limit(k)`` as a per-task top-k followed by a
    merge of k rows per task, never a full sort.
    """
    return df.orderBy(*order_by).limit(k)


def last_rows(df: DataFrame, order_by: list[str], n: int = 1) -> DataFrame:
    """The last ``n`` rows in ascending ``order_by`` (nulls first) order.

    A top-k on the reversed order rather than skipping ``count(*) - n``
    rows, so no second pass over the data is needed.
    """
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in order_by]).limit(n)


def percentile_over(df: DataFrame, col: str, ps, partition_by: list[str],
                    prefix: str = "p") -> DataFrame:
    """Exact interpolated percentiles over each partition, attached to every row.

    A window aggregate: every row of a partition is held by one task, so
    use it on partitions of bounded size (filter first); for one row per
    group use a grouped ``percentile`` instead.
    """
    w = Window.partitionBy(*partition_by)
    return df.withColumns({f"{prefix}{int(round(p * 100))}":
                           F.percentile(F.col(col).cast("double"), F.lit(p)).over(w)
                           for p in ps})
