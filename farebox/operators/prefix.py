"""Running aggregates in a global order, computed without one task per group.

A running maximum over a whole group (``max(...) over (partition by g order
by t rows between unbounded preceding and 1 preceding)``) sorts every row
of the group in one task, so a group holding a third of all rows would
hold a third of the data in one task.  :func:`max_before` and
:func:`count_before` compute the same values as a two-level prefix:

1. the rows are cut into ranges of (group, order), each a contiguous, bounded
   slice of the order;
2. a window per range and group computes the running maximum (or count) inside
   the range;
3. the per-range maxima (or counts), one row per (range, group), get a prefix
   maximum (or sum) over the ranges before them - at most ranges x groups rows,
   broadcast after a size check;
4. each row combines its in-range and before-range values.

The ranged rows are checkpointed after (1) so the range ids stay
fixed when a lost executor forces a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.relational import broadcast_if_small
from farebox.session import checkpoint_root


def _before(df: DataFrame, group: str, order: list[str], value: str | None,
            out: str, ranges: int | None) -> DataFrame:
    n = ranges or max(df.rdd.getNumPartitions(), 1)
    checkpoint_root(df.sparkSession)
    keys = [group, *order]
    ranged = df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    ahead = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    in_range = F.count(F.lit(1)) if value is None else F.max(value)
    local = ranged.withColumn("_in_range", in_range.over(ahead))
    if value is None:
        per_range = ranged.groupBy("_range", group).agg(F.count(F.lit(1)).alias("_range_agg"))
        combine = F.sum
    else:
        per_range = ranged.groupBy("_range", group).agg(F.max(value).alias("_range_agg"))
        combine = F.max
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior = broadcast_if_small(per_range.select(
        F.col("_range").alias("_p_range"), F.col(group).alias("_p_group"),
        combine("_range_agg").over(earlier).alias("_before_range")))
    joined = local.join(prior, (local["_range"] == prior["_p_range"])
                        & local[group].eqNullSafe(prior["_p_group"]))
    if value is None:
        total = F.col("_in_range") + F.coalesce(F.col("_before_range"), F.lit(0)).cast("long")
    else:
        total = F.greatest("_in_range", "_before_range")
    return joined.withColumn(out, total).select(*df.columns, out)


def max_before(df: DataFrame, group: str, order: list[str], value: str,
               out: str = "max_before", ranges: int | None = None) -> DataFrame:
    """Add ``out``: the max of the long column ``value`` over rows of the same
    ``group`` that come strictly before the row in ``order`` (null when none do).

    ``order`` must be unique within a group (ties would make "before"
    ambiguous).  ``ranges`` defaults to the number of input partitions, so
    each range is about one input split.
    """
    return _before(df, group, order, value, out, ranges)


def count_before(df: DataFrame, group: str, order: list[str],
                 out: str = "count_before", ranges: int | None = None) -> DataFrame:
    """Add ``out``: the number of rows of the same ``group`` strictly before the
    row in ``order`` (``row_number() - 1`` without sorting a group in one task).

    ``order`` must be unique within a group.
    """
    return _before(df, group, order, None, out, ranges)
