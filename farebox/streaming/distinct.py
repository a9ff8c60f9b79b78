"""Live numbers of distinct things per hour, from sketches of fixed size.

A distinct count can't be summed: a trip of two hours would count twice.  So
every micro-batch writes a HyperLogLog sketch per hour, and sketches of the same
hour, or of all hours so far, are united when the table is read.  Uniting gives
the same sketch in any order and ignores repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2**16 registers: a standard error of 0.4 % in about 64 KiB per hour at most; small numbers are exact or nearly so.
REGISTERS_LOG2 = 16


def hourly_sketches(messages: DataFrame, what: list[str], time_col: str = "timestamp") -> DataFrame:
    """Number of messages and a sketch of the distinct ``what`` per UTC hour of ``time_col``.

    ``what`` must not be null.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_micros(time_col) / F.lit(3_600_000_000)) * 3600).alias("hour_start")
    # Written with its length, no text can run into the next one.
    texts = [F.col(c).cast("string") for c in what]
    thing = F.concat(*[part for t in texts for part in (F.length(t).cast("string"), F.lit(":"), t)])
    return messages.groupBy(hour).agg(F.count("*").alias("messages"), F.hll_sketch_agg(thing, REGISTERS_LOG2).alias("sketch"))


def merge_sketches(parts: DataFrame) -> DataFrame:
    """One row per hour from those of many batches, or from merged ones."""
    return parts.groupBy("hour_start").agg(F.sum("messages").alias("messages"), F.hll_union_agg("sketch").alias("sketch"))


def distinct_so_far(hours: DataFrame) -> DataFrame:
    """Distinct things in each hour, and in it and all earlier hours together.

    Days are united first, so that no task holds more than a sketch per day or per hour of a day.
    """
    day = F.floor(F.unix_seconds("hour_start") / 86_400).alias("day")
    days = hours.groupBy(day).agg(F.hll_union_agg("sketch").alias("whole"))
    in_order = Window.orderBy("day")
    united = days.withColumn("united", F.hll_union_agg("whole").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = united.select(F.col("day").alias("of_day"), F.lag("united").over(in_order).alias("earlier"))
    today = Window.partitionBy("day").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    dated = hours.withColumn("day", day).withColumn("today", F.hll_union_agg("sketch").over(today))
    so_far = F.hll_union("today", F.coalesce("earlier", "today"))
    return dated.join(earlier, F.col("day") == F.col("of_day")).select(
        "hour_start", "messages", F.hll_sketch_estimate("sketch").alias("distinct_trips"),
        F.hll_sketch_estimate(so_far).alias("distinct_so_far"))
