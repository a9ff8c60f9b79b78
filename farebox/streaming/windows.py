"""Event-time grouping: tumbling, sliding and session windows, and running counts.

These functions work on any DataFrame - a whole topic read as a batch, or
one micro-batch inside ``foreachBatch``.  The streaming jobs apply them per
micro-batch and merge the partial results in the sink, so a row that
arrives late (after its window would have closed) still counts:

* window and running counts are sums of per-batch partial counts;
* sessions are merged from per-batch partial sessions.  A partial session
  always lies inside one final session, and sweeping partial sessions by
  start time, starting a new session wherever the next start is more than
  the gap after every earlier end, rebuilds the final sessions exactly.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


_EPOCH = dt.datetime(1970, 1, 1)


def window_counts(df: DataFrame, ts: str, keys: list[str], size: str,
                  slide: str | None = None, count_col: str = "count") -> DataFrame:
    """Rows per (window, keys); windows are aligned to the epoch.

    Tumbling when ``slide`` is None, else sliding (a row is in size/slide
    windows).
    """
    w = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    return (df.groupBy(w.alias("_w"), *keys)
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), *keys, count_col))


def key_counts(df: DataFrame, keys: list[str], count_col: str = "count") -> DataFrame:
    """Rows per key (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def _micros_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", a, b)


def _local_sessions(keys: list[str], gap: int, count_col: str):
    """A mapInPandas function: partial gap sessions of rows sorted by (keys, time).

    Times are epoch microseconds in ``_t``.  A row with a null time is a
    session of its own.  The open session is carried across Arrow batches,
    so a partition yields at most one partial session per real session.
    """
    def same(a, b):
        return (pd.isna(a) and pd.isna(b)) if (pd.isna(a) or pd.isna(b)) else a == b

    def run(batches):
        carried = None
        for pdf in batches:
            if pdf.empty:
                continue
            t = pdf["_t"].astype("Int64")
            prev = t.shift(1)
            changed = pd.Series(False, index=pdf.index)
            for k in keys:
                cur, before = pdf[k], pdf[k].shift(1)
                changed |= (cur != before) & ~(cur.isna() & before.isna())
            changed.iloc[0] = True
            new = changed | t.isna() | prev.isna() | ((t - prev) > gap).fillna(True)
            sid = new.cumsum()
            grouped = pdf.assign(_t=t).groupby(sid, sort=False)
            out = grouped[keys].first() if keys else pd.DataFrame(index=grouped.size().index)
            out = out.assign(session_start=grouped["_t"].min(), session_last=grouped["_t"].max(),
                             **{count_col: grouped.size()}).reset_index(drop=True)
            if carried is not None:
                first = out.iloc[0]
                joins = (all(same(carried[k], first[k]) for k in keys)
                         and not pd.isna(carried["session_last"])
                         and not pd.isna(first["session_start"])
                         and first["session_start"] - carried["session_last"] <= gap)
                if joins:
                    out.loc[0, "session_start"] = carried["session_start"]
                    out.loc[0, count_col] += carried[count_col]
                else:
                    out = pd.concat([carried.to_frame().T, out], ignore_index=True)
            carried = out.iloc[-1].copy()
            if len(out) > 1:
                yield out.iloc[:-1]
        if carried is not None:
            yield carried.to_frame().T
    return run


def sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: int,
             count_col: str = "count", ranges: int | None = None) -> DataFrame:
    """Gap sessions per key: a new session starts where the gap to the previous
    event exceeds ``gap_seconds`` (exactly the gap joins).

    Returns keys, ``session_start`` (first event), ``session_last`` (last
    event) and the event count.  A row without a time is a session of its
    own.

    Rows are range-partitioned on (keys, time) - a
    key holding most of the rows is spread over many ranges - and each range
    yields its partial sessions in one Arrow-batched pass;
    :func:`merge_sessions` then joins partial sessions that meet across range
    edges, and per key sees at most its real sessions plus the number of
    ranges.  ``ranges`` defaults to the number of input partitions.
    """
    gap = gap_seconds * 1_000_000
    n = ranges or max(df.rdd.getNumPartitions(), 1)
    ts_type = df.schema[ts].dataType
    ntz = isinstance(ts_type, T.TimestampNTZType)
    micros = (F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))
              if ntz else F.unix_micros(F.col(ts)))
    rows = df.select(*keys, micros.alias("_t"))
    schema = T.StructType([rows.schema[k] for k in keys] + [
        T.StructField("session_start", T.LongType(), True),
        T.StructField("session_last", T.LongType(), True),
        T.StructField(count_col, T.LongType(), False)])
    partials = (rows.repartitionByRange(n, *keys, "_t").sortWithinPartitions(*keys, "_t")
                .mapInPandas(_local_sessions(keys, gap, count_col), schema))

    def back(c):
        if ntz:
            return F.timestamp_add("MICROSECOND", F.col(c), F.lit(_EPOCH).cast("timestamp_ntz"))
        return F.timestamp_micros(F.col(c))

    partials = partials.select(*keys, back("session_start").alias("session_start"),
                               back("session_last").alias("session_last"), count_col)
    return merge_sessions(partials, keys, gap_seconds, count_col)


def merge_sessions(partials: DataFrame, keys: list[str], gap_seconds: int,
                   count_col: str = "count", *more: Column) -> DataFrame:
    """Merge partial sessions (from several batches) into final sessions.

    ``more`` are further aggregates over the partial sessions that one is made of.
    """
    gap = gap_seconds * 1_000_000
    w = Window.partitionBy(*keys).orderBy("session_start", "session_last")
    reach = F.max("session_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = partials.withColumn(
        "_new", F.when(reach.isNull() | (_micros_between(reach, F.col("session_start")) > gap),
                       1).otherwise(0))
    numbered = flagged.withColumn("_sid", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(*keys, "_sid")
            .agg(F.min("session_start").alias("session_start"),
                 F.max("session_last").alias("session_last"),
                 F.sum(count_col).cast("bigint").alias(count_col), *more)
            .drop("_sid"))


def with_event_time(stream: DataFrame, expr: Column, delay: str,
                    name: str = "event_time") -> DataFrame:
    """Add an event-time column and a watermark ``delay`` behind its maximum.

    Spark's stateful operators then drop state, and rows, older than the
    watermark.  The watermark needs an instant (``timestamp``) column.
    """
    return stream.withColumn(name, expr).withWatermark(name, delay)


def stateful_window_counts(stream: DataFrame, ts: str, keys: list[str], size: str,
                           delay: str, slide: str | None = None,
                           count_col: str = "count") -> DataFrame:
    """Window counts kept in Spark's state store with a watermark.

    For ``update``/``append`` output: state per window is dropped once the
    watermark passes the window end, so memory stays bounded on an endless
    stream; rows arriving behind the watermark are not counted.  Use
    :func:`window_counts` per micro-batch with summed partials when every
    late row must count.
    """
    w = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    return (stream.withWatermark(ts, delay).groupBy(w.alias("_w"), *keys)
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), *keys, count_col))
