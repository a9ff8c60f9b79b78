"""Replay-safe stream sinks and the runner that drives a query.

``foreachBatch`` delivers a micro-batch at least once: after a failure the
last uncommitted batch is run again with the same batch id and the same
rows.  Every sink here therefore writes a batch into its own folder,
``{path}/batch_id={id}``, replacing whatever a failed attempt left there,
so a replay is harmless and the table is exactly-once.  Readers then
combine the folders:

* :meth:`BatchFolders.read` - every batch (append-only tables);
* :func:`latest_by_key` - the newest row per key (upsert tables);
* :func:`sum_by_key` - per-key totals of per-batch partial counts, which
  counts every row however late it arrives.
"""

from __future__ import annotations

import datetime as dt
from threading import Lock
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.layout import path_exists


class BatchFolders:
    """A table kept as one Parquet folder per micro-batch."""

    def __init__(self, path: str, partition_by: list[str] | None = None):
        self.path = path.rstrip("/")
        self.partition_by = partition_by or []

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All batches, with a ``batch_id`` column; empty (with ``schema``) if none yet."""
        if not self.exists(spark):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], f"{schema}, batch_id int")
        try:
            return spark.read.parquet(self.path)
        except AnalysisException as error:
            # A first batch cut short leaves a folder without files to take a schema from.
            if schema is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return spark.createDataFrame([], f"{schema}, batch_id int")


def latest_by_key(df: DataFrame, keys: list[str], order_col: str = "batch_id") -> DataFrame:
    """The row with the largest ``order_col`` per key (an upsert table's content).

    A grouped ``max_by`` of the whole row: reduced map-side, no sort.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c)
                                                         for c in others])


def sum_by_key(df: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """Per-key totals of partial counts written batch by batch."""
    return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def run_stream(stream: DataFrame, checkpoint: str,
               handle_batch: Callable[[DataFrame, int], None] | None = None,
               trigger: str = "availableNow", interval: str = "10 seconds",
               output_mode: str = "append", query_name: str | None = None,
               sink_format: str | None = None, wait: bool = True) -> StreamingQuery:
    """Start ``stream`` with a checkpoint and either a batch handler or a sink format.

    ``trigger='availableNow'`` processes everything published so far and
    stops (a bounded replay, or a scheduled incremental run);
    ``'processingTime'`` runs continuously every ``interval``.  Restarting
    with the same ``checkpoint`` resumes after the last committed batch.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if handle_batch is not None:
        writer = writer.foreachBatch(handle_batch)
    elif sink_format:
        writer = writer.format(sink_format)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    query = writer.start()
    if wait and trigger == "availableNow":
        query.awaitTermination()
    return query


def one_at_a_time(handle_batch: Callable[[DataFrame, int], None]) -> tuple[Callable[[DataFrame, int], None], Lock]:
    """A batch handler, and a lock that it holds while it runs.

    Stopping a query doesn't end a handler that is at work.  Whoever starts the
    next run on the same folders takes the lock first, so that a stopped batch
    can't write beside its own replay.
    """
    running = Lock()

    def handle(batch: DataFrame, batch_id: int) -> None:
        with running:
            handle_batch(batch, batch_id)
    return handle, running


class MergedTable:
    """A result kept as per-batch partials plus compacted snapshots.

    ``merge`` turns any union of partials (and of earlier merged results)
    into the merged result, e.g. :func:`sum_by_key` for counts or
    ``windows.merge_sessions`` for sessions; it must accept its own output
    as input.  :meth:`compact` writes the merged result up to the newest
    batch as a snapshot, and :meth:`read` merges only the latest snapshot
    with the batches after it, so reading stays cheap however long the
    stream has run.  Nothing is deleted; old batch folders can be expired
    by the table's retention policy.
    """

    def __init__(self, partials: BatchFolders, merge, snapshots: str | None = None,
                 cluster_by: list[str] | None = None):
        self.partials = partials
        self.merge = merge
        self.snapshots = (snapshots or f"{partials.path}_snapshots").rstrip("/")
        self.cluster_by = cluster_by or []

    def _latest_snapshot(self, spark: SparkSession, below: int | None = None):
        if not path_exists(spark, self.snapshots):
            return None
        # With a schema given, a snapshot that was never finished reads as empty.
        marks = spark.read.schema("upto int").parquet(self.snapshots).distinct()
        if below is not None:
            marks = marks.where(F.col("upto") < below)
        marks = marks.agg(F.max("upto").alias("upto")).first()
        return None if marks is None or marks["upto"] is None else int(marks["upto"])

    def read_before(self, spark: SparkSession, batch_id: int, schema: str | None = None) -> DataFrame:
        """The merged result of the batches before ``batch_id``: what that batch,
        and any replay of it, must start from."""
        upto = self._latest_snapshot(spark, below=batch_id)
        parts = self.partials.read(spark, schema).where(F.col("batch_id") < batch_id)
        if upto is None:
            return self.merge(parts.drop("batch_id"))
        snap = spark.read.parquet(f"{self.snapshots}/upto={upto}")
        newer = parts.where(F.col("batch_id") > upto).drop("batch_id")
        return self.merge(snap.unionByName(newer))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        upto = self._latest_snapshot(spark)
        parts = self.partials.read(spark, schema)
        if upto is None:
            return self.merge(parts.drop("batch_id"))
        snap = spark.read.parquet(f"{self.snapshots}/upto={upto}")
        newer = parts.where(F.col("batch_id") > upto).drop("batch_id")
        return self.merge(snap.unionByName(newer))

    def unmerged(self, spark: SparkSession, batch_id: int, schema: str) -> tuple[DataFrame, DataFrame | None]:
        """What a batch's merged result is made of: the partials up to it since the last snapshot
        before it, with their ``batch_id``, and that snapshot (None at first)."""
        upto = self._latest_snapshot(spark, below=batch_id)
        parts = self.partials.read(spark, schema).where(F.col("batch_id") <= batch_id)
        if upto is None:
            return parts, None
        return parts.where(F.col("batch_id") > upto), spark.read.parquet(f"{self.snapshots}/upto={upto}")

    def compact(self, spark: SparkSession, schema: str | None = None) -> int | None:
        """Write the merged result so far as a snapshot; returns its last batch id."""
        if not self.partials.exists(spark):
            return None
        newest = self.partials.read(spark, schema).agg(F.max("batch_id")).first()[0]
        if newest is None or newest == self._latest_snapshot(spark):
            return newest
        merged = self.read(spark, schema)
        if self.cluster_by:
            # Sorted snapshots let Parquet statistics skip row groups when a
            # reader asks only for recent windows.
            merged = merged.sortWithinPartitions(*self.cluster_by)
        merged.write.mode("overwrite").parquet(f"{self.snapshots}/upto={newest}")
        return int(newest)


class RunningMax:
    """The largest event time that a stream had seen after each batch, one small file per batch."""

    def __init__(self, path: str):
        self.folders = BatchFolders(path)

    def after(self, spark: SparkSession, batch_id: int) -> dt.datetime | None:
        """The largest time up to ``batch_id``; None before the first batch or without any time."""
        path = f"{self.folders.path}/batch_id={batch_id}"
        return spark.read.parquet(path).first()["latest"] if path_exists(spark, path) else None

    def advance(self, spark: SparkSession, batch_id: int, latest: dt.datetime | None) -> tuple[
            dt.datetime | None, dt.datetime | None]:
        """Take in a batch's own largest time; returns the running one before and after the batch."""
        before = self.after(spark, batch_id - 1)
        now = max((t for t in (before, latest) if t is not None), default=None)
        self.folders.write(spark.createDataFrame([(now,)], "latest timestamp_ntz"), batch_id)
        return before, now


class DayTable:
    """A table with one current row per key, stored by the day of ``time_col``.

    A batch replaces the days that it changes and leaves the files of all other
    days alone.  Replaying it writes the same rows again.
    """

    def __init__(self, path: str, time_col: str):
        self.path, self.time_col = path, time_col

    def replace(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Replace ``days`` by those of ``rows`` that fall on them."""
        dated = rows.withColumn("day", F.to_date(self.time_col))
        (dated.where(F.col("day").isin(days)).hint("rebalance", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All current rows; none before the first batch."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path).drop("day")
