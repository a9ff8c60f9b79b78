"""Per-record running counts: one output row for every input message.

A streaming aggregate emits at most one update per key per micro-batch;
a changelog needs the new count after *each* record.  Each micro-batch is
numbered as a batch: a row's count is its key's total before the batch,
plus the rows of its key ahead of it in the batch - in (time, partition,
offset) order - plus one.  The in-batch position comes from
:func:`farebox.operators.prefix.count_before`, so a key holding most of the
batch is spread over many tasks (a first run over a long topic puts the
whole history into one batch).

:class:`Changelog` is the stream sink: it writes each batch's rows and its
per-key counts into folders named by batch id, so a replayed batch reads
the same totals and rewrites the same output (exactly-once), and keeps
the running totals as summed per-batch counts with periodic snapshots.

A record may arrive after later ones of its key.  It then takes its own place,
and the batch writes those later ones again with counts raised by it.  So the
counts follow the records' order, however the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.prefix import count_before
from farebox.operators.relational import broadcast_if_small
from farebox.streaming.sinks import BatchFolders, MergedTable, sum_by_key

#: ``record_time`` is in microseconds.
OUTPUT_SCHEMA = "key string, record_time long, partition int, offset long, running_count long"
TOTALS_SCHEMA = "key string, seen long"


ORDER = ["record_time", "partition", "offset"]


def _records(messages: DataFrame, key_col: str, time_col: str) -> DataFrame:
    return messages.select(F.col(key_col).cast("string").alias("key"), F.unix_micros(time_col).alias("record_time"),
                           "partition", "offset")


def _number(records: DataFrame, prior: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    numbered = count_before(records, "key", ORDER, out="_before", ranges=ranges)
    running = F.col("_before") + 1
    if prior is not None:
        seen = broadcast_if_small(prior.select(F.col("key").alias("_k"), "seen"))
        numbered = numbered.join(seen, numbered["key"].eqNullSafe(seen["_k"]), "left")
        running = running + F.coalesce(F.col("seen"), F.lit(0))
    return numbered.select("key", *ORDER, running.cast("long").alias("running_count"))


def number_batch(messages: DataFrame, prior: DataFrame | None = None,
                 key_col: str = "key_text", time_col: str = "timestamp",
                 ranges: int | None = None) -> DataFrame:
    """Each message's running count: its key's ``seen`` total in ``prior`` (none:
    zero) plus its place among the key's messages here, in (time, partition,
    offset) order."""
    return _number(_records(messages, key_col, time_col), prior, ranges).drop("record_time")


def count_changelog(messages: DataFrame, key_col: str = "key_text",
                    time_col: str = "timestamp") -> DataFrame:
    """For each message of a batch DataFrame, the number of messages with its
    key up to and including it (use :class:`Changelog` for a stream)."""
    return number_batch(messages, None, key_col, time_col)


class Changelog:
    """Stream sink of a per-record changelog under ``path``.

    ``write`` is the ``foreachBatch`` handler; ``read`` returns the
    changelog rows of every committed batch.
    """

    def __init__(self, path: str, key_col: str = "key_text", time_col: str = "timestamp",
                 compact_every: int = 50):
        self.output = BatchFolders(path)
        self.totals = MergedTable(BatchFolders(f"{path.rstrip('/')}_counts"),
                                  lambda df: sum_by_key(df, ["key"], ["seen"]))
        self.key_col = key_col
        self.time_col = time_col
        self.compact_every = compact_every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = _records(batch, self.key_col, self.time_col).persist()
        prior = self.totals.read_before(spark, batch_id, TOTALS_SCHEMA)
        overtaken = self._overtaken(records, batch_id)
        if overtaken is not None:
            # Numbered again with the batch, so they leave the total that it starts from.
            prior = sum_by_key(prior.unionByName(overtaken.groupBy("key").agg((-F.count("*")).alias("seen"))), ["key"], ["seen"])
            self.output.write(_number(records.unionByName(overtaken), prior), batch_id)
        else:
            self.output.write(_number(records, prior), batch_id)
        self.totals.partials.write(records.groupBy("key").agg(F.count("*").alias("seen")), batch_id)
        records.unpersist()
        if (batch_id + 1) % self.compact_every == 0:
            self.totals.compact(spark, TOTALS_SCHEMA)

    def _overtaken(self, records: DataFrame, batch_id: int) -> DataFrame | None:
        """Records of earlier batches that don't come before the first of their key in this one; None if there are none.

        Only rows from the batch's earliest record time on are read: few, unless a record is very late.
        """
        since = records.agg(F.min("record_time")).first()[0]
        if since is None or batch_id == 0:
            return None
        earlier = self._current(records.sparkSession, (F.col("batch_id") < batch_id) & (F.col("record_time") >= since))
        first = broadcast_if_small(records.groupBy(F.col("key").alias("_k")).agg(F.min(F.struct(*ORDER)).alias("_first")))
        late = earlier.join(first, earlier["key"].eqNullSafe(first["_k"]) & (F.struct(*ORDER) >= F.col("_first")))
        late = late.select("key", *ORDER)
        return None if late.isEmpty() else late

    def _current(self, spark: SparkSession, which: Column) -> DataFrame:
        """The newest version of each record among the written rows."""
        written = self.output.read(spark, OUTPUT_SCHEMA).where(which)
        newest = F.max("batch_id").over(Window.partitionBy("partition", "offset"))
        return written.withColumn("_newest", newest).where("batch_id = _newest").drop("_newest", "batch_id")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every record's key, place and current running count."""
        return self._current(spark, F.lit(True)).drop("record_time")
