"""Topics: message streams with Kafka's record columns.

A topic folder is a directory of Parquet files whose rows have the
consumer-record columns ``key, value, topic, partition, offset, timestamp,
timestampType``.  Publishing appends files; a stream reads the folder with
the file source, so a replay sees the files in the order they were
published.  The same readers take a Kafka ``bootstrap.servers`` instead of
a folder when one is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def publish(messages: DataFrame, folder: str) -> None:
    """Append messages to a topic folder as new files, or send them to a broker.

    For a folder the rows carry Kafka's record columns.  For
    ``kafka://host:port`` only ``topic``, ``key`` and ``value`` are sent;
    the broker assigns partitions, offsets and record times.
    """
    if folder.startswith("kafka://"):
        (messages.select("topic", F.col("key").cast("binary"), F.col("value").cast("binary"))
         .write.format("kafka").option("kafka.bootstrap.servers", folder[len("kafka://"):])
         .save())
        return
    messages.select(*MESSAGE_COLUMNS).write.mode("append").parquet(folder)


def with_positions(messages: DataFrame) -> DataFrame:
    """Messages (topic, key, value) with the record columns that a broker would add."""
    return messages.select(
        F.col("key").cast("binary"), F.col("value").cast("binary"), "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def time_slices(messages: DataFrame, topics, slices: int) -> list[DataFrame]:
    """The messages of ``topics`` cut into ``slices`` consecutive record-time ranges.

    Cuts are approximate quantiles of ``timestamp`` (a distributed sketch);
    together the slices hold every message exactly once.
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    rows = messages.where(F.col("topic").isin(topics)).select(*MESSAGE_COLUMNS)
    if slices <= 1:
        return [rows]
    micros = F.unix_micros("timestamp")
    cuts = rows.select(micros.alias("_t")).approxQuantile(
        "_t", [i / slices for i in range(1, slices)], 0.001)
    bounds = [None] + sorted(set(cuts)) + [None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros >= lo)
        if hi is not None:
            cond = cond & (micros < hi)
        out.append(rows.where(cond))
    return out


def stage_topic(messages: DataFrame, folder: str, topics, slices: int = 1) -> None:
    """Publish the messages of ``topics`` to ``folder`` in ``slices`` arrival slices.

    Slices are published one after the other (each as many files as it has
    input splits), so a stream reading a few files per trigger replays them
    in arrival order.
    """
    for part in time_slices(messages, topics, slices):
        publish(part, folder)


def table_source(spark: SparkSession, table_path: str) -> tuple[str, str | None]:
    """(folder, file glob) under which a stream reads a message table in place.

    A table stored as a folder of files is streamed as it is; a table
    stored as a single file is streamed from its parent folder, limited to
    that file's name.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return table_path, None
    return str(path.getParent().toString()), path.getName()


def end_offsets(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """The last offset of every partition of a topic folder, one row per partition."""
    return (spark.read.schema(MESSAGE_SCHEMA).parquet(folder)
            .where(F.col("topic") == topic)
            .groupBy("partition").agg(F.max("offset").alias("end_offset")))


def read_topic(spark: SparkSession, source: str, topic: str, starting: str = "earliest",
               max_files_per_trigger: int | None = None,
               kafka_options: dict | None = None, glob: str | None = None) -> DataFrame:
    """Subscribe to ``topic`` as a stream of Kafka record columns.

    ``source`` is a topic folder, or ``kafka://host:port[,host:port]`` for a
    broker.  ``starting='latest'`` skips every message already published
    when the stream is defined: for a folder, the current end offset of each
    partition is read once (one row per partition) and only later offsets
    pass.  ``glob`` limits a folder to the files whose names match it (a
    message table stored as one file among others).
    """
    if source.startswith("kafka://"):
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source[len("kafka://"):])
                  .option("subscribe", topic)
                  .option("startingOffsets", starting))
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source).where(F.col("topic") == topic)
    if starting == "latest":
        ends = end_offsets(spark, source, topic).collect()
        if ends:
            seen = reduce(lambda a, b: a | b, [
                (F.col("partition") == r["partition"]) & (F.col("offset") <= r["end_offset"])
                for r in ends])
            stream = stream.where(~seen)
    return stream


def read_topic_batch(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """All messages of a topic folder as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder).where(F.col("topic") == topic)
