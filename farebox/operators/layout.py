"""Physical layouts and materialization: files, partitions, clustering, tables.

A written table is also how farebox cuts long lineage: downstream models
read the files back instead of recomputing (and re-shuffling) their inputs,
and a lost executor only costs the tasks of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def materialize(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return a read of it."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def keep_as_view(df: DataFrame, name: str) -> DataFrame:
    """Keep a query as a named temporary view for later SQL (no data written)."""
    df.createOrReplaceTempView(name)
    return df


def _bucket_keys(spark: SparkSession, n: int) -> DataFrame:
    """For each file number t in [0, n), an integer key that hash partitioning sends to t.

    Spark's hash partitioner places a key in ``pmod(hash(key), n)``; the
    keys are found among the first few thousand integers by a tiny job.
    """
    candidates = spark.range(0, max(64 * n, 4096)).select(
        F.col("id").alias("_key"), F.pmod(F.hash("id"), F.lit(n)).alias("_file"))
    keys = candidates.groupBy("_file").agg(F.min("_key").alias("_key"))
    if keys.count() < n:
        raise RuntimeError(f"no partitioning key found for every one of {n} files")
    return keys


def write_even_files(df: DataFrame, path: str, n_files: int, schema=None) -> DataFrame:
    """Rewrite ``df`` as exactly ``n_files`` Parquet files whose row counts differ by at most one.

    Every row gets a global index without a shuffle: its position within
    its input split (from ``monotonically_increasing_id``) plus the number of
    rows in earlier splits (one small count per split).  Row ``i`` goes to
    file ``i mod n_files`` through one hash repartition on a key chosen so
    that each file number lands in its own partition.  (A plain round-robin
    ``repartition(n)`` starts every input split at its own offset, so its
    files can differ by more than one row.)  With fewer rows than files,
    only non-empty files are written.  Returns the rows read back with
    ``schema`` if given.
    """
    spark = df.sparkSession
    mid = F.monotonically_increasing_id()
    indexed = df.withColumn("_mid", mid).withColumns({
        "_split": F.shiftright(F.col("_mid"), 33),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))})
    per_split = indexed.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_split.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_split").rowsBetween(
            Window.unboundedPreceding, -1))).fillna(0, ["_offset"]).select("_split", "_offset")
    keys = _bucket_keys(spark, n_files)
    placed = (indexed.join(F.broadcast(offsets), "_split")
              .withColumn("_file", F.pmod(F.col("_offset") + F.col("_pos"), F.lit(n_files)))
              .join(F.broadcast(keys), "_file"))
    (placed.repartition(n_files, "_key").select(*df.columns)
     .write.mode("overwrite").parquet(path))
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_by_day(df: DataFrame, ts_col: str, path: str, day_col: str = "pickup_date",
                 cluster_by: list[str] | None = None, n_ranges: int | None = None) -> DataFrame:
    """Write ``df`` partitioned by the date of ``ts_col``, clustered within days.

    Rows are range-partitioned on (day, *cluster_by, ts_col) and sorted the
    same way inside each task: one hot day (or one hot (day, vendor) pair) is
    split over several tasks instead of landing in one, each file holds a
    contiguous, sorted slice, and Parquet min/max statistics then skip row
    groups on the clustering columns.  Filters on ``day_col`` prune folders.
    """
    cluster_by = cluster_by or []
    spark = df.sparkSession
    # One range per input split keeps output files near the input split
    # size (spark.sql.files.maxPartitionBytes) at any scale.
    n = n_ranges or max(df.rdd.getNumPartitions(), 1)
    with_day = df.withColumn(day_col, F.to_date(F.col(ts_col)))
    order = [day_col, *cluster_by, ts_col]
    laid_out = with_day.repartitionByRange(n, *order).sortWithinPartitions(*order)
    laid_out.write.mode("overwrite").partitionBy(day_col).parquet(path)
    return spark.read.parquet(path)


def append_table(spark: SparkSession, df: DataFrame, path: str, truncate: bool = False) -> DataFrame:
    """Create the table at ``path`` if absent (or empty it), then insert ``df``'s rows."""
    df.write.mode("overwrite" if truncate else "append").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system for its scheme."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in ``folder``, sorted."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isFile())


def count_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    """Number of data files directly or recursively under ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(jpath, True)
    n = 0
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            n += 1
    return n
