"""Deal documents into shards of equal size that keep linked documents together."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import saved

N_SHARDS, MOST_ROUNDS = 24, 4


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number rows from 0 in sorted order, as column ``number``, without gathering them in one task.

    Rows are sorted into ranges; each range is numbered on its own, from where
    the ranges before it end.
    """
    ranges = saved(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    counts = ranges.groupBy("range").count()
    before = F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    begins = counts.select("range", F.coalesce(before, F.lit(0)).alias("before"))
    # One row per range, so as many as there are shuffle partitions.
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return ranges.withColumn("place", place).join(F.broadcast(begins), "range").withColumn(
        "number", F.col("before") + F.col("place")).drop("range", "place", "before")


def _lookup(values: list[int], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), index.cast("int") + 1)


def _fill_quotas(wishes: DataFrame, n_shards: int) -> DataFrame:
    """Give each row the shard it wishes while there is room; deal the others to the free places.

    Rows of the largest links come first and single rows last, and those of one
    link side by side, so what doesn't fit goes on together to where there is room.
    """
    counts = {r.wish: r["count"] for r in wishes.groupBy("wish").count().collect()}
    wished = [counts.get(s, 0) for s in range(n_shards)]
    total = sum(wished)
    quota = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    begins = [0, *accumulate(wished)]
    extra = [max(0, w - q) for w, q in zip(wished, quota)]
    free = [max(0, q - w) for w, q in zip(wished, quota)]
    extra_before, free_before = [0, *accumulate(extra)], [0, *accumulate(free)]
    wish = F.col("wish")
    place = F.col("number") - _lookup(begins, wish)
    left_over = _lookup(extra_before, wish) + place - _lookup(quota, wish)
    shard = F.lit(n_shards - 1)
    for s in range(n_shards - 2, -1, -1):
        shard = F.when(left_over < free_before[s + 1], s).otherwise(shard)
    return numbered(wishes, "wish", "weight", "link", "id").select(
        "id", "link", "size", "crc", F.when(place < _lookup(quota, wish), wish).otherwise(shard).cast("int").alias("shard"))


def balanced_shards(rows: DataFrame, n_shards: int = N_SHARDS, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """Add a ``shard`` to rows of (id, link, size, crc); rows with equal links are neighbours.

    Label propagation with quotas: each round, every linked row wishes for the
    shard that holds most of its neighbours, a single row for its own, and the
    quotas (row counts at most one apart) are filled in that order.  Rows of a
    link too large for one shard wish for as many shards as they need.
    Neighbours are counted per link and shard, never paired.  It ends when no link is cut
    less than before, or after ``most_rounds``.
    """
    start = rows.withColumn("wish", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")).withColumn("weight", F.lit(0).cast("bigint"))
    quota = max(1, -(-rows.count() // n_shards))
    dealt, cuts = saved(_fill_quotas(saved(start, "wishes"), n_shards), "shards"), None
    for _ in range(most_rounds):
        held = dealt.groupBy("link", "shard").agg(F.count("*").alias("n"))
        favourites = held.groupBy("link").agg(F.sum("n").alias("together"), F.max(F.struct("n", -F.col("shard"))).alias("top"))
        favourites = favourites.where("together > 1").select(
            "link", "together", (-F.col("top.col2")).cast("int").alias("favourite"), (F.col("together") - F.col("top.n")).alias("apart"),
            F.ceil(F.col("together") / quota).alias("parts"))
        now = favourites.agg(F.sum("apart")).first()[0] or 0
        if cuts is not None and now >= cuts or now == 0:
            break
        cuts = now
        wish = F.pmod(F.col("favourite") + F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(n_shards)).cast("int")
        wishes = dealt.join(favourites.drop("apart"), "link", "left").select(
            "id", "link", "size", "crc", F.coalesce(wish, "shard").alias("wish"),
            F.coalesce(-F.col("together"), F.lit(0)).alias("weight"))
        dealt = saved(_fill_quotas(saved(wishes, "wishes"), n_shards), "shards")
    return dealt


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Put every document into one of ``n_shards`` shards whose row counts are at most one apart.

    Documents with equal texts are linked and share a shard as far as its quota
    allows.  Per row of ``docs`` (doc_id, text): doc_id, ``size`` (bytes of the
    text and 8), ``text_crc32``, ``law`` (``rows``), ``shard``, ``slot`` (place in
    the shard, from 0) and ``grown_shard`` (null: a new shard count deals anew).

    A null text has no bytes and is linked with other null texts; repeated rows
    are dealt each; a null doc_id comes first; other columns are ignored.
    """
    text = F.col("text").cast("string")
    rows = saved(docs.select(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64(text).alias("link"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("crc")), "texts")
    placed = numbered(balanced_shards(rows, n_shards), "shard", "id")
    counts = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    begins = [0, *accumulate(counts.get(s, 0) for s in range(n_shards))]
    return placed.select(
        F.col("id").alias("doc_id"), "size", F.col("crc").alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        (F.col("number") - _lookup(begins, F.col("shard"))).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards with equal row counts, equal texts together."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
