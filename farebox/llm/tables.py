"""Written intermediate tables and connected components, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import work_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back: later steps start from the files."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_group_value(rows: DataFrame, key: str, dealt_by: str, reduce: Callable[[str], Column], value: str,
                     name: str) -> DataFrame:
    """Add ``reduce(value)`` over all rows with the same ``key`` to each of them, as ``name``.

    ``reduce`` must accept its own results, like a maximum.  One key may hold any
    share of the rows: they are dealt into pieces by the hash of ``dealt_by``, every
    piece is reduced by itself, and the result goes back to the pieces.
    """
    pieces = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_piece", F.pmod(F.xxhash64(dealt_by), F.lit(pieces)))
    reduced = dealt.groupBy(key, "_piece").agg(reduce(value).alias("_value"))
    whole = reduced.groupBy(key).agg(reduce("_value").alias(name), F.collect_list("_piece").alias("_pieces"))
    return dealt.join(whole.select(key, name, F.explode("_pieces").alias("_piece")), [key, "_piece"]).drop("_piece")


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id (columns ``a``, ``b``) can reach: columns ``id``, ``component``.

    Every round gives each id the smallest label among its neighbours and
    itself, then the label that this label has; so the distance covered doubles.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = (edges.join(labels, edges.b == labels.id).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        best = labels.join(near, "id").select("id", F.least("component", "near").alias("label"), "component")
        of_label = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        moved = saved(best.join(of_label, "label").select(
            "id", F.least("label", "next").alias("component"), F.col("component").alias("before")), "labels")
        labels = moved.select("id", "component")
        if moved.where("component <> before").isEmpty():
            return labels
