"""Price histories from repeated fetches of a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.sources import feeds


def _changes(sightings: DataFrame, *keys: str) -> DataFrame:
    """Sightings whose price differs from the one before, within ``keys``."""
    before = F.lag("price").over(Window.partitionBy(*keys).orderBy("seen_at"))
    return sightings.withColumn("before", before).where("before IS NULL OR before <> price").drop("before")


def product_price_history(pages: DataFrame) -> DataFrame:
    """Every price of every product, with the time it was first seen and the time the next one was.

    Products without an integer id or a price are skipped.  Of several prices
    seen at one time, the page with the highest doc_id and its last element
    count.  A page without a product ends nothing.
    """
    records = feeds.explode_records(pages, keep=("doc_id", "fetched_at"))
    product_id = F.when(F.col("record")["id"].rlike("^-?[0-9]+$"), F.col("record")["id"].try_cast("bigint"))
    sightings = (records.select(product_id.alias("product_id"), F.col("fetched_at").alias("seen_at"),
                                feeds.decimal_text(F.col("record")["price"]).alias("price"), "doc_id", "position")
                 .where("product_id IS NOT NULL AND price IS NOT NULL")
                 .groupBy("product_id", "seen_at").agg(F.max_by("price", F.struct("doc_id", "position")).alias("price")))
    # Repeats leave day by day first, so a product on every page isn't sorted whole in one task.
    daily = _changes(sightings.withColumn("day", F.to_date("seen_at")), "product_id", "day")
    following = F.lead("seen_at").over(Window.partitionBy("product_id").orderBy("seen_at"))
    return _changes(daily, "product_id").select(
        "product_id", F.col("price").cast("double").alias("price"), F.col("seen_at").alias("valid_from"),
        following.alias("valid_to"))
