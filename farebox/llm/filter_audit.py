"""How filters applied one after another interact: what each removes, in every possible order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import saved, with_group_value

AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def removal_steps(fails: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Step (from 0) at which each row of ``fails`` [row, filter] is removed in each order.

    ``place`` [filter, order] holds every filter's place in an order.  A row goes at
    the smallest place among the filters that it fails: the min-plus product with a
    cost of 0 for those and of the number of filters, which means never, for others.
    """
    n = fails.shape[1]
    cost = np.where(fails, 0, n)
    return np.minimum((cost[:, :, None] + place[None]).min(axis=1), n)


def audit_counts(counts: np.ndarray) -> dict[str, np.ndarray]:
    """All figures [order, step] from the counts [mask, (all, good, toxic)] of each set of failed filters.

    Bit i of a mask is set where filter i fails; orders are the permutations of the
    filters in lexical order.
    """
    n = len(counts).bit_length() - 1
    orders = np.array(list(permutations(range(n))))
    fails = (np.arange(len(counts))[:, None] >> np.arange(n) & 1).astype(bool)
    step = removal_steps(fails, np.argsort(orders, axis=1).T)
    gone = np.zeros((len(orders), n + 1, 3), np.int64)
    every_order = np.broadcast_to(np.arange(len(orders)), step.shape)
    np.add.at(gone, (every_order, step), np.broadcast_to(counts[:, None], (*step.shape, 3)))
    removed = gone[:, :n]
    failing = counts[:, 0] @ fails
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, orders, removed[:, :, 0])
    # What fails a filter but isn't removed by it was removed earlier.
    return {"kept": counts[:, 0].sum() - removed[:, :, 0].cumsum(axis=1), "removed": removed[:, :, 0],
            "redundant": failing[orders] - removed[:, :, 0], "unique_fails": counts[1 << orders, 0],
            "good_lost": removed[:, :, 1], "toxic_lost": removed[:, :, 2], "shapley": shapley[orders]}


def audit_filters(rows: DataFrame, filters: str) -> DataFrame:
    """What each filter removes within each ``part`` of the rows, for every order of the filters.

    ``rows`` has a column for every letter of ``filters``, true where the row fails that
    filter, and the columns ``part``, ``good`` and ``toxic``.  One row per part, order
    (``filter_order``) and ``step``: rows ``kept`` after the step and ``removed`` in it,
    ``redundant`` ones that fail its filter but went earlier, ``unique_fails`` that fail no
    other filter, the good and toxic rows among the removed, and ``shapley``, all that this
    filter removes over all orders.

    A null flag counts as false and a null part as the empty string; repeated rows count
    each; other columns are ignored; no rows give none.  Spark reduces the rows to one count
    per part and set of failed filters; all orders follow from these few.
    """
    orders = ["".join(order) for order in permutations(filters)]
    mask = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    counts = (rows.groupBy(F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask"))
              .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    parts = counts.groupBy("part").agg(F.collect_list(F.array(F.col("mask").cast("bigint"), "n", "good", "toxic")).alias("counts"))

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["counts"]):
                found = np.stack(found)
                by_mask = np.zeros((1 << len(filters), 3), np.int64)
                by_mask[found[:, 0]] = found[:, 1:]
                yield pd.DataFrame({
                    "part": part, "filter_order": np.repeat(orders, len(filters)),
                    "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
                    **{name: figures.ravel() for name, figures in audit_counts(by_mask).items()}})

    return parts.mapInPandas(audit, AUDIT)


def text_filter_results(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five text filters each document fails, with its source and labels.

    A: under 50 words.  B: under 65 % of the words are distinct.  C: over 5 % of the
    characters are A-Z.  D: holds one of ``#$%&*|``.  E: another document with a smaller
    doc_id has the same text.  A null text is empty; of labels given twice for a document,
    one that says good or toxic wins; repeated rows are judged each.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    capitals = F.char_length("text") - F.char_length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    facts = (docs.select("doc_id", F.col("source").alias("part"), text.alias("text"))
             .withColumn("words", words)
             .select("doc_id", "part", F.sha2("text", 256).alias("digest"),
                     (F.size("words") < 50).alias("A"),
                     (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
                     (100 * capitals.cast("bigint") > 5 * F.char_length("text").cast("bigint")).alias("C"),
                     F.col("text").rlike("[#$%&*|]").alias("D")))
    facts = saved(facts, "filter-results")
    judged = with_group_value(facts, "digest", "doc_id", F.min, "doc_id", "first_id")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return judged.withColumn("E", F.col("doc_id") > F.col("first_id")).join(known, "doc_id", "left").select(
        "part", "A", "B", "C", "D", "E", "good", "toxic")


def text_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interaction of five text filters on all documents, per source."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return audit_filters(text_filter_results(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")), "ABCDE")
