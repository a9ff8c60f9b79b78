"""From raw documents to packed training sequences: the stages of the text pipeline, in order."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.decontamination import find_contamination
from farebox.llm.lines import drop_recurring_lines
from farebox.llm.near_duplicates import near_duplicate_groups
from farebox.llm.packing import pack_documents
from farebox.llm.quality import fit_text_model, judge_documents
from farebox.llm.tables import saved


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps: neither junk nor toxic."""
    model = fit_text_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge_documents(docs, model).where("kept").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines whose template recurs in many of them; ``n_chars`` follows the text."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    kept = near_duplicate_groups(docs, percent=80).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.doc_id), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("lines", drop_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
