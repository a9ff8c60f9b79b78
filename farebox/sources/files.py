"""Reading raw files: CSV (typed, inferred or all text), positional CSV lines,
JSON documents holding an array of records, and small seed files.

Gzip-compressed files are read transparently by extension.  Each gzip file
is one task (the format cannot be split), so many moderately sized files
parallelize better than one huge one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources import csv_lines as L
from farebox.sources import feeds


def read_csv(spark: SparkSession, paths, schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """CSV files with a header, as declared types, inferred types or all text.

    With a ``schema`` columns bind by position and a value that does not
    fit becomes null; ``infer`` samples the files to guess types (an extra
    pass); otherwise every column is text.
    """
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(paths)


def land_lines(spark: SparkSession, paths) -> DataFrame:
    """Text files as landed lines: ``file_name`` (base name) and ``line``."""
    return spark.read.text(paths).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """Text files as landed lines with their place: ``file_name``, ``line_number`` (from 1) and ``line``.

    A large file is read in several splits, each of which knows its place in
    the file but not how many lines come before it.  So lines are counted per
    split first; a line's number is its place within its split plus the lines
    of the earlier splits.
    """
    split = ["_file", "_start"]
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_place"))
    splits = lines.groupBy(*split).agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1
    return lines.join(splits.select(*split, shift.alias("_shift")), split).select(
        F.element_at(F.split("_file", "/"), -1).alias("file_name"),
        (F.col("_place") + F.col("_shift")).alias("line_number"), "line")


def read_csv_lenient(spark: SparkSession, paths, columns) -> L.Parsed:
    """Positional CSV: header lines skipped, surplus trailing values ignored.

    ``columns`` is a list of (name, Spark type).  Returns the typed rows and
    the quarantine of lines that do not parse (too few fields or a value of
    the wrong type), both with the source ``file_name``.
    """
    layout = L.typed_layout(columns)
    header = ",".join(name for name, _ in columns)
    lines = land_lines(spark, paths).where(F.col("line") != header)
    return L.parse_lines(lines, layout, keep=["file_name"])


def read_json_records(spark: SparkSession, paths, array_field: str) -> DataFrame:
    """One row per element of ``array_field`` of every JSON document in ``paths``.

    Each file is one document; elements are string maps, so an absent key
    can be told apart from a JSON null (see :func:`feeds.keep_fields`).
    Files that do not parse are skipped.
    """
    docs = spark.read.option("wholetext", "true").text(paths)
    return feeds.explode_records(docs, "value", array_field).select("record")


def load_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """A small lookup CSV read as text, with per-column type overrides."""
    seed = read_csv(spark, path)
    casts = {c: F.col(c).cast(t) for c, t in (column_types or {}).items()}
    return seed.withColumns(casts) if casts else seed
