"""Catalog feeds: JSON documents holding an array of product objects.

A fetched page body looks like ``{"products": [{...}, ...], "total": ...}``.
Products are parsed as string maps so that an *absent* key can be told
apart from a key whose value is JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.streaming.codecs import only_object

_RECORDS = T.ArrayType(T.MapType(T.StringType(), T.StringType(), True))


def explode_records(pages: DataFrame, body_col: str = "body",
                    array_field: str = "products", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``array_field`` in every body that parses.

    Bodies that are null, not one JSON object, or lack the array are skipped.
    Each ``record`` is a ``map<string,string>``: nested values keep their JSON
    text.  ``position`` is its place in the array; ``keep`` names columns of
    ``pages`` to carry along.
    """
    schema = T.StructType([T.StructField(array_field, _RECORDS, True)])
    parsed = pages.select(*keep, only_object(F.col(body_col), schema).alias("_listed"))
    return parsed.select(*keep, F.posexplode(F.get("_listed", F.lit(0))[array_field]).alias("position", "record"))


def keep_field(record: Column, field: str, default: str | None = "N/A") -> Column:
    """A field of a record map: ``default`` when the key is absent, null when JSON null."""
    return F.when(F.map_contains_key(record, field), record[field]).otherwise(F.lit(default))


def keep_fields(records: DataFrame, fields: list[str], default: str | None = "N/A",
                record_col: str = "record") -> DataFrame:
    """Keep a run-time list of fields from record maps (absent keys get ``default``)."""
    return records.select(*[keep_field(F.col(record_col), f, default).alias(f) for f in fields])


def decimal_text(c: Column, type_: str = "decimal(38,10)") -> Column:
    """An exact decimal from text holding a plain decimal number, else null."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  t.try_cast(type_))
