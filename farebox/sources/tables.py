"""Reading the raw input tables of a trip workload from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox import schemas

#: Declared schemas of the raw tables; reads use them instead of inference.
DECLARED = {
    "yellow_trips": schemas.YELLOW_SCHEMA,
    "green_trips": schemas.GREEN_SCHEMA,
    "fhv_trips": schemas.FHV_SCHEMA,
    "hvfhv_trips": schemas.HVFHV_SCHEMA,
    "taxi_zones": schemas.ZONE_SCHEMA,
    "trip_csv_lines": schemas.CSV_LINE_SCHEMA,
    "broker_messages": schemas.MESSAGE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table (``{tables_dir}/{name}.parquet``).

    Tables with a declared schema are read with it, so a drifted file fails
    loudly instead of silently changing types.
    """
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, globs, schema=None) -> DataFrame:
    """Present one or more Parquet globs as one external table."""
    if isinstance(globs, str):
        globs = [globs]
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*globs)
