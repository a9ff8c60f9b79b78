"""Runnable load jobs over the landed CSV lines: each takes (spark, tables_dir)."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.operators import layout
from farebox.plans import file_months as FM
from farebox.plans import loading as LD
from farebox.plans import models as M
from farebox.schemas import HVFHV_SCHEMA, YELLOW_SCHEMA
from farebox.session import as_local_path, work_dir
from farebox.sources import csv_lines as L
from farebox.sources import jdbc
from farebox.sources.tables import read_table

log = logging.getLogger(__name__)


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "trip_csv_lines")


def load_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green 2019-10 merged into an empty database-style target; the target after the run."""
    root = work_dir(spark, "load_month")
    target = f"{root}/green_trips"
    LD.load_month(spark, _lines(spark, tables_dir), target, "green", "2019-10",
                  quarantine=f"{root}/quarantine")
    return LD.read_loaded(spark, target, LD.database_layout("green"))


def load_month_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow 2019-01 merged into an empty day-partitioned warehouse target."""
    root = work_dir(spark, "load_month_warehouse")
    target = f"{root}/yellow_trips"
    LD.load_month_warehouse(spark, _lines(spark, tables_dir), target, "yellow", "2019-01",
                            quarantine=f"{root}/quarantine")
    return LD.read_loaded(spark, target, LD.warehouse_layout("yellow"), "binary")


def backfill_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow 2020-01 .. 2020-12 backfilled into one empty target."""
    root = work_dir(spark, "backfill")
    target = f"{root}/yellow_trips"
    LD.backfill(spark, _lines(spark, tables_dir), target, "yellow", "2020-01", "2020-12",
                quarantine=f"{root}/quarantine")
    return LD.read_loaded(spark, target, LD.database_layout("yellow"))


def backfill_all(spark: SparkSession, tables_dir: str, root: str) -> dict[str, DataFrame]:
    """Yellow and green targets backfilled over every landed month."""
    lines = _lines(spark, tables_dir)
    out = {}
    for service in ("yellow", "green"):
        target = f"{root}/{service}_trips"
        LD.backfill(spark, lines, target, service, None, None,
                    quarantine=f"{root}/quarantine_{service}")
        out[service] = LD.read_loaded(spark, target, LD.database_layout(service))
    return out


LOAD_LOG = ("run int, service string, filename string, data_lines bigint, quarantined bigint, already_loaded bigint, "
            "inserted bigint, target_rows bigint")


def load_csv_folder(spark: SparkSession, folder: str, root: str, services=("yellow", "green"),
                    first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Load monthly CSV files from ``folder`` into the trip tables under ``root``.

    The tables, their quarantines and the log stay there for the next run.  Returns the log
    of all runs: for every file its data lines, how many were set aside, were loaded before
    or are new, and the table's rows after its month.
    """
    path = f"{root}/load_log"
    earlier = spark.read.schema(LOAD_LOG).parquet(path) if layout.path_exists(spark, path) else None
    run = 1 + (earlier.agg(F.max("run")).first()[0] or 0 if earlier else 0)
    for service in services:
        report = LD.load_files(spark, folder, f"{root}/{service}_trips", service, first_month, last_month,
                               f"{root}/quarantine_{service}")
        rows = [(run, service, f.filename, f.data_lines, f.quarantined, f.already_loaded, f.inserted, f.target_rows)
                for f in report.files]
        spark.createDataFrame(rows, LOAD_LOG).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(LOAD_LOG).parquet(path)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows per source file matching '%2020_03%', after a full backfill."""
    targets = backfill_all(spark, tables_dir, work_dir(spark, "load_audit"))
    return LD.load_audit(targets)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's revenue moved after it was first loaded, once all months are in."""
    return FM.revenue_restatements(backfill_all(spark, tables_dir, work_dir(spark, "restatements")))


def column_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the monthly files whose written type changed from one month to a later one."""
    return FM.column_type_drift(_lines(spark, tables_dir))


def refresh_revenue(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Load every landed month of both services into the targets under ``root``
    (insert-only, so months already loaded add nothing), then rebuild the
    fact table and the monthly revenue mart from the targets.
    """
    targets = backfill_all(spark, tables_dir, root)
    green = M.stage_green(LD.raw_from_loaded(targets["green"], "green"))
    yellow = M.stage_yellow(LD.raw_from_loaded(targets["yellow"], "yellow"))
    zones = M.dim_zones(read_table(spark, tables_dir, "taxi_zones"))
    fact = layout.materialize(M.fact_trips(green, yellow, zones), f"{root}/fact_trips")
    return layout.materialize(M.monthly_zone_revenue(fact), f"{root}/monthly_zone_revenue")


def csv_to_revenue_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From landed CSV lines to the monthly revenue mart.

    Backfills both services over every landed month, stages them (text ids
    converted to integers), builds and materializes the fact table, then
    aggregates and materializes the mart.
    """
    return refresh_revenue(spark, tables_dir, work_dir(spark, "refresh"))


class RevenueMart:
    """The monthly revenue mart under ``root``, kept up to date with the trip tables there.

    A load changes a few pickup months.  Only these are staged and summed again, and only
    their files are replaced: a trip's key holds its pickup time, so no other month can change.
    """

    def __init__(self, spark: SparkSession, lines: DataFrame, zones: DataFrame, root: str):
        self.spark, self.lines, self.zones = spark, lines, M.dim_zones(zones)
        self.root, self.path = root, f"{root}/revenue_mart"

    def load(self, first_month: str | None, last_month: str | None) -> list[dt.date | None]:
        """Load these months' files of both services and refresh the mart; returns the pickup months with new rows.

        A run that was stopped between the two is made good by the next: a month is refreshed
        whenever the trip tables hold more of it than when it was last summed.
        """
        held = []
        for service in ("yellow", "green"):
            target = f"{self.root}/{service}_trips"
            LD.backfill(self.spark, self.lines, target, service, first_month, last_month, f"{self.root}/quarantine_{service}")
            held.append(LD.rows_by_pickup_month(self.spark, target))
        now = held[0].union(held[1]).groupBy("pickup_month").agg(F.sum("count").alias("count"))
        if layout.path_exists(self.spark, self.path):
            summed = self.spark.read.parquet(self.path).where("service_type IS NULL").select(
                F.col("month").cast("date"), "total_monthly_trips")
            now = now.join(summed, now["pickup_month"].eqNullSafe(summed["month"]) & (now["count"] == summed["total_monthly_trips"]),
                           "left_anti")
        touched = {r[0]: r[1] for r in now.collect()}  # one row per month
        if touched:
            self._refresh(touched)
        return list(touched)

    def _refresh(self, months: dict[dt.date | None, int]) -> None:
        raw = {service: LD.raw_from_loaded(LD.read_months(
            self.spark, f"{self.root}/{service}_trips", LD.database_layout(service), list(months)), service)
            for service in ("yellow", "green")}
        revenue = M.monthly_zone_revenue(M.fact_trips(M.stage_green(raw["green"]), M.stage_yellow(raw["yellow"]), self.zones))
        # A row without service holds the number of loaded rows that each month was summed from.
        marks = self.spark.createDataFrame(list(months.items()), "month date, total_monthly_trips long")
        rows = revenue.withColumn("month", F.to_date("revenue_month")).unionByName(marks, allowMissingColumns=True)
        (rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.path))

    def read(self) -> DataFrame:
        """One row per zone name, month and service."""
        return self.spark.read.parquet(self.path).where("service_type IS NOT NULL").drop("month")


def refresh_touched_months(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """The revenue mart after one more month of files (default: the latest) is loaded.

    ``refreshed`` marks the months that the load touched; the others' files stay as they were.
    """
    lines = _lines(spark, tables_dir)
    delivered = sorted(r[0] for r in lines.select(L.file_month()).distinct().collect() if r[0])
    month = month or delivered[-1]
    mart = RevenueMart(spark, lines, read_table(spark, tables_dir, "taxi_zones"), work_dir(spark, "revenue_mart"))
    earlier = [m for m in delivered if m < month]
    if earlier:
        mart.load(earlier[0], earlier[-1])
    touched = mart.load(month, month)
    revenue_month = F.to_date("revenue_month")
    refreshed = F.when(revenue_month.isNull(), None in touched).otherwise(revenue_month.isin([m for m in touched if m]))
    return mart.read().withColumn("refreshed", refreshed)


def normalize_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file of each service cast to its schema, one folder per month.

    Both services are written (to ``{root}/yellow`` and ``{root}/green``);
    the yellow table is returned, read back across all month folders.
    """
    root = work_dir(spark, "normalized")
    lines = _lines(spark, tables_dir)
    for service in ("yellow", "green"):
        lay = L.service_layout(service)
        parsed = L.parse_lines(L.select_files(lines, service), lay).keep()
        rows = parsed.rows.withColumn("file_month", L.file_month()).select(
            "file_month", *[n for n, _ in lay])
        # Lines arrive grouped by file, so each task writes one or two month
        # folders; no shuffle is needed to lay the output out by month.
        rows.write.mode("overwrite").partitionBy("file_month").parquet(f"{root}/{service}")
        parsed.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine_{service}")
        parsed.release()
    back = spark.read.parquet(f"{root}/yellow")
    return back.select("file_month", *[n for n, _ in YELLOW_SCHEMA_FIELDS])


YELLOW_SCHEMA_FIELDS = [(f.name, f.dataType) for f in YELLOW_SCHEMA.fields]


def _derby_url(spark: SparkSession, name: str) -> str:
    folder = as_local_path(work_dir(spark, name))
    if folder is None:
        raise RuntimeError("the embedded database needs a local folder")
    return f"jdbc:derby:{folder}/db;create=true"


def ingest_month_to_database(spark: SparkSession, tables_dir: str,
                             url: str | None = None, month: str = "2021-01",
                             chunk_rows: int = 100_000) -> DataFrame:
    """Yellow 2021-01 lines typed and written to a database table in chunks.

    Without a ``url`` an embedded Derby database private to this process
    is used.  Returns the table read back from the database.
    """
    root = work_dir(spark, "ingest")
    url = url or _derby_url(spark, "trips_db")
    lay = L.service_layout("yellow")
    parsed = LD.parse_month(_lines(spark, tables_dir), "yellow", month, lay).keep()
    written = Observation("rows_written")
    rows = parsed.rows.select(*[n for n, _ in lay]).observe(written, F.count(F.lit(1)).alias("n"))
    jdbc.write_table(rows, url, "yellow_trips", chunk_rows)
    parsed.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    parsed.release()
    log.info("wrote %d rows of yellow %s to the database", written.get.get("n", 0), month)
    return jdbc.read_table(spark, url, "yellow_trips")


def database_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup day of the month loaded into the database.

    The read back is split into parallel range queries on PULocationID.
    """
    url = _derby_url(spark, "trips_db")
    ingest_month_to_database(spark, tables_dir, url)
    table = jdbc.read_split(spark, url, "yellow_trips", "PULocationID", partitions=8)
    return (table.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_day"))
            .agg(F.count(F.lit(1)).alias("trips")))


def rewrite_month_files(spark: SparkSession, tables_dir: str, month: str = "2024-10",
                        n_files: int = 4) -> DataFrame:
    """One month of yellow trips rewritten as ``n_files`` even Parquet files."""
    from farebox.functions.columns import month_range
    yellow = read_table(spark, tables_dir, "yellow_trips")
    rows = yellow.where(month_range("tpep_pickup_datetime", month))
    dest = f"{work_dir(spark, 'month_files')}/yellow_{month}"
    return layout.write_even_files(rows, dest, n_files, schema=YELLOW_SCHEMA)


def hvfhv_to_parquet(spark: SparkSession, tables_dir: str, month: str = "2021-01",
                     n_files: int = 24) -> DataFrame:
    """A month of high-volume trips, read with the declared schema, as 24 files."""
    from farebox.functions.columns import month_range
    trips = spark.read.schema(HVFHV_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/hvfhv_trips.parquet")
    rows = trips.where(month_range("pickup_datetime", month))
    dest = f"{work_dir(spark, 'hvfhv')}/hvfhv_{month}"
    return layout.write_even_files(rows, dest, n_files, schema=HVFHV_SCHEMA)
