"""Landed-line parsing, insert-only merges, backfill and file layouts.

Lines and trips below are made up for the tests, except where a test reads
the shared test tables.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from farebox.functions.columns import month_range
from farebox.jobs.loading import load_csv_folder, refresh_revenue
from farebox.operators import layout
from farebox.sources.files import read_numbered_lines
from farebox.sources.tables import read_table
from tests.conftest import data_dir

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,"
          "extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,"
          "congestion_surcharge")
GOOD = "1,2020-01-05 10:00:00,2020-01-05 10:10:00,1,2.5,1,N,10,20,1,9.5,0.5,0.5,2,0,0.3,12.8,2.5"


def scratch(spark, name):
    from farebox.session import checkpoint_root
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def lines_df(spark, lines, file_name="yellow_tripdata_2020-01_000.csv"):
    rows = [(file_name, 1, HEADER)] + [(file_name, i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def test_even_files(spark):
    yellow = read_table(spark, data_dir(), "yellow_trips")
    rows = yellow.where(month_range("tpep_pickup_datetime", "2019-03"))
    dest = scratch(spark, "even")
    back = layout.write_even_files(rows, dest, 4)
    local = dest.replace("file:", "")
    files = [f for f in os.listdir(local) if f.endswith(".parquet")]
    assert len(files) == 4
    counts = [spark.read.parquet(os.path.join(dest, f)).count() for f in files]
    assert max(counts) - min(counts) <= 1
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_day_partitions_answer_like_the_flat_table(spark):
    yellow = read_table(spark, data_dir(), "yellow_trips")
    out = layout.write_by_day(yellow, "tpep_pickup_datetime", scratch(spark, "byday"),
                              "pickup_date", cluster_by=["VendorID"])
    assert out.count() == yellow.count()
    day = dt.date(2019, 4, 13)
    a = out.where(F.col("pickup_date") == F.lit(day)).drop("pickup_date")
    b = yellow.where(F.to_date("tpep_pickup_datetime") == F.lit(day))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = out.where(F.col("pickup_date") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_even_files_stay_within_one_row_across_many_input_splits(spark):
    df = spark.range(0, 1003, numPartitions=7).withColumn("v", F.col("id") * 2)
    dest = scratch(spark, "even_splits")
    back = layout.write_even_files(df, dest, 24)
    local = dest.replace("file:", "")
    files = [f for f in os.listdir(local) if f.endswith(".parquet")]
    counts = [spark.read.parquet(os.path.join(dest, f)).count() for f in files]
    assert len(files) == 24 and max(counts) - min(counts) <= 1
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_refreshing_again_leaves_the_mart_unchanged(spark):
    from farebox.jobs.loading import refresh_revenue
    root = scratch(spark, "refresh")
    first = refresh_revenue(spark, data_dir(), root).collect()
    again = refresh_revenue(spark, data_dir(), root)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, first), key=str)


def write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write("".join(line + "\n" for line in [HEADER, *lines]))


def test_csv_files_load_into_lasting_tables(spark, tmp_path):
    folder, root = f"{tmp_path}/landed", f"{tmp_path}/tables"
    other, late = GOOD.replace(",10,20,", ",10,21,"), GOOD.replace("2020-01-05", "2020-01-31")
    write_csv(folder, "yellow_tripdata_2020-01_000.csv", [GOOD, GOOD, "torn", other, "torn"])
    write_csv(folder, "yellow_tripdata_2020-02_000.csv", [GOOD, late, late])
    write_csv(folder, "yellow_tripdata_2020-02_001.csv", [late])
    write_csv(folder, "yellow_tripdata_2020-03_000.csv", [])
    write_csv(folder, "notes_2020-03.csv", [GOOD])
    log = load_csv_folder(spark, folder, root, ["yellow"])
    assert sorted(tuple(r)[2:] for r in log.collect()) == [
        ("yellow_tripdata_2020-01_000.csv", 5, 2, 0, 3, 3), ("yellow_tripdata_2020-02_000.csv", 3, 0, 1, 2, 6),
        ("yellow_tripdata_2020-02_001.csv", 1, 0, 0, 1, 6), ("yellow_tripdata_2020-03_000.csv", 0, 0, 0, 0, 6)]
    write_csv(folder, "yellow_tripdata_2020-03_001.csv", [late.replace("2020-01-31", "2020-03-01"), "torn"])
    again = load_csv_folder(spark, folder, root, ["yellow"]).where("run = 2")
    assert sorted(tuple(r)[2:] for r in again.collect())[3:] == [
        ("yellow_tripdata_2020-03_000.csv", 0, 0, 0, 0, 7), ("yellow_tripdata_2020-03_001.csv", 2, 1, 0, 1, 7)]
    assert again.selectExpr("sum(inserted)", "sum(already_loaded)").first() == (1, 7)
    bad = spark.read.parquet(f"{root}/quarantine_yellow")
    assert sorted((r.file_name[16:23], r.line_number) for r in bad.collect()) == [("2020-01", 4), ("2020-01", 6), ("2020-03", 3)]
    one = load_csv_folder(spark, folder, f"{tmp_path}/other", ["yellow", "green"], "2020-02", "2020-02")
    assert sorted((r.filename[16:27], r.inserted) for r in one.collect()) == [("2020-02_000", 3), ("2020-02_001", 1)]


def test_line_numbers_of_a_file_read_in_many_splits(spark, tmp_path):
    lengths = {"a.csv": 5000, "b.csv": 1, "c.csv": 3000}
    for name, n in lengths.items():
        (tmp_path / name).write_text("".join(f"{i}{'x' * (i % 50)}\n" for i in range(1, n + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = read_numbered_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 4
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == sum(lengths.values())
    assert all(r.line.rstrip("x") == str(r.line_number) for r in rows)
