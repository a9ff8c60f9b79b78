"""Readers, relational helpers and the stateful window variant (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import gzip
import json

from pyspark.sql import functions as F

from farebox.functions.columns import from_epoch_millis
from farebox.operators import relational as R
from farebox.schemas import YELLOW_COLUMNS, struct
from farebox.sources import feeds, files
from farebox.streaming import windows as WN

HEADER = ",".join(n for n, _ in YELLOW_COLUMNS)
ROW = "1,2020-01-05 10:00:00,2020-01-05 10:10:00,1,2.5,1,N,10,20,1,9.5,0.5,0.5,2,0,0.3,12.8,2.5"


def test_csv_readers(spark, tmp_path):
    path = tmp_path / "yellow_tripdata_2020-01.csv.gz"
    with gzip.open(path, "wt") as f:
        f.write("\n".join([HEADER, ROW, ROW + ",,", ROW.replace(",2.5,1,N", ",n/a,1,N")]) + "\n")
    text = files.read_csv(spark, str(path))
    assert set(dict(text.dtypes).values()) == {"string"} and text.count() == 3
    typed = files.read_csv(spark, str(path), schema=struct(YELLOW_COLUMNS))
    assert dict(typed.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    lenient = files.read_csv_lenient(spark, str(path), YELLOW_COLUMNS)
    assert lenient.rows.count() == 2 and lenient.quarantine.count() == 1
    assert lenient.quarantine.first()["file_name"] == path.name


def test_json_records_keep_absent_apart_from_null(spark, tmp_path):
    doc = {"products": [{"brand": "A", "price": 1.5}, {"price": "2"}, {"brand": None}]}
    (tmp_path / "page.json").write_text(json.dumps(doc))
    (tmp_path / "torn.json").write_text('{"products": [')
    recs = files.read_json_records(spark, str(tmp_path), "products")
    kept = feeds.keep_fields(recs, ["brand"]).collect()
    assert sorted((r["brand"] is None, r["brand"] or "") for r in kept) == \
        [(False, "A"), (False, "N/A"), (True, "")]


def test_load_seed_casts(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("LocationID,Borough\n1,Alder\n2,Birch\n")
    seed = files.load_seed(spark, str(tmp_path / "zones.csv"), {"LocationID": "int"})
    assert dict(seed.dtypes)["LocationID"] == "int" and seed.count() == 2


def test_fill_defaults_top_k_last_rows_and_percentile_over(spark):
    df = spark.createDataFrame([(1, None, 0.0), (2, 3, 1.0), (3, 1, 2.0), (4, 2, 3.0)],
                               "id int, n int, v double")
    filled = R.fill_defaults(df, {"n": 0}, {"n": "bigint"})
    assert [r["n"] for r in filled.orderBy("id").collect()] == [0, 3, 1, 2]
    assert [r["id"] for r in R.top_k(df, [F.col("v").desc(), F.col("id")], 2).collect()] == [4, 3]
    assert [r["id"] for r in R.last_rows(df, ["v"], 1).collect()] == [4]
    p = R.percentile_over(df.withColumn("g", F.lit(1)), "v", [0.9], ["g"]).first()["p90"]
    assert abs(p - 2.7) < 1e-9


def test_epoch_millis_drops_fractions(spark):
    df = spark.createDataFrame([(1710007200183.045,)], "ms double")
    got = df.select(from_epoch_millis("ms").alias("t")).first()["t"]
    assert got.replace(tzinfo=None) == dt.datetime(2024, 3, 9, 18, 0, 0, 183000)


def test_stateful_window_counts_match_batch_in_one_micro_batch(spark, tmp_path):
    rows = [(1, dt.datetime(2024, 3, 9, 18, 0, s)) for s in (0, 10, 30, 59)] + \
           [(1, dt.datetime(2024, 3, 9, 18, 1, 5)), (2, dt.datetime(2024, 3, 9, 18, 1, 6))]
    df = spark.createDataFrame(rows, "k int, t timestamp")
    src = str(tmp_path / "in")
    df.write.parquet(src)
    stream = spark.readStream.schema("k int, t timestamp").parquet(src)
    counts = WN.stateful_window_counts(stream, "t", ["k"], "1 minute", "1 second")
    q = (counts.writeStream.outputMode("update").format("memory").queryName("swc")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("select window_start, k, max(count) c from swc group by 1, 2")
    want = WN.window_counts(df, "t", ["k"], "1 minute").select("window_start", "k",
                                                               F.col("count").alias("c"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
