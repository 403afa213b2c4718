"""A restart after a stop resumes where it stopped: nothing lost, nothing
counted twice, late rows included."""

import datetime
import os

from pyspark.sql import functions as F

from batchcraft.sources.tables import USER_LOG
from batchcraft.streaming import log_stream


def log_rows(spark, n, offset=0):
    # Made-up log rows for the test; every fifth row arrives days late.
    base = datetime.datetime(2026, 11, 11, tzinfo=datetime.timezone.utc)
    rows = []
    for i in range(offset, offset + n):
        late = datetime.timedelta(days=15 if i % 5 == 0 else 0, seconds=i)
        rows.append((i % 13, i % 7, 1, 4044, None if i % 11 == 0 else 3, 11, 1 + i % 9,
                     2 if i % 3 else 0, 1, i % 3, ["A", "B ", None, ""][i % 4], base + late))
    return spark.createDataFrame(rows, USER_LOG)


def drop_files(spark, folder, df, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_ingest_and_counts_survive_restarts(spark, tmp_path):
    root = str(tmp_path)
    src = os.path.join(root, "landing")
    first, second = log_rows(spark, 60), log_rows(spark, 40, offset=60)
    drop_files(spark, src, first, 3)
    sink, ck = os.path.join(root, "sink"), os.path.join(root, "ck")
    days, ck2 = os.path.join(root, "days"), os.path.join(root, "ck2")
    sales, ck3 = os.path.join(root, "sales"), os.path.join(root, "ck3")
    for _ in range(2):                       # second run finds nothing new
        log_stream.ingest(spark, src, sink, ck, max_files_per_trigger=1)
        log_stream.purchases_by_day(spark, src, days, ck2, max_files_per_trigger=1)
        log_stream.sales_by_province_item(spark, src, sales, ck3, max_files_per_trigger=1)
    drop_files(spark, src, second, 2)
    log_stream.ingest(spark, src, sink, ck, max_files_per_trigger=1)
    log_stream.purchases_by_day(spark, src, days, ck2, max_files_per_trigger=1)
    log_stream.sales_by_province_item(spark, src, sales, ck3, max_files_per_trigger=1)

    everything = first.unionByName(second)
    got = spark.read.schema(USER_LOG).parquet(sink)
    assert got.count() == 100 and got.exceptAll(everything).count() == 0
    assert everything.exceptAll(got).count() == 0

    buys = everything.where("action = 2")
    want_days = {(r.month, r.day): (r.p, r.b) for r in buys.groupBy("month", "day").agg(
        F.count(F.lit(1)).alias("p"), F.count_distinct("user_id").alias("b")).collect()}
    got_days = {(r.month, r.day): (r.purchases, r.buyers)
                for r in log_stream.read_purchases_by_day(spark, days).collect()}
    assert got_days == want_days

    want_sales = {(r.province, r.item_id): r.n for r in buys.groupBy("province", "item_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    got_sales = {(r.province, r.item_id): r.n
                 for r in log_stream.read_sales_by_province_item(spark, sales).collect()}
    assert got_sales == want_sales


def test_a_log_without_purchases_gives_no_rows(spark, tmp_path):
    root = str(tmp_path)
    src = os.path.join(root, "landing")
    drop_files(spark, src, log_rows(spark, 10).withColumn("action", F.lit(0)), 1)
    log_stream.purchases_by_day(spark, src, os.path.join(root, "days"), os.path.join(root, "c1"))
    log_stream.sales_by_province_item(spark, src, os.path.join(root, "sales"), os.path.join(root, "c2"))
    assert log_stream.read_purchases_by_day(spark, os.path.join(root, "days")).count() == 0
    assert log_stream.read_sales_by_province_item(spark, os.path.join(root, "sales")).count() == 0
