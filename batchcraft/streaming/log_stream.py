"""The shopping log read as an unbounded stream.

The source is a folder (or one file) of Parquet log rows, read with the
fixed log schema; new files are picked up as they arrive, optionally a few
per micro-batch.  Every query keeps its progress in a checkpoint folder, so
a restart resumes after the last committed batch.

* ``ingest``: rows appended unchanged to a Parquet sink.  The file sink
  commits each batch in its own log, so a replayed batch is never written
  twice and readers only see committed files.
* ``purchases_by_day`` and ``sales_by_province_item``: streaming
  aggregations in update mode.  Each micro-batch emits the keys whose totals
  changed, with their new totals, and ``foreachBatch`` adds them to a batch
  store, whose readers take the newest total per key.  Because rows carry
  totals, not increments, a batch replayed after a failure changes nothing.  No watermark
  drops late rows: a row counts toward its key however late it arrives.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from batchcraft.functions.codes import PURCHASE
from batchcraft.session import new_work_path
from batchcraft.sources.batches import BATCH, BatchStore
from batchcraft.sources.tables import USER_LOG, table_path


# New files taken per micro-batch, so a large backlog is drained in bounded
# batches rather than one.
MAX_FILES_PER_TRIGGER = 1000


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: folders are used as they are; a single
    file is addressed through a one-name glob, since the source lists a folder."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(at):
        folder, name = os.path.split(path)
        return os.path.join(folder, "{" + name + "}")
    return path


def read_log_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    reader = spark.readStream.schema(USER_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source(spark, path))


def _run(writer, once: bool) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
           max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, once: bool = True) -> StreamingQuery:
    """Append every source row, unchanged, to the Parquet sink at ``sink``."""
    rows = read_log_stream(spark, source, max_files_per_trigger)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _run(writer, once)


BUYER_DAYS = T.StructType([T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType()),
                           T.StructField("user_id", T.LongType()), T.StructField("n", T.LongType())])
PROVINCE_ITEMS = T.StructType([T.StructField("province", T.StringType()), T.StructField("item_id", T.LongType()),
                               T.StructField("n", T.LongType())])


def _buyer_days(spark: SparkSession, table: str) -> BatchStore:
    return BatchStore(spark, table, BUYER_DAYS, ["month", "day", "user_id"])


def _province_items(spark: SparkSession, table: str) -> BatchStore:
    return BatchStore(spark, table, PROVINCE_ITEMS, ["province", "item_id"])


def _keep_totals(counts: DataFrame, store: BatchStore, checkpoint: str, once: bool) -> StreamingQuery:
    """Write every micro-batch's changed totals to ``store``."""
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: store.write(batch, number)))
    return _run(writer, once)


def purchases_by_day(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, once: bool = True) -> StreamingQuery:
    """Keep purchase rows per event date and buyer; readers sum them up by date."""
    rows = read_log_stream(spark, source, max_files_per_trigger).where(
        (F.col("action") == PURCHASE) & F.col("month").isNotNull() & F.col("day").isNotNull())
    counts = rows.groupBy("month", "day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return _keep_totals(counts, _buyer_days(spark, table), checkpoint, once)


def read_purchases_by_day(spark: SparkSession, table: str) -> DataFrame:
    """Purchases and distinct buyers per event date; no rows before the first purchase."""
    newest = _buyer_days(spark, table).current()
    return newest.groupBy("month", "day").agg(F.sum("n").alias("purchases"), F.count("*").alias("buyers"))


def sales_by_province_item(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                           once: bool = True) -> StreamingQuery:
    """Keep purchase counts per (province, item_id)."""
    rows = read_log_stream(spark, source, max_files_per_trigger).where(F.col("action") == PURCHASE)
    counts = rows.groupBy("province", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return _keep_totals(counts, _province_items(spark, table), checkpoint, once)


def read_sales_by_province_item(spark: SparkSession, table: str) -> DataFrame:
    """Purchases per (province, item_id); no rows before the first purchase."""
    return _province_items(spark, table).current()


# Revisions of the daily sales, and next to them the buyers that they have counted.
REVISIONS = T.StructType([T.StructField(*f) for f in (
    ("month", T.IntegerType()), ("day", T.IntegerType()), ("arrived", T.DateType()), ("added", T.LongType()),
    ("purchases", T.LongType()), ("buyers", T.LongType()), ("user_id", T.LongType()), ("kind", T.StringType()))])
SALE_DAY = ["month", "day"]


def sales_revisions(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, once: bool = True) -> StreamingQuery:
    """Record how the sales of each day change with every date on which log rows arrive.

    Files must come in the order of their arrival dates.  Each micro-batch adds its
    revisions and newly seen buyers to ``table`` as one batch and leaves earlier
    ones as they are.  A batch that is repeated after a stop builds on those before
    it, so nothing is lost or counted twice.
    """
    store = BatchStore(spark, table, REVISIONS, partition_by=["kind"])

    def revise(rows: DataFrame, number: int) -> None:
        sales = (rows.where((F.col("action") == PURCHASE) & F.col("month").isNotNull() & F.col("day").isNotNull())
                 .groupBy(*SALE_DAY, "user_id", F.to_date("logged_at").alias("arrived")).agg(F.count("*").alias("n"))
                 .persist(StorageLevel.MEMORY_AND_DISK))
        earlier = store.read().where(F.col(BATCH) < number)
        known = earlier.where("kind = 'buyer'").select(*SALE_DAY, "user_id")
        totals = earlier.where("kind = 'revision'").groupBy(*SALE_DAY).agg(
            F.max("purchases").alias("purchases_before"), F.max("buyers").alias("buyers_before"))
        buyers = sales.groupBy(*SALE_DAY, "user_id").agg(F.min("arrived").alias("arrived")).join(known, [*SALE_DAY, "user_id"], "left_anti")
        new = buyers.groupBy(*SALE_DAY, "arrived").agg(F.count("*").alias("new_buyers"))
        upto = Window.partitionBy(*SALE_DAY).orderBy("arrived")
        so_far = lambda before, n: (F.coalesce(before, F.lit(0)) + F.sum(F.coalesce(n, F.lit(0))).over(upto)).alias(before.removesuffix("_before"))
        revisions = (sales.groupBy(*SALE_DAY, "arrived").agg(F.sum("n").alias("added"))
                     .join(new, [*SALE_DAY, "arrived"], "left").join(totals, SALE_DAY, "left")
                     .select(*SALE_DAY, "arrived", "added", so_far("purchases_before", "added"), so_far("buyers_before", "new_buyers"),
                             F.lit("revision").alias("kind")))
        try:
            store.write(revisions.unionByName(buyers.drop("arrived").withColumn("kind", F.lit("buyer")), True), number)
        finally:
            sales.unpersist()

    logged = read_log_stream(spark, source, max_files_per_trigger)
    return _run(logged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(revise), once)


def read_sales_revisions(spark: SparkSession, table: str) -> DataFrame:
    """One row per day of sale and arrival date with sales: rows added, and purchases and buyers so far."""
    rows = BatchStore(spark, table, REVISIONS, partition_by=["kind"]).read()
    return rows.where("kind = 'revision'").select(*SALE_DAY, "arrived", "added", "purchases", "buyers")


# ---------------------------------------------------------------- jobs

def _paths(spark: SparkSession, job: str, target: str | None) -> tuple[str, str]:
    """Table and checkpoint below ``target``, which a later call resumes, or below a new folder."""
    root = target or new_work_path(spark, job)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def stream_log_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream ``user_log`` into a Parquet sink until drained; return the sink."""
    sink, checkpoint = _paths(spark, "stream_log_ingest", target)
    ingest(spark, table_path(data_dir, "user_log"), sink, checkpoint)
    return spark.read.schema(USER_LOG).parquet(sink)


def stream_purchases_by_day(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Running purchases and buyers per event date over the log stream."""
    table, checkpoint = _paths(spark, "stream_purchases_by_day", target)
    purchases_by_day(spark, table_path(data_dir, "user_log"), table, checkpoint)
    return read_purchases_by_day(spark, table)


def stream_sales_by_province_item(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Running purchase counts per (province, item) over the log stream."""
    table, checkpoint = _paths(spark, "stream_sales_by_province_item", target)
    sales_by_province_item(spark, table_path(data_dir, "user_log"), table, checkpoint)
    return read_sales_by_province_item(spark, table)


def daily_sales_revisions(spark: SparkSession, folder: str, target: str | None = None, max_files_per_trigger: int | None = 50) -> DataFrame:
    """How each day's sales figures were revised as the log files of ``folder`` arrived."""
    table, checkpoint = _paths(spark, "daily_sales_revisions", target)
    sales_revisions(spark, folder, table, checkpoint, max_files_per_trigger)
    return read_sales_revisions(spark, table)


STREAM_LOG_INGEST_SQL = "SELECT * FROM user_log"

STREAM_PURCHASES_BY_DAY_SQL = """
SELECT month, day, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM user_log
WHERE action = 2 AND month IS NOT NULL AND day IS NOT NULL GROUP BY month, day
"""

STREAM_SALES_BY_PROVINCE_ITEM_SQL = """
SELECT province, item_id, count(*) AS n FROM user_log WHERE action = 2 GROUP BY province, item_id
"""
