"""Fixed schemas of the input tables and a reader that applies them.

Schemas are declared, never inferred: a declared read schema lets Parquet
prune columns and push filters, and a drifted file fails loudly instead of
silently changing a type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cat_id", T.IntegerType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("brand_id", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("action", T.IntegerType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("province", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

# The eleven fields of a raw comma-separated log line, in file order.
LOG_LINE_FIELDS = [f for f in USER_LOG.fields if f.name != "logged_at"]

LOG_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TRAIN_PAIRS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

RELATION_A = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("rel", T.StringType()),
])

RELATION_B = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("height", T.DoubleType()),
])

MATRIX_ENTRIES = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("v", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

START_CENTROIDS = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

CELL_PUTS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "user_log": USER_LOG,
    "log_lines": LOG_LINES,
    "train_pairs": TRAIN_PAIRS,
    "relation_a": RELATION_A,
    "relation_b": RELATION_B,
    "matrix_entries": MATRIX_ENTRIES,
    "text_lines": TEXT_LINES,
    "points": POINTS,
    "start_centroids": START_CENTROIDS,
    "cell_puts": CELL_PUTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder (one Parquet file or folder each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
