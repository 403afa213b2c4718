"""Writers: delimited text, one folder per key, one ranked file per group,
declared (partitioned) tables and appends into them.

Writers that split output by a key partition on a *copy* of the key, so the
key column itself stays in every written row, unchanged, and the files are
self-describing when moved.  Spark names a NULL (and an empty) key folder
``__HIVE_DEFAULT_PARTITION__``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOLDER = "folder"
# Folder name used for an empty-string group in writers that keep empty and
# NULL groups apart; NULL goes to Spark's default partition folder.
EMPTY_FOLDER = "__EMPTY__"


def sink_delimited(df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str] = (),
                   sep: str = ",", key_sep: str = "\t", partition_by: Sequence[str] = ()) -> None:
    """Write ``k1<sep>k2...<key_sep>v1<sep>v2...`` text lines (or just the keys).

    NULL fields are written as empty text, so a line keeps its field count.
    """
    def joined(cols: Sequence[str]):
        return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    line = joined(keys) if not values else F.concat(joined(keys), F.lit(key_sep), joined(values))
    out = df.select(*partition_by, line.alias("value"))
    if partition_by:
        # A folder's lines meet in few tasks, so it has few files; large folders are still split.
        out = out.hint("rebalance", *partition_by)
    out.write.mode("overwrite").partitionBy(*partition_by).text(path)


def split_by_key(df: DataFrame, key: str, path: str) -> None:
    """Write every row, unchanged and with all its columns, into one folder per
    value of ``key`` (NULL and empty text share Spark's default folder).

    The ``rebalance`` hint lets adaptive execution split a large key over
    several tasks and merge small ones, so a key holding a third of the rows
    does not land in one task, and no empty file is written.
    """
    out = df.withColumn(FOLDER, F.col(key)).hint("rebalance", FOLDER)
    out.write.mode("overwrite").partitionBy(FOLDER).parquet(path)


def read_split(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a :func:`split_by_key` output: the rows plus the folder name
    as text (NULL for the default folder)."""
    full = T.StructType(list(schema.fields) + [T.StructField(FOLDER, T.StringType())])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def sink_ranked(df: DataFrame, group: str, path: str, rank: str = "rank") -> None:
    """One file per group, rows in rank order (best first).

    Each group is sent whole to one task, which is safe because a ranked
    group holds at most k rows.  Empty and NULL groups are kept apart.
    """
    folder = F.when(F.col(group) == "", F.lit(EMPTY_FOLDER)).otherwise(F.col(group))
    out = (df.withColumn(FOLDER, folder)
           .repartition(FOLDER)
           .sortWithinPartitions(FOLDER, rank))
    out.write.mode("overwrite").partitionBy(FOLDER).parquet(path)


def read_ranked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a :func:`sink_ranked` output with its declared columns."""
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .select(*schema.fieldNames()))


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 fmt: str = "parquet", partition_by: Sequence[str] = (),
                 options: dict[str, str] | None = None) -> str:
    """Declare a table with an explicit schema (plain, delimited or partitioned)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    sql = f"CREATE TABLE `{name}` ({cols}) USING {fmt}"
    if options:
        sql += " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    sql += f" LOCATION '{location}'"
    spark.sql(sql)
    return name


def bucketed_table(df: DataFrame, name: str, by: str, buckets: int, location: str) -> str:
    """Write ``df`` as table ``name`` in ``buckets`` sorted by ``by``.

    Jobs that group or join the table by that column find its rows together and
    need no shuffle.  A key stays in one bucket, so choose enough of them that each
    fits a task, and another column where single keys are very large.
    """
    (df.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by)
     .option("path", location).format("parquet").saveAsTable(name))
    return name


def load_table(df: DataFrame, name: str, overwrite_partitions: bool = False) -> None:
    """Append ``df`` to table ``name`` by column position of the declared schema,
    or, with ``overwrite_partitions``, replace exactly the partitions that
    ``df`` holds (dynamic partition overwrite) and leave the others alone."""
    cols = df.sparkSession.table(name).columns
    out = df.select(*cols)
    partition_cols = [c.name for c in df.sparkSession.catalog.listColumns(name) if c.isPartition]
    if partition_cols:
        out = out.hint("rebalance", *partition_cols)
    if not overwrite_partitions:
        out.write.insertInto(name)
        return
    # insertInto takes the overwrite mode from the session, not from writer
    # options, so it is set for this statement only.
    conf = df.sparkSession.conf
    key = "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(key)
    conf.set(key, "dynamic")
    try:
        out.write.insertInto(name, overwrite=True)
    finally:
        conf.set(key, before)
