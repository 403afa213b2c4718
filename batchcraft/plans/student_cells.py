"""Jobs over the student cell store's write log ``cell_puts``: the current
snapshot, incremental merges into a stored snapshot, point reads, row views,
a course pivot, and per-cell version history; plus the turning of person
records into cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchcraft.operators import cells
from batchcraft.session import new_work_path
from batchcraft.sources.batches import BatchStore
from batchcraft.sources.tables import read_table

# 1 July 2026 00:00 UTC in epoch milliseconds: the boundary between the stored
# snapshot and the batch merged into it.
UPSERT_CUTOFF_MS = 1782864000000
# Row keys fetched by cells_get_rows.
GET_ROW_KEYS = ("0000000000", "000000017")
# Declared course columns of the pivot, matched to qualifiers exactly.
COURSES = ("Chinese", "Math", "Physics", "English")


def _puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts")


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.cells_snapshot(_puts(spark, data_dir))


def cells_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current cells, written sorted by (row_key, family, qualifier) and
    read back."""
    path = new_work_path(spark, "cells_snapshot")
    _snapshot(spark, data_dir).orderBy(*cells.CELL).write.parquet(path)
    return spark.read.parquet(path)


CELLS_SNAPSHOT_SQL = """
WITH d AS (SELECT row_key, family, qualifier, max(ts) AS dts FROM cell_puts WHERE op = 'delete'
           GROUP BY row_key, family, qualifier),
     p AS (SELECT c.row_key, c.family, c.qualifier, c.ts, c.value
           FROM cell_puts c LEFT JOIN d USING (row_key, family, qualifier)
           WHERE c.op = 'put' AND (d.dts IS NULL OR c.ts > d.dts)),
     r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                        ORDER BY ts DESC, value DESC) AS rk FROM p)
SELECT row_key, family, qualifier, ts, value FROM r WHERE rk = 1
"""


LATEST = T.StructType([*(T.StructField(c, T.StringType()) for c in cells.CELL), T.StructField("ts", T.LongType()),
                       T.StructField("is_delete", T.BooleanType()), T.StructField("value", T.StringType())])


class SnapshotStore:
    """A stored cell table that takes in batches of mutations.

    ``merge`` writes the batch's own latest mutations; readers take the greatest
    mutation per cell over all batches, so order and repeats do not matter.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.batches = BatchStore(spark, path, LATEST, cells.CELL, ["ts", "is_delete", "value"])

    def merge(self, mutations: DataFrame) -> None:
        self.batches.write(cells.latest_mutations(mutations).sortWithinPartitions(*cells.CELL), self.batches.next_batch())

    def snapshot(self) -> DataFrame:
        return cells.live_cells(self.batches.current())


def cells_upsert_batch(spark: SparkSession, data_dir: str, cutoff_ms: int = UPSERT_CUTOFF_MS,
                       target: str | None = None) -> DataFrame:
    """Store the snapshot of mutations before ``cutoff_ms``, merge the later
    ones into it, and return the merged snapshot.  With ``target``, both go
    into the store there."""
    puts = _puts(spark, data_dir)
    store = SnapshotStore(spark, target or new_work_path(spark, "cells_store"))
    store.merge(puts.where(F.col("ts") < cutoff_ms))
    store.merge(puts.where(F.col("ts") >= cutoff_ms))
    return store.snapshot()


CELLS_UPSERT_BATCH_SQL = CELLS_SNAPSHOT_SQL


def cells_get_rows(spark: SparkSession, data_dir: str, keys=GET_ROW_KEYS) -> DataFrame:
    """Current cells of the listed row keys."""
    return cells.cells_get(_snapshot(spark, data_dir), list(keys))


CELLS_GET_ROWS_SQL = CELLS_SNAPSHOT_SQL.replace(
    "WHERE rk = 1", "WHERE rk = 1 AND row_key IN ('0000000000', '000000017')")


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per row key with a 'family:qualifier' -> value map."""
    return cells.cells_to_rows(_snapshot(spark, data_dir))


def cells_pivot_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student with one text column per declared course."""
    return cells.cells_pivot(_snapshot(spark, data_dir), "Courses", COURSES)


CELLS_PIVOT_COURSES_SQL = "WITH s AS (" + CELLS_SNAPSHOT_SQL + """)
SELECT row_key,
       max(value) FILTER (WHERE qualifier = 'Chinese') AS "Chinese",
       max(value) FILTER (WHERE qualifier = 'Math') AS "Math",
       max(value) FILTER (WHERE qualifier = 'Physics') AS "Physics",
       max(value) FILTER (WHERE qualifier = 'English') AS "English"
FROM s WHERE family = 'Courses' AND qualifier IN ('Chinese', 'Math', 'Physics', 'English')
GROUP BY row_key
"""


def cells_from_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records of file ``a1`` as 'Description' cells, one per non-NULL
    attribute."""
    a1 = read_table(spark, data_dir, "relation_a").where(F.col("rel") == "a1")
    return cells.cells_from_rows(a1, "id", "Description", ["name", "age", "weight"])


def cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: put and delete counts, first and last write, and liveness."""
    return cells.cell_versions(_puts(spark, data_dir))


CELL_VERSIONS_SQL = "WITH s AS (" + CELLS_SNAPSHOT_SQL + """)
SELECT c.row_key, c.family, c.qualifier, count(*) FILTER (WHERE op = 'put') AS puts,
       count(*) FILTER (WHERE op = 'delete') AS deletes, min(c.ts) AS first_ts, max(c.ts) AS last_ts,
       bool_or(s.row_key IS NOT NULL) AS live
FROM cell_puts c LEFT JOIN s USING (row_key, family, qualifier)
GROUP BY c.row_key, c.family, c.qualifier
"""



def cell_changes_since(spark: SparkSession, data_dir: str, since_ms: int = UPSERT_CUTOFF_MS) -> DataFrame:
    """Cells added, removed or given another value since ``since_ms``, with the old and new value."""
    return cells.cell_changes(_puts(spark, data_dir), since_ms)


CELL_CHANGES_SINCE_SQL = "WITH b AS (" + CELLS_SNAPSHOT_SQL.replace(
    "FROM cell_puts", "FROM (FROM cell_puts WHERE ts < 1782864000000)") + "), a AS (" + CELLS_SNAPSHOT_SQL + """)
SELECT row_key, family, qualifier,
       CASE WHEN b.ts IS NULL THEN 'added' WHEN a.ts IS NULL THEN 'removed' ELSE 'updated' END AS change,
       b.value AS old_value, a.value AS new_value
FROM b FULL JOIN a USING (row_key, family, qualifier)
WHERE b.ts IS NULL OR a.ts IS NULL OR a.value IS DISTINCT FROM b.value
"""
