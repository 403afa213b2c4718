"""K-Means jobs over ``points`` from the fixed starting centres in
``start_centroids`` (k = 2..5): assignment, one step, a kept history, the
labels a run reports, a sweep over k and run length, and seeded starting
centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchcraft.operators import clustering as km
from batchcraft.session import new_work_path
from batchcraft.sources.tables import read_table

SWEEP_KS = (2, 3, 4, 5)
SWEEP_ITERATIONS = (1, 2, 3, 4, 5, 10, 20, 30, 50)

HISTORY = T.StructType([
    T.StructField("iteration", T.IntegerType()), T.StructField("cluster_id", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType())])
SWEEP = T.StructType([
    T.StructField("k", T.IntegerType()), T.StructField("iterations", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()), T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()), T.StructField("n", T.LongType()),
    T.StructField("sse", T.DoubleType())])
STEP = T.StructType([
    T.StructField("cluster_id", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
INIT = T.StructType([
    T.StructField("cluster_id", T.IntegerType()), T.StructField("point_id", T.LongType()),
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
    T.StructField("n", T.LongType())])


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def _start(spark: SparkSession, data_dir: str, k: int) -> list[km.Centre]:
    starts = read_table(spark, data_dir, "start_centroids").where(F.col("k") == k)
    return km.centres_from_rows(starts)


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Every point labelled with its nearest starting centre for ``k``."""
    return km.assign(_points(spark, data_dir), _start(spark, data_dir, k))


KMEANS_ASSIGN_SQL = """
WITH c AS (SELECT cluster_id, x AS cx, y AS cy FROM start_centroids WHERE k = 3),
     d AS (SELECT p.point_id, c.cluster_id,
                  row_number() OVER (PARTITION BY p.point_id
                                     ORDER BY (p.x - cx) * (p.x - cx) + (p.y - cy) * (p.y - cy),
                                              c.cluster_id) AS rk
           FROM points p, c)
SELECT point_id, cluster_id FROM d WHERE rk = 1
"""


def kmeans_step(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """One update from the starting centres: member count and mean per cluster."""
    centres = km.step(_points(spark, data_dir), _start(spark, data_dir, k))
    rows = [(c.cluster_id, c.n, c.coords[0], c.coords[1]) for c in centres]
    return spark.createDataFrame(rows, STEP)


KMEANS_STEP_SQL = """
WITH c AS (SELECT cluster_id, x AS cx, y AS cy FROM start_centroids WHERE k = 3),
     d AS (SELECT p.point_id, p.x, p.y, c.cluster_id,
                  row_number() OVER (PARTITION BY p.point_id
                                     ORDER BY (p.x - cx) * (p.x - cx) + (p.y - cy) * (p.y - cy),
                                              c.cluster_id) AS rk
           FROM points p, c),
     a AS (SELECT cluster_id, count(*) AS n, avg(x) AS x, avg(y) AS y FROM d WHERE rk = 1
           GROUP BY cluster_id)
SELECT c.cluster_id, coalesce(a.n, 0) AS n, coalesce(a.x, c.cx) AS x, coalesce(a.y, c.cy) AS y
FROM c LEFT JOIN a USING (cluster_id)
"""


def _history_rows(history: list[list[km.Centre]]) -> list[tuple]:
    return [(t, c.cluster_id, c.n, c.coords[0], c.coords[1])
            for t, centres in enumerate(history) for c in centres]


def kmeans_fit_history(spark: SparkSession, data_dir: str, k: int = 3,
                       iterations: int = 10) -> DataFrame:
    """Centres of iterations 0..``iterations`` from the starting centres,
    written as a table and read back."""
    history = km.fit(_points(spark, data_dir), _start(spark, data_dir, k), iterations)
    path = new_work_path(spark, "kmeans_history")
    spark.createDataFrame(_history_rows(history), HISTORY).coalesce(1).write.parquet(path)
    return spark.read.schema(HISTORY).parquet(path)


def kmeans_final_labels(spark: SparkSession, data_dir: str, k: int = 3,
                        iterations: int = 10) -> DataFrame:
    """Labels as a run of ``iterations`` steps reports them: nearest centre of
    the second-to-last iteration (the assignment that produced the last)."""
    points = _points(spark, data_dir)
    history = km.fit(points, _start(spark, data_dir, k), iterations - 1)
    return km.assign(points, history[-1])


def kmeans_sweep(spark: SparkSession, data_dir: str, ks=SWEEP_KS,
                 iteration_counts=SWEEP_ITERATIONS) -> DataFrame:
    """Centre, size and squared error of every cluster for each k after each
    requested number of steps.  All k share one scan of the points per step."""
    points = _points(spark, data_dir)
    starts = {k: _start(spark, data_dir, k) for k in ks}
    history, errors = km.fit_many(points, starts, max(iteration_counts), with_error=True)
    rows = []
    for k in ks:
        for t in iteration_counts:
            for c, (n, sse) in zip(history[k][t], errors[k][t]):
                rows.append((k, t, c.cluster_id, c.coords[0], c.coords[1], n, sse))
    return spark.createDataFrame(rows, SWEEP)


def kmeans_init_centroids(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """``k`` starting centres picked from the points by a seeded hash."""
    chosen = km.init_centres(_points(spark, data_dir), k, seed)
    rows = [(c.cluster_id, pid, c.coords[0], c.coords[1], 0) for pid, c in chosen]
    return spark.createDataFrame(rows, INIT)
