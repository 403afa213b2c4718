"""Exact search for the best-scoring vectors of many queries.

Every query is scored against every vector, tile by tile.  The scores are never
stored.  Each pass counts them in ranges per query, and the counts of all tiles
together tell in which range a query's k-th best score lies.  The next pass
divides that range further, until the k-th score itself is known.  A last pass
then keeps what reaches it.  So a task only ever passes on a few counts or rows
per query, however many vectors are alike.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.llm.components import saved

RANGES = 1024
TILE_ROWS = 1 << 16
BLOCK_QUERIES = 1 << 14
_SCORES_AT_ONCE = 1 << 21
_TILE = ["size", "tile", "block"]


def whole_vectors(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; NULL if the vector or a component is NULL or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return F.when(~odd, F.transform(wide, lambda x: F.floor(x * scale)))


def _matrix(table: pa.Table, exact_floats: bool) -> np.ndarray:
    size = table.column("size")[0].as_py()
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), size)
    return flat.astype(np.float64) if exact_floats else flat


def _scored(queries: pa.Table, vectors: pa.Table, exact_floats: bool):
    """Runs of queries: their positions, scores against all vectors, and which of these count (all but their own)."""
    if not len(queries) or not len(vectors):
        return
    q, v = _matrix(queries, exact_floats), _matrix(vectors, exact_floats).T
    q_row, v_row = queries.column("row").to_numpy(), vectors.column("row").to_numpy()
    step = max(1, _SCORES_AT_ONCE // max(1, len(v_row)))
    for at in range(0, len(q_row), step):
        part = slice(at, at + step)
        yield np.arange(len(q_row))[part], q[part] @ v, q_row[part, None] != v_row


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best-scoring other vectors of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers (see
    ``whole_vectors``).  The score is the inner product, which must fit into 62
    bits.  Equal scores rank by smaller ``vec_id``.  Rows with a NULL id or vector
    take no part, and only vectors of equal length are compared.  A repeated id is
    a row of its own: its copies find each other.  A query with fewer than ``k``
    others gets them all.
    """
    spark = vectors.sparkSession
    rows = saved(vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query"))
                 .where("vec_id is not null and vector is not null")
                 .withColumns({"row": F.monotonically_increasing_id(), "size": F.size("vector")}), "vectors")
    n, n_queries, longest = rows.agg(
        F.count("*"), F.count_if("is_query"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    # No score exceeds the largest sum of squares; below 2^53 sums of doubles are exact.
    bits = min(62, max(1, math.ceil(math.log2((longest or 0) + 2))))
    exact_floats = bits < 53
    tiles = max(math.ceil(n / TILE_ROWS), spark.sparkContext.defaultParallelism)
    blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Every row in its own tile or block, once for each of the other kind."""
        return df.withColumns({own: F.pmod(F.xxhash64("row"), F.lit(n_own)),
                               other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>"))})

    candidates = dealt(rows.select("row", "vec_id", "vector", "size"), "tile", tiles, "block", blocks)
    # New names, since both sides of the later grouping come from the same table.
    asked = rows.where("is_query").select("row", "vec_id", "vector", "size").toDF("row", "query_id", "vector", "size")

    def by_tile(state: DataFrame, work, schema: str) -> DataFrame:
        queries = dealt(asked.join(state, "row"), "block", blocks, "tile", tiles)
        return candidates.groupBy(*_TILE).cogroup(queries.groupBy(*_TILE)).applyInArrow(work, schema)

    def counting(width: int, step: int):
        """Counts a tile's scores within ``width`` of each query's lowest possible k-th score, in ranges of ``step``."""
        def count(found: pa.Table, queries: pa.Table) -> pa.Table:
            low, out = queries.column("low").to_numpy(), []
            for at, scores, others in _scored(queries, found, exact_floats):
                edge = low[at, None]
                inside = others & (scores >= edge) & (scores < edge + width)
                # The k-th best of all vectors is at least the k-th best of this tile.
                if scores.shape[1] > k:
                    kth = np.partition(np.where(others, scores, -(1 << bits)), -k, axis=1)[:, -k, None]
                    inside &= scores >= edge + (kth - edge) // step * step
                query, vector = np.nonzero(inside)
                place = ((scores[query, vector] - low[at[query]]) // step).astype(np.int64)
                out.append(np.unique((query + at[0]) * RANGES + place, return_counts=True))
            keys, times = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 2
            return pa.table({"row": queries.column("row").to_numpy()[keys // RANGES], "place": keys % RANGES, "n": times})
        return count

    state = asked.select("row", F.lit(-(1 << bits)).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))
    width = 1 << (bits + 1)
    while width > 1:
        step = max(1, width // RANGES)
        counts = by_tile(state, counting(width, step), "row long, place long, n long").groupBy("row", "place").agg(F.sum("n").alias("n"))
        best_first = Window.partitionBy("row").orderBy(F.desc("place"))
        reached = (counts.withColumn("upto", F.sum("n").over(best_first)).join(state, "row")
                   # The range of the k-th score, or the lowest one in use if there are fewer scores.
                   .groupBy("row", "low", "above").agg(
                       F.coalesce(F.max(F.when(F.col("above") + F.col("upto") >= k, F.struct("place", "upto", "n"))),
                                  F.min(F.struct("place", "upto", "n"))).alias("at")))
        state = saved(reached.select("row", (F.col("low") + F.col("at.place") * step).alias("low"),
                                     (F.col("above") + F.col("at.upto") - F.col("at.n")).alias("above")), "ranges")
        width = step

    def keep(found: pa.Table, queries: pa.Table) -> pa.Table:
        """All that exceeds the k-th score, and of those equal to it the k smallest ids."""
        vec_id, row = found.column("vec_id").to_numpy(), found.column("row").to_numpy()
        order = np.lexsort((row, vec_id))
        found, out = found.take(pa.array(order)), []
        low = queries.column("low").to_numpy()
        for at, scores, others in _scored(queries, found, exact_floats):
            tied = others & (scores == low[at, None])
            chosen = (others & (scores > low[at, None])) | (tied & (np.cumsum(tied, axis=1) <= k))
            query, vector = np.nonzero(chosen)
            out.append((query + at[0], vector, scores[query, vector].astype(np.int64)))
        query, vector, scores = ((np.concatenate(x) for x in zip(*out, strict=True)) if out else
                                 (np.zeros(0, np.int64),) * 3)
        return pa.table({"row": queries.column("row").to_numpy()[query], "query_id": queries.column("query_id").to_numpy()[query],
                         "vec_id": vec_id[order][vector], "other": row[order][vector], "score": scores})

    kept = by_tile(state, keep, "row long, query_id long, vec_id long, other long, score long")
    ranked = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id", "other"))
    return kept.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", whole_vectors(F.col("embedding")).alias("vector"))
    return best_matches(vectors, F.col("vec_id") % 50 == 0)
