"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.session import new_work_path


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work area and read back.

    Cuts the lineage, and the rows survive the loss of an executor.
    """
    path = new_work_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a long, b long``); root is the smallest node reachable.

    Alternates two steps until nothing changes: every node's larger neighbours
    are hung on its smallest one, then its smaller neighbours are.  Edges never
    outnumber the input's, and the number of passes grows with the logarithm of
    the longest path.  Loops and repeated edges do no harm.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = (both.where("b > a").join(lowest, "a")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(hung.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
