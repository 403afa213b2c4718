"""Shape checks and M x N products per pair, over ``matrix_entries`` or matrix files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchcraft.operators import matrix
from batchcraft.session import new_work_path
from batchcraft.sources import sinks
from batchcraft.sources.tables import read_table


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_entries")


def validate_matrix_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: declared shapes, entry counts, out-of-range entries, validity."""
    return matrix.validate_pairs(_entries(spark, data_dir))


VALIDATE_MATRIX_PAIRS_SQL = """
WITH s AS (
  SELECT pair_id,
         min(n_rows) FILTER (WHERE side = 'M') AS a, max(n_rows) FILTER (WHERE side = 'M') AS b,
         min(n_cols) FILTER (WHERE side = 'M') AS c, max(n_cols) FILTER (WHERE side = 'M') AS d,
         min(n_rows) FILTER (WHERE side = 'N') AS e, max(n_rows) FILTER (WHERE side = 'N') AS f,
         min(n_cols) FILTER (WHERE side = 'N') AS g, max(n_cols) FILTER (WHERE side = 'N') AS h,
         count(*) FILTER (WHERE side = 'M') AS entries_m,
         count(*) FILTER (WHERE side = 'N') AS entries_n,
         count(*) FILTER (WHERE i < 1 OR j < 1 OR i > n_rows OR j > n_cols) AS out_of_range
  FROM matrix_entries GROUP BY pair_id),
t AS (
  SELECT pair_id, CASE WHEN a = b THEN a END AS m_rows, CASE WHEN c = d THEN c END AS m_cols,
         CASE WHEN e = f THEN e END AS n_rows, CASE WHEN g = h THEN g END AS n_cols,
         entries_m, entries_n, out_of_range FROM s)
SELECT *, coalesce(m_rows IS NOT NULL AND m_cols IS NOT NULL AND n_rows IS NOT NULL
                   AND n_cols IS NOT NULL AND m_cols = n_rows AND out_of_range = 0, false) AS valid
FROM t
"""


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse M x N per pair after the shape check; written as ``i,j<TAB>v``
    lines in one folder per pair and read back from them."""
    entries = _entries(spark, data_dir)
    matrix.check_pairs(entries, empty_side=True)
    return _through_text(matrix.multiply(entries), new_work_path(spark, "matrix_multiply"))


def _through_text(product: DataFrame, path: str) -> DataFrame:
    """``product`` written as ``i,j<TAB>v`` lines in one folder per pair, and read back."""
    sinks.sink_delimited(product, path, ["i", "j"], ["v"], partition_by=["pair_id"])
    lines = product.sparkSession.read.schema("value string, pair_id bigint").text(path)
    cell, v = F.split("value", "\t")[0], F.split("value", "\t")[1]
    return lines.select("pair_id", F.split(cell, ",")[0].cast("long").alias("i"),
                        F.split(cell, ",")[1].cast("long").alias("j"), v.cast("long").alias("v"))


MATRIX_MULTIPLY_SQL = """
SELECT m.pair_id, m.i, n.j, sum(m.v * n.v)::BIGINT AS v
FROM matrix_entries m JOIN matrix_entries n
  ON m.pair_id = n.pair_id AND m.side = 'M' AND n.side = 'N' AND m.j = n.i
GROUP BY m.pair_id, m.i, n.j
"""


def matrix_multiply_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of M x N per pair, zeros included, after the shape check."""
    entries = _entries(spark, data_dir)
    shapes = matrix.check_pairs(entries)
    return matrix.multiply_dense(entries, shapes)


MATRIX_MULTIPLY_DENSE_SQL = """
WITH s AS (SELECT pair_id, max(n_rows) FILTER (WHERE side = 'M') AS r,
                  max(n_cols) FILTER (WHERE side = 'N') AS c FROM matrix_entries GROUP BY pair_id),
     g AS (SELECT pair_id, i::BIGINT AS i, j::BIGINT AS j
           FROM s, range(1, r + 1) t1(i), range(1, c + 1) t2(j)),
     p AS (SELECT m.pair_id, m.i, n.j, sum(m.v * n.v) AS v
           FROM matrix_entries m JOIN matrix_entries n
             ON m.pair_id = n.pair_id AND m.side = 'M' AND n.side = 'N' AND m.j = n.i
           GROUP BY m.pair_id, m.i, n.j)
SELECT g.pair_id, g.i, g.j, coalesce(p.v, 0)::BIGINT AS v FROM g LEFT JOIN p USING (pair_id, i, j)
"""


def multiply_matrix_files(spark: SparkSession, folder: str, target: str | None = None, checked: str | None = None) -> DataFrame:
    """M times N for every pair of matrix files below ``folder``.

    A pair is a folder with its number as name.  It holds the files
    ``M_<rows>_<columns>`` and ``N_<rows>_<columns>`` with lines ``i,j<TAB>v``,
    counted from 1.  A pair is good if it has one file of each kind, their shapes
    fit, and every line is an entry inside its shape.  Empty files don't count.  The table ``checked`` lists
    all pairs, those left out with the ``reason``.  Products go to
    ``target`` as text, one folder per pair, and are read back from there.
    """
    name = r"/(-?[0-9]+)/([MN])_([0-9]+)_([0-9]+)$"

    def named(df: DataFrame, path) -> DataFrame:
        part = lambda k: F.regexp_extract(path, name, k)
        return df.where(path.rlike(name)).withColumns({
            "pair_id": part(1).cast("long"), "side": part(2), "n_rows": part(3).cast("long"), "n_cols": part(4).cast("long")})

    # Only the paths are read here.
    found = named(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path"), F.col("path"))
    texts = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder).select("value", F.col("_metadata.file_path").alias("path"))
    number = lambda k: F.regexp_extract("value", r"\A(-?[0-9]+),(-?[0-9]+)\t(-?[0-9]+)\z", k).try_cast("long")
    entries = named(texts, F.col("path")).select("pair_id", "side", "n_rows", "n_cols", number(1).alias("i"), number(2).alias("j"), number(3).alias("v"))

    of = lambda side, c: F.max(F.when(F.col("side") == side, F.col(c)))
    inside = F.expr("i between 1 and n_rows and j between 1 and n_cols and v is not null")
    pairs = found.groupBy("pair_id").agg(F.count_if(F.col("side") == "M").alias("m"), F.count_if(F.col("side") == "N").alias("n"),
                                         of("M", "n_cols").alias("m_cols"), of("N", "n_rows").alias("n_rows"))
    wrong = entries.where(~F.coalesce(inside, F.lit(False))).groupBy("pair_id").agg(F.count("*").alias("wrong"))
    reason = (F.when((F.col("m") != 1) | (F.col("n") != 1), F.format_string("%d files of M and %d of N", "m", "n"))
              .when(F.col("m_cols") != F.col("n_rows"), F.format_string("M has %d columns, N %d rows", "m_cols", "n_rows"))
              .when(F.col("wrong") > 0, F.format_string("%d lines without an entry inside the shape", "wrong")))
    checked = checked or new_work_path(spark, "matrix_files_checked")
    pairs.join(wrong, "pair_id", "left").select("pair_id", reason.alias("reason")).write.parquet(checked)
    good = spark.read.schema("pair_id long, reason string").parquet(checked).where("reason is null").select("pair_id")
    return _through_text(matrix.multiply(entries.join(good, "pair_id")), target or new_work_path(spark, "matrix_files_product"))
