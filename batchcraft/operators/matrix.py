"""Sparse integer matrix products over coordinate tables.

An entry table holds ``pair_id, side ('M' or 'N'), n_rows, n_cols, i, j, v``
with 1-based coordinates; absent entries are 0.  There are two plans for a
product.  ``multiply`` joins M's column index with N's row index and sums per
output cell: one joined row per scalar product, which suits sparse inputs.
Dense n-by-n inputs would give n^3 such rows, so ``multiply_tiled`` cuts both
matrices into square tiles and multiplies tile by tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_pairs(entries: DataFrame) -> DataFrame:
    """One row per pair: declared shapes of M and N (NULL when a side has no
    entries or its entries disagree), entry counts, entries outside their
    shape, and whether the pair can be multiplied."""
    def shape(side: str, col: str):
        c = F.when(F.col("side") == side, F.col(col))
        return F.min(c).alias(f"_{side}{col}_lo"), F.max(c).alias(f"_{side}{col}_hi")

    outside = ((F.col("i") < 1) | (F.col("j") < 1)
               | (F.col("i") > F.col("n_rows")) | (F.col("j") > F.col("n_cols")))
    stats = entries.groupBy("pair_id").agg(
        *shape("M", "n_rows"), *shape("M", "n_cols"), *shape("N", "n_rows"), *shape("N", "n_cols"),
        F.count_if(F.col("side") == "M").alias("entries_m"),
        F.count_if(F.col("side") == "N").alias("entries_n"),
        F.count_if(outside).alias("out_of_range"))

    def agreed(side: str, col: str):
        lo, hi = F.col(f"_{side}{col}_lo"), F.col(f"_{side}{col}_hi")
        return F.when(lo == hi, lo)

    out = stats.select(
        "pair_id",
        agreed("M", "n_rows").alias("m_rows"), agreed("M", "n_cols").alias("m_cols"),
        agreed("N", "n_rows").alias("n_rows"), agreed("N", "n_cols").alias("n_cols"),
        "entries_m", "entries_n", "out_of_range")
    valid = (F.col("m_rows").isNotNull() & F.col("m_cols").isNotNull()
             & F.col("n_rows").isNotNull() & F.col("n_cols").isNotNull()
             & (F.col("m_cols") == F.col("n_rows")) & (F.col("out_of_range") == 0))
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def check_pairs(entries: DataFrame, empty_side: bool = False) -> DataFrame:
    """The validation table, after failing if any pair cannot be multiplied.

    With ``empty_side``, a pair may have entries on one side only: the other is
    all zeros.

    Only a handful of failing pair ids reach the driver, for the message.
    """
    checked = validate_pairs(entries)
    wrong = ~F.col("valid")
    if empty_side:
        wrong &= (F.col("out_of_range") > 0) | ((F.col("entries_m") > 0) & (F.col("entries_n") > 0))
    bad = checked.where(wrong).select("pair_id").limit(5).collect()
    if bad:
        raise ValueError("matrix pairs with mismatched shapes or entries outside their shape: "
                         + ", ".join(str(r.pair_id) for r in bad))
    return checked


def multiply(entries: DataFrame) -> DataFrame:
    """Sparse product per pair: one row per (pair_id, i, j) that has at least
    one term, ``v`` the 64-bit sum of products (kept even when it is 0)."""
    m = entries.where(F.col("side") == "M").select(
        "pair_id", "i", F.col("j").alias("k"), F.col("v").alias("mv"))
    n = entries.where(F.col("side") == "N").select(
        "pair_id", F.col("i").alias("k"), "j", F.col("v").alias("nv"))
    terms = m.join(n, ["pair_id", "k"])
    return terms.groupBy("pair_id", "i", "j").agg(
        F.sum(F.col("mv").cast("long") * F.col("nv").cast("long")).alias("v"))


TILE = 256


def cut_tiles(entries: DataFrame, tile: int = TILE) -> tuple[DataFrame, DataFrame]:
    """Both sides as one row per tile that has entries: ``pair_id, row_tile, inner_tile, col_tile, cells``.

    A tile of M takes part in every tile of the product in its rows, so it comes
    once for each; tiles of N likewise.
    """
    block = lambda c: F.floor((F.col(c) - 1) / tile).cast("int")
    within = lambda c: ((F.col(c) - 1) % tile).cast("int")
    size = lambda side, c: F.ceil(F.max(F.when(F.col("side") == side, F.col(c))) / tile).cast("int")
    sizes = entries.groupBy("pair_id").agg(size("M", "n_rows").alias("row_tiles"), size("N", "n_cols").alias("col_tiles"))

    def side(name: str, i: str, j: str, other: str):
        cells = F.collect_list(F.struct(within("i").alias("i"), within("j").alias("j"), F.col("v").cast("long").alias("v")))
        packed = entries.where(F.col("side") == name).groupBy("pair_id", block("i").alias(i), block("j").alias(j)).agg(cells.alias("cells"))
        # A NULL count of tiles means that the other side is empty.
        return packed.join(sizes, "pair_id").where(f"{other}s > 0").withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).select(
            "pair_id", "row_tile", "inner_tile", "col_tile", "cells")

    return side("M", "row_tile", "inner_tile", "col_tile"), side("N", "inner_tile", "col_tile", "row_tile")


def multiply_tiled(entries: DataFrame, tile: int = TILE) -> DataFrame:
    """The same cells as :func:`multiply`, for matrices with few zeros.

    Tiles are shuffled, not products, and a task holds one tile of each side.
    """
    def product(key, m: pa.Table, n: pa.Table) -> pa.Table:
        pair_id, row_tile, _, col_tile = (k.as_py() for k in key)

        def square(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            values, filled = np.zeros((tile, tile), np.int64), np.zeros((tile, tile), np.float32)
            for cells in side.column("cells").chunks:
                i, j, v = (cells.flatten().field(k).to_numpy() for k in range(3))
                # Repeated entries add up, as in a join.
                np.add.at(values, (i, j), v)
                filled[i, j] = 1
            return values, filled

        (a, in_a), (b, in_b) = square(m), square(n)
        i, j = np.nonzero(in_a @ in_b)
        return pa.table({"pair_id": pa.array([pair_id] * len(i), pa.int64()), "i": i + (row_tile * tile + 1),
                         "j": j + (col_tile * tile + 1), "v": (a @ b)[i, j]})

    keys = ["pair_id", "row_tile", "inner_tile", "col_tile"]
    m, n = cut_tiles(entries, tile)
    # New names, since both sides come from the same table.
    parts = m.groupBy(*keys).cogroup(n.toDF(*n.columns).groupBy(*keys)).applyInArrow(product, "pair_id long, i long, j long, v long")
    return parts.groupBy("pair_id", "i", "j").agg(F.sum("v").alias("v"))


def multiply_dense(entries: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every cell of each product, zeros included.

    ``shapes`` holds ``pair_id, m_rows, n_cols`` (from :func:`validate_pairs`).
    The grid is generated row by row and spread over tasks before the columns
    are expanded, then left-joined to the product.
    """
    def one_to(col: str):
        return F.explode(F.sequence(F.lit(1).cast("long"), F.col(col).cast("long")))

    rows = shapes.select("pair_id", "n_cols", one_to("m_rows").alias("i"))
    rows = rows.repartition("pair_id", "i")
    grid = rows.select("pair_id", "i", one_to("n_cols").alias("j"))
    return grid.join(multiply_tiled(entries), ["pair_id", "i", "j"], "left").select(
        "pair_id", "i", "j", F.coalesce(F.col("v"), F.lit(0).cast("long")).alias("v"))
