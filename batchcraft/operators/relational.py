"""Relational algebra on DataFrames: selection, projection, joins and set
operations.

Set operations take the whole record as the key, treat NULL as equal to
NULL and return each record once.  They are written as one aggregation over
the tagged union of their inputs: every input is scanned once, duplicates
are combined map-side, and one shuffle on the record decides membership.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _column(df: DataFrame, col: str | int) -> Column:
    """A column by name or by 0-based position."""
    return F.col(df.columns[col]) if isinstance(col, int) else F.col(col)


def select_equal(df: DataFrame, col: str | int, value) -> DataFrame:
    """Whole rows whose column equals ``value`` (NULL never matches)."""
    return df.where(_column(df, col) == F.lit(value))


def select_smaller(df: DataFrame, col: str | int, value) -> DataFrame:
    """Whole rows whose column is strictly below ``value``, compared in the
    column's own type."""
    return df.where(_column(df, col) < F.lit(value))


def select_bigger(df: DataFrame, col: str | int, value) -> DataFrame:
    """Whole rows whose column is strictly above ``value``."""
    return df.where(_column(df, col) > F.lit(value))


def project_distinct(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Project onto ``cols`` and remove duplicate values."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*cols).distinct()


def project_except(df: DataFrame, col: str) -> DataFrame:
    """All columns but ``col``; every row is kept, duplicates included."""
    return df.drop(col)


def natural_join(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Inner equi-join on the shared column names (or ``on``).

    Every pair of matching rows is returned, so repeated keys multiply.  The
    strategy is left to Spark: a side below the broadcast threshold (checked
    from its size statistics) is broadcast, otherwise both sides are shuffled
    on the key, and adaptive execution splits skewed key partitions.
    """
    on = list(on) if on else [c for c in a.columns if c in b.columns]
    joined = a.join(b, on, "inner")
    return joined.select(*columns) if columns else joined


def merge_by_key(a: DataFrame, b: DataFrame, on: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key found on either side, the other side padded with NULLs.

    Each side is first reduced to one row per key, its greatest remaining
    record (compared column by column, NULL lowest), so the full outer join
    matches at most one row per side per key.
    """
    def one_per_key(df: DataFrame) -> tuple[DataFrame, list[str]]:
        rest = [c for c in df.columns if c != on]
        best = df.groupBy(on).agg(F.max(F.struct(*rest)).alias("_r"))
        return best.select(on, *[F.col(f"_r.{c}").alias(c) for c in rest]), rest

    left, _ = one_per_key(a)
    right, _ = one_per_key(b)
    merged = left.join(right, on, "full")
    return merged.select(*columns) if columns else merged


def _tagged(inputs: Sequence[DataFrame], cols: Sequence[str]) -> DataFrame:
    parts = [df.select(*cols, F.lit(i).alias("_src")) for i, df in enumerate(inputs)]
    return reduce(DataFrame.unionByName, parts)


def set_union(*dfs: DataFrame) -> DataFrame:
    """Distinct records found in any input."""
    return reduce(DataFrame.unionByName, dfs).distinct()


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct records present in both inputs; repeats inside one input do
    not make a record shared."""
    cols = a.columns
    seen = _tagged([a, b], cols).groupBy(*cols).agg(
        F.max((F.col("_src") == 0).cast("int")).alias("_a"),
        F.max((F.col("_src") == 1).cast("int")).alias("_b"))
    return seen.where((F.col("_a") == 1) & (F.col("_b") == 1)).select(*cols)


def set_difference(a: DataFrame, *others: DataFrame) -> DataFrame:
    """Distinct records of ``a`` found in none of ``others``."""
    cols = a.columns
    seen = _tagged([a, *others], cols).groupBy(*cols).agg(
        F.max((F.col("_src") == 0).cast("int")).alias("_a"),
        F.max((F.col("_src") > 0).cast("int")).alias("_other"))
    return seen.where((F.col("_a") == 1) & (F.col("_other") == 0)).select(*cols)


def records_by_source(df: DataFrame, cols: Sequence[str], source: str,
                      present: Sequence[str], absent: Sequence[str] = ()) -> DataFrame:
    """Distinct records (over ``cols``) that occur under every source value in
    ``present`` and under none in ``absent``; ``source`` names the column
    saying which input a row came from.  One scan, one aggregation."""
    flags = [F.max((F.col(source) == F.lit(s)).cast("int")).alias(f"_in{i}")
             for i, s in enumerate([*present, *absent])]
    seen = df.groupBy(*cols).agg(*flags)
    cond = F.lit(True)
    for i in range(len(present)):
        cond = cond & (F.col(f"_in{i}") == 1)
    for i in range(len(present), len(present) + len(absent)):
        cond = cond & (F.col(f"_in{i}") == 0)
    return seen.where(cond).select(*cols)
