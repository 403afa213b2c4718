"""Grouped counts, exact and sketched distinct counts, shares and
per-key attribute resolution.

All of these are hash aggregations that Spark splits into a partial
(map-side) and a final stage, so a hot key is combined before it is
shuffled.  Distinct counts are planned as an aggregation on (keys, value)
followed by a count per key: only one row per distinct (key, value) pair
crosses the network, however often a user repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchcraft.functions.codes import PURCHASE


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def filter_action(log: DataFrame, action: int = PURCHASE) -> DataFrame:
    """Rows of the log with the given action code (2 purchase, 0 view)."""
    return log.where(F.col("action") == F.lit(action))


def group_count(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Row count per single or composite key; NULL keys form their own group."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row: the exact number of distinct non-NULL values of ``col``."""
    return df.agg(F.count_distinct(col).alias(name))


def distinct_count_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str) -> DataFrame:
    """Exact distinct non-NULL values of ``col`` per key (NULL keys are a group)."""
    return df.groupBy(*_cols(keys)).agg(F.count_distinct(col).alias(name))


def with_share_of_total(grouped: DataFrame, total: Column, part: str, total_name: str,
                        share_name: str = "share") -> DataFrame:
    """Add a scalar total and ``part / total`` to every grouped row.

    ``total`` is a scalar subquery (``DataFrame.scalar()``), which Spark runs
    once and inlines instead of joining every row with a one-row table, or a
    window total over the (small) grouped result.
    """
    return (grouped
            .withColumn(total_name, total)
            .withColumn(share_name, F.try_divide(F.col(part).cast("double"),
                                                 F.col(total_name).cast("double"))))


def resolve_attribute(df: DataFrame, key: str, attr: str) -> DataFrame:
    """One value of ``attr`` per ``key``: the most frequent non-NULL value,
    the lowest on a tie, NULL when every row is NULL.

    Two aggregations, both with map-side combining: rows are first counted per
    (key, value), so a key seen a million times becomes a handful of rows;
    then the best (value, count) per key is the minimum of
    ``(value is NULL, -count, value)``.
    """
    counted = df.groupBy(key, attr).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct(F.col(attr).isNull().alias("_null"),
                          (-F.col("_n")).alias("_neg_n"),
                          F.col(attr).alias("_v")))
    return counted.groupBy(key).agg(best.alias("_best")).select(
        key, F.col("_best._v").alias(attr))


def approx_distinct_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str,
                       lg_k: int = 14, pre_keys: Sequence[str] = ()) -> DataFrame:
    """Estimated distinct values of ``col`` per key from mergeable HLL sketches.

    With ``pre_keys`` the sketches are first built per (keys, pre_keys), the
    grain at which they would be stored and refreshed, then unioned per key:
    a refresh only rebuilds the sketches of new slices.  ``lg_k`` 14 gives a
    relative standard error near 0.8%; small groups are counted exactly.
    """
    keys = _cols(keys)
    if pre_keys:
        sketches = df.groupBy(*keys, *pre_keys).agg(F.hll_sketch_agg(col, lg_k).alias("_s"))
        merged = sketches.groupBy(*keys).agg(F.hll_union_agg("_s").alias("_s"))
    else:
        merged = df.groupBy(*keys).agg(F.hll_sketch_agg(col, lg_k).alias("_s"))
    return merged.select(*keys, F.hll_sketch_estimate("_s").cast("long").alias(name))
