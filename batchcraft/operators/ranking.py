"""Top-k per group, global top-k, ranked lists, ordered pages.

Rankings use ``row_number`` over a window partitioned by the group, so ties
in the score are broken by the tie-break columns and exactly k rows are kept.
Spark plans a filter ``rank <= k`` as a ``WindowGroupLimit`` both before and
after the shuffle: each map task sends at most k rows per group, so even a
group holding a third of the data shuffles only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchcraft.session import new_work_path


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _order(score: str | Sequence[str], tiebreak: str | Sequence[str]) -> list[Column]:
    return ([F.col(c).desc() for c in _cols(score)]
            + [F.col(c).asc_nulls_last() for c in _cols(tiebreak)])


def top_k_per_group(df: DataFrame, group: str | Sequence[str], score: str | Sequence[str],
                    tiebreak: str | Sequence[str], k: int = 10, rank: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, by descending score then ascending tie-break."""
    w = Window.partitionBy(*_cols(group)).orderBy(*_order(score, tiebreak))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k(df: DataFrame, score: str | Sequence[str], tiebreak: str | Sequence[str],
          k: int = 10, rank: str = "rank") -> DataFrame:
    """The best ``k`` rows overall, numbered 1..k.

    ``orderBy().limit(k)`` runs as a per-partition top-k merged into one
    k-row result; the numbering then runs over those k rows only.
    """
    order = _order(score, tiebreak)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def ranked_lists(ranked: DataFrame, group: str | Sequence[str], fields: Sequence[str],
                 rank: str = "rank", name: str = "items") -> DataFrame:
    """One row per group holding its ranked rows as an array of structs in
    rank order.  Groups are already cut to k rows, so each list is bounded."""
    entry = F.struct(F.col(rank), *[F.col(f) for f in fields])
    return ranked.groupBy(*_cols(group)).agg(F.sort_array(F.collect_list(entry)).alias(name))


def limit_offset(df: DataFrame, n: int, offset: int = 0, order: Sequence[str] = (),
                 pos: str = "pos") -> DataFrame:
    """Rows ``offset+1 .. offset+n`` of ``df`` in ``order``, with their 1-based
    position.  Only ``offset + n`` rows per partition are kept before the
    merge, so the page costs one scan and no full sort."""
    ordering = [F.col(c).asc_nulls_first() for c in order]
    head = df.orderBy(*ordering).limit(offset + n)
    numbered = head.withColumn(pos, F.row_number().over(Window.orderBy(*ordering)))
    return numbered.where(F.col(pos) > offset).select(pos, *df.columns)


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Rows ordered by ``keys`` (a range-partitioned total sort)."""
    return df.orderBy(*[F.col(c).desc() if descending else F.col(c).asc() for c in keys])


def approx_top_k_per_group(df: DataFrame, group: str | Sequence[str], item: str, k: int = 10,
                           max_tracked: int = 10000, pre_keys: Sequence[str] = (),
                           rank: str = "rank", name: str = "n_est") -> DataFrame:
    """Approximate top-k items per group from frequent-items sketches.

    Each group keeps a bounded summary of at most ``max_tracked`` items; with
    ``pre_keys`` summaries are built per finer slice (for example per day) and
    combined, so they can be stored and refreshed incrementally.  A summary of
    ``m`` tracked items over ``N`` rows misestimates a count by at most about
    ``3.5 N / m``.
    """
    group = _cols(group)
    if pre_keys:
        sk = df.groupBy(*group, *pre_keys).agg(
            F.expr(f"approx_top_k_accumulate({item}, {max_tracked})").alias("_s"))
        sk = sk.groupBy(*group).agg(F.expr(f"approx_top_k_combine(_s, {max_tracked})").alias("_s"))
    else:
        sk = df.groupBy(*group).agg(
            F.expr(f"approx_top_k_accumulate({item}, {max_tracked})").alias("_s"))
    est = sk.select(*group, F.explode(F.expr(f"approx_top_k_estimate(_s, {k})")).alias("_e"))
    est = est.select(*group, F.col("_e.item").alias(item), F.col("_e.count").cast("long").alias(name))
    return top_k_per_group(est, group, name, item, k, rank)


def in_ranges(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df``, written in ranges of ``order`` and read back with the range's number in ``_range``.

    Rows of a lower range come first.  Running sums over a whole order then need no
    task that sees all rows: each range adds the totals of those before it.
    """
    path = new_work_path(df.sparkSession, "ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame, order: Sequence[str | Column], name: str = "nth") -> DataFrame:
    """``df`` with each row's place (from 1) in the whole order.

    Rows equal in ``order`` get their numbers in any order.
    """
    rows = in_ranges(df, order)
    # One row per range.
    before = rows.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(
        F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return rows.withColumn("_within", within).join(before, "_range").withColumn(
        name, F.col("_before") + F.col("_within")).drop("_range", "_within", "_before")
