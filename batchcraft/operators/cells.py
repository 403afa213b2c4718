"""Wide-column cell tables as bulk DataFrame operators.

A mutation table holds ``row_key, family, qualifier, ts, op ('put' or
'delete'), value``.  A cell is (row_key, family, qualifier), compared
exactly.  A delete at time D hides every put of its cell with ts <= D.

The whole rule fits one associative, idempotent reduction: per cell keep the
greatest ``(ts, is_delete, value)``.  At equal ts a delete outranks a put, so
a winning put is newer than every delete, and among puts of the same ts the
greatest value wins.  Because the reduction is a max, a state table of one
latest mutation per cell (tombstones included) can absorb any later batch,
in any order, and replaying a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
SNAPSHOT_COLUMNS = [*CELL, "ts", "value"]


def latest_mutations(mutations: DataFrame) -> DataFrame:
    """One row per cell: its winning mutation ``ts, is_delete, value``
    (a tombstone when ``is_delete``)."""
    latest = F.max(F.struct(F.col("ts"), (F.col("op") == "delete").alias("is_delete"),
                            F.col("value")))
    return mutations.groupBy(*CELL).agg(latest.alias("_m")).select(
        *CELL, "_m.ts", "_m.is_delete", "_m.value")


def merge_latest(state: DataFrame, mutations: DataFrame) -> DataFrame:
    """Fold new mutations into a latest-mutation state (same columns as
    :func:`latest_mutations`)."""
    incoming = mutations.select(*CELL, "ts", (F.col("op") == "delete").alias("is_delete"), "value")
    both = state.select(*CELL, "ts", "is_delete", "value").unionByName(incoming)
    return both.groupBy(*CELL).agg(F.max(F.struct("ts", "is_delete", "value")).alias("_m")).select(
        *CELL, "_m.ts", "_m.is_delete", "_m.value")


def live_cells(latest: DataFrame) -> DataFrame:
    """The current cells of a latest-mutation state: tombstones dropped."""
    return latest.where(~F.col("is_delete")).select(*SNAPSHOT_COLUMNS)


def cells_snapshot(mutations: DataFrame) -> DataFrame:
    """Current value and ts of every cell with a winning put."""
    return live_cells(latest_mutations(mutations))


def cells_get(snapshot: DataFrame, keys: Sequence[str] | DataFrame) -> DataFrame:
    """Current cells of the given row keys (a short list, or a key table
    joined as a left semi join)."""
    if isinstance(keys, DataFrame):
        return snapshot.join(keys.select("row_key"), "row_key", "left_semi")
    return snapshot.where(F.col("row_key").isin(list(keys)))


def cells_to_rows(snapshot: DataFrame) -> DataFrame:
    """One record per row key: a map 'family:qualifier' -> value and its size."""
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    rows = snapshot.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
    return rows.select("row_key", "cells", F.size("cells").alias("n_cells"))


def cells_pivot(snapshot: DataFrame, family: str, columns: Sequence[str]) -> DataFrame:
    """One row per row key with one text column per declared qualifier of
    ``family`` (exact match; others are left out)."""
    cells = snapshot.where((F.col("family") == family) & F.col("qualifier").isin(list(columns)))
    return cells.groupBy("row_key").pivot("qualifier", list(columns)).agg(F.first("value"))


def cells_from_rows(df: DataFrame, key: str, family: str, columns: Sequence[str]) -> DataFrame:
    """Each non-NULL attribute of a record becomes a text cell in ``family``;
    when records of one key disagree, the greatest text wins."""
    texts = df.select(F.col(key).cast("string").alias("row_key"),
                      *[F.col(c).cast("string").alias(c) for c in columns])
    long = texts.unpivot("row_key", list(columns), "qualifier", "value").where(
        F.col("value").isNotNull())
    return long.groupBy("row_key", "qualifier").agg(F.max("value").alias("value")).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value")


def cell_versions(mutations: DataFrame) -> DataFrame:
    """Per cell: put and delete counts, first and last write, and whether a
    put is current."""
    latest = F.max(F.struct(F.col("ts"), (F.col("op") == "delete").alias("d"), F.col("value")))
    return mutations.groupBy(*CELL).agg(
        F.count_if(F.col("op") == "put").alias("puts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        latest.alias("_m")).select(*CELL, "puts", "deletes", "first_ts", "last_ts",
                                   (~F.col("_m.d")).alias("live"))


def cell_changes(mutations: DataFrame, since: int) -> DataFrame:
    """What the mutations from ``since`` on changed: ``change`` (added, removed or updated), ``old_value, new_value``.

    Both states come out of one pass.  A cell written again with the same value has
    not changed.
    """
    mutation = F.struct("ts", (F.col("op") == "delete").alias("is_delete"), "value")
    states = mutations.groupBy(*CELL).agg(F.max(F.when(F.col("ts") < since, mutation)).alias("old"), F.max(mutation).alias("new"))
    # A cell is there unless nothing was written or a delete came last.
    was, now = (~F.coalesce(F.col(f"{state}.is_delete"), F.lit(True)) for state in ("old", "new"))
    old, new = F.when(was, F.col("old.value")), F.when(now, F.col("new.value"))
    return (states.where((was | now) & ((was != now) | ~old.eqNullSafe(new)))
            .select(*CELL, F.when(~was, "added").when(~now, "removed").otherwise("updated").alias("change"),
                    old.alias("old_value"), new.alias("new_value")))
