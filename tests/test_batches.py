"""Tables that grow by batches: merging, stops and late writes."""

import os

import pytest

from batchcraft.operators import cells

PUTS = "row_key string, family string, qualifier string, ts long, op string, value string"


def put(spark, ts, value, op="put"):
    return spark.createDataFrame([("1", "C", "Math", ts, op, value)], PUTS)


@pytest.mark.parametrize("since,want", [
    (15, {("a", "updated", "1", "2"), ("b", "removed", "1", None), ("d", "added", None, None), ("f", "updated", None, "")}), (0, None)])
def test_changes_since(spark, since, want):
    rows = [("a", 10, "put", "1"), ("a", 20, "put", "2"), ("b", 10, "put", "1"), ("b", 30, "delete", None), ("c", 5, "put", "1"),
            ("c", 20, "put", "1"), ("d", 20, "put", None), ("e", 20, "put", "9"), ("e", 21, "delete", None), ("f", 1, "put", None), ("f", 20, "put", "")]
    mutations = spark.createDataFrame([(k, "C", "q", *r) for k, *r in rows], PUTS)
    got = {(r.row_key, r.change, r.old_value, r.new_value) for r in cells.cell_changes(mutations, since).collect()}
    assert got == (want or {(r.row_key, "added", None, r.value) for r in cells.cells_snapshot(mutations).collect()})
