import os

from batchcraft.operators import cells
from batchcraft.plans.student_cells import SnapshotStore

SCHEMA = "row_key string, family string, qualifier string, ts long, op string, value string"


def snap(df):
    return {(r.row_key, r.family, r.qualifier): (r.ts, r.value) for r in df.collect()}


def test_delete_hides_puts_at_or_before_its_time(spark):
    m = spark.createDataFrame([
        ("1", "C", "Math", 10, "put", "90"), ("1", "C", "Math", 20, "delete", None),
        ("1", "C", "Math", 20, "put", "95"),            # same ms as the delete: hidden
        ("2", "C", "Math", 10, "put", "70"), ("2", "C", "Math", 5, "delete", None),
        ("3", "C", "Math", 7, "put", "a"), ("3", "C", "Math", 7, "put", "b"),  # tie: greatest value
        ("3", "C", "math", 1, "put", ""),                # different qualifier, empty value kept
    ], SCHEMA)
    assert snap(cells.cells_snapshot(m)) == {("2", "C", "Math"): (10, "70"),
                                             ("3", "C", "Math"): (7, "b"), ("3", "C", "math"): (1, "")}
    v = {(r.row_key, r.qualifier): r for r in cells.cell_versions(m).collect()}
    assert v[("1", "Math")].puts == 2 and v[("1", "Math")].deletes == 1 and not v[("1", "Math")].live
    assert v[("3", "Math")].first_ts == 7 and v[("3", "Math")].live


def test_store_merge_equals_rebuild_and_is_idempotent(spark, tmp_path):
    rows = []
    for k in range(40):
        for t in range(6):
            op = "delete" if (k + t) % 7 == 0 else "put"
            rows.append((f"{k:03d}", "C", "Math" if t % 2 else "Physics", 100 * t + k, op,
                         None if op == "delete" else f"v{k}-{t}"))
    m = spark.createDataFrame(rows, SCHEMA)
    store = SnapshotStore(spark, os.path.join(str(tmp_path), "store"))
    store.merge(m.where("ts < 250"))
    batch = m.where("ts >= 250")
    store.merge(batch)
    want = snap(cells.cells_snapshot(m))
    assert snap(store.snapshot()) == want
    store.merge(batch)
    assert snap(store.snapshot()) == want


def test_row_views_and_pivot(spark):
    m = spark.createDataFrame([
        ("1", "Courses", "Math", 1, "put", "90"), ("1", "Courses", "math", 1, "put", "10"),
        ("1", "Home", "Province", 1, "put", "X"), ("2", "Home", "Province", 1, "put", "Y")], SCHEMA)
    s = cells.cells_snapshot(m)
    rows = {r.row_key: r for r in cells.cells_to_rows(s).collect()}
    assert rows["1"].cells == {"Courses:Math": "90", "Courses:math": "10", "Home:Province": "X"}
    assert rows["1"].n_cells == 3
    piv = cells.cells_pivot(s, "Courses", ["Chinese", "Math"]).collect()
    assert [(r.row_key, r.Chinese, r.Math) for r in piv] == [("1", None, "90")]
    assert {r.row_key for r in cells.cells_get(s, ["2", "9"]).collect()} == {"2"}


def test_cells_from_rows_texts_and_greatest_wins(spark):
    df = spark.createDataFrame([(7, "ann", 18, 62.0), (7, "ann", 18, 61.5), (8, None, 20, None)],
                               "id long, name string, age int, weight double")
    got = {(r.row_key, r.qualifier): r.value
           for r in cells.cells_from_rows(df, "id", "Description", ["name", "age", "weight"]).collect()}
    assert got == {("7", "name"): "ann", ("7", "age"): "18", ("7", "weight"): "62.0",
                   ("8", "age"): "20"}
