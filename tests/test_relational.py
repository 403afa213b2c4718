from pyspark.sql import Row

from batchcraft.operators import relational as rel

# Person rows in these tests are made up.
A = "id long, name string, age int, weight double"


def ids(df):
    return sorted(r.id for r in df.collect())


def test_selection_modes_and_positions(spark):
    df = spark.createDataFrame([(1, "ivo", 18, 63.5), (2, "ann", 17, 50.0), (3, "bo", 19, 70.0),
                                (4, "cy", None, 55.0)], A)
    assert ids(rel.select_equal(df, "age", 18)) == [1]
    assert ids(rel.select_smaller(df, "age", 18)) == [2]
    assert ids(rel.select_bigger(df, 2, 18)) == [3]


def test_project_distinct_is_exact_and_project_except_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, "Ann", 18, 1.0), (2, "ann", 18, 1.0), (3, "ann ", 18, 1.0),
                                (3, "ann ", 18, 1.0)], A)
    assert rel.project_distinct(df, "name").count() == 3
    assert rel.project_except(df, "weight").count() == 4
    assert rel.project_except(df, "weight").columns == ["id", "name", "age"]


def test_natural_join_multiplies_repeated_keys_and_drops_unmatched(spark):
    a = spark.createDataFrame([(1, "a", 18, 1.0), (1, "b", 18, 2.0), (2, "c", 18, 3.0)], A)
    b = spark.createDataFrame([(1, 0, 170.0), (1, 1, 171.0), (9, 1, 150.0)],
                              "id long, gender int, height double")
    out = rel.natural_join(a, b, ["id"], ["id", "name", "age", "gender", "weight", "height"])
    assert out.count() == 4
    assert out.columns == ["id", "name", "age", "gender", "weight", "height"]


def test_merge_by_key_keeps_every_key_once_with_greatest_rows(spark):
    a = spark.createDataFrame([(1, "a", 18, 1.0), (1, "b", None, 2.0), (2, "c", 18, 3.0)], A)
    b = spark.createDataFrame([(1, 0, 170.0), (1, None, 199.0), (9, 1, 150.0)],
                              "id long, gender int, height double")
    out = {r.id: r for r in rel.merge_by_key(a, b, "id").collect()}
    assert set(out) == {1, 2, 9}
    assert out[1].name == "b" and out[1].age is None and out[1].gender == 0
    assert out[2].gender is None and out[9].name is None


def test_set_operations_treat_null_as_equal_and_ignore_repeats(spark):
    a = spark.createDataFrame([(1, "x", None, 1.0), (1, "x", None, 1.0), (2, "y", 3, 2.0),
                               (5, "z", 4, 9.0)], A)
    b = spark.createDataFrame([(1, "x", None, 1.0), (3, "w", 3, 2.0), (5, "z", 4, 9.5)], A)
    assert rel.set_union(a, b).count() == 5
    assert [tuple(r) for r in rel.set_intersect(a, b).collect()] == [(1, "x", None, 1.0)]
    assert sorted(r.id for r in rel.set_difference(a, b).collect()) == [2, 5]
    assert sorted(r.id for r in rel.set_difference(b, a).collect()) == [3, 5]
    # a record repeated inside one input only is not shared
    assert rel.set_intersect(a, a.limit(0)).count() == 0


def test_records_by_source_in_both_directions(spark):
    df = spark.createDataFrame([Row(id=1, name="a", age=1, weight=1.0, rel="a1"),
                                Row(id=1, name="a", age=1, weight=1.0, rel="a1"),
                                Row(id=2, name="b", age=1, weight=1.0, rel="a1"),
                                Row(id=2, name="b", age=1, weight=1.0, rel="a2"),
                                Row(id=3, name="c", age=1, weight=1.0, rel="a2")])
    cols = ["id", "name", "age", "weight"]
    assert ids(rel.records_by_source(df, cols, "rel", ["a1", "a2"])) == [2]
    assert ids(rel.records_by_source(df, cols, "rel", ["a2"], ["a1"])) == [3]
    assert ids(rel.records_by_source(df, cols, "rel", ["a1"], ["a2"])) == [1]
