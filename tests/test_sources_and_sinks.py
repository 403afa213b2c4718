import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchcraft.sources import sinks


def write(path, text):
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_split_by_key_keeps_rows_and_merges_null_with_empty(spark, tmp_path):
    df = spark.createDataFrame([("A", 1), ("A ", 2), ("", 3), (None, 4), ("A", 5)],
                               "province string, v int")
    path = os.path.join(str(tmp_path), "split")
    sinks.split_by_key(df, "province", path)
    back = sinks.read_split(spark, path, df.schema)
    got = {r.folder: r.n for r in back.groupBy("folder").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"A": 2, "A ": 1, None: 2}
    assert sorted(map(tuple, back.select("province", "v").collect()), key=lambda t: t[1]) == \
        [("A", 1), ("A ", 2), ("", 3), (None, 4), ("A", 5)]


def test_sink_ranked_one_file_per_group_in_rank_order(spark, tmp_path):
    df = spark.createDataFrame([(g, r, r * 10) for g in ("x", "", None) for r in (3, 1, 2)],
                               "province string, rank int, n long")
    path = os.path.join(str(tmp_path), "ranked")
    sinks.sink_ranked(df, "province", path)
    folders = sorted(os.listdir(path))
    assert sum(1 for f in folders if f.startswith("folder=")) == 3
    for f in folders:
        if f.startswith("folder="):
            parts = [p for p in os.listdir(os.path.join(path, f)) if p.endswith(".parquet")]
            assert len(parts) == 1
    back = sinks.read_ranked(spark, path, df.schema).where("province = 'x'").collect()
    assert [r.rank for r in back] == [1, 2, 3]


def test_declared_table_dynamic_overwrite_replaces_dates(spark, tmp_path):
    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("ds", T.StringType())])
    name = sinks.create_table(spark, "t_overwrite_case", schema, os.path.join(str(tmp_path), "t"),
                              partition_by=["ds"])
    sinks.load_table(spark.createDataFrame([(1, "a"), (2, "b")], schema), name, overwrite_partitions=True)
    sinks.load_table(spark.createDataFrame([(3, "a")], schema), name, overwrite_partitions=True)
    got = sorted(tuple(r) for r in spark.table(name).collect())
    assert got == [(2, "b"), (3, "a")]
    sinks.load_table(spark.createDataFrame([(4, "b")], schema), name)
    assert spark.table(name).count() == 3


def test_command_line_lists_and_runs_jobs(spark, sf0001, capsys):
    from batchcraft.__main__ import jobs, main
    assert "top_items_by_sales" in jobs() and "_split_halves" not in jobs()
    main(["run", "distinct_buyers", sf0001, "--show", "1"])
    assert "buyers" in capsys.readouterr().out


def test_tab_separated_table_declared_and_loaded(spark, tmp_path):
    schema = T.StructType([T.StructField("freq", T.IntegerType()), T.StructField("word", T.StringType())])
    name = sinks.create_table(spark, "t_tab_words", schema, os.path.join(str(tmp_path), "w"), fmt="csv",
                              options={"sep": "\t"})
    sinks.load_table(spark.createDataFrame([(3, "a b"), (1, "c")], schema), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "c"), (3, "a b")]
    lines = [ln for f in os.listdir(os.path.join(str(tmp_path), "w")) if f.endswith(".csv")
             for ln in open(os.path.join(str(tmp_path), "w", f))]
    assert sorted(lines) == ["1\tc\n", "3\ta b\n"]
