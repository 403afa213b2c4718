from batchcraft.operators import aggregate as agg
from batchcraft.operators import ranking

LOG = "user_id long, item_id long, province string, gender int, action int"


def test_top_k_ties_by_ascending_id_and_null_group(spark):
    rows = [(1, i, p, 0, 2) for p in ("A", None, "") for i in (5, 3, 9, 3, 5, 7)]
    counts = agg.group_count(spark.createDataFrame(rows, LOG), ["province", "item_id"])
    top = ranking.top_k_per_group(counts, "province", "n", "item_id", k=3)
    got = {(r.province, r.rank): (r.item_id, r.n) for r in top.collect()}
    assert got[("A", 1)] == (3, 2) and got[("A", 2)] == (5, 2) and got[("A", 3)] == (7, 1)
    assert got[(None, 3)] == (7, 1) and got[("", 1)] == (3, 2) and len(got) == 9
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan


def test_top_k_and_page(spark):
    df = spark.createDataFrame([(b, n) for b, n in [(1, 5), (2, 7), (3, 7), (4, 1)]], "b int, n long")
    assert [(r.rank, r.b) for r in ranking.top_k(df, "n", "b", 3).collect()] == [(1, 2), (2, 3), (3, 1)]
    page = ranking.limit_offset(df, 2, 1, ["b"]).collect()
    assert [(r.pos, r.b) for r in page] == [(2, 2), (3, 3)]


def test_resolve_attribute_mode_ties_and_nulls(spark):
    rows = [(1, 0), (1, 1), (1, 1), (2, 1), (2, 0), (3, None), (3, None), (4, None), (4, 2)]
    df = spark.createDataFrame(rows, "user_id long, gender int")
    got = {r.user_id: r.gender for r in agg.resolve_attribute(df, "user_id", "gender").collect()}
    assert got == {1: 1, 2: 0, 3: None, 4: 2}


def test_shares_use_a_scalar_total(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "user_id long, gender int")
    by = agg.distinct_count_by(df, "gender", "user_id", "buyers")
    total = df.agg(F.count_distinct("user_id")).scalar()
    got = {r.gender: r.share for r in agg.with_share_of_total(by, total, "buyers", "total").collect()}
    assert got == {0: 1.0, 1: 0.5}


def test_sketched_distinct_counts_are_close(spark):
    from pyspark.sql import functions as F
    df = spark.range(0, 200000).select((F.col("id") % 3).alias("g"), (F.col("id") % 50000).alias("u"),
                                       (F.col("id") % 7).alias("d"))
    got = {r.g: r.est for r in agg.approx_distinct_by(df, "g", "u", "est", pre_keys=["d"]).collect()}
    exact = {r.g: r.c for r in df.groupBy("g").agg(F.count_distinct("u").alias("c")).collect()}
    for g, c in exact.items():
        assert abs(got[g] - c) <= 0.05 * c


def test_sketched_top_items_hold_their_bounds_under_skew(spark):
    from pyspark.sql import functions as F
    # One province holds a third of all rows; item popularity falls off steeply.
    n = 120000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("p"), (F.col("id") % 7).cast("string")))
        .alias("province"),
        (F.floor(F.pow(F.rand(5), 3) * 2000)).cast("long").alias("item_id"))
    exact = {}
    for r in df.groupBy("province", "item_id").count().collect():
        exact.setdefault(r.province, {})[r.item_id] = r["count"]
    approx = ranking.approx_top_k_per_group(df, "province", "item_id", k=10, max_tracked=1024).collect()
    for p, items in exact.items():
        total = sum(items.values())
        listed = {r.item_id: r.n_est for r in approx if r.province == p}
        assert 0 < len(listed) <= 10
        for item, est in listed.items():
            assert abs(est - items.get(item, 0)) <= 0.01 * total
        tenth = sorted(items.values(), reverse=True)[9]
        assert all(i in listed for i, c in items.items() if c > tenth + 0.02 * total)


def test_sort_rows_and_composite_group_counts(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (2, "a"), (1, "a")], "k int, v string")
    assert [r.k for r in ranking.sort_rows(df, ["k"], descending=True).collect()] == [2, 2, 1, 1]
    got = {(r.k, r.v): r.n for r in agg.group_count(df, ["k", "v"]).collect()}
    assert got == {(1, "a"): 2, (2, "a"): 1, (2, "b"): 1}
