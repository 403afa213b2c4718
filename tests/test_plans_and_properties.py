"""Plan shapes of the main jobs, and properties that must hold for any input."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from batchcraft.operators import cells, relational as rel
from batchcraft.plans import relations, shopping, texts


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_cut_groups_before_the_shuffle(spark, sf0001):
    ranked = shopping._top_per_province(shopping._purchases(spark, sf0001), "item_id")
    plan = ranked._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_of(shopping.distinct_buyers(spark, sf0001))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,2)]" in plan
    assert "ReadSchema: struct<user_id:bigint,action:int>" in plan


def test_no_python_evaluation_in_the_jobs(spark, sf0001):
    jobs = [shopping.buyer_share_by_resolved_gender, shopping.top_brands_by_viewers,
            relations.merge_relations_by_key, relations.intersect_relation_files, texts.file_contents]
    for job in jobs:
        plan = plan_of(job(spark, sf0001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (job.__name__, node)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


records = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", "A", "a "]),
                             st.one_of(st.none(), st.integers(16, 17))), max_size=12)


@settings(max_examples=12, deadline=None)
@given(a=records, b=records)
def test_set_operations_agree_with_python_sets(spark, a, b):
    schema = "id long, name string, age int"
    da, db = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    def as_set(df):
        return {tuple(r) for r in df.collect()}
    assert as_set(rel.set_union(da, db)) == set(a) | set(b)
    assert as_set(rel.set_intersect(da, db)) == set(a) & set(b)
    assert as_set(rel.set_difference(da, db)) == set(a) - set(b)
    assert as_set(rel.set_difference(da.repartition(3), db)) == set(a) - set(b)


mutations = st.lists(st.tuples(st.sampled_from(["1", "2"]), st.sampled_from(["Math", "math"]),
                               st.integers(0, 5), st.sampled_from(["put", "put", "delete"]),
                               st.sampled_from(["x", "y", ""])), max_size=14)


@settings(max_examples=12, deadline=None)
@given(muts=mutations)
def test_snapshot_follows_the_delete_rule(spark, muts):
    rows = [(k, "C", q, ts, op, None if op == "delete" else v) for k, q, ts, op, v in muts]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, "
                                     "op string, value string")
    want = {}
    for cell in {(k, q) for k, q, _, _, _ in muts}:
        dels = [ts for k, q, ts, op, _ in muts if (k, q) == cell and op == "delete"]
        puts = [(ts, v) for k, q, ts, op, v in muts
                if (k, q) == cell and op == "put" and (not dels or ts > max(dels))]
        if puts:
            want[cell] = max(puts)
    got = {(r.row_key, r.qualifier): (r.ts, r.value) for r in cells.cells_snapshot(df).collect()}
    assert got == want
    halves = cells.merge_latest(cells.latest_mutations(df.where("ts < 3")), df.where("ts >= 3"))
    assert {(r.row_key, r.qualifier): (r.ts, r.value) for r in cells.live_cells(halves).collect()} == want


def test_word_counts_do_not_depend_on_partitioning(spark, sf0001):
    from batchcraft.operators import text
    from batchcraft.sources.tables import read_table
    lines = read_table(spark, sf0001, "text_lines")
    one = Counter({r.word: r.n for r in text.word_count(lines.coalesce(1)).collect()})
    many = Counter({r.word: r.n for r in text.word_count(lines.repartition(7)).collect()})
    assert one == many and sum(one.values()) > 0


def test_cell_reads_push_the_row_keys_into_the_scan(spark, sf0001):
    from batchcraft.plans import student_cells
    plan = plan_of(student_cells.cells_get_rows(spark, sf0001))
    assert "PushedFilters: [In(row_key, [0000000000,000000017])]" in plan
