"""Jobs whose result plain SQL cannot state exactly, checked at sf0.01
against brute-force versions, error bounds or round trips."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from batchcraft.plans import kmeans, repeat_buyers, shopping, student_cells
from batchcraft.operators import cells


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def by_key(rows, key, value):
    return {tuple(r[k] for k in key): r[value] for r in rows}


def test_approx_distinct_counts_within_bounds(spark, d):
    exact = by_key(shopping.distinct_buyers_by_province(spark, d).collect(), ["province"], "buyers")
    est = by_key(shopping.approx_distinct_buyers_by_province(spark, d).collect(), ["province"], "buyers_est")
    assert set(est) == set(exact)
    for k, c in exact.items():
        assert abs(est[k] - c) <= (3 if c < 60 else 0.05 * c)
    views = shopping._log(spark, d).where("action = 0 AND brand_id IS NOT NULL")
    exact = by_key(views.groupBy("brand_id").agg(F.count_distinct("user_id").alias("c")).collect(),
                   ["brand_id"], "c")
    est = by_key(shopping.approx_viewers_by_brand(spark, d).collect(), ["brand_id"], "viewers_est")
    assert set(est) == set(exact)
    for k, c in exact.items():
        assert abs(est[k] - c) <= (3 if c < 60 else 0.05 * c)


def test_approx_best_sellers_within_bounds(spark, d):
    sales = shopping.sales_by_province_item(spark, d).collect()
    counts, totals = {}, {}
    for r in sales:
        counts.setdefault(r.province, {})[r.item_id] = r.n
        totals[r.province] = totals.get(r.province, 0) + r.n
    approx = shopping.approx_top_items_by_sales(spark, d).collect()
    listed = {}
    for r in approx:
        listed.setdefault(r.province, set()).add(r.item_id)
        assert abs(r.n_est - counts[r.province].get(r.item_id, 0)) <= 0.01 * totals[r.province]
    for p, items in counts.items():
        tenth = sorted(items.values(), reverse=True)[:10][-1]
        for item, n in items.items():
            if n > tenth + 0.02 * totals[p]:
                assert item in listed.get(p, set())


def test_ranked_lists_hold_the_ranking(spark, d):
    top = shopping.top_items_by_sales(spark, d).collect()
    want = {}
    for r in sorted(top, key=lambda r: r["rank"]):
        want.setdefault(r.province, []).append((r["rank"], r.item_id, r.n))
    got = {r.province: [tuple(x) for x in r["items"]]
           for r in shopping.ranked_item_lists(spark, d).collect()}
    assert got == want


def test_preview_page_matches_sorted_positions(spark, d):
    page = shopping.preview_log_rows(spark, d).collect()
    con = duckdb.connect()
    want = con.execute(f"""
        SELECT user_id, epoch_us(logged_at), item_id, action
        FROM '{d}/user_log.parquet' ORDER BY user_id, logged_at, item_id, action
        LIMIT 10 OFFSET 5""").fetchall()
    got = [(r.user_id, int(r.logged_at.timestamp() * 1_000_000), r.item_id, r.action) for r in page]
    assert [r.pos for r in page] == list(range(6, 16))
    assert sorted(got) == sorted(want)


def test_cell_rows_round_trip_to_the_snapshot(spark, d):
    snap = {(r.row_key, f"{r.family}:{r.qualifier}"): r.value
            for r in student_cells._snapshot(spark, d).collect()}
    rows = student_cells.cells_to_rows(spark, d).collect()
    back = {(r.row_key, k): v for r in rows for k, v in r.cells.items()}
    assert back == snap
    assert all(r.n_cells == len(r.cells) for r in rows)


def test_cells_from_relation_against_pandas(spark, d):
    a1 = spark.read.parquet(f"{d}/relation_a.parquet").where("rel = 'a1'").toPandas()
    want = {}
    for r in a1.itertuples():
        for q, v in (("name", r.name), ("age", r.age), ("weight", r.weight)):
            if v is None or (isinstance(v, float) and np.isnan(v)):
                continue
            text = repr(float(v)) if q == "weight" else str(int(v)) if q == "age" else v
            key = (str(r.id), q)
            want[key] = max(want.get(key, text), text)
    got = {(r.row_key, r.qualifier): r.value for r in student_cells.cells_from_relation(spark, d).collect()}
    assert got == want


def _numpy_history(pts, start, steps):
    c = np.array(start, dtype=float)
    hist, labels = [c.copy()], []
    for _ in range(steps):
        d2 = ((pts[:, None, :] - c[None]) ** 2).sum(-1)
        lab = d2.argmin(1)
        labels.append(lab)
        new = c.copy()
        for k in range(len(c)):
            if (lab == k).any():
                new[k] = pts[lab == k].mean(0)
        c = new
        hist.append(c.copy())
    return hist, labels


def test_kmeans_history_labels_and_sweep_against_numpy(spark, d):
    con = duckdb.connect()
    ids_xy = con.execute(f"SELECT point_id, x, y FROM '{d}/points.parquet' ORDER BY point_id").fetchall()
    pts = np.array([(x, y) for _, x, y in ids_xy])
    starts = {k: [(x, y) for _, x, y in con.execute(
        f"SELECT cluster_id, x, y FROM '{d}/start_centroids.parquet' WHERE k = {k} ORDER BY cluster_id"
    ).fetchall()] for k in (2, 3, 4, 5)}
    hist, labels = _numpy_history(pts, starts[3], 10)
    got = kmeans.kmeans_fit_history(spark, d).collect()
    for r in got:
        assert r.x == pytest.approx(hist[r.iteration][r.cluster_id - 1][0], abs=1e-9)
        assert r.y == pytest.approx(hist[r.iteration][r.cluster_id - 1][1], abs=1e-9)
    final = {r.point_id: r.cluster_id for r in kmeans.kmeans_final_labels(spark, d).collect()}
    assert [final[p] - 1 for p, _, _ in ids_xy] == labels[-1].tolist()
    sweep = kmeans.kmeans_sweep(spark, d, ks=(2, 5), iteration_counts=(1, 4)).collect()
    for r in sweep:
        h, _ = _numpy_history(pts, starts[r.k], r.iterations)
        c = h[-1]
        d2 = ((pts[:, None, :] - c[None]) ** 2).sum(-1)
        lab = d2.argmin(1)
        assert r.n == int((lab == r.cluster_id - 1).sum())
        assert r.sse == pytest.approx(d2[lab == r.cluster_id - 1, r.cluster_id - 1].sum(), rel=1e-9)


def test_kmeans_init_picks_distinct_points_repeatably(spark, d):
    a = kmeans.kmeans_init_centroids(spark, d).collect()
    b = kmeans.kmeans_init_centroids(spark, d).collect()
    assert a == b and [r.cluster_id for r in a] == [1, 2, 3, 4]
    assert len({(r.x, r.y) for r in a}) == 4


def test_balancing_and_split_of_the_clean_set(spark, d):
    clean = repeat_buyers._clean(spark, d)
    counts = by_key(clean.groupBy("label").count().collect(), ["label"], "count")
    small = min(counts.values())
    under = repeat_buyers.undersample_majority(spark, d)
    got = by_key(under.groupBy("label").count().collect(), ["label"], "count")
    assert got == {(0,): small, (1,): small}
    assert under.select("user_id", "merchant_id").distinct().count() == 2 * small
    assert under.exceptAll(clean).count() == 0
    split = repeat_buyers.train_test_split(spark, d)
    assert split.count() == clean.count()
    share = split.where("part = 'train'").count() / split.count()
    assert abs(share - 0.8) <= 0.02


def test_model_comparison_covers_every_combination(spark, sf0001):
    rows = repeat_buyers.compare_repeat_buyer_models(spark, sf0001).collect()
    combos = {(r.model, r.features, r.sampler) for r in rows}
    assert len(rows) == len(combos) == 4 * 3 * 3 + 1 and ("majority", "none", "none") in combos
    for r in rows:
        assert r.tp + r.fp + r.fn + r.tn == r.rows
        assert 0.0 <= r.accuracy <= 1.0
        assert r.auc_roc is None or 0.0 <= r.auc_roc <= 1.0
