import numpy as np

from batchcraft.operators import clustering as km


def brute(points, centres, steps):
    c = np.array(centres, dtype=float)
    hist = [c.copy()]
    for _ in range(steps):
        d2 = ((points[:, None, :] - c[None]) ** 2).sum(-1)
        lab = d2.argmin(1)
        new = c.copy()
        for k in range(len(c)):
            if (lab == k).any():
                new[k] = points[lab == k].mean(0)
        c = new
        hist.append(c.copy())
    return hist


def test_history_matches_brute_force_with_duplicates(spark):
    rng = np.random.default_rng(1)
    pts = np.round(rng.random((300, 2)) * 100, 0)
    pts[10] = pts[11]                                   # repeated coordinates both count
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                               "point_id long, x double, y double")
    start = [km.Centre(1, (10.0, 10.0)), km.Centre(2, (90.0, 90.0)), km.Centre(3, (50.0, 20.0))]
    hist = km.fit(df, start, 6)
    want = brute(pts, [c.coords for c in start], 6)
    for got, ref in zip(hist, want):
        assert np.allclose([c.coords for c in got], ref, atol=1e-9)
    assert sum(c.n for c in hist[-1]) == 300


def test_ties_go_to_lowest_id_and_empty_cluster_keeps_centre(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 2.0, 0.0)], "point_id long, x double, y double")
    centres = [km.Centre(2, (1.0, 1.0)), km.Centre(1, (1.0, -1.0)), km.Centre(3, (50.0, 50.0))]
    assert {r.cluster_id for r in km.assign(df, centres).collect()} == {1}
    stepped = {c.cluster_id: c for c in km.step(df, centres)}
    assert stepped[3].n == 0 and stepped[3].coords == (50.0, 50.0)
    assert stepped[1].n == 2 and stepped[1].coords == (1.0, 0.0)


def test_init_is_repeatable_and_distinct(spark):
    rows = [(i, float(i % 5), 0.0) for i in range(100)]
    df = spark.createDataFrame(rows, "point_id long, x double, y double")
    a = km.init_centres(df, 4, seed=1)
    b = km.init_centres(df.repartition(7), 4, seed=1)
    assert a == b and len({c.coords for _, c in a}) == 4


def test_init_with_fewer_places_than_centres(spark):
    df = spark.createDataFrame([(i, float(i % 3), 0.0) for i in range(60)], "point_id long, x double, y double")
    assert len(km.init_centres(df, 4, seed=1)) == 3
