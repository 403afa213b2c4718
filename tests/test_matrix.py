import numpy as np
import pytest

from batchcraft.operators import matrix

M = [[2, -1, 0, 3], [4, 5, 1, 0], [-2, 0, 6, 1]]
N = [[1, 2], [3, 0], [-1, 4], [2, -3]]
SCHEMA = "pair_id long, side string, n_rows int, n_cols int, i long, j long, v long"


def entries(spark, pairs):
    rows = []
    for pid, (m, n) in pairs.items():
        for side, a in (("M", m), ("N", n)):
            a = np.asarray(a)
            for (i, j), v in np.ndenumerate(a):
                if v != 0 or (i + j) % 5 == 0:
                    rows.append((pid, side, a.shape[0], a.shape[1], i + 1, j + 1, int(v)))
    return spark.createDataFrame(rows, SCHEMA)


def as_dense(df, pid, shape):
    out = np.zeros(shape, dtype=np.int64)
    for r in df.where(f"pair_id = {pid}").collect():
        out[r.i - 1, r.j - 1] = r.v
    return out


def test_small_product(spark):
    got = as_dense(matrix.multiply(entries(spark, {1: (M, N)})), 1, (3, 2))
    assert got.tolist() == [[5, -5], [18, 12], [-6, 17]]


def test_random_sparse_products_match_numpy(spark):
    rng = np.random.default_rng(3)
    pairs = {}
    for pid in range(3):
        a = rng.integers(-99, 100, (7, 5)) * (rng.random((7, 5)) < 0.3)
        b = rng.integers(-99, 100, (5, 6)) * (rng.random((5, 6)) < 0.3)
        pairs[pid] = (a, b)
    ent = entries(spark, pairs)
    sparse = matrix.multiply(ent)
    dense = matrix.multiply_dense(ent, matrix.check_pairs(ent))
    for pid, (a, b) in pairs.items():
        assert (as_dense(sparse, pid, (7, 6)) == a @ b).all()
        assert (as_dense(dense, pid, (7, 6)) == a @ b).all()
        assert dense.where(f"pair_id = {pid}").count() == 42


def test_mismatched_shapes_fail_before_multiplying(spark):
    bad = spark.createDataFrame([(1, "M", 2, 3, 1, 1, 1), (1, "N", 4, 2, 1, 1, 1)], SCHEMA)
    checked = {r.pair_id: r for r in matrix.validate_pairs(bad).collect()}
    assert checked[1].valid is False and checked[1].m_cols == 3 and checked[1].n_rows == 4
    with pytest.raises(ValueError):
        matrix.check_pairs(bad)


def test_out_of_range_entries_are_counted(spark):
    df = spark.createDataFrame([(1, "M", 2, 2, 3, 1, 1), (1, "N", 2, 2, 1, 1, 1)], SCHEMA)
    r = matrix.validate_pairs(df).first()
    assert r.out_of_range == 1 and r.valid is False
