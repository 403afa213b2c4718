"""Products tile by tile, and of matrices kept as text files."""

import numpy as np
import pytest

from batchcraft.operators import matrix
from batchcraft.plans.matrices import multiply_matrix_files

SCHEMA = "pair_id long, side string, n_rows int, n_cols int, i long, j long, v long"


def entries(spark, pairs):
    return spark.createDataFrame([(pair, side, *a.shape, int(i) + 1, int(j) + 1, int(a[i, j])) for pair, sides in pairs.items()
                                  for side, a in zip("MN", sides, strict=True) for i, j in zip(*np.nonzero(a != 7), strict=True)], SCHEMA)


@pytest.fixture(scope="module")
def pairs():
    """Mostly full matrices of uneven shapes; the value 7 stands for an absent entry."""
    random = np.random.default_rng(4)
    shapes = [(9, 10, 11), (8, 4, 1), (1, 9, 4), (5, 5, 5)]
    made = {k: (random.integers(-3, 4, (a, b)), random.integers(-3, 4, (b, c))) for k, (a, b, c) in enumerate(shapes)}
    made[3][0][:] = 7  # no entries on one side
    made[0][0][2:5, :] = 7
    return made


def test_tiles_give_the_cells_of_the_join(spark, pairs):
    table = entries(spark, pairs)
    got = {tuple(r) for r in matrix.multiply_tiled(table, 4).collect()}
    assert got == {tuple(r) for r in matrix.multiply(table).collect()}
    m, n = pairs[1]
    assert {(i, v) for p, i, j, v in got if p == 1} == {(i + 1, int(v)) for i, v in enumerate((m @ n)[:, 0])}


def test_shuffled_rows_follow_the_number_of_tiles(spark):
    table = entries(spark, {1: (np.ones((24, 24), int), np.ones((24, 24), int))})
    for tile, tiles in ((24, 1), (12, 2), (6, 4)):
        assert [side.count() for side in matrix.cut_tiles(table, tile)] == [tiles**3] * 2
    assert matrix.multiply_tiled(table, 12).where("v = 24").count() == 24 * 24


def test_products_of_files(spark, tmp_path):
    # Made-up matrices; all pairs but 1 and 8 are deliberately broken.
    files = {"1/M_2_3": "1,1\t2\n2,3\t-1\n", "1/N_3_1": "1,1\t5\n3,1\t4\n", "2/M_2_3": "1,1\t1\n", "2/N_2_2": "1,1\t1\n",
             "3/M_1_1": "1,1\t1\n", "4/M_1_1": "1,1\t1\n", "4/N_1_1": "1,2\t1\n", "5/M_1_1": "1,1\t1\n", "5/N_1_1": "1;1\t1\n",
             "6/M_1_1": "1,1\t1\n", "6/M_1_2": "1,1\t1\n", "6/N_1_1": "1,1\t1\n", "7/M_1_1": "1,1\t1\n", "7/N_1_1": "", "8/M_1_1": "1,1\t0\n", "8/N_1_1": "1,1\t3\n", "1/readme": "x\n"}
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    checked = f"file://{tmp_path}/checked"
    got = multiply_matrix_files(spark, f"file://{tmp_path}/in", f"file://{tmp_path}/out", checked)
    assert {tuple(r) for r in got.collect()} == {(1, 1, 1, 10), (1, 2, 1, -4), (8, 1, 1, 0)}
    assert {r.pair_id: r.reason for r in spark.read.parquet(checked).collect()} == {
        1: None, 8: None, 7: "1 files of M and 0 of N", 2: "M has 3 columns, N 2 rows", 3: "1 files of M and 0 of N", 6: "2 files of M and 1 of N",
        4: "1 lines without an entry inside the shape", 5: "1 lines without an entry inside the shape"}
    assert len(list((tmp_path / "out" / "pair_id=1").glob("part-*"))) == 1
