import numpy as np
import pytest

from tessera.operators import matrices


@pytest.mark.parametrize("width", [3, 70])
@pytest.mark.parametrize("inner, cells", [(1 << 14, 1 << 18), (7, 20)])
def test_times_equals_numpy_whatever_the_blocks(spark, monkeypatch, width, inner, cells):
    monkeypatch.setattr(matrices, "INNER", inner)
    monkeypatch.setattr(matrices, "CELLS", cells)
    random = np.random.default_rng(0)
    sparse = random.normal(size=(30, 40)) * (random.random((30, 40)) < 0.2)
    sparse[:, 5] = 1.0  # a column that every row has
    sparse[3] = 0.0
    dense = random.normal(size=(40, width))
    places = [(int(i), int(j), float(sparse[i, j])) for i, j in zip(*np.nonzero(sparse))]
    odd = [(0, 5, 2.0), (0, 999, 1.0), (None, 5, 1.0), (1, None, 1.0), (1, 5, None)]  # a repeat, an unknown column, nulls
    left = spark.createDataFrame(places + odd, "row long, col long, value double")
    right = spark.createDataFrame([(j, dense[j].tolist()) for j in range(40)], "col long, vector array<double>")
    want = sparse @ dense
    want[0] += 2.0 * dense[5]
    got = {r.row: np.array(r.vector) for r in matrices.times(left, right).collect()}
    assert set(got) == set(range(30)) - {3}
    assert all(np.allclose(got[i], want[i]) for i in got)


def test_times_without_cells_or_rows(spark):
    left = spark.createDataFrame([(1, 2, 3.0)], "row long, col long, value double")
    right = spark.createDataFrame([(2, [1.0])], "col long, vector array<double>")
    assert matrices.times(left.where("false"), right).count() == 0
    assert matrices.times(left, right.where("false")).count() == 0


def test_gram_equals_numpy(spark):
    random = np.random.default_rng(1)
    dense = random.normal(size=(50, 6)) * (random.random((50, 6)) < 0.5)
    rows = [(np.flatnonzero(r).tolist(), r[r != 0].tolist()) for r in dense]
    frame = spark.createDataFrame(rows, "places array<int>, values array<double>").repartition(3)
    assert np.allclose(matrices.gram(frame, 6), dense.T @ dense)


def test_cells_stay_where_they_are_if_the_dense_matrix_is_small(spark):
    left = spark.createDataFrame([(1, 2, 3.0)], "row long, col long, value double")
    right = spark.createDataFrame([(2, [1.0, 2.0])], "col long, vector array<double>")
    product = matrices.times(left, right)
    assert [r.vector for r in product.collect()] == [[3.0, 6.0]]
    assert "CoGroup" not in product._jdf.queryExecution().toString()
