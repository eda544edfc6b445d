import math

import numpy as np
import pytest

from tessera.llm.whitening import below, components, intervals, whitened

SCHEMA = "vec_id long, embedding array<float>, component string, n string, id string"


def plain(rows, k):
    """Kept rows, exact deviations, covariance and mean by the definition."""
    kept = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for _, v in kept]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviation = [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in x])
    return kept, deviation, centred, centred.T @ centred / n


def check(vectors, k=32):
    rows = [(r.vec_id, r.embedding) for r in vectors.select("vec_id", "embedding").collect()]
    kept, deviation, centred, matrix = plain(rows, k)
    values = np.sort(np.linalg.eigvalsh(matrix))[::-1][:k]
    found = int((values > 1e-11 * values[0]).sum())
    got = whitened(vectors, k=k).toPandas()
    assert len(got) == len(kept) * found
    assert sorted(got["vec_id"]) == sorted(i for i, _ in kept for _ in range(found))
    first = got[got["component"] == 1]
    assert sorted(zip(first["vec_id"], first["deviation"])) == sorted((i, d) for (i, _), d in zip(kept, deviation))
    assert (got["n"] == len(kept)).all() and got["identity_error"].max() < 1e-8
    shares = got.groupby("component")["explained"].agg(["min", "max"])
    assert np.allclose(shares["min"], values[:found] / np.trace(matrix)) and (shares["min"] == shares["max"]).all()
    # The components must be eigenvectors: fit them from the result and try them on the covariance.
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    order = {i: at for at, (i, _) in enumerate(kept)}
    axes = np.linalg.lstsq(centred[[order[i] for i in table.index]], table.to_numpy() * np.sqrt(values[:found]), rcond=None)[0]
    if np.linalg.matrix_rank(centred) == centred.shape[1]:
        assert np.allclose(matrix @ axes, axes * values[:found], atol=1e-7 * values[0])
        assert np.allclose(axes.T @ axes, np.eye(found), atol=1e-7)


def test_embeddings_agree_with_the_definition(spark, tiny):
    check(spark.read.parquet(f"{tiny}/embeddings.parquet"))


def test_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(c) for c in v]) for i, v in enumerate(rng.standard_normal((40, 5)))]
    odd = [(90, None), (91, [1.0, None, 0.0, 0.0, 0.0]), (92, [math.nan, 0.0, 0.0, 0.0, 0.0]), (93, [math.inf] * 5), (3, vectors[3][1]), (None, vectors[4][1])]
    rows = [(i, v, "a", "b", "c") for i, v in vectors + odd]
    check(spark.createDataFrame([r for r in rows if r[0] is not None], SCHEMA).repartition(3))
    other = [(94, [1.0, 2.0], "a", "b", "c"), (95, [], "a", "b", "c")]  # another length than most
    assert whitened(spark.createDataFrame(rows + other, SCHEMA)).count() == 42 * 5


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 4])
def test_too_few_vectors_have_no_components(spark, vectors):
    assert whitened(spark.createDataFrame([(i, v, "", "", "") for i, v in enumerate(vectors)], SCHEMA)).collect() == []


def test_vectors_in_a_plane_have_two_components(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(a), float(b), float(a), 0.5], "", "", "") for i, (a, b) in enumerate(rng.integers(-9, 9, (50, 2)))]
    assert whitened(spark.createDataFrame(rows, SCHEMA)).select("component").distinct().count() == 2


@pytest.mark.parametrize("values", [np.arange(1.0, 65), np.r_[np.full(40, 7.0), np.full(24, 3.0)], 1e6 * 0.7 ** np.arange(64), np.r_[np.arange(1.0, 11), np.zeros(54)], [2.5]])
def test_components_of_known_matrices(values):
    n = len(values)
    turn = np.linalg.qr(np.random.default_rng(7).standard_normal((n, n)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    top = np.sort(values)[::-1][:32]
    top = top[top > 0]
    found, axes = components(matrix, 32)
    assert np.allclose(found, top, atol=1e-9 * top[0])
    assert np.allclose(matrix @ axes, axes * found, atol=1e-9 * top[0]) and np.allclose(axes.T @ axes, np.eye(len(top)), atol=1e-9)
    assert sum(count for _, _, count in intervals(matrix, min(32, n))) >= len(top)
    assert below(matrix, top[0] * 1.01) == n and below(matrix, -1.0) == 0
