import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import nearest as module
from tessera.llm.nearest import nearest


def exact(rows, k=20):
    """All nearest vectors by comparing every pair."""
    rows = [(r.vec_id, r.embedding) for r in rows if r.vec_id is not None and r.embedding]
    rows = [(i, np.array(v, float)) for i, v in rows if None not in v and all(map(math.isfinite, v)) and any(v)]
    out = {}
    for i, q in rows:
        if i % 20 == 0:
            out[i] = sorted(((-float(v @ q), j) for j, v in rows if j != i and len(v) == len(q)))[:k]
    return out


def recall(vectors):
    expected, rows = exact(vectors.collect()), nearest(vectors, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    assert {i: len(v) for i, v in expected.items() if v} == {i: len(v) for i, v in found.items()}
    assert all(sorted(v) == v for v in found.values())
    score = {(i, j): s for i, v in expected.items() for s, j in v}
    hits = [score[i, j] for i, v in found.items() for s, j in v if (i, j) in score]
    assert hits == pytest.approx([s for i, v in found.items() for s, j in v if (i, j) in score])
    return len(hits) / max(1, len(score))


@pytest.mark.parametrize("shard", [300, 16_384])
def test_recall_against_all_pairs(spark, odd, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD", shard)
    assert recall(spark.read.parquet(f"{odd}/embeddings.parquet")) > 0.95


def test_vectors_of_any_length(spark):
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=12) * 10.0 ** random.integers(-3, 4)).tolist()) for i in range(1500)]
    assert recall(spark.createDataFrame(rows, "vec_id long, embedding array<double>")) > 0.95


def test_odd_vectors_take_no_part(spark):
    good = [(i, [float(i % 3), 1.0]) for i in range(0, 60, 10)]
    bad = [(100, None), (120, [0.0, 0.0]), (140, [1.0, None]), (160, [float("nan"), 1.0]), (180, [float("inf"), 1.0]), (200, []), (None, [1.0, 1.0]), (220, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>").withColumn("size", F.lit("x"))
    assert recall(vectors) == 1
    assert nearest(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0
