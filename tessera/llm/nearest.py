"""Nearest vectors by collision counting over sorted projections.

Vectors are dealt into shards.  A shard keeps, for each of some random directions, its
vectors sorted by their projection.  Around a query's own projection a window is opened in
every sorted array; vectors that lie in most windows are verified by their exact inner
product.  If the best found are farther away than the windows were made for, all windows
widen and the count starts again.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

SHARD = 16_384  # vectors
QUERIES = 4096  # queries that visit a shard together
DIRECTIONS = 64  # at least
WINDOW = 1.8  # half width of a window, in standard deviations of a projected distance
WIDER = 1.15  # growth of the windows from one count to the next


class Shard:
    """The sorted projections of some vectors.

    Largest inner product becomes smallest distance by one more component that gives all
    vectors the same length; queries have 0 there.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.points = np.c_[vectors / self.longest, np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))]
        size = self.points.shape[1]
        random = np.random.default_rng(0)
        # Directions at right angles spread a distance evenly, which steadies the counts.
        turns = [np.linalg.qr(random.normal(size=(size, min(size, 2 * DIRECTIONS))))[0] for _ in range(-(-DIRECTIONS // size))]
        self.directions = np.concatenate(turns, axis=1) * size**0.5
        projected = (self.points @ self.directions).T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        self.least = int(len(projected) * (2 * NormalDist().cdf(WINDOW) - 1))
        self.probe = self.points[:: max(1, len(ids) // 256)]

    def colliding(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """Vectors that lie in at least ``least`` windows around ``centre``."""
        width = WINDOW * radius
        ends = [(row.searchsorted(c - width), row.searchsorted(c + width)) for row, c in zip(self.sorted, centre)]
        inside = sum(high - low for low, high in ends)
        if 2 * inside < self.order.size:
            hits = [row[low:high] for row, (low, high) in zip(self.order, ends)]
            counts = np.bincount(np.concatenate(hits), minlength=len(self.ids))
        else:  # fewer entries lie outside the windows: count those
            misses = [part for row, (low, high) in zip(self.order, ends) for part in (row[:low], row[high:])]
            counts = len(ends) - np.bincount(np.concatenate(misses), minlength=len(self.ids))
        return np.flatnonzero(counts >= self.least)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, inner products) of the up to ``k`` nearest vectors with another id."""
        length = np.linalg.norm(query)
        point = np.append(query / length, 0)
        centre = point @ self.directions
        closest = np.sort(self.probe @ point)[-2:][0]
        radius = max(0.1, 2 - 2 * closest) ** 0.5
        while True:
            found = self.colliding(centre, radius) if radius < 2 and len(self.ids) > k + 1 else np.arange(len(self.ids))
            found = found[self.ids[found] != query_id]
            scores = self.vectors[found] @ query
            full = len(scores) > k
            last = np.partition(scores, -k)[-k] if full else -np.inf
            if radius >= 2 or len(self.ids) <= k + 1 or full and 2 - 2 * last / length / self.longest <= radius**2:
                break
            radius *= WIDER
        kept = scores >= last
        ids, scores = self.ids[found[kept]], scores[kept]
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def _search(k: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = Shard(vectors["id"].to_numpy(), np.stack(vectors["vector"].to_numpy()).astype(float))
        found = [shard.search(i, np.asarray(q, float), k) for i, q in zip(queries["id"], queries["vector"])]
        return pd.DataFrame({
            "query_id": np.repeat(queries["id"].to_numpy(), [len(ids) for ids, _ in found]),
            "vec_id": np.concatenate([ids for ids, _ in found]), "score": np.concatenate([scores for _, scores in found]),
        })

    return run


def nearest(vectors: DataFrame, asked: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each row for which ``asked`` holds.

    Candidates are all rows with another id and as many components; ties go to the smaller
    id.  Rows take no part whose id or vector is null, or whose vector is all zero or holds
    a null or non-finite component.  The search is approximate: about one in fifty of the
    true nearest is missed when nothing is close, fewer otherwise.  Scores are exact.
    """
    values = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
    usable = "id is not null and forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    rows = rows.where(usable)
    # Vectors of like length share a shard: next to a much longer one, all others would look alike.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.withColumn("size", F.size("vector")).withColumn("band", F.coalesce(F.floor(F.log2(length) * 4 + 0.5), F.lit(-9999)))
    rows = rows.transform(checkpointed)
    bands = rows.groupBy("size", "band").agg(F.count("*").alias("n"), F.count_if("asked").alias("asking"))
    bands = bands.select("size", "band", "asking", F.ceil(F.col("n") / SHARD).alias("shards")).transform(checkpointed)
    blocks = max(1, -(-(bands.agg(F.sum("asking")).first()[0] or 0) // QUERIES))

    dealt = rows.join(bands, ["size", "band"]).withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("size", "band", "shard", "block", "id", "vector")
    visits = bands.select("size", "band", F.explode(F.expr("sequence(0, shards - 1)")).alias("shard"))
    queries = rows.where("asked").select("size", "id", "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
    queries = queries.join(visits, "size").select("size", "band", "shard", "block", "id", "vector")
    queries = queries.toDF(*queries.columns)  # columns of their own, apart from those of ``dealt``
    keys = ["size", "band", "shard", "block"]
    found = dealt.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
