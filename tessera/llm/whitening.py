"""Whitening of embeddings: their principal components, each scaled to variance 1.

Tasks sum the moments of their vectors, so only one covariance matrix reaches the driver.
Its eigenvalues are counted and fenced into intervals by the signs of a factorisation
(inertia).  For each interval a contour integral around it, taken by quadrature, filters a
random subspace down to the eigenvectors inside; a Rayleigh-Ritz step extracts them, and the
counts show that none is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000  # an entry c counts as floor(SCALE * c) + SHIFT
LARGEST = 2.0**30  # entries beyond this are treated like infinite ones
NODES = 8  # quadrature points on the upper half of a contour
TOGETHER = 8  # eigenvalues that one interval should hold at most
SEED = 11


def below(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``value``: the negative pivots of matrix - value * I."""
    size = float(np.abs(matrix).sum(axis=1).max()) or 1.0
    while True:
        rest, negative = matrix - value * np.eye(len(matrix)), 0
        for i in range(len(rest)):
            pivot = rest[i, i]
            if abs(pivot) < 1e-13 * size:  # the value hits an eigenvalue of a leading part: look just beside it
                value += 1e-12 * size
                break
            negative += pivot < 0
            rest[i + 1 :, i + 1 :] -= np.outer(rest[i + 1 :, i], rest[i, i + 1 :] / pivot)
        else:
            return negative


def intervals(matrix: np.ndarray, k: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside) from the top down until the ``k`` largest eigenvalues are covered."""
    size = float(np.abs(matrix).sum(axis=1).max())
    todo, found, covered = [(-0.01 * size, 1.01 * size, 0, len(matrix))], [], 0
    while todo and covered < k:
        low, high, under, upto = todo.pop()
        if upto - under > TOGETHER and high - low > 1e-9 * size:
            middle = (low + high) / 2
            split = min(max(below(matrix, middle), under), upto)
            todo += [(low, middle, under, split), (middle, high, split, upto)]
        elif upto > under:
            found.append((low, high, upto - under))
            covered += upto - under
    return found


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Orthonormal vectors that span the ``count`` eigenvectors between ``low`` and ``high``."""
    n, size = len(matrix), float(np.abs(matrix).sum(axis=1).max())
    angles = (np.arange(NODES) + 0.5) * np.pi / NODES
    turns = (high - low) / 2 * np.exp(1j * angles)
    inverses = [np.linalg.inv(((low + high) / 2 + t) * np.eye(n) - matrix) for t in turns]
    width = min(n, count + max(4, count // 2))
    basis = np.random.default_rng(SEED).standard_normal((n, width))
    best = None
    for _ in range(40):
        basis = np.linalg.qr(sum((t * (inverse @ basis)).real for t, inverse in zip(turns, inverses)))[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        # An eigenvalue on the border may fall to either side; the nearest ones to the middle are those counted.
        nearest = np.argsort(np.abs(values - (low + high) / 2))[:count]
        error = errors[nearest].max()
        if best is None or error < best[0]:
            best = error, basis[:, nearest]
        elif error < 1e-10 * size:
            break  # no further gain: rounding is all that is left
    return best[1]


def components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out.
    """
    fences = intervals(matrix, min(k, len(matrix))) if matrix.any() else []
    if not fences:
        return np.empty(0), np.empty((len(matrix), 0))
    basis = np.linalg.qr(np.hstack([_inside(matrix, *fence) for fence in fences]))[0]
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    lowest = min(low for low, _, _ in fences)
    if (values > lowest).sum() < len(matrix) - below(matrix, lowest):
        raise ArithmeticError("the contours missed an eigenvalue")
    order = np.argsort(-values)[:k]
    order = order[values[order] > 1e-11 * values.max()]
    return values[order], (basis @ mix)[:, order]


def _vectors(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    return np.array(batch.column(column).flatten()).reshape(batch.num_rows, -1)


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors).astype(np.int64) + SHIFT


def _covariance(rows: DataFrame, centred, size: int, n: int) -> np.ndarray:
    """Mean outer product of the vectors that ``centred`` makes of the rows' own; each task sends one matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                part = centred(_vectors(batch))
                total += part.T @ part
        at = np.arange(size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(total))], ["i", "products"])

    sums = rows.mapInArrow(run, "i int, products array<double>").select("i", F.posexplode("products").alias("j", "p"))
    out = np.zeros((size, size))
    for i, j, p in sums.groupBy("i", "j").agg(F.sum("p")).collect():
        out[i, j] = p / n
    return (out + out.T) / 2


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 32) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error): a row per vector and component.

    Vectors that are null, empty or hold null, infinite or huge entries are left out, and so
    are those whose length is not the most frequent one (the longer of two).  There are at
    most ``k`` components, fewer if the vectors span fewer dimensions, and none for a single
    vector.  ``deviation`` is null where it exceeds a long.  ``identity_error`` is measured
    on the whitened vectors themselves.  Rows that repeat an id are treated as rows of their own.
    """
    usable = F.forall("v", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))  # NaN counts as the largest number
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(F.size("v") > 0).where(usable)
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = sizes or (1, 0)
    rows = rows.where(F.size("v") == size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_whole(_vectors(b)).sum(axis=0) for b in batches if b.num_rows), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

    sums = np.zeros(size, np.int64)
    if n:
        added = rows.select("v").mapInArrow(add, "sums array<long>").select(F.posexplode("sums").alias("i", "s"))
        for i, s in added.groupBy("i").agg(F.sum("s")).collect():
            sums[i] = s
    base = sums // max(n, 1)  # whole part of the mean; the rest is below 1, so nothing is lost to rounding
    rest = sums - n * base

    def centred(vectors: np.ndarray) -> np.ndarray:
        return (_whole(vectors) - base) - rest / n

    matrix = _covariance(rows.select("v"), centred, size, n) if n else np.zeros((size, size))
    values, axes = components(matrix, k)
    scaled = axes / np.sqrt(values)
    found = len(values)
    check = _covariance(rows.select("v"), lambda v: centred(v) @ scaled, found, n) if found else np.zeros((0, 0))
    error = float(np.abs(check - np.eye(found)).max(initial=0))
    explained = values / np.trace(matrix)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 4096) for i in range(0, whole.num_rows, 4096)):
                x = _vectors(batch, 1)
                apart = n * (_whole(x) - base) - rest
                fits = ((n * centred(x)) ** 2).sum(axis=1) < 2.0**62
                deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
                each = pa.array(np.repeat(np.arange(len(x)), found))
                ones = np.ones(len(each))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(each), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                        pa.array(ones.astype(np.int64) * n), deviation.take(each), pa.array((centred(x) @ scaled).ravel()),
                        pa.array(np.tile(explained, len(x))), pa.array(ones * error),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(
        project, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    return out.withColumnRenamed("id", id_col)
