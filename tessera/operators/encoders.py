"""Fit-then-apply feature encoders over array and scalar columns.

Fitting is an aggregate whose result is small (one row per slot, or k-1 bin edges);
that small state goes into the plan as literals, so applying an encoder is a pure
projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position


def fit_moments(df: DataFrame, array_col: str) -> DataFrame:
    """(slot, mean, std): population mean and deviation per slot; a deviation of 0 becomes 1."""
    ex = df.select(F.posexplode(array_col).alias("slot", "v"))
    agg = ex.groupBy("slot").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))
    return agg.select(
        F.col("slot").cast("int"), "mean",
        F.when(F.col("std").isNull() | (F.col("std") == 0), 1.0).otherwise(F.col("std")).alias("std"),
    ).orderBy("slot")


def moments_lists(moments: DataFrame) -> tuple[list[float], list[float]]:
    rows = moments.orderBy("slot").collect()
    return [r["mean"] for r in rows], [r["std"] for r in rows]


def standardize_array(col: Column | str, means: Sequence[float], stds: Sequence[float]) -> Column:
    """(x - mean) / std slot by slot, with the fitted moments inlined as literals."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in stds])
    return F.transform(c, lambda x, i: (x - F.element_at(m, i + 1)) / F.element_at(s, i + 1))


def quantile_edges(df: DataFrame, value_col: str, key_cols: Sequence[str], bins: int) -> list[float]:
    """Equal-frequency edges: edge j is the smallest value v with at least j/k of values <= v.

    Exact: rows are numbered in value order (bucketed, no single-task sort) and the
    values at ranks ceil(j n / k) are read back; only the k-1 edges reach the driver.
    """
    vals = df.where(F.col(value_col).isNotNull()).select(value_col, *key_cols)
    n = vals.count()
    if n == 0:
        return []
    ranks = [(j * n + bins - 1) // bins - 1 for j in range(1, bins)]
    pos = with_position(vals, [value_col, *key_cols], pos_col="_p")
    got = {r["_p"]: r[value_col] for r in pos.where(F.col("_p").isin(*ranks)).select("_p", value_col).collect()}
    return [got[r] for r in ranks]


def bucketize(col: Column | str, edges: Sequence[float]) -> Column:
    """Number of edges <= value (a value on an edge goes up)."""
    c = F.col(col) if isinstance(col, str) else col
    if not edges:
        return F.lit(0)
    parts = [F.when(c >= F.lit(float(e)), 1).otherwise(0) for e in edges]
    return sum(parts[1:], parts[0]).cast("int")


def one_hot(index: Column, width: int) -> Column:
    """A ``width``-slot 0/1 double vector with 1.0 at ``index``; NULL if the index is NULL or out of range."""
    ok = index.isNotNull() & (index >= 0) & (index < width)
    return F.when(ok, F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.when(k == index, 1.0).otherwise(0.0)))
