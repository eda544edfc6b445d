"""Resolving repeated deliveries and late corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_low(col: str) -> list[Column]:
    """Sort key parts that rank NULL below every value (for use inside a struct)."""
    return [F.col(col).isNotNull().alias(f"_{col}_set"), F.col(col).alias(f"_{col}_v")]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the row with the greatest ``order`` struct.

    Runs as one hash aggregate with a map-side partial step (``max_by``), so exact
    re-deliveries collapse before the shuffle and a hot key never gathers its rows
    in one buffer.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order)).alias("_best")
    )
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in payload])
