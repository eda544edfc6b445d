"""Seeded, partition-independent randomness.

Every random choice in the library is a hash of a seed and the row's own key, so a
result depends only on (seed, key) and never on partitioning, task order or retries.
``xxhash64`` runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def seeded_uniform(seed: int, *parts: Column | str | int) -> Column:
    """Uniform double in (0, 1) determined by ``seed`` and ``parts``."""
    cols = [F.lit(seed)] + [p if isinstance(p, Column) else (F.lit(p) if isinstance(p, int) else F.col(p)) for p in parts]
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(2**52)).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def seeded_normal(seed: int, *parts: Column | str | int) -> Column:
    """Standard normal draw by the Box-Muller transform of two seeded uniforms."""
    u1 = seeded_uniform(seed, F.lit(1), *parts)
    u2 = seeded_uniform(seed, F.lit(2), *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(6.283185307179586) * u2)


def stable_bucket(col: Column | str, num_buckets: int) -> Column:
    """Bucket ``0..num_buckets-1`` from a fixed hash of one value (no fitting)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c), F.lit(num_buckets)).cast("int")
