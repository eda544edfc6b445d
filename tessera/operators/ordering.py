"""Positions, seeded permutations, splits, repetition and batching.

Order is data: an order-sensitive step receives an explicit, unique ordering and writes
it down as a ``pos`` column.  Global positions are computed without a single-partition
window: rows are range-partitioned by the order, numbered inside each partition, and
shifted by the row counts of the earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_uniform
from tessera.session import checkpointed


def with_position(
    df: DataFrame,
    order_cols: Sequence[str],
    pos_col: str = "pos",
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``pos_col``, numbering rows from 0 in ``order_cols`` order within each group.

    ``order_cols`` must be unique within a group.  With ``weight`` the position is the sum
    of the weights of all earlier rows (a global prefix sum).  Groups may be as many and as
    uneven as they like: rows are dealt by ranges of the whole order, so a large group
    spreads over many partitions.  The numbered rows are checkpointed, which fixes the
    partitions that the numbers refer to.
    """
    keys = [*group_cols, *order_cols]
    step = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The id holds the partition in its upper bits and the row's place in it below.
    placed = checkpointed(placed.withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    groups = [F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)]
    sizes = placed.groupBy(F.col("_part").alias("_p"), *groups).agg(F.sum(step).alias("_n"), F.min("_at").alias("_first"))
    parts = Window.partitionBy(*[f"_g{i}" for i in range(len(groups))]).orderBy("_p")
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inside = F.col("_at") - F.col("_first")
    if weight:
        earlier = Window.partitionBy("_part", *group_cols).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        placed = placed.withColumn("_in", F.coalesce(F.sum(step).over(earlier), F.lit(0)))
        inside = F.col("_in")
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(group_cols):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    out = placed.join(offsets, same).withColumn(pos_col, (F.col("_off") + inside).cast("long"))
    return out.select(*[c for c in df.columns if c != pos_col], pos_col)


def seeded_order(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    pos_col: str = "pos",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """A seeded random permutation: ``pos`` from 0 per group, ordered by a hash of (seed, groups, key).

    The permutation depends only on the seed, the group values and the key values, so
    it is the same for every partitioning and run.
    """
    u = seeded_uniform(seed, *[F.col(c) for c in list(group_cols) + list(key_cols)])
    return with_position(df.withColumn("_u", u), ["_u", *key_cols], pos_col, group_cols).drop("_u")


def shares_split(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    holdouts: Sequence[tuple[str, float]],
    rest: str,
    split_col: str = "split",
) -> DataFrame:
    """Carve named holdouts off a seeded permutation, each taking ``ceil(share * remaining)`` rows.

    ``holdouts = [("test", 0.25), ("valid", 0.25)]`` gives 25% test, then 25% of the
    rest as valid, the remainder ``rest``; the sizes are exact.
    """
    ordered = seeded_order(df, key_cols, seed, pos_col="_p")
    n = ordered.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    bounds = []
    start, remaining = 0, n
    for name, share in holdouts:
        import math

        size = math.ceil(share * remaining)
        bounds.append((name, start, start + size))
        start += size
        remaining -= size
    label = F.lit(rest)
    for name, lo, hi in reversed(bounds):
        label = F.when((F.col("_p") >= lo) & (F.col("_p") < hi), F.lit(name)).otherwise(label)
    return ordered.withColumn(split_col, label).drop("_p")


def repeat_rows(df: DataFrame, times: int, pos_col: str = "pos", n: int | None = None) -> DataFrame:
    """Repeat an ordered dataset end to end: item ``epoch * n + pos`` for ``epoch`` in ``0..times-1``."""
    if n is None:
        n = df.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    rep = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(times - 1))))
    return rep.withColumn(pos_col, F.col("epoch") * F.lit(n) + F.col(pos_col))


def batch_rows(df: DataFrame, batch_size: int, value_col: str, pos_col: str = "pos", batch_col: str = "batch_id") -> DataFrame:
    """Group consecutive positions into batches of ``batch_size``; the last batch may be short."""
    grouped = df.groupBy((F.col(pos_col) / F.lit(batch_size)).cast("long").alias(batch_col)).agg(
        F.array_sort(F.collect_list(F.struct(F.col(pos_col).alias("p"), F.col(value_col).alias("v")))).alias("_items")
    )
    return grouped.select(batch_col, F.transform("_items", lambda s: s["v"]).alias(value_col + "s"))
