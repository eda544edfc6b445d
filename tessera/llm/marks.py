"""A bounded set of hashes that can travel to every task.

The set keeps 2**26 bits: the upper bits of a hash choose one.  A hash that was put in is
always found; one that was not is found by chance, ever more often as the set fills.  It
only saves moving rows that can't matter, so results never depend on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

ROW_BITS = 20  # the set has at most 2**20 rows of 64 bits


def _one_bit(hashed: Column, width: int) -> Column:
    place = F.shiftright(hashed, width - ROW_BITS - 6).bitwiseAND(F.lit(63))
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def mark(hashes: DataFrame, width: int) -> DataFrame:
    """The set of the values in column ``hash``, non-negative numbers of ``width`` bits (26 to 63)."""
    row = F.shiftright("hash", width - ROW_BITS).alias("_mark_row")
    return hashes.groupBy(row).agg(F.bit_or(_one_bit(F.col("hash"), width)).alias("_mark_bits")).transform(checkpointed)


def marked(rows: DataFrame, marks: DataFrame, width: int) -> DataFrame:
    """The rows whose ``hash`` may be in the set."""
    hit = rows.withColumn("_mark_row", F.shiftright("hash", width - ROW_BITS)).join(F.broadcast(marks), "_mark_row")
    return hit.where(F.col("_mark_bits").bitwiseAND(_one_bit(F.col("hash"), width)) != 0).drop("_mark_row", "_mark_bits")


def bits(marks: DataFrame) -> np.ndarray:
    """The set as 2**20 words of 64 bits, for tasks that look hashes up themselves."""
    rows, out = marks.toArrow(), np.zeros(1 << ROW_BITS, np.uint64)
    out[rows["_mark_row"].to_numpy()] = rows["_mark_bits"].to_numpy().view(np.uint64)
    return out


def held(hashes: np.ndarray, words: np.ndarray, width: int) -> np.ndarray:
    """Which of the hashes (unsigned) may be in the set."""
    row = hashes >> np.uint64(width - ROW_BITS)
    place = hashes >> np.uint64(width - ROW_BITS - 6) & np.uint64(63)
    return (words[row.astype(np.int64)] >> place & np.uint64(1)).astype(bool)
