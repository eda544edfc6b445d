"""Products of matrices that are tables: a sparse one as cells, a dense one as rows.

Both are cut into blocks that meet on the inner dimension, so a task holds one block of each,
however large the matrices are and however many cells one column has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

STRIPE = 64  # columns of a block of the dense matrix
INNER = 1 << 14  # rows of such a block, on average
CELLS = 1 << 18  # cells of a block of the sparse matrix, on average


def _multiply(cells: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    at = pd.Index(rows["col"]).get_indexer(cells["col"])
    cells, at = cells[at >= 0], at[at >= 0]
    if cells.empty:
        return pd.DataFrame({"row": [], "stripe": [], "part": []}, dtype=object)
    order = np.argsort(cells["row"].to_numpy(), kind="stable")
    names, starts = np.unique(cells["row"].to_numpy()[order], return_index=True)
    products = cells["value"].to_numpy()[order, None] * np.stack(rows["part"].to_numpy())[at[order]]
    return pd.DataFrame({"row": names, "stripe": rows["stripe"].iloc[0], "part": list(np.add.reduceat(products, starts))})


def times(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """(row, vector): a sparse matrix times a dense one.

    ``cells`` (row long, col, value double) may repeat a place, whose values then add up;
    cells with a null are left out.  ``rows`` (col, vector) has each ``col`` once, with
    vectors of one length.  Rows of the product without any matching cell are left out: they are zero.
    A dense matrix of one block goes to every task whole, so no cell has to move to it.
    """
    cells = cells.select("row", "col", "value").dropna()
    shape = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width, inner = shape.width or 0, max(1, -(-shape.n // INNER))
    if inner == 1 and 0 < width <= STRIPE:
        sums = F.array(*[F.sum(F.col("value") * F.get("vector", F.lit(i))) for i in range(width)])
        return cells.join(F.broadcast(rows.select("col", "vector")), "col").groupBy("row").agg(sums.alias("vector"))
    cells = cells.transform(checkpointed)
    block = F.pmod(F.xxhash64("col"), F.lit(inner)).alias("inner")
    # A block of the inner dimension with many cells is cut into as many parts as it needs, by row.
    parts = cells.groupBy(block).agg(F.ceil(F.count("*") / CELLS).alias("parts")).transform(checkpointed)
    left = cells.select("*", block).join(parts, "inner").withColumn("part_no", F.pmod(F.xxhash64("row"), "parts"))
    stripes = F.transform(F.sequence(F.lit(0), F.lit(max(width - 1, 0) // STRIPE)), lambda s: F.struct(s.alias("stripe"), F.slice("vector", s * STRIPE + 1, STRIPE).alias("part")))
    right = rows.select("col", block, F.inline(stripes)).join(parts, "inner")
    right = right.withColumn("part_no", F.explode(F.expr("sequence(0, parts - 1)")))
    left = left.withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(max(width - 1, 0) // STRIPE))))
    keys = ["inner", "part_no", "stripe"]
    left, right = left.select(*keys, "row", "col", "value"), right.select(*keys, "col", "part")
    left = left.toDF(*left.columns)  # columns of their own, apart from those of ``right``
    made = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda a, b: _multiply(a, b), "row long, stripe int, part array<double>"
    )
    if inner > 1:
        sums = F.array(*[F.sum(F.get("part", F.lit(i))) for i in range(min(width, STRIPE))])
        made = made.groupBy("row", "stripe").agg(sums.alias("part"))
    if width <= STRIPE:
        return made.select("row", F.col("part").alias("vector"))
    whole = made.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("stripe", "part"))).alias("all"))
    return whole.select("row", F.slice(F.flatten(F.col("all.part")), 1, width).alias("vector"))


def gram(rows: DataFrame, size: int) -> np.ndarray:
    """The products of all pairs of columns of a sparse matrix with ``size`` columns, summed over its rows.

    ``rows`` has the arrays ``places`` (column numbers) and ``values``.  Every task sends the
    sums over its own rows, ``size`` squared numbers, and so does the result reach the driver.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            for part in (batch.iloc[i : i + 1024] for i in range(0, len(batch), 1024)):
                dense = np.zeros((len(part), size))
                for row, places, values in zip(dense, part["places"], part["values"]):
                    row[places] = values
                total += dense.T @ dense
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "s": total[i, j]})

    sums = rows.select("places", "values").mapInPandas(products, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    out = np.zeros((size, size))
    out[sums["i"], sums["j"]] = sums["s"]
    return out
