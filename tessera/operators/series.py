"""Time-series building blocks over many series at once.

Series are rows ``(keys..., date, values...)``.  Calendar lags are equi-joins on
``(keys, date - k days)`` so they partition by day and never load a series into a
single task; row-based operators (autocorrelation, windows) use a window partitioned
by the series keys, which holds one bounded series (days of a calendar) per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(df: DataFrame, keys: Sequence[str], date_col: str, present_col: str | None = None) -> DataFrame:
    """Give every key one row per calendar day from its first to its last date.

    Days without a row get NULL values; ``present_col`` (if given) tells them apart.
    """
    keys = list(keys)
    span = df.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    cal = span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(date_col))
    marked = df.withColumn("_present", F.lit(True))
    out = cal.join(marked, [*keys, date_col], "left")
    out = out.withColumn("_present", F.coalesce("_present", F.lit(False)))
    if present_col:
        return out.withColumnRenamed("_present", present_col)
    return out.drop("_present")


def shift_days(df: DataFrame, keys: Sequence[str], date_col: str, value_cols: Sequence[str], days: int, suffix: str) -> DataFrame:
    """Attach each value as it was ``days`` calendar days earlier (later when negative).

    An equi-join on the shifted date: no window, so a long series is spread over
    many tasks by (key, date).
    """
    keys = list(keys)
    prev = df.select(
        *keys,
        F.date_add(F.col(date_col), days).alias(date_col),
        *[F.col(c).alias(c + suffix) for c in value_cols],
    )
    return df.join(prev, [*keys, date_col], "left")


def row_lags(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, lags: Sequence[int], default=None) -> DataFrame:
    """Add ``{value_col}_lag{k}`` = value ``k`` rows earlier in the series (``default`` before the start)."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    for k in lags:
        df = df.withColumn(f"{value_col}_lag{k}", F.lag(value_col, k, default).over(w) if k else F.col(value_col))
    return df


def month_end_calendar(df: DataFrame, keys: Sequence[str], date_col: str, month_col: str = "month_end") -> DataFrame:
    """One row per key and calendar month from its first to last month, labelled by the month's last day."""
    keys = list(keys)
    span = df.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    months = span.select(
        *keys,
        F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m"),
    )
    return months.select(*keys, F.last_day("_m").alias(month_col))


def frame_list(value: Column, w: Window, length: int) -> Column:
    """Values of the ``length`` rows of a window frame, NULLs kept in place (wrapped in a struct)."""
    return F.transform(F.collect_list(F.struct(value.alias("v"))).over(w), lambda s: s["v"])
