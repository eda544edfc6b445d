"""Vocabularies, token ids and TF-IDF over text columns.

Vocabularies are DataFrames.  One built with a cap is also sent to tasks as a dictionary, as
large as its cap, so encoding a text needs no shuffle; uncapped tables (IDF)
are joined instead.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import standardize_tokens

PAD, UNK = "", "[UNK]"


def token_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """(token, count) over all standardized texts; NULL texts add nothing."""
    toks = texts.select(F.explode(standardize_tokens(F.col(text_col))).alias("token"))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def build_vocabulary(texts: DataFrame, text_col: str, cap: int = 1000, reserved: tuple[str, ...] = (PAD, UNK)) -> DataFrame:
    """(token_id, token, count): reserved entries first, then tokens by count desc, token desc, up to ``cap``.

    The top-k is a ``TakeOrderedAndProject`` (per-partition top-k, then merge), so the
    full token table is never sorted in one task.
    """
    spark = texts.sparkSession
    counts = token_counts(texts, text_col).where(~F.col("token").isin(*reserved))
    top = counts.orderBy(F.desc("count"), F.desc("token")).limit(max(0, cap - len(reserved)))
    w = Window.orderBy(F.desc("count"), F.desc("token"))  # at most ``cap`` rows
    ranked = top.select((F.row_number().over(w) - 1 + len(reserved)).cast("int").alias("token_id"), "token", "count")
    head = spark.createDataFrame([(i, t, 0) for i, t in enumerate(reserved)], "token_id int, token string, count bigint")
    return head.unionByName(ranked)


def vocabulary_map(vocab: DataFrame, key: str = "token", value: str = "token_id") -> dict:
    """A capped vocabulary as a dictionary."""
    return {row[key]: row[value] for row in vocab.select(key, value).collect()}


def look_up(items: Column, table: dict, unknown: int | str | None, kind: str = "int") -> Column:
    """Each item of a list by ``table``, or ``unknown``, as a list of ``kind``; a NULL list stays NULL."""

    @F.pandas_udf(f"array<{kind}>")
    def found(lists: pd.Series) -> pd.Series:
        return lists.map(lambda values: None if values is None else [table.get(v, unknown) for v in values])

    return found(items)


def encode_tokens(tokens: Column, ids: dict[str, int], unknown_id: int = 1) -> Column:
    """Token list to id list; tokens outside the vocabulary map to ``unknown_id``, a NULL list to an empty one."""
    return look_up(F.coalesce(tokens, F.array().cast("array<string>")), ids, unknown_id)


def pad_or_cut(ids: Column, length: int, pad: int = 0) -> Column:
    """Cut to the first ``length`` ids or right-pad with ``pad``."""
    cut = F.slice(ids, 1, length)
    return F.concat(cut, F.array_repeat(F.lit(pad), F.greatest(F.lit(0), F.lit(length) - F.size(cut))))


def row_key(df: DataFrame, name: str = "_row") -> DataFrame:
    """A 64-bit hash of all columns: the identity of a distinct row through explode-and-regroup steps."""
    return df.withColumn(name, F.xxhash64(*[F.col(c) for c in df.columns]))


def idf_table(train_texts: DataFrame, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(token, df, idf) with idf = ln(1 + N / (1 + df)), and a one-row frame with N and the mean idf."""
    n = train_texts.count()
    per_doc = train_texts.select(F.explode(F.array_distinct(standardize_tokens(F.col(text_col)))).alias("token"))
    dfreq = per_doc.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = dfreq.select("token", "df", F.log(F.lit(1.0) + F.lit(float(n)) / (F.lit(1.0) + F.col("df"))).alias("idf"))
    mean = idf.agg(F.avg("idf").alias("mean_idf"))
    return idf, mean
