"""A classifier of text pairs: does the second text translate the first?

It learns which source and target words occur in the same pairs.  A pair matches when most
of its words have a partner on the other side that they usually occur with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_uniform
from tessera.functions.text import lower_ascii
from tessera.operators.ordering import with_position
from tessera.plans.translation import SEED, sentence_pair_ingest
from tessera.session import checkpointed, scratch_path
from tessera.tables import stored

WORDS = 2048  # words of each language that count; the others are ignored


def mismatched(pairs: DataFrame, seed: int = SEED) -> DataFrame:
    """The pairs with another target of their split: one with as many words, if there is one.

    Targets are numbered within their split and length.  Two different ones are drawn for
    each pair, so at least one of them is not its own.  Splits with a single target have no rows.
    """
    length = F.size(F.split(F.trim(F.regexp_replace("target", r"\s+", " ")), " "))
    pairs = pairs.withColumn("length", length).transform(checkpointed)
    targets = pairs.select("split", "length", "target").distinct()
    targets = with_position(targets, ["target"], "in_length", ["split", "length"])
    targets = with_position(targets, ["length", "target"], "in_split", ["split"])
    by_length = targets.groupBy("split", "length").agg(F.count("*").alias("alike"))
    by_split = targets.groupBy("split").agg(F.count("*").alias("all"))
    first_of_length = targets.groupBy("split", "length").agg(F.min("in_split").alias("start"))
    sized = pairs.join(by_length, ["split", "length"]).join(first_of_length, ["split", "length"]).join(by_split, "split").where("all > 1")

    # Places within a length are consecutive within the split, so one number names any target.
    few = F.col("alike") < 2
    n, start = F.when(few, F.col("all")).otherwise(F.col("alike")), F.when(few, 0).otherwise(F.col("start"))
    draw = lambda k: seeded_uniform(seed, F.lit(k), "pair_id", "source", "target")
    one = F.floor(draw(1) * n)
    two = (one + 1 + F.floor(draw(2) * (n - 1))) % n
    drawn = sized.select("pair_id", "source", "target", "split", (start + one).alias("one"), (start + two).alias("two"))
    named = lambda place, text: targets.select("split", F.col("in_split").alias(place), F.col("target").alias(text))
    drawn = drawn.join(named("one", "first"), ["split", "one"]).join(named("two", "second"), ["split", "two"])
    return drawn.select("pair_id", "source", F.when(F.col("first") != F.col("target"), F.col("first")).otherwise(F.col("second")).alias("target"), "split")


def labelled_pairs(pairs: DataFrame, seed: int = SEED) -> DataFrame:
    """(pair_id, label, source, target, split): each pair with its own target (1) and with another one (0)."""
    columns = ["pair_id", "label", "source", "target", "split"]
    true = pairs.withColumn("label", F.lit(1)).select(columns)
    return true.unionByName(mismatched(pairs, seed).withColumn("label", F.lit(0)).select(columns))


def _words(text: Column) -> Column:
    """The distinct words and punctuation marks of a text."""
    return F.array_distinct(F.regexp_extract_all(lower_ascii(text), F.lit(r"([\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s])"), 1))


def _frequent(texts: DataFrame, name: str) -> dict[str, int]:
    """The ``WORDS`` words in the most texts, numbered."""
    counts = texts.select(F.explode(name).alias("word")).groupBy("word").count()
    return {row.word: i for i, row in enumerate(counts.orderBy(F.desc("count"), "word").limit(WORDS).collect())}


def word_partners(pairs: DataFrame, source_ids: dict[str, int], target_ids: dict[str, int]) -> DataFrame:
    """(s, t, n): in how many pairs source word ``s`` and target word ``t`` both occur; number -1 stands for any word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(source_ids) + 1, len(target_ids) + 1), np.int64)
        for batch in batches:
            for s, t in zip(batch["s"], batch["t"]):
                total[np.ix_([source_ids[w] for w in s if w in source_ids] + [-1], [target_ids[w] for w in t if w in target_ids] + [-1])] += 1
        s, t = np.nonzero(total)
        n = total[s, t]
        yield pd.DataFrame({"s": np.where(s == len(source_ids), -1, s), "t": np.where(t == len(target_ids), -1, t), "n": n})

    return pairs.select("s", "t").mapInPandas(count, "s int, t int, n long").groupBy("s", "t").agg(F.sum("n").alias("n"))


def partner_features(counts: np.ndarray, source_ids: dict[str, int], target_ids: dict[str, int]):
    """A function of (source words, target words, own) that tells how well the words of two texts fit, as six numbers.

    A word fits as well as its best partner: the logarithm of how much more often the two
    occur together than by chance.  ``own`` is 1 for pairs that were counted, whose own
    occurrence is taken off, so that they look like new ones.
    """

    def summary(best: np.ndarray) -> list[float]:
        return [best.mean(), best.min(), (best > 1).mean()]

    @F.pandas_udf("array<double>")
    def run(sources: pd.Series, targets: pd.Series, own: pd.Series) -> pd.Series:
        out = []
        for source, target, seen in zip(sources, targets, own):
            s, t = [source_ids[w] for w in source if w in source_ids], [target_ids[w] for w in target if w in target_ids]
            if not s or not t:
                out.append([0.0] * 6)
                continue
            together = counts[np.ix_(s, t)] - seen
            chance = np.outer(counts[s, -1] - seen, counts[-1, t] - seen) / max(counts[-1, -1] - seen, 1)
            fit = np.log((together + 0.1) / (chance + 0.1))
            out.append(summary(fit.max(0)) + summary(fit.max(1)))
        return pd.Series(out)

    return run


def translation_match(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How likely each validation pair, and each with another pair's target, is a translation.

    Word counts and classifier learn from train pairs only.  The new folder ``folder``, by
    default one in the shared folder, gets the tables ``sources``, ``targets`` (word, id) and
    ``partners`` and the ``model``.
    """
    folder = folder or scratch_path(spark, "translation-match")
    rows = labelled_pairs(sentence_pair_ingest(spark, data_dir)).withColumns({"s": _words(F.col("source")), "t": _words(F.col("target"))})
    rows = rows.transform(checkpointed)
    true = rows.where("split = 'train' and label = 1")
    source_ids, target_ids = _frequent(true, "s"), _frequent(true, "t")
    for name, ids in (("sources", source_ids), ("targets", target_ids)):
        stored(spark.createDataFrame(list(ids.items()), "word string, id int"), f"{folder}/{name}")
    known = stored(word_partners(true, source_ids, target_ids), f"{folder}/partners").toPandas()  # at most WORDS squared
    counts = np.zeros((len(source_ids) + 1, len(target_ids) + 1))
    counts[known["s"], known["t"]] = known["n"]

    own = (F.col("label") == 1) & (F.col("split") == "train")
    features = partner_features(counts, source_ids, target_ids)("s", "t", own.cast("int"))
    rows = rows.withColumn("x", array_to_vector(features))
    model = LogisticRegression(featuresCol="x", labelCol="label", regParam=0.001).fit(rows.where("split = 'train'"))
    model.save(f"{folder}/model")
    scored = model.transform(rows.where("split = 'valid'"))
    return scored.select("pair_id", "label", "source", "target", vector_to_array("probability")[1].alias("score"))
