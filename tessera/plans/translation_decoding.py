"""Translating sentences with a count-based next-token model: greedy and beam search, and its evaluation.

The probability of the next target token mixes three shares counted on train pairs: those after
the same previous token, those beside the same source token, and those of all positions.  Both
vocabularies are capped, so the model is two tables of cap by cap numbers however many pairs it
learns from.  It goes to the tasks whole, and each sentence is decoded where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as T
from tessera.plans.translation import END, START, encode_targets, sentence_pair_ingest, translation_vocabularies
from tessera.session import checkpointed

# What each share weighs.  Light shares for the last two keep a search from ending a sentence early.
SOURCE_SHARE, PREVIOUS_SHARE, OVERALL_SHARE = 0.9, 0.09, 0.01
SMALLEST = 1e-7  # probabilities below count as this much
BATCH = 256  # sentences decoded at once


@dataclass
class NextToken:
    """Shares of each target id (last axis) by source id, by previous target id and overall."""

    by_source: np.ndarray
    by_previous: np.ndarray
    overall: np.ndarray
    tokens: list[str]

    def probabilities(self, source: np.ndarray, previous: np.ndarray) -> np.ndarray:
        return SOURCE_SHARE * self.by_source[source] + PREVIOUS_SHARE * self.by_previous[previous] + OVERALL_SHARE * self.overall


def _counts(steps: DataFrame, given: str, shape: tuple[int, int]) -> np.ndarray:
    found = steps.groupBy(given, "label").count().toPandas()
    table = np.zeros(shape, np.float32)
    table[found[given], found["label"]] = found["count"]
    return table


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def fit_next_token(train: DataFrame, source_size: int, tokens: list[str]) -> NextToken:
    """Count the model on rows of (src_ids, dec_in, label); ``tokens`` are the target vocabulary by id."""
    steps = train.select(F.inline(F.arrays_zip("src_ids", "dec_in", "label"))).where("label <> 0")
    by_previous = _counts(steps, "dec_in", (len(tokens), len(tokens)))
    by_source = _counts(steps, "src_ids", (source_size, len(tokens)))
    return NextToken(_shares(by_source), _shares(by_previous), _shares(by_previous.sum(axis=0)), tokens)


def search(model: NextToken, sources: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best target ids of each row of source ids, and their summed log probability.

    Every step keeps the ``width`` best beginnings of each row, ties to the smaller id.  Those
    that reached the end marker stay as they are, filled up with 0.
    """
    n, length = sources.shape
    size, rows = len(model.tokens), np.arange(n)
    end = model.tokens.index(END)
    ids = np.zeros((n, width, length + 1), np.int32)
    ids[:, :, 0] = model.tokens.index(START)
    scores = np.full((n, width), -np.inf)
    scores[:, 0] = 0.0
    done = np.zeros((n, width), bool)
    for t in range(length):
        grown = scores[..., None] + np.log(np.maximum(model.probabilities(sources[:, t, None], ids[:, :, t]), SMALLEST))
        grown[done] = -np.inf
        grown[:, :, 0] = np.where(done, scores, -np.inf)
        grown = grown.reshape(n, width * size)
        best = np.empty((n, width), np.int64)
        for k in range(width):
            best[:, k] = grown.argmax(axis=1)
            scores[:, k] = grown[rows, best[:, k]]
            grown[rows, best[:, k]] = -np.inf
        kept, token = np.divmod(best, size)
        ids = np.take_along_axis(ids, kept[..., None], axis=1)
        ids[:, :, t + 1] = token
        done = np.take_along_axis(done, kept, axis=1) | (token == end)
        if done.all():
            break
    return ids[:, 0, 1:], scores[:, 0]


def translate(sentences: DataFrame, model: NextToken, width: int) -> DataFrame:
    """(pair_id, source, translation, n_tokens, logp, finished) for rows with ``src_ids``."""
    end = model.tokens.index(END)

    @F.pandas_udf("translation string, n_tokens int, logp double, finished boolean")
    def decoded(src_ids: pd.Series) -> pd.DataFrame:
        out = []
        for start in range(0, len(src_ids), BATCH):
            for ids, score in zip(*search(model, np.stack(src_ids[start : start + BATCH]), width)):
                words = [model.tokens[i] for i in ids if i not in (0, end)]
                out.append((" ".join(words), len(words), score, end in ids))
        return pd.DataFrame(out, columns=["translation", "n_tokens", "logp", "finished"])

    return sentences.select("pair_id", "source", decoded("src_ids").alias("d")).select("pair_id", "source", "d.*")


def evaluate(sentences: DataFrame, model: NextToken) -> DataFrame:
    """Guesses of every next token from the true previous one: (pair_id, n_source, n_tokens, n_correct, log_loss)."""

    @F.pandas_udf("n_source int, n_tokens int, n_correct int, log_loss double")
    def scored(src_ids: pd.Series, dec_in: pd.Series, label: pd.Series) -> pd.DataFrame:
        out = []
        for source, previous, true in zip(src_ids, dec_in, label):
            n = np.count_nonzero(true)
            p = model.probabilities(source[:n], previous[:n])
            loss = -np.log(np.maximum(p[np.arange(n), true[:n]], SMALLEST)).mean()
            out.append((np.count_nonzero(source), n, (p.argmax(axis=1) == true[:n]).sum(), loss))
        return pd.DataFrame(out, columns=["n_source", "n_tokens", "n_correct", "log_loss"])

    return sentences.select("pair_id", scored("src_ids", "dec_in", "label").alias("s")).select("pair_id", "s.*")


def _fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, NextToken]:
    """Valid pairs as ids, and the model of the train pairs."""
    pairs = checkpointed(sentence_pair_ingest(spark, data_dir))
    source_ids, target_ids = (T.vocabulary_map(v) for v in translation_vocabularies(pairs))
    coded = encode_targets(pairs, source_ids, target_ids)
    model = fit_next_token(coded.where("split = 'train'"), len(source_ids), sorted(target_ids, key=target_ids.get))
    return coded.where("split = 'valid'"), model


def greedy_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate every valid source by appending the most probable next token until the end marker or 50 tokens."""
    return translate(*_fitted(spark, data_dir), width=1)


def beam_search_translation(spark: SparkSession, data_dir: str, beam_width: int = 3) -> DataFrame:
    """Translate every valid source keeping the ``beam_width`` most probable partial translations at each step."""
    return translate(*_fitted(spark, data_dir), width=beam_width)


def translation_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token accuracy and log loss of the translation model on every valid pair, to compare short and long sentences."""
    return evaluate(*_fitted(spark, data_dir))
