"""Language identification by averaged subword embeddings and a linear softmax.

Byte n-grams of words are hashed to rows of an embedding table; a text is the mean of its
n-grams' embeddings, and a softmax over a linear map of it gives a probability per language.
Both tables are trained by stochastic gradient descent.  For prediction they are multiplied
once, which leaves one number per n-gram row and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_uniform

ROWS = 1 << 15
WIDTH = 16
GRAMS = (2, 3, 4)
# ASCII other than letters becomes a blank; A-Z become a-z; bytes of other letters stay.
_PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def gram_rows(text: bytes, step: int = 1 << 20) -> Iterator[np.ndarray]:
    """Table rows of all n-grams of a text, in parts of about ``step``; n-grams lie within a word and its two edges."""
    plain = b" " + text.translate(_PLAIN) + b" "
    for start in range(0, len(plain), step):
        data = np.frombuffer(plain[start : start + step + max(GRAMS) - 1], np.uint8)
        hashed, inner = data.astype(np.uint32), np.ones(len(data), bool)
        for n in range(2, max(GRAMS) + 1):
            if len(data) < n:
                break
            hashed = hashed[:-1] * np.uint32(0x01000193) + data[n - 1 :]
            inner = inner[:-1] & (data[n - 2 : -1] != 32) if n > 2 else data[1:] != 32
            if n in GRAMS:
                rows = (hashed[inner] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
                yield rows[: np.count_nonzero(inner[:step])]


@dataclass
class LanguageModel:
    """``weights[row, language]`` is an n-gram's part in a language's logit; texts scored below ``least`` are rejected."""

    languages: list[str]
    weights: np.ndarray
    scale: float = 1.0
    least: float = 0.0

    def probabilities(self, text: bytes) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for rows in gram_rows(text):
            total += np.bincount(rows, minlength=ROWS) @ self.weights if len(rows) > ROWS else self.weights[rows].sum(0)
            n += len(rows)
        logits = self.scale * total / max(n, 1)
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int) -> DataFrame:
    """(lang, text) of up to ``per_language`` whole documents of each language, drawn by a hash of the id."""
    narrow = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    # About twice the number asked for passes the hash, so no task ranks all ids of a large language.
    # The sizes are a row per language, as few as the model has columns.
    sizes = narrow.groupBy("lang").agg(F.count("*").alias("n"))
    narrow = narrow.join(F.broadcast(sizes), "lang").where(seeded_uniform(0, "id") * F.col("n") < 2 * per_language + 100)
    order = Window.partitionBy("lang").orderBy(seeded_uniform(0, "id"), "id")
    drawn = narrow.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("id", "lang")
    texts = docs.where(F.col(text_col).rlike(r"\p{L}")).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.join(F.broadcast(drawn), "id").select("id", "lang", "text")


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = [sum(np.bincount(r, minlength=ROWS) for r in gram_rows(t)) for t in batch["text"]]
        used = [np.flatnonzero(c) for c in counts]
        shares = [(c[u] / c.sum()).astype(np.float32) for c, u in zip(counts, used)]
        yield pd.DataFrame({"id": batch["id"], "lang": batch["lang"], "rows": used, "shares": shares})


def fit(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = 500, passes: int = 8, rate: float = 0.5, rejected: float = 0.001,
) -> LanguageModel:
    """Train on at most ``per_language`` labelled documents of each language.

    A fifth of the sample is held back to calibrate: the logits' scale is the one that makes
    its probabilities likeliest, and a score below that of a ``rejected`` share of its
    rightly recognised texts (never above 0.4) means rejection.  Without any labelled text
    the model calls everything ``und`` and accepts nothing.
    """
    sample = labelled_sample(docs, id_col, text_col, lang_col, per_language)
    sample = sample.mapInPandas(_counted, f"id {sample.schema['id'].dataType.simpleString()}, lang string, rows array<int>, shares array<float>").toPandas()
    if sample.empty:
        return LanguageModel(["und"], np.zeros((ROWS, 1), np.float32), least=np.inf)
    sample = sample.sort_values(["lang", "id"], ignore_index=True)
    languages = sorted(sample["lang"].unique())
    target = np.searchsorted(languages, sample["lang"])
    random = np.random.default_rng(0)
    held = np.arange(len(sample)) % 5 == 4
    table, linear = random.normal(0, 0.1, (ROWS, WIDTH)), np.zeros((WIDTH, len(languages)))
    for done in range(passes):
        for i in random.permutation(np.flatnonzero(~held)):
            rows, shares = sample["rows"][i], sample["shares"][i]
            mean = shares @ table[rows]
            odds = np.exp((z := mean @ linear) - z.max())
            error = odds / odds.sum() - (np.arange(len(languages)) == target[i])
            step = rate * (1 - done / passes)
            # A text's step is shared by its n-grams; without the factor, long texts would hardly move the table.
            table[rows] -= step * len(rows) ** 0.5 * np.outer(shares, linear @ error)
            linear -= step * np.outer(mean, error)
    model = LanguageModel(languages, (table @ linear).astype(np.float32))
    if held.any():
        logits = np.array([s @ model.weights[r] for r, s in zip(sample["rows"][held], sample["shares"][held])])
        odds = lambda scale: np.exp(scale * (logits - logits.max(1, keepdims=True)))
        share = lambda scale: odds(scale) / odds(scale).sum(1, keepdims=True)
        own = (np.arange(len(logits)), target[held])
        model.scale = float(min(2.0 ** np.arange(-3, 6, 0.5), key=lambda s: -np.log(share(s)[own] + 1e-12).sum()))
        right = share(model.scale)[own][logits.argmax(1) == own[1]]
        model.least = float(min(0.4, np.quantile(right, rejected))) if len(right) else 0.0
    return model


def predict(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score, accepted) for a text column.

    A text that is null or has no letter gets ``und``, score 0 and is not accepted; others
    get the likeliest language and its probability.
    """

    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        odds = np.array([model.probabilities(t or b"") for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"lang": [model.languages[i] for i in odds.argmax(1)], "score": odds.max(1).astype(float)})

    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = best(text.cast("binary"))
    return F.struct(
        F.when(lettered, found["lang"]).otherwise("und").alias("lang"),
        F.when(lettered, found["score"]).otherwise(0.0).alias("score"),
        (lettered & (found["score"] >= model.least)).alias("accepted"),
    )
