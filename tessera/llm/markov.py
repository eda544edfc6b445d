"""A hidden Markov language model over words.

Latent states emit groups of words: each frequent word is a group of its own, and the others
share a fixed number of groups by a hash.  Within a group, words keep their share of the
corpus counts, so every word of any vocabulary has a probability while the model stays small.
Training adds up expected counts over the whole corpus; scoring sums over all state paths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import word_pieces
from tessera.session import checkpointed

STATES = 8
FREQUENT = 1 << 16  # words with a group of their own
SHARED = 1 << 12  # groups of all other words
PRIOR = 0.1  # added to every count
STRETCH = 128  # words that training reads in one go
LONG = 1 << 13  # words after which a text is scored in stretches side by side
TOKENS = 1 << 19  # words held at once
END = b""  # the token after the last word


@dataclass
class Model:
    """``start[k]``, ``step[j, k]`` and ``emit[group, k]`` are probabilities; group 0 is the end of a text."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def group_ids(words: list[bytes], frequent: dict[bytes, int]) -> np.ndarray:
    """Each word's group: its own for frequent words, one chosen by a hash for the rest."""
    ids = np.fromiter(map(frequent.get, words, repeat(-1)), np.int32, len(words))
    for i in np.flatnonzero(ids < 0).tolist():
        ids[i] = len(frequent) + crc32(words[i]) % SHARED
    return ids


def forward(model: Model, rows: list[np.ndarray], first: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Scaled forward recursion over group sequences, longest first.

    ``first`` holds each row's state probabilities before its first emission.  Gives the
    log10 likelihoods, the state probabilities at each row's end, those after every step and
    the emissions as a (step, row) table.
    """
    lengths = np.array([len(r) for r in rows])
    table = np.zeros((lengths[0], len(rows)), np.int32)
    for i, row in enumerate(rows):
        table[: len(row), i] = row
    running = np.searchsorted(-lengths, -np.arange(lengths[0]))
    state, total, steps, ones = first.copy(), np.zeros(len(rows)), [], np.ones(first.shape[1], first.dtype)
    for t, n in enumerate(running):
        now = (state[:n] @ model.step if t else state[:n]) * model.emit[table[t, :n]]
        scale = now @ ones
        now /= scale[:, None]
        total[:n] += np.log10(scale)
        state[:n] = now
        steps.append(now)
    return total, state, steps, table


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, steps and emissions over some sequences.

    Long texts are read in stretches side by side.  A later stretch begins with the last word
    of the one before, so that the step between them counts; that word and its state do not
    count again.
    """
    cuts = [(text[max(at - 1, 0) : at + STRETCH], at > 0) for text in texts for at in range(0, len(text), STRETCH)]
    cuts.sort(key=lambda cut: -len(cut[0]))
    rows, later = [row for row, _ in cuts], np.array([inner for _, inner in cuts])
    within = model.start @ np.linalg.matrix_power(model.step, STRETCH)
    model = Model(*(p.astype(np.float32) for p in (model.start, model.step, model.emit)))
    _, _, ahead, table = forward(model, rows, np.where(later[:, None], within.astype(np.float32), model.start))
    steps, emitted = np.zeros(model.step.shape), np.zeros(model.emit.shape)
    groups, shares, back, ones = [], [], None, np.ones(len(model.start), np.float32)
    for t in range(len(ahead) - 1, -1, -1):
        n = len(ahead[t])
        behind = np.ones((n, len(ones)), np.float32)
        if t + 1 < len(ahead):
            m = len(ahead[t + 1])
            weighted = model.emit[table[t + 1, :m]] * back
            weighted /= (((ahead[t][:m] @ model.step) * weighted) @ ones)[:, None]
            steps += model.step * (ahead[t][:m].T @ weighted)
            behind[:m] = weighted @ model.step.T
        share = ahead[t] * behind
        share /= (share @ ones)[:, None]
        groups.append(table[t, :n])
        shares.append(share)
        back = behind
    shares[-1][later] = 0
    groups, every = np.concatenate(groups), np.concatenate(shares)
    for k in range(len(model.start)):
        emitted[:, k] = np.bincount(groups, every[:, k], len(emitted))
    return shares[-1].sum(0), steps, emitted


def reestimated(starts: np.ndarray, steps: np.ndarray, emitted: np.ndarray, common: np.ndarray) -> Model:
    """The likeliest model for expected counts; ``common`` are the corpus' group probabilities, which no state rules out."""
    emitted = emitted + 100 * common[:, None]
    steps = steps + 1
    return Model((starts + 1) / (starts + 1).sum(), steps / steps.sum(1, keepdims=True), emitted / emitted.sum(0))


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 likelihood of each group sequence.

    The stretches of a long text run side by side, once from every state, and are joined by
    the states' probabilities where they meet.
    """
    rows, first, owner = [], [], []
    for i, text in enumerate(texts):
        for start in range(0, len(text), LONG):
            begin = [model.start] if start == 0 else model.step
            rows += [text[start : start + LONG]] * len(begin)
            first += list(begin)
            owner += [i] * len(begin)
    order = np.argsort([-len(r) for r in rows], kind="stable")
    scores, ends, _, _ = forward(model, [rows[i] for i in order], np.array([first[i] for i in order]))
    back = np.argsort(order)
    scores, ends, owner = scores[back], ends[back], np.array(owner)
    starts = np.searchsorted(owner, np.arange(len(texts)))
    total, states = scores[starts], len(model.start)
    for i in np.flatnonzero(np.bincount(owner) > 1):
        state = ends[starts[i]]
        for at in range(starts[i] + 1, starts[i] + np.count_nonzero(owner == i), states):
            part = scores[at : at + states]
            joint = state * 10 ** (part - part.max())
            total[i] += part.max() + np.log10(joint.sum())
            state = joint @ ends[at : at + states] / joint.sum()
    return total


def _tokens(text: bytes | None) -> list[bytes]:
    return [w for piece in word_pieces(text or b"") for w in piece] + [END]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(_tokens(text))
            if len(counts) > TOKENS:
                yield pd.DataFrame({"word": counts.keys(), "count": counts.values()})
                counts.clear()
    yield pd.DataFrame({"word": list(counts.keys()), "count": list(counts.values())})


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The words above a count that fewer than FREQUENT words reach, found from a histogram of 64 * 16 bins."""
    size = F.floor(F.log2("count") * 16)
    least, words = None, 0
    for bin_ in counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect():
        words += bin_.words
        if words >= FREQUENT:
            break
        least = bin_["size"]
    return counts.where(size >= least) if least is not None else counts.limit(0)


def _train(texts: DataFrame, groups: dict[bytes, int], common: np.ndarray, passes: int, share: float) -> Model:
    """Passes of Baum-Welch over all texts, after first guesses from a ``share`` of the texts of up to 64 KB."""
    context = texts.sparkSession.sparkContext
    shared, random = context.broadcast(groups), np.random.default_rng(0)
    noise = random.gamma(1.0, size=(len(common), STATES)) * common[:, None]
    model = reestimated(np.ones(STATES), np.eye(STATES) * 50 * STATES, noise * 1e6, common)
    first = texts.where(F.length("text") < 1 << 16).where(F.rand(0) < share).collect()
    rows = [group_ids(_tokens(r.text), groups) for r in first]
    for _ in range(15 if rows else 0):
        model = reestimated(*expected_counts(model, rows), common)
    for _ in range(passes):
        current = context.broadcast(model)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums, rows, held = None, [], 0

            def added(rows):
                new = expected_counts(current.value, rows)
                return new if sums is None else tuple(a + b for a, b in zip(sums, new))

            for batch in batches:
                for text in batch["text"]:
                    rows.append(group_ids(_tokens(text), shared.value))
                    held += len(rows[-1])
                    if held >= TOKENS:
                        sums, rows, held = added(rows), [], 0
            if rows:
                sums = added(rows)
            if sums is not None:
                used = np.flatnonzero(sums[2].any(1))
                # Rows -1 - j hold the steps from state j, row -1 - STATES the starts.
                yield pd.DataFrame({
                    "place": [*used, *range(-1, -2 - STATES, -1)], **{f"k{k}": [*sums[2][used, k], *sums[1][:, k], sums[0][k]] for k in range(STATES)},
                })

        states = [f"k{k}" for k in range(STATES)]
        parts = texts.mapInPandas(count, "place long, " + ", ".join(f"{k} double" for k in states))
        sums = parts.groupBy("place").agg(*[F.sum(k).alias(k) for k in states]).toPandas()  # a row per group and state
        if sums.empty:
            break
        whole = np.zeros((len(common) + STATES + 1, STATES))
        whole[sums["place"].to_numpy()] = sums[states].to_numpy()
        model = reestimated(whole[-1 - STATES], whole[: -2 - STATES : -1][:STATES], whole[: len(common)], common)
    return model


def sequence_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", passes: int = 2, sample: int = 500) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score), one row per row of ``docs``.

    The model learns from the rows for which ``training`` holds.  Tokens are the words and
    one end; a null text has just the end.  ``n_known`` counts tokens seen in training,
    ``base_score`` is the log10 probability under smoothed single-token counts and
    ``score`` that under the hidden Markov model.  Counts of frequent words travel to every
    task; those of the others, however many there are, are joined.  About ``sample`` texts
    give the first guesses of the states; the ``passes`` that follow read the whole corpus.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    learned = docs.where(training).select(F.col(text_col).cast("binary").alias("text"))
    counts = learned.mapInPandas(_count_words, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count")).transform(checkpointed)
    size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("all"), F.count("*").alias("words")).first()
    ends = sum(r["count"] for r in counts.where(F.length("word") == 0).collect())
    top = _most_frequent(counts.where(F.length("word") > 0)).transform(checkpointed)
    frequent = [(END, ends), *((bytes(r.word), r["count"]) for r in top.collect())]
    groups = {word: i for i, (word, _) in enumerate(frequent)}
    rest = counts.where(F.length("word") > 0).join(F.broadcast(top.select("word")), "word", "left_anti")
    rest = rest.groupBy((F.crc32("word") % SHARED).alias("group")).agg(F.sum("count").alias("all"), F.count("*").alias("words")).collect()
    shared = np.full((SHARED, 2), 0.0)
    for r in rest:
        shared[r.group] = r.all, r.words
    weight = np.concatenate([[c + PRIOR for _, c in frequent], shared[:, 0] + PRIOR * (shared[:, 1] + 1)])
    common = weight / weight.sum()
    model = _train(learned, groups, common, passes, sample / max(ends, 1))

    # A word's log10(count + PRIOR) is known here for frequent words and joined for others; the rest of each formula is not.
    own = np.concatenate([np.log10([c + PRIOR for _, c in frequent]), np.zeros(SHARED)])
    seen = np.concatenate([[c > 0 for _, c in frequent], np.zeros(SHARED, bool)])
    within = np.concatenate([np.zeros(len(frequent)), -np.log10(weight[len(frequent) :])])
    all_tokens = float(np.log10(size.all + PRIOR * (size.words + 1)))
    tools = docs.sparkSession.sparkContext.broadcast((model, groups, own, seen, within))
    columns = ["row", "id", "rare", "n_tokens", "n_known", "base_score", "score"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, groups, own, seen, within = tools.value

        def scored(held: list[tuple]) -> pd.DataFrame:
            totals = log_likelihoods(model, [ids for _, _, ids, _ in held])
            out = [
                (row, key, rare, len(ids), int(seen[ids].sum()), own[ids].sum() - all_tokens * len(ids), total + within[ids].sum())
                for (row, key, ids, rare), total in zip(held, totals)
            ]
            return pd.DataFrame(out, columns=columns)

        held, size = [], 0
        for batch in batches:
            for row, key, text in zip(batch["row"], batch["id"].astype(object), batch["text"]):
                words = _tokens(text)
                ids = group_ids(words, groups)
                held.append((row, None if pd.isna(key) else key, ids, [words[i] for i in np.flatnonzero(ids >= len(groups)).tolist()]))
                size += len(ids)
                if size >= TOKENS:
                    yield scored(held)
                    held, size = [], 0
        if held:
            yield scored(held)

    kind = texts.schema["id"].dataType.simpleString()
    parts = texts.mapInPandas(score, f"row long, id {kind}, rare array<binary>, n_tokens long, n_known long, base_score double, score double")
    # A text's totals go with a word that no text can hold, so they find no count; its rare words follow.
    totals = F.encode(F.concat(F.lit(" "), F.col("row").cast("string")), "UTF-8")
    words = parts.select("row", "id", *columns[3:], F.posexplode(F.concat(F.array(totals), "rare")).alias("at", "word"))
    words = words.select("row", "at", "word", *[F.when(F.col("at") == 0, F.col(c)).alias(c) for c in ["id", *columns[3:]]])
    joined = words.join(counts, "word", "left")
    rare = F.sum(F.when(F.col("at") > 0, F.log10(F.coalesce("count", F.lit(0)) + PRIOR)).otherwise(0.0))
    summed = joined.groupBy("row").agg(
        F.max("id").alias("id"), F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.count("count")).alias("n_known"),
        (F.sum("base_score") + rare).alias("base_score"), (F.sum("score") + rare).alias("score"),
    )
    return summed.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(size.all).cast("long").alias("train_tokens"), "base_score", "score")
