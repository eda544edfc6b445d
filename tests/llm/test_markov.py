import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import markov
from tessera.llm.markov import Model, expected_counts, log_likelihoods, reestimated, sequence_scores


def random_model(states, groups, seed=0):
    random = np.random.default_rng(seed)
    emit = random.dirichlet(np.ones(groups), states).T
    return Model(random.dirichlet(np.ones(states)), random.dirichlet(np.ones(states), states), emit)


def over_all_paths(model, text):
    paths = product(range(len(model.start)), repeat=len(text))
    step = lambda p: math.prod(model.step[a, b] for a, b in zip(p, p[1:]))
    return sum(model.start[p[0]] * step(p) * math.prod(model.emit[o, k] for o, k in zip(text, p)) for p in paths)


@pytest.mark.parametrize("long", [2, 3, 100])
def test_likelihood_sums_over_all_state_paths(monkeypatch, long):
    monkeypatch.setattr(markov, "LONG", long)
    model = random_model(3, 5)
    texts = [np.array(t) for t in ([0], [1, 2, 3, 4, 0], [2, 2], [4, 3, 2, 1, 4, 3, 2], [1, 1, 0])]
    assert 10 ** log_likelihoods(model, texts) == pytest.approx([over_all_paths(model, t) for t in texts])


def test_expected_counts_weigh_all_state_paths():
    model, text = random_model(2, 3), [0, 2, 1, 1]
    starts, steps, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for p in product(range(2), repeat=4):
        weight = model.start[p[0]] * math.prod(model.step[a, b] for a, b in zip(p, p[1:])) * math.prod(model.emit[o, k] for o, k in zip(text, p)) / over_all_paths(model, text)
        starts[p[0]] += weight
        for a, b in zip(p, p[1:]):
            steps[a, b] += weight
        for o, k in zip(text, p):
            emitted[o, k] += weight
    found = expected_counts(model, [np.array(text[:1]), np.array(text)])
    alone = expected_counts(model, [np.array(text[:1])])
    for whole, one, expected in zip(found, alone, (starts, steps, emitted)):
        assert whole - one == pytest.approx(expected)


def test_stretches_count_every_word_and_step_once(monkeypatch):
    monkeypatch.setattr(markov, "STRETCH", 3)
    texts = [np.array(t) for t in ([1, 2, 2, 1, 2, 1, 1, 0], [0], [2, 1, 0], [1, 1, 2, 0])]
    starts, steps, emitted = expected_counts(random_model(2, 3), texts)
    assert (starts.sum(), steps.sum()) == pytest.approx((4, 12))
    assert emitted.sum(1) == pytest.approx(np.bincount(np.concatenate(texts)))


def test_starts_are_learned_from_the_starts_of_texts(spark):
    # Made-up texts: each starts with a word that never follows, then goes on for several stretches.
    texts = spark.createDataFrame([("a " + "b " * 600,)] * 400, "text string").selectExpr("cast(text as binary) as text")
    common = np.array([400, 400, 240_000]) / 240_800
    model = markov._train(texts, {markov.END: 0, b"a": 1, b"b": 2}, common, passes=2, share=1.0)
    assert model.start @ model.emit[1] > 0.5


def test_training_raises_the_likelihood():
    true, guess = random_model(3, 40, 1), random_model(3, 40, 2)
    random, texts = np.random.default_rng(3), []
    for _ in range(60):
        k, text = random.choice(3, p=true.start), []
        for _ in range(50):
            text.append(random.choice(40, p=true.emit[:, k]))
            k = random.choice(3, p=true.step[k])
        texts.append(np.array(text))
    before = log_likelihoods(guess, texts).sum()
    for _ in range(5):
        guess = reestimated(*expected_counts(guess, texts), np.full(40, 1e-6))
        assert (now := log_likelihoods(guess, texts).sum()) > before
        before = now


def plain(rows, held):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, (_, t) in enumerate(rows)}
    counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    n, v = sum(counts.values()), len(counts)
    base = lambda words: sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
    return [(rows[i][0], len(words), sum(counts[w] > 0 for w in words), n, base(words)) for i, words in tokens.items()]


@pytest.mark.parametrize("frequent", [50, 1 << 16])
def test_base_scores_and_held_out_likelihood(spark, odd, odd_docs, no_docs, monkeypatch, frequent):
    monkeypatch.setattr(markov, "FREQUENT", frequent)
    held = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    for docs in (spark.read.parquet(f"{odd}/documents.parquet"), odd_docs):
        rows = docs.select("doc_id", "text", F.coalesce(held, F.lit(True)).alias("held")).collect()
        found = sorted(sequence_scores(docs, ~held).collect(), key=lambda r: str((r.doc_id, r.n_tokens, round(r.base_score, 3))))
        expected = sorted(plain([(r.doc_id, r.text) for r in rows], [r.held for r in rows]), key=lambda r: str((r[0], r[1], round(r[4], 3))))
        assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in found] == [r[:4] for r in expected]
        assert [r.base_score for r in found] == pytest.approx([r[4] for r in expected])
        assert all(r.score < 0 for r in found)
        if docs is not odd_docs:
            outside = {r.doc_id for r in rows if r.held}
            assert sum(r.score for r in found if r.doc_id in outside) > sum(r.base_score for r in found if r.doc_id in outside)
    assert sequence_scores(no_docs, ~held).count() == 0
