from itertools import product

import numpy as np

from tessera.plans import translation_decoding as TD
from tessera.plans.translation import END, START


def _model(seed: int = 3) -> TD.NextToken:
    """Random shares over a made-up vocabulary of two words."""
    rng = np.random.default_rng(seed)
    tokens = ["", "[UNK]", START, END, "a", "b"]
    tables = [rng.random(shape) * [0, 0, 0, 1, 1, 1] for shape in ((4, 6), (6, 6), (1, 6))]
    shares = [t / t.sum(axis=1, keepdims=True) for t in tables]
    return TD.NextToken(shares[0], shares[1], shares[2][0], tokens)


def _log_probability(model, source, ids):
    previous, total = 2, 0.0
    for x, y in zip(source, ids):
        total += np.log(model.probabilities(np.array(x), np.array(previous))[y])
        if y == 3:
            break
        previous = y
    return total


def test_wide_beam_finds_the_best_of_all_translations():
    model = _model()
    sources = np.array([[1, 2, 3, 0], [3, 3, 1, 2], [2, 0, 0, 0]])
    found, scores = TD.search(model, sources, width=81)
    for source, ids, score in zip(sources, found, scores):
        best = max(_log_probability(model, source, every) for every in product((3, 4, 5), repeat=4))
        assert abs(score - best) < 1e-9 and abs(_log_probability(model, source, ids) - best) < 1e-9


def test_greedy_takes_the_most_probable_token():
    model = _model()
    found, _ = TD.search(model, np.array([[1, 2, 3, 1]]), width=1)
    previous = 2
    for x, y in zip([1, 2, 3, 1], found[0]):
        assert y == model.probabilities(np.array(x), np.array(previous)).argmax()
        if y == 3:
            break
        previous = y


def test_model_counts_and_evaluation(spark):
    rows = [(1, [2, 3, 0], [2, 4, 0], [4, 3, 0]), (2, [2, 0, 0], [2, 4, 0], [4, 3, 0]), (2, [3, 0, 0], [2, 5, 0], [5, 3, 0])]
    pairs = spark.createDataFrame(rows, "pair_id long, src_ids array<int>, dec_in array<int>, label array<int>")
    model = TD.fit_next_token(pairs, 4, ["", "[UNK]", START, END, "a", "b"])
    assert np.allclose(model.by_source[2], [0, 0, 0, 0, 1, 0]) and np.allclose(model.by_source[3], [0, 0, 0, 0.5, 0, 0.5])
    assert np.allclose(model.by_previous[2], [0, 0, 0, 0, 2 / 3, 1 / 3]) and np.allclose(model.overall, [0, 0, 0, 1 / 2, 1 / 3, 1 / 6])
    scored = sorted(TD.evaluate(pairs, model).collect())
    assert [(r["pair_id"], r["n_source"], r["n_tokens"], r["n_correct"]) for r in scored] == [(1, 2, 2, 2), (2, 1, 2, 2), (2, 1, 2, 2)]
    first = 0.9 + 0.09 * 2 / 3 + 0.01 / 3, 0.9 / 2 + 0.09 + 0.01 / 2
    assert abs(scored[0]["log_loss"] + np.log(first).mean()) < 1e-6


def test_translations_of_valid_pairs(spark, sf001):
    scored = TD.translation_evaluation(spark, sf001)
    n_tokens, n_correct = scored.selectExpr("sum(n_tokens)", "sum(n_correct)").first()
    assert n_correct > 0.5 * n_tokens
    for job in (TD.greedy_translation, TD.beam_search_translation):
        rows = job(spark, sf001).collect()
        assert len(rows) == scored.count() and all(r["n_tokens"] <= 50 for r in rows)
        assert np.mean([r["finished"] for r in rows]) > 0.9
