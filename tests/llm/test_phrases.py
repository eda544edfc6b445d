import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import grams, phrases
from tessera.llm.phrases import collocations


def brute_force(rows, least, top=2000):
    """The definition on lists of words: count every phrase, cut it, drop those that longer ones cover."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q[i : i + k] for q in found for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * f[q] >= 80 * f[q[i : i + k]]}
        rows = []
        for p in found - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def check(docs, least=30, top=2000):
    got = sorted(tuple(r) for r in collocations(docs, least=least, top=top).collect())
    expected = brute_force([(r.lang, r.text) for r in docs.select("lang", "text").collect()], least, top)
    assert got == expected
    return got


def test_odd_rows(odd_docs, no_docs):
    assert check(odd_docs, least=2)
    assert collocations(no_docs).collect() == []


def test_documents_agree_with_brute_force(spark, sf001):
    assert len(check(spark.read.parquet(f"{sf001}/documents.parquet"))) > 100


@pytest.mark.parametrize("size", [1, 60, 1 << 20])
def test_repeated_and_broken_passages(spark, monkeypatch, size):
    monkeypatch.setattr(phrases, "BYTES", size)
    monkeypatch.setattr(grams, "STEP", 64)
    rng = np.random.default_rng(4)
    words = ["a", "b", "B", "c.", "d", "é", "f,g", "漢字\t"]
    rows = [(["en", "fr", None, "und"][i % 4], " ".join(rng.choice(words, 40, p=[0.3, 0.2, 0.1, 0.1, 0.1, 0.1, 0.05, 0.05]))) for i in range(30)]
    rows += [("en", "the same passage again and again"), ("en", "ha ha ha ha ha ha ha")] * 5
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert check(docs, least=3)
    check(docs, least=1, top=7)


def test_paths_hold_every_edge_once():
    edge = np.array([0, 1, 2, 3, 0, 1, 2, 4, 5, 5, 5])
    goes_on = np.array([1, 1, 1, 0, 1, 1, 1, 0, 1, 1, 0], bool)
    found = [(edge[a : a + n].tolist(), c) for a, n, c in zip(*phrases.paths(edge, goes_on))]
    assert found == [([0, 1, 2], 2), ([3], 1), ([4], 1), ([5], 3)]
