import re
from collections import Counter, defaultdict

import pytest

from tessera.llm.mixing import BLOCK, mix_sizes, mixed_documents


def plain_targets(sizes):
    """Targets by resharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values())
    while free > 1e-9:
        open_ = [s for s in names if target[s] < 2 * sizes[s]]
        share, free = free / sum(weight[s] for s in open_), 0.0
        for s in open_:
            target[s] += share * weight[s]
            free += max(0.0, target[s] - 2 * sizes[s])
            target[s] = min(target[s], 2.0 * sizes[s])
    return target


def check(docs):
    rows = mix_sizes(docs).collect()
    expected = Counter((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect())
    assert Counter((r.doc_id, r["size"]) for r in rows) == expected
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    target = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
    for source, n in taken.items():
        assert abs(n - target[source]) <= 3 * BLOCK
    return rows


def test_sources_come_near_their_targets(spark, odd_docs, no_docs, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = check(docs)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sizes(docs.repartition(7)).collect()))
    check(odd_docs)
    check(odd_docs.withColumn("source", odd_docs["text"].substr(1, 3)))
    assert mix_sizes(no_docs).count() == 0


def test_mixed_documents_hold_the_words_taken(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    n, words, texts = Counter(), defaultdict(Counter), {r.doc_id: r.text for r in docs.collect()}
    for r in mixed.collect():
        n[r.doc_id] += len(r.text.split())
        words[r.doc_id].update(r.text.split())
    assert {r.doc_id: r.taken for r in mix_sizes(docs).collect() if r.taken} == dict(n)
    for doc_id, taken in words.items():
        whole = Counter(texts[doc_id].split())
        assert all(c <= 2 * whole[w] for w, c in taken.items())
