import re
from itertools import combinations

import numpy as np
import pytest

from tessera.llm import set_join
from tessera.llm.set_join import near_sets


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(rows, percent=90):
    """(id, shingles, smallest id reachable, links) by comparing all pairs of rows."""
    sets = [shingles(text) for _, text in rows]
    name, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            name[root(a)] = root(b)
            links[a] += 1
            links[b] += 1
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted(((doc, len(sets[i]), least.get(root(i)), links[i]) for i, (doc, _) in enumerate(rows)), key=str)


def check(docs, **parameters):
    got = sorted((tuple(r) for r in near_sets(docs, **parameters).collect()), key=str)
    assert got == brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], **parameters)


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert near_sets(no_docs).count() == 0


def test_documents_agree_with_brute_force(spark, tiny):
    check(spark.read.parquet(f"{tiny}/documents.parquet"))


@pytest.mark.parametrize("members, few", [(4, 1), (1024, 32), (1024, 1000)])
def test_edited_copies_in_whole_and_cut_buckets(spark, monkeypatch, members, few):
    monkeypatch.setattr(set_join, "MEMBERS", members)
    monkeypatch.setattr(set_join, "FEW", few)
    rng = np.random.default_rng(5)
    rows = []
    for i in range(160):  # texts made up for the test: edits of three base texts, close to the limit of similarity
        words = [f"w{j}" for j in range(i % 3 * 40, i % 3 * 40 + 60 + i % 3)]
        for at in rng.integers(0, len(words), rng.integers(0, 4)):
            words[at] = f"x{rng.integers(0, 3)}"
        rows.append((i, " ".join(words)))
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))


def test_texts_that_differ_in_frequent_shingles_only(spark):
    # Texts made up for the test: two pairs that no other text shares a rare shingle with.
    rare = [" ".join(f"{kind}{i}" for i in range(40)) for kind in "rs"]
    texts = [f"{text} a b {last}" for text in rare for last in "cd"] + ["a b c", "a b d"] * 20
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_other_similarity(odd_docs):
    check(odd_docs, percent=50)


def test_common_counts_shared_members():
    sets = [np.array(s, np.uint64) for s in ([1, 5, 9], [5, 9, 11, 12], [], [2])]
    assert set_join.common(sets).tolist() == [[2, 2, 0, 0], [2, 2, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0]]
