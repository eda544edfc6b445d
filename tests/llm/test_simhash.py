import re
from itertools import combinations

import pytest
import xxhash

from tessera.llm import simhash
from tessera.llm.graph import components
from tessera.llm.simhash import covering_masks, near_copies


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(prints):
    """Component ids of (id, fingerprint) rows by comparing all pairs."""
    name = {p: p for _, p in prints}

    def root(p):
        while name[p] != p:
            p = name[p]
        return p

    for a, b in combinations(sorted(name), 2):
        if (a ^ b).bit_count() <= 2:
            name[root(a)] = root(b)
    least = {}
    for i, p in prints:
        if i is not None:
            least[root(p)] = min(i, least.get(root(p), i))
    return sorted(((i, f"{p:016x}", least.get(root(p))) for i, p in prints), key=str)


def check(docs):
    got = sorted((tuple(r) for r in near_copies(docs).collect()), key=str)
    assert got == brute_force([(r.doc_id, plain_fingerprint(r.text)) for r in docs.select("doc_id", "text").collect()])


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert near_copies(no_docs).count() == 0


def test_documents_agree_with_brute_force(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_masks_cover_every_choice_of_bits(distance):
    masks = covering_masks(distance)
    assert all(any(not m & sum(1 << b for b in bits) for m in masks) for bits in combinations(range(64), distance))


@pytest.mark.parametrize("bucket", [2, 2048])
def test_links_join_the_same_prints_in_small_and_large_buckets(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    values = [0, 1, 3, 7, 15, 31, 1 << 40, 3 << 40, 7 << 40, 0x5555, 0x5555 ^ 9, 0x5555 ^ 0x700]
    links = simhash._links(spark.createDataFrame([(v,) for v in values], "print long"), 2)
    roots = {r.node: r.root for r in components(links).collect()}
    expected = {p: c for c, _, p in ((c, f, i) for i, f, c in brute_force([(v, v) for v in values]))}
    same = lambda names: {frozenset(v for v in values if names.get(v, v) == names.get(w, w)) for w in values}
    assert same(roots) == same(expected)


def test_components_of_a_long_path(spark):
    links = spark.range(60).selectExpr("id * 7919 % 61 as a", "(id + 1) * 7919 % 61 as b")
    assert {r.root for r in components(links).collect()} == {0}
