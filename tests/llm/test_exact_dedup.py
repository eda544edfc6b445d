import hashlib
import re
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tessera.llm.exact_dedup import exact_copies, golomb_decode, golomb_encode


@given(st.sets(st.integers(0, 2**40), max_size=50), st.integers(30, 40))
def test_golomb_code_round_trip(values, k):
    values = np.array(sorted(values), np.int64)
    assert (golomb_decode(golomb_encode(values, k), len(values), k) == values).all()


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        order = sorted(ids, key=lambda i: (i is None, i or 0))
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, order[0], len(ids), n == 0, sha) for n, i in enumerate(order)]
    return sorted(out, key=str)


def check(docs):
    got = [tuple(r) for r in exact_copies(docs).collect()]
    assert sorted(got, key=str) == brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_equal_texts_keep_one_row(odd_docs):
    check(odd_docs)


def test_all_documents_agree_with_brute_force(spark, odd):
    check(spark.read.parquet(f"{odd}/documents.parquet"))


def test_no_documents(no_docs):
    assert exact_copies(no_docs).count() == 0
