import re

from tessera.llm.licenses import license_notices

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def places(text):
    """Word count and (start, label) of every phrase, by trying each place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), found


def check(docs):
    rows = license_notices(docs).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows), key=str)
    expected = []
    for r in docs.select("doc_id", "text").collect():
        n, found = places(r.text)
        starts = [i for i, _ in found]
        expected.append((r.doc_id, n, len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))))
    assert got == sorted(expected, key=str)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)
    assert all((r.score > 0) == (r.labels != "") for r in rows)
    return {r.doc_id: (r.labels, round(r.score, 2)) for r in rows}


def test_documents_agree_with_a_plain_scan(spark, odd, odd_docs, no_docs):
    check(spark.read.parquet(f"{odd}/documents.parquet"))
    check(odd_docs)
    assert license_notices(no_docs).count() == 0


def test_notices_are_found_in_place(spark):
    texts = [
        "CC BY-NC 4.0. cc by cc by", "by cc", "General\nPublic License, version 3! All rights reserved, all rights reserved",
        "Released under the MIT License.", "the mit license", "license mit", "license public general", "cc", "reserved",
    ]
    found = check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found == {
        0: ("cc-by,cc-by-nc", 1), 1: ("", 0), 2: ("gpl,gpl-3.0,reserved", 1), 3: ("mit", 1), 4: ("mit", 0.6),
        5: ("", 0), 6: ("", 0), 7: ("", 0), 8: ("", 0),
    }
