from tessera.llm.line_chunks import without_repeated_passages


def brute_force(rows):
    """Texts without runs of over 50 words whose neighbouring lines, or whose one long line, stood earlier.

    Documents are read in the order of their ids, null last.
    """
    seen, out = set(), {}
    for doc in sorted(set(rows), key=lambda d: (d[0] is None, d[0] or 0)):
        lines = (doc[1] or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        joined, alone = set(), set()  # lines that stood earlier with the next filled one, or by themselves
        for place, i in enumerate(filled):
            if len(lines[i].split()) > 50:
                alone |= {i} if lines[i] in seen else set()
                seen.add(lines[i])
            if place + 1 < len(filled):
                pair = "\n".join(lines[i : filled[place + 1] + 1])
                joined |= {i} if pair in seen else set()
                seen.add(pair)
        gone, place = set(), 0
        while place < len(filled):
            last = place
            while last + 1 < len(filled) and filled[last] in joined:
                last += 1
            run = range(filled[place], filled[last] + 1)
            if (last > place or filled[place] in alone) and sum(len(lines[i].split()) for i in run) > 50:
                gone.update(run)
            place = last + 1
        out[doc] = (doc[0], None if doc[1] is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return sorted((out[doc] for doc in rows), key=str)


def check(docs):
    got = without_repeated_passages(docs).collect()
    assert sorted(((r.doc_id, r.text, r.removed_lines) for r in got), key=str) == brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    return got


def test_documents_agree_with_brute_force(spark, odd, odd_docs, no_docs):
    assert sum(r.removed_lines for r in check(spark.read.parquet(f"{odd}/documents.parquet"))) > 0
    check(odd_docs)
    assert without_repeated_passages(no_docs).count() == 0


def test_a_shared_passage_goes_wherever_it_stands(spark):
    # Made-up lines: one passage of 30 lines at different depths of otherwise different texts.
    passage = [f"shared line {i * i} of the passage" for i in range(30)]
    texts = ["\n".join([*(f"own {d} {i}" for i in range(d * 3)), *passage, f"end {d}"]) for d in range(6)]
    rows = {r.doc_id: r for r in check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))}
    assert rows[0].text == texts[0]
    assert all(rows[d].removed_lines == 30 and f"end {d}" in rows[d].text and rows[d].text.count("own") == d * 3 for d in range(1, 6))


def test_short_passages_go_whole(spark):
    # Made-up lines: passages of 1 to 5 lines and 60 words, each inside two otherwise different texts.
    texts, own = [], []
    for n in range(1, 6):
        passage = [" ".join(f"w{n}.{line}.{word}" for word in range(60 // n)) for line in range(n)]
        for copy in "ab":
            around = [f"own {copy} {n} {i}" for i in range(6)]
            texts.append("\n".join([*around[:3], *passage, *around[3:]]))
            own.append("\n".join(around))
    rows = {r.doc_id: r for r in check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))}
    for n in range(1, 6):
        first, second = 2 * n - 2, 2 * n - 1
        assert rows[first].text == texts[first] and rows[second].text == own[second]
        assert [tuple(s) for s in rows[second].removed] == [(3, n)]


def test_a_short_line_alone_stays(spark):
    # Made-up texts that share one short line, followed by a blank one.
    texts = [f"own {d}\nYes.\n\nother {d}" for d in range(4)]
    assert [r.removed_lines for r in check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))] == [0] * 4


def test_a_few_shared_words_stay(spark):
    # Made-up texts that share two short lines in a row.
    texts = [f"own {d}\nBest wishes,\nyour team\nother {d}" for d in range(4)]
    assert [r.removed_lines for r in check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))] == [0] * 4


def test_every_line_stays_somewhere(spark):
    # Made-up passage: one text starts with the other's id, and the other has none.
    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    got = check(spark.createDataFrame([(None, f"5\n{a}\n{b}"), (5, f"{a}\n{b}")], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got} == {5: f"{a}\n{b}", None: "5"}
