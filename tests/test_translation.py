from pyspark.sql import functions as F

from tessera.functions.text import codepoints
from tessera.plans import translation as TR


def test_person_messages(spark):
    # People made up for the test.
    rows = [(("Alice", 123, ["a@b.com", "c@d.com"]),), (("", 0, []),), ((None, None, None),)]
    people = spark.createDataFrame(rows, "p struct<name: string, id: int, email: array<string>>")
    coded = people.select(TR.encode_person_column("p").alias("data"))
    assert [len(r["data"]) for r in coded.collect()] == [27, 0, 0]
    back = [tuple(r["p"]) for r in coded.select(TR.decode_person_column("data").alias("p")).collect()]
    assert back == [("Alice", 123, ["a@b.com", "c@d.com"]), ("", 0, []), ("", 0, [])]


def test_ingest_rules(spark):
    # Lines made up for the test, some malformed on purpose.
    raw = spark.createDataFrame(
        [(1, "Go.\t¡Ve!"), (2, "no tab"), (3, "a\tb\tc"), (4, "  \tx"), (5, " Hi. \t ¿Qué? "), (6, "Go.\t¡Ve!")],
        "pair_id bigint, line string",
    )
    pairs, bad = TR.ingest_pairs(raw)
    got = {r["pair_id"]: r for r in pairs.collect()}
    assert set(got) == {1, 5, 6}
    assert got[1]["target"] == "Ve!" and got[5]["source"] == "Hi." and got[5]["target"] == "Qué?"
    assert {r["pair_id"]: r["reason"] for r in bad.collect()} == {2: "tab count", 3: "tab count", 4: "empty side"}


def test_repeat_and_batch_worked_case(spark, tmp_path):
    lines = spark.createDataFrame([(i, f"w{i}\tv{i}") for i in range(10)], "pair_id bigint, line string")
    lines.write.parquet(str(tmp_path / "sentence_pairs.parquet"))
    b = {r["batch_id"]: r["pair_ids"] for r in TR.repeat_and_batch(spark, str(tmp_path), 3, 7).collect()}
    assert len(b) == 5 and b[1] == [7, 8, 9, 0, 1, 2, 3] and b[4] == [8, 9]


def test_corruption_law(spark, sf001):
    rows = TR.corrupt_negatives(spark, sf001)
    pos = rows.where("label = 1.0").select("pair_id", codepoints(F.col("text")).alias("a"))
    neg = rows.where("label = 0.0").select("pair_id", codepoints(F.col("text")).alias("b"))
    j = pos.join(neg, "pair_id").collect()
    alphabet = {c for r in j for c in r["a"]}
    for r in j:
        assert len(r["a"]) == len(r["b"])
        diff = [i for i, (x, y) in enumerate(zip(r["a"], r["b"])) if x != y]
        assert len(diff) == 1 and r["b"][diff[0]] in alphabet
    acc = {r["split"]: r["accuracy"] for r in TR.grammar_classifier(spark, sf001).collect()}
    assert acc["valid"] >= 0.55


def test_targets_and_pairs(spark, sf001):
    t = TR.translation_targets(spark, sf001)
    assert t.where((F.size("src_ids") != 50) | (F.size("dec_in") != 50) | (F.size("label") != 50)).count() == 0
    r = t.where("split = 'train'").first()
    assert r["dec_in"][0] == 2 or r["dec_in"][0] >= 2
    e = TR.encode_sentence_pairs(spark, sf001).collect()
    width = len(e[0]["ids"])
    for r in e[:50]:
        assert len(r["ids"]) == width == len(r["segment"]) == len(r["mask"])
        seps = [i for i, v in enumerate(r["ids"]) if v == 2000]
        assert len(seps) == 2 and all(s == 0 for s in r["segment"][: seps[0] + 1])
        assert all(s == 1 for s in r["segment"][seps[0] + 1 : seps[1] + 1])
    m = TR.message_columns(spark, sf001).join(TR.sentence_pair_ingest(spark, sf001), "pair_id")
    assert m.where("name <> source OR email[0] <> target OR size(email) <> 1").count() == 0


def test_no_pairs_give_no_corruptions(spark):
    assert TR.corrupt_rows(spark.createDataFrame([], "pair_id long, source string")).collect() == []
