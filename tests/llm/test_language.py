import numpy as np
from pyspark.sql import functions as F

from tessera.llm.language import GRAMS, LanguageModel, fit, gram_rows, predict


def test_held_out_accuracy_and_kept_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    held = F.xxhash64("doc_id") % 4 == 0
    found = docs.where(held & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", predict(F.col("text"), fit(docs.where(~held))).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in found]) > 0.98
    assert np.mean([r.p.accepted for r in found]) > 0.99


def test_texts_without_letters_are_rejected(spark, odd_docs, no_docs):
    model = LanguageModel(["en", "fr"], np.zeros((1 << 15, 2), np.float32))
    rows = spark.createDataFrame([(None,), ("",), ("12 !? ²",), ("漢字",), ("a",)], "text string").select("text", predict(F.col("text"), model).alias("p")).collect()
    assert [r.p.lang for r in rows] == ["und", "und", "und", "en", "en"]
    assert [r.p.score for r in rows] == [0, 0, 0, 0.5, 0.5]
    assert odd_docs.select(predict(F.col("text"), fit(odd_docs)).alias("p")).count() == odd_docs.count()


def test_long_texts_are_read_in_parts_without_loss():
    text = "Ärger im Büro, 12 Tage lang. ".encode() * 40
    count = lambda step: sum(np.bincount(r, minlength=1 << 15) for r in gram_rows(text, step))
    assert (count(50) == count(1 << 20)).all()
    assert count(50).sum() > len(text) / 2 and max(GRAMS) == 4


def test_without_labels_nothing_is_accepted(odd_docs, no_docs):
    model = fit(no_docs)
    found = odd_docs.select(predict(F.col("text"), model).alias("p")).select("p.*").collect()
    assert {(r.lang, r.accepted) for r in found} == {("und", False)}
