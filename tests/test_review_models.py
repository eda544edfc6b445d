import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from tessera.operators.text import row_key
from tessera.plans import review_models as RM
from tessera.plans import reviews as RV


def test_matrix_ops_against_cells(spark, tiny):
    cells = RV.review_tfidf(spark, tiny).distinct().collect()
    vocab = {r["token"]: r["token_id"] for r in RV.review_vocabulary(spark, tiny).collect()}
    want = {}
    for c in cells:
        out = want.setdefault(c["review_id"], [0.0] * 4)
        if c["token"] in vocab:
            for k in range(4):
                out[k] += c["weight"] * ((((vocab[c["token"]] + 1) * (k + 2)) % 7) - 3)
    got = {r["review_id"]: r["out"] for r in RM.tfidf_matrix_product(spark, tiny).collect()}
    assert set(got) == set(want)
    assert all(max(abs(a - b) for a, b in zip(got[k], want[k])) < 1e-6 for k in want)
    dense = {r["review_id"]: r for r in RM.sparse_to_dense(spark, tiny).collect()}
    some = next(iter(dense))
    mine = {vocab[c["token"]]: c["weight"] for c in cells if c["review_id"] == some and c["token"] in vocab}
    assert dense[some]["ids"] == sorted(mine)
    assert all(abs(dense[some]["dense"][i] - w) < 1e-9 for i, w in mine.items())


def test_scatter_update(spark, tiny):
    cells = RV.review_tfidf(spark, tiny).distinct()
    out = RM.scatter_update(spark, tiny)
    first = cells.agg(F.min("review_id")).first()[0]
    assert out.count() == cells.count() + 1
    z = out.where((F.col("review_id") == first) & (F.col("token") == "zzzz")).first()
    assert z["weight"] == 1.0
    a = {r["token"]: r["weight"] for r in cells.where(F.col("review_id") == first).collect()}
    b = {r["token"]: r["weight"] for r in out.where(F.col("review_id") == first).collect()}
    assert all(abs(b[t] - 2 * w) < 1e-12 for t, w in a.items())


def test_sentiment_accepts(spark, sf001):
    r = {x["split"]: x for x in RM.sentiment_classifier(spark, sf001).collect()}
    assert r["test"]["accuracy"] >= 0.75 and r["test"]["accuracy"] > r["test"]["majority_share"]


def test_vectors_keep_the_main_directions(spark, sf001):
    rows = row_key(RV.distinct_reviews(spark, sf001))
    vocab = {r.token for r in RV.review_vocabulary(spark, sf001).where("token_id >= 2").collect()}
    train = {r._row for r in RV.labelled_parts(rows).where("part = 'train90'").collect()}
    names, place = sorted(vocab), {}
    matrix = np.zeros((len(train), len(names)))
    at = {token: i for i, token in enumerate(names)}
    for c in RV.tfidf_cells(spark, sf001).collect():
        if c._row in train and c.token in vocab:
            matrix[place.setdefault(c._row, len(place)), at[c.token]] = c.weight
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    want = np.linalg.svd(matrix, compute_uv=False)[:16] ** 2

    got = RM.review_vectors(spark, sf001).collect()
    ids = {r.review_id for r in rows.where(F.col("_row").isin(list(train))).select("review_id").collect()}
    vectors = np.array([r.vector for r in got if r.review_id in ids])
    assert len(got) == rows.count() and vectors.shape == (len(train), 16)
    products = vectors.T @ vectors
    assert np.allclose(np.diag(products), want, rtol=1e-6)
    assert np.abs(products - np.diag(np.diag(products))).max() < 1e-6 * want[0]


def test_a_loaded_model_scores_raw_texts_alike(spark, sf001):
    got = RM.review_scoring(spark, sf001)
    assert got.where("p_fitted <> p_loaded or p_fitted is null").count() == 0
    rows = RV.distinct_reviews(spark, sf001)
    assert got.count() == rows.count()
    test = rows.where("split = 'test' and label is not null").select("review_id", "label").join(got, "review_id")
    assert test.where("label = predicted").count() >= 0.75 * test.count()


def test_scores_ignore_case_punctuation_and_white_space(spark):
    # Made-up reviews.
    texts = [("a fine film", 1), ("a fine cast", 1), ("a dull film", 0), ("a dull plot", 0)] * 5
    model = RM.text_model(NaiveBayes(featuresCol="counts", labelCol="label")).fit(spark.createDataFrame(texts, "text string, label int"))
    asked = ["a fine plot", "A  Fi,ne\tPLOT!", "a fine\n plot ", None, ""]
    scores = [r.probability[1] for r in model.transform(spark.createDataFrame([(t,) for t in asked], "text string")).collect()]
    assert scores[0] == scores[1] == scores[2] > 0.5 and scores[3] == scores[4]


def test_token_weights_stay_where_their_review_is(spark, tiny):
    for job in (RV.review_tfidf, RM.scatter_update, RM.sparse_to_dense):
        assert "hashpartitioning(_row" not in job(spark, tiny)._jdf.queryExecution().executedPlan().toString()


def test_candidates_share_one_vocabulary(spark, monkeypatch):
    fits, fit = [], CountVectorizer._fit
    monkeypatch.setattr(CountVectorizer, "_fit", lambda self, rows: fits.append(1) or fit(self, rows))
    texts = [(w, y, part) for part in ("train90", "valid10") for w, y in [("good fine", 1), ("bad poor", 0)] * 3]  # made up
    model = RM.fit_text_model(spark.createDataFrame(texts, "text string, label int, part string"))
    assert len(fits) == 1
    assert [r.prediction for r in model.transform(spark.createDataFrame([("GOOD!",), ("bad",)], "text string")).collect()] == [1.0, 0.0]


def test_review_vectors_move_no_single_weights(spark, tiny):
    assert "CoGroup" not in RM.review_vectors(spark, tiny)._jdf.queryExecution().toString()


def test_dense_vectors_leave_a_few_at_a_time(spark):
    n = 2 * RM.DENSE_ROWS + 1
    lists = [[i % 4, i % 4] if i % 3 else None if i % 2 else [] for i in range(n)]
    weights = [v and [1.0, 0.5] for v in lists]
    parts = list(RM._dense_udf(4).func(iter([(pa.array(lists, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float64())))])))
    assert [len(part) for part in parts] == [RM.DENSE_ROWS, RM.DENSE_ROWS, 1]
    want = [[1.5 * (v is not None and len(v) > 0 and v[0] == slot) for slot in range(4)] for v in lists]
    assert [row for part in parts for row in part.to_pylist()] == want

    rows = spark.createDataFrame([(i, v, w) for i, (v, w) in enumerate(zip(lists, weights))], "i int, ids array<int>, weights array<double>").coalesce(1)
    assert [r.dense for r in rows.select("i", RM._dense_udf(4)("ids", "weights").alias("dense")).orderBy("i").collect()] == want
