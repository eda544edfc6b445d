"""Sparse review-by-token weights as a matrix, and a review sentiment classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from tessera.functions.text import ASCII_PUNCT_CLASS, LOWER_ASCII, UPPER_ASCII, standardize_tokens
from tessera.operators.matrices import gram, times
from tessera.operators.text import row_key
from tessera.plans.reviews import VOCAB_SIZE, distinct_reviews, labelled_parts, review_split_load, review_tfidf, review_vocabulary, tfidf_cells
from tessera.session import checkpointed, scratch_path
from tessera.tables import stored, write_version

DENSE_COLS = 4
DENSE_ROWS = 512  # dense vectors that a task holds at once


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_tfidf(spark, data_dir).distinct()


def tfidf_matrix_product(spark: SparkSession, data_dir: str, cols: int = DENSE_COLS) -> DataFrame:
    """Sparse (review x token) weights times a dense (token x cols) matrix with value ((id + 1)(c + 2) mod 7) - 3.

    A review whose tokens are all outside the vocabulary gets zeros.
    """
    cells = _cells(spark, data_dir).select("review_id", "token", "weight", F.xxhash64("review_id").alias("row"))
    cells = stored(cells, scratch_path(spark, "review-weights"))
    vector = F.array(*[((((F.col("token_id") + 1) * (c + 2)) % 7) - 3).cast("double") for c in range(cols)])
    dense = review_vocabulary(spark, data_dir).select(F.col("token").alias("col"), vector.alias("vector")).transform(checkpointed)
    product = times(cells.select("row", F.col("token").alias("col"), F.col("weight").alias("value")), dense)
    rows = cells.select("row", "review_id").distinct().join(product, "row", "left")
    return rows.select("review_id", F.coalesce("vector", F.array_repeat(F.lit(0.0), cols)).alias("out"))


def fit_directions(rows: DataFrame, tokens: list[str], k: int) -> list[tuple[str, list[float]]]:
    """(token, vector): the ``k`` directions at right angles that keep most of the rows' squared length.

    ``rows`` has the arrays ``places`` (into ``tokens``) and ``values``.  With fewer tokens
    than ``k`` the remaining slots are 0.
    """
    found = np.linalg.eigh(gram(rows, len(tokens)))[1][:, ::-1][:, :k]
    found = np.pad(found, ((0, 0), (0, k - found.shape[1])))
    return [(token, vector.tolist()) for token, vector in zip(tokens, found)]


def review_vectors(spark: SparkSession, data_dir: str, k: int = 16, folder: str | None = None) -> DataFrame:
    """Every review as one short vector: its TF-IDF weights, scaled to length 1, along the main directions of train90.

    Reviews with like words get like vectors, whatever their length.  A review without
    vocabulary words gets zeros.  The word vectors are saved as the table ``words``
    (token, vector) at ``folder``, by default a new one in the shared folder.
    """
    folder = folder or scratch_path(spark, "review-vectors")
    vocab = review_vocabulary(spark, data_dir).where("token_id >= 2").select("token", (F.col("token_id") - 2).alias("place"))
    vocab = vocab.transform(checkpointed)
    tokens = [row.token for row in vocab.orderBy("place").collect()]  # as many as the vocabulary's cap
    # A review's weights lie together already, so they become one row before anything moves.
    cells = tfidf_cells(spark, data_dir).join(F.broadcast(vocab), "token")
    weights = cells.groupBy("_row", "review_id").agg(F.collect_list(F.struct("token", "place", "weight")).alias("all"))
    length = F.sqrt(F.aggregate("all.weight", F.lit(0.0), lambda total, w: total + w * w))
    weights = weights.select("_row", F.col("all.token").alias("tokens"), F.col("all.place").alias("places"), F.col("all.weight").alias("weights"), length.alias("length"))
    weights = weights.withColumn("values", F.transform("weights", lambda w: w / F.col("length"))).drop("weights", "length")
    weights = stored(weights, scratch_path(spark, "review-weights"))
    rows = row_key(distinct_reviews(spark, data_dir))
    rows = stored(rows.select("_row", "review_id", "split", "label", "text"), scratch_path(spark, "distinct-reviews"))
    train = labelled_parts(rows).where("part = 'train90'").select("_row")
    lists = weights.join(train, "_row", "left_semi").select("places", "values")
    words = spark.createDataFrame(fit_directions(lists, tokens, k), "token string, vector array<double>")
    words = stored(words, f"{folder}/words")
    cells = weights.select(F.col("_row").alias("row"), F.inline(F.arrays_zip(F.col("tokens").alias("col"), F.col("values").alias("value"))))
    found = times(cells, words.withColumnRenamed("token", "col"))
    joined = rows.select("_row", "review_id").join(found, F.col("_row") == F.col("row"), "left")
    return joined.select("review_id", F.coalesce("vector", F.array_repeat(F.lit(0.0), k)).alias("vector"))


def scatter_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace addressed cells with new weights and add cells that were empty (an upsert keyed by review and token)."""
    cells = _cells(spark, data_dir).select("review_id", "token", "weight")
    first = cells.agg(F.min("review_id")).first()[0]
    upd = cells.where(F.col("review_id") == first).groupBy("review_id", "token").agg((F.max("weight") * 2).alias("new_weight"))
    extra = spark.createDataFrame([(first, "zzzz", 1.0)], "review_id bigint, token string, new_weight double")
    upd = upd.unionByName(extra).groupBy("review_id", "token").agg(F.first("new_weight").alias("new_weight"))
    upd = F.broadcast(upd)  # the words of one review
    old = cells.join(upd, ["review_id", "token"], "left").select("review_id", "token", F.coalesce("new_weight", "weight").alias("weight"))
    new = upd.join(cells.where(F.col("review_id") == first).select("review_id", "token").distinct(), ["review_id", "token"], "left_anti").select("review_id", "token", F.col("new_weight").alias("weight"))
    return old.unionByName(new)


def _dense_udf(width: int):
    @F.arrow_udf(Ty.ArrayType(Ty.DoubleType()))
    def scatter(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # A vector is far larger than the lists it is made from, so few leave at a time.
        parts = ((ids[i : i + DENSE_ROWS], weights[i : i + DENSE_ROWS]) for ids, weights in batches for i in range(0, len(ids), DENSE_ROWS))
        for ids, weights in parts:
            dense = np.zeros((len(ids), width))
            np.add.at(dense, (pc.list_parent_indices(ids).to_numpy(), ids.flatten().to_numpy()), weights.flatten().to_numpy())
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * width, pa.int32()), pa.array(dense.ravel()))

    return scatter


def sparse_to_dense(spark: SparkSession, data_dir: str, width: int = VOCAB_SIZE) -> DataFrame:
    """Each review's weights as a dense vector over the capped vocabulary, and its sorted token ids.

    A review with only uncommon words has a vector of zeros and no ids.
    """
    cells = _cells(spark, data_dir)
    vocab = review_vocabulary(spark, data_dir).select("token", "token_id")
    j = cells.join(F.broadcast(vocab), "token", "left")  # as large as the vocabulary's cap
    kept = F.when(F.col("token_id").isNotNull(), F.struct("token_id", "weight"))
    g = j.groupBy("review_id").agg(F.array_sort(F.collect_list(kept)).alias("_e"))
    g = g.select("review_id", F.transform("_e", lambda e: e["token_id"]).alias("_i"), F.transform("_e", lambda e: e["weight"]).alias("_w"))
    return g.select("review_id", _dense_udf(width)("_i", "_w").alias("dense"), F.array_sort(F.array_distinct("_i")).alias("ids"))


def sentiment_classifier(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Hashed term counts with IDF and logistic regression, or multinomial naive Bayes; the candidate with the
    best valid10 accuracy is kept (all fitted on train90 only).  Accuracy per split.

    The new folder ``folder``, by default one in the shared folder, gets the model and the table ``test_predictions``.
    """
    rows = review_split_load(spark, data_dir).withColumn("tokens", F.coalesce(standardize_tokens(F.col("text")), F.array().cast("array<string>")))
    rows = rows.withColumn("label_d", F.col("label").cast("double")).cache()
    train, valid = rows.where(F.col("split") == "train90"), rows.where(F.col("split") == "valid10")
    best = None
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16)
    candidates = [
        Pipeline(stages=[tf, IDF(inputCol="tf", outputCol="x", minDocFreq=2),
                         LogisticRegression(featuresCol="x", labelCol="label_d", regParam=reg, maxIter=100)])
        for reg in (0.01, 0.1, 1.0)
    ] + [
        Pipeline(stages=[tf, NaiveBayes(featuresCol="tf", labelCol="label_d", smoothing=a, modelType="multinomial")])
        for a in (0.5, 1.0)
    ]
    for pipe in candidates:
        m = pipe.fit(train)
        acc = m.transform(valid).agg(F.avg((F.col("prediction") == F.col("label_d")).cast("double"))).first()[0] or 0.0
        if best is None or acc > best[0]:
            best = (acc, m)
    model = best[1]
    folder = folder or scratch_path(spark, "sentiment")
    model.save(f"{folder}/model")
    pred = model.transform(rows)
    write_version(pred.where(F.col("split") == "test").select("review_id", "label", F.col("prediction").cast("int")), f"{folder}/test_predictions")
    majority = train.groupBy("label").count().orderBy(F.desc("count"), F.asc("label")).first()["label"]
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col("label_d")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority_share"),
    )


# ---------------------------------------------------------------- a model of raw texts
WORDS_SQL = f"""
SELECT *, filter(split(regexp_replace(translate(coalesce(text, ''), '{UPPER_ASCII}', '{LOWER_ASCII}'), r'{ASCII_PUNCT_CLASS}', ''), r'\\s+'), w -> w <> '') AS words
FROM __THIS__
"""


def text_model(classifier: LogisticRegression | NaiveBayes, vocabulary: int = 1 << 16) -> Pipeline:
    """A classifier of the column ``text``: text preparation, vocabulary and classifier in one pipeline.

    The classifier may read word ``counts`` or their IDF ``weights``.  All stages are Spark's
    own, so a saved model scores raw texts in any session without this library.  A null text
    counts as empty.
    """
    return Pipeline(stages=[
        SQLTransformer(statement=WORDS_SQL),
        CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
        classifier,
    ])


def fit_text_model(rows: DataFrame) -> PipelineModel:
    """The candidate, fitted on the rows (text, label, part) of train90, that does best on those of valid10."""
    rows = rows.select("text", "label", "part").persist()
    train = rows.where("part = 'train90'")
    candidates = [LogisticRegression(featuresCol="weights", labelCol="label", regParam=r, maxIter=100) for r in (0.01, 0.1, 1.0)]
    candidates += [NaiveBayes(featuresCol="counts", labelCol="label", smoothing=s) for s in (0.5, 1.0)]
    # All candidates read the same words, so the texts are prepared once.
    prepared = Pipeline(stages=text_model(candidates[0]).getStages()[:-1]).fit(train)
    features = prepared.transform(rows).select("part", "label", "counts", "weights").persist()
    train, valid = features.where("part = 'train90'"), features.where("part = 'valid10'")
    fitted = [c.fit(train) for c in candidates]
    right = [m.transform(valid).where("prediction = label").count() for m in fitted]
    features.unpersist()
    rows.unpersist()
    return PipelineModel([*prepared.stages, fitted[right.index(max(right))]])


def review_scoring(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The probability that each review is positive, from its raw text, before the model is saved and after it is loaded.

    The new folder ``folder``, by default one in the shared folder, gets the ``model`` and
    the tables ``fitted`` and ``scores``.  A new session loads the model and scores the
    texts; the two probabilities are equal.
    """
    folder = folder or scratch_path(spark, "review-scoring")
    rows = distinct_reviews(spark, data_dir).select("review_id", "split", "label", "text")
    rows = stored(rows, scratch_path(spark, "distinct-reviews"))
    positive = vector_to_array("probability")[1]
    model = fit_text_model(labelled_parts(rows))
    model.save(f"{folder}/model")
    fitted = write_version(model.transform(rows.select("review_id", "text")).select("review_id", "text", positive.alias("p_fitted")), f"{folder}/fitted")

    later = spark.newSession()
    scored = PipelineModel.read().session(later).load(f"{folder}/model").transform(later.read.parquet(fitted))
    scored = scored.select("review_id", "p_fitted", positive.alias("p_loaded"), (positive > 0.5).cast("int").alias("predicted"))
    return spark.read.parquet(write_version(scored, f"{folder}/scores"))
