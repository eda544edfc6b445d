"""Rows that the shared tables seldom hold, built here for the jobs that must keep or drop them."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import predictions, review_models, ridership


def test_a_null_on_any_day_drops_the_sequence_window(spark):
    day = dt.date(2019, 1, 1)
    rows = [("r", "train", day + dt.timedelta(i), None if i == 7 else 1.0, 2.0) for i in range(12)]
    days = spark.createDataFrame(rows, "route string, split string, service_date date, bus_m double, rail_m double")
    starts = lambda frame: sorted((r.start_date - day).days for r in frame.collect())
    assert starts(ridership.seq2seq_window_rows(days, 3, 2)) == [0, 1, 2]
    assert starts(ridership.multi_step_window_rows(days, 3, 2)) == [0, 1, 2, 3, 4]


def test_a_model_without_usable_predictions_keeps_its_row(spark, tiny, tmp_path):
    given = spark.read.parquet(f"{tiny}/predictions.parquet")
    unusable = given.where("task = 'regression' and draw = 0").limit(3).withColumn("model_id", F.lit("silent")).withColumn("y_pred", F.lit(float("nan")))
    given.unionByName(unusable).write.parquet(str(tmp_path / "predictions.parquet"))
    found = {r.model_id: r for r in predictions.regression_errors(spark, str(tmp_path)).collect()}
    assert tuple(found["silent"]) == ("silent", 0, None, None, None, None)
    assert len(found) > 1


def test_a_review_of_uncommon_words_has_a_vector_of_zeros(spark, tiny, tmp_path):
    given = spark.read.parquet(f"{tiny}/reviews.parquet").where("split = 'train' and text is not null").limit(2)
    # Made-up words: those of two reviews fill the vocabulary, and the third has none of them.
    words = " ".join("w" + "".join(chr(97 + int(d)) for d in str(i)) for i in range(1100))
    texts = [(0, words), (1, words), (2, "zebra quagga")]
    rows = given.limit(1).drop("review_id", "text").crossJoin(spark.createDataFrame(texts, "review_id long, text string"))
    rows.select(given.columns).write.parquet(str(tmp_path / "reviews.parquet"))
    found = {r.review_id: r for r in review_models.sparse_to_dense(spark, str(tmp_path)).collect()}
    assert len(found) == 3
    assert found[2].ids == [] and not any(found[2].dense)
