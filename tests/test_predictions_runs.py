import datetime as dt

import pytest

from tessera.operators import metrics as M
from tessera.plans import predictions as P
from tessera.plans import runs as RU
from tests.oracle import assert_same

ORACLE_CASES = [
    (P.regression_errors, P.REGRESSION_ERRORS_SQL),
    (P.huber_loss, P.HUBER_LOSS_SQL),
    (P.weighted_metrics, P.WEIGHTED_METRICS_SQL),
    (P.multi_output_loss, P.MULTI_OUTPUT_LOSS_SQL),
    (P.classification_accuracy, P.CLASSIFICATION_ACCURACY_SQL),
    (P.binary_precision, P.BINARY_PRECISION_SQL),
    (P.cross_entropy, P.CROSS_ENTROPY_SQL),
    (P.score_histogram, P.SCORE_HISTOGRAM_SQL),
    (P.decode_class_names, P.DECODE_CLASS_NAMES_SQL),
    (RU.run_log_resolve, RU.RUN_LOG_RESOLVE_SQL),
    (RU.epoch_history, RU.EPOCH_HISTORY_SQL),
    (RU.best_runs, RU.BEST_RUNS_SQL),
    (RU.learning_curves, RU.LEARNING_CURVES_SQL),
    (RU.batch_losses, RU.BATCH_LOSSES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_same(job(spark, d), d, sql)


def test_huber_and_precision_worked_cases(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(2.0, 10.0)], "y double, p double")
    assert df.select(M.huber(F.col("y") - F.col("p"), 2.0).alias("h")).first()["h"] == 14.0
    truth = [0, 1, 1, 1, 0, 1, 0, 1]
    pred = [1, 1, 0, 1, 0, 1, 0, 1]
    pd = spark.createDataFrame(list(zip(truth, [float(x) for x in pred])), "y int, p double")
    tp, fp = M.precision_parts(F.col("y"), F.col("p"))
    r = pd.agg(tp.alias("tp"), fp.alias("fp")).first()
    assert r["tp"] / (r["tp"] + r["fp"]) == 0.8


def test_softplus_no_overflow(spark):
    from pyspark.sql import functions as F

    r = spark.range(1).select(M.softplus(F.lit(1000.0)).alias("s"), M.softplus(F.lit(-1000.0)).alias("t")).first()
    assert r["s"] == 1000.0 and r["t"] == 0.0


def _multiclass_dir(spark, tmp_path, rows):
    schema = (
        "pred_id bigint, model_id string, task string, sample_id bigint, draw int, epoch int, y_true double, "
        "y_pred double, probs array<float>, weight double, scored_at timestamp_ntz, arrived_at timestamp_ntz"
    )
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "predictions.parquet"))
    return str(tmp_path)


def test_multiclass_argmax_and_mc_dropout(spark, tmp_path):
    t = dt.datetime(2020, 1, 1)
    rows = [
        (1, "m", "multiclass", 7, 0, 0, 1.0, 1.0, [0.2, 0.4, 0.4], None, t, t),
        (1, "m", "multiclass", 7, 0, 0, 1.0, 1.0, [0.2, 0.4, 0.4], None, t, t),  # re-delivered row
        (2, "m", "multiclass", 7, 1, 0, 1.0, 2.0, [0.1, 0.1, 0.6], None, t, t),
        (3, "m", "multiclass", 8, 0, 0, 0.0, 0.0, [0.5, None, 0.5], None, t, t),
        (4, "m", "multiclass", 9, 0, 0, 0.0, 0.0, [1.0, 1.0], None, t, t),
        (5, "m", "multiclass", 9, 1, 0, 0.0, 0.0, [1.0, 1.0, 1.0], None, t, t),
    ]
    d = _multiclass_dir(spark, tmp_path, rows)
    am = {r["pred_id"]: r for r in P.probs_argmax(spark, d).collect()}
    assert len(am) == 5
    assert am[1]["winner"] == 1 and abs(am[1]["top"] - 0.4) < 1e-6
    assert am[3]["norm"] is None
    mc = {r["sample_id"]: r for r in P.mc_dropout_uncertainty(spark, d).collect()}
    assert mc[7]["n_passes"] == 2
    assert abs(mc[7]["mean_probs"][2] - 0.5) < 1e-6 and abs(mc[7]["std_probs"][2] - 0.1) < 1e-6
    assert mc[7]["winner"] == 2
    assert mc[9]["mean_probs"] is None
