"""Live monitoring: advice for training runs while they log, and the drift of deployed models."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.streaming.jobs import _source
from tessera.streaming.recurrence import appended, count_windows, microseconds, recurrence

PATIENCE, STOP = 5, 10  # validations without improvement before the rate is halved, and before a run should stop


def advise(row: Any, state: tuple) -> tuple[tuple, tuple]:
    """One validation of a run: (best loss, validations since, rate factor) so far give its advice."""
    best, since, factor = state
    loss = row.val_loss
    if math.isfinite(loss) and (best is None or loss < best):
        best, since = float(loss), 0
    else:
        since += 1
        factor = factor / 2 if since % PATIENCE == 0 else factor
    return (row.epoch, row.batch, row.logged_at, best, since, factor, since >= STOP), (best, since, factor)


def stream_training_advice(spark: SparkSession, source: str, table: str, checkpoint: str, schema) -> DataFrame:
    """Advice at each validation of every run: go on, lower the learning rate, or stop.

    Rows arrive by ``logged_at``.  Advice once given stays, also when a run resumes and logs epochs again.
    """
    rows = _source(spark, source, schema).where("val_loss IS NOT NULL").select("run_id", "epoch", "batch", "logged_at", "val_loss")
    advice = recurrence(
        rows, "run_id", [microseconds("logged_at"), F.col("epoch"), F.col("batch")], advise, (None, 0, 1.0),
        "best double, since int, factor double",
        "run_id string, epoch int, batch int, logged_at timestamp_ntz, best_val_loss double, since_best int, rate_factor double, stop boolean",
    )
    return appended(advice, table, checkpoint)


def _drift(number: int, row: Any, errors: list[float], first: float | None) -> tuple[tuple, tuple]:
    error = math.fsum(errors) / len(errors)
    first = error if first is None else first
    return (number, row.arrived_at, error, first), (first,)


def stream_model_drift(
    spark: SparkSession, source: str, table: str, checkpoint: str, schema, length: int = 50, stride: int = 10
) -> DataFrame:
    """Each model's mean error over sliding windows of its latest ``length`` predictions, beside that of its first window.

    Rows arrive by ``arrived_at``.  The error is absolute for regression, and 1 for a wrong class.
    """
    usable = (F.col("draw") == 0) & metrics.usable("y_pred") & metrics.usable("y_true")
    finite = (F.abs("y_true") < float("inf")) & (F.abs("y_pred") < float("inf"))
    guess = F.when(F.col("task") == "binary", (F.col("y_pred") > 0.5).cast("double")).otherwise(F.col("y_pred"))
    error = F.when(F.col("task") == "regression", F.abs(F.col("y_true") - F.col("y_pred"))).otherwise((guess != F.col("y_true")).cast("double"))
    rows = _source(spark, source, schema).where(usable & finite).select("model_id", "pred_id", "arrived_at", error.alias("error"))
    windows = recurrence(
        rows, "model_id", [microseconds("arrived_at"), F.col("pred_id")], count_windows(length, stride, lambda row: row.error, _drift), (0, 0, [], None),
        "number int, skip int, held array<double>, first double",
        "model_id string, window_no int, last_arrived_at timestamp_ntz, error double, first_error double",
    )
    return appended(windows, table, checkpoint)
