"""Streaming versions of the prediction metrics, loss smoothing, ridership windows and housing scoring.

Every job reads a folder of Parquet files as a stream, keeps its state in the stream's
checkpoint folder (so a stopped job resumes where it left off), and maintains a result
table.  Per-key state is bounded by one key's own history (a run's log, a route's days).
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.models.linear import LinearModel
from tessera.operators import metrics as M
from tessera.plans.housing import parse_lines
from tessera.tables import read_newest, remove_version, write_version


def _source(spark: SparkSession, folder: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _table_writer(table: str, keys: list[str] | None):
    """A micro-batch writer that makes a new version of the table at ``table``.

    A batch replaces the stored rows with its keys, or all rows if ``keys`` is None, so a
    batch that runs again after a stop changes nothing.  Of the versions made by one run the last two stay.
    """
    made: list[str] = []

    def write(batch: DataFrame, _id: int) -> None:
        if keys is None:
            made.append(write_version(batch, table))
        else:
            batch = batch.persist()
            current = read_newest(batch.sparkSession, table, batch.schema)
            kept = current.join(batch.select(*keys).distinct(), keys, "left_anti").select(batch.columns)
            made.append(write_version(kept.unionByName(batch), table))
            batch.unpersist()
        if len(made) > 2:
            remove_version(batch.sparkSession, made.pop(0))

    return write


# ---------------------------------------------------------------- prediction metrics
def stream_prediction_metrics(spark: SparkSession, source: str, table: str, checkpoint: str, schema) -> DataFrame:
    """Per (model, epoch) running count, binary precision and Huber loss over a stream of predictions.

    A row counts once however late it or its copy arrives: the state holds the ``pred_id``
    and a hash of every row seen.
    """
    s = _source(spark, source, schema)
    s = s.withColumn("row", F.xxhash64(*s.columns)).dropDuplicates(["pred_id", "row"])
    s = s.where((F.col("draw") == 0) & M.usable("y_pred"))
    e = F.col("y_true") - F.col("y_pred")
    tp, fp = M.precision_parts(F.when(F.col("task") == "binary", F.col("y_true")), F.col("y_pred"))
    agg = s.groupBy("model_id", "epoch").agg(
        F.count(F.lit(1)).alias("n"), F.max("task").alias("task"),
        tp.alias("tp"), fp.alias("fp"),
        F.sum(F.when(F.col("task") == "regression", M.huber(e, 1.0))).alias("hsum"),
        F.count(F.when(F.col("task") == "regression", 1)).alias("hn"),
    )

    out = agg.select(
        "model_id", "epoch", "n",
        F.when(F.col("task") == "binary", M.precision_from(F.col("tp"), F.col("fp"))).alias("precision"),
        F.when(F.col("task") == "regression", F.col("hsum") / F.col("hn")).alias("huber"),
    )
    _run(out.writeStream.outputMode("complete").foreachBatch(_table_writer(table, None)), checkpoint)
    return read_newest(spark, table, out.schema)


# ---------------------------------------------------------------- loss smoothing
_LOG_COLS = ["epoch", "batch", "lr", "loss", "val_loss", "logged_at"]


def _smooth_run(key, pdfs, state):
    rows = json.loads(state.get[0]) if state.exists else []
    for pdf in pdfs:
        for r in pdf[_LOG_COLS].itertuples(index=False):
            loss = None if pd.isna(r.loss) else float(r.loss)
            rows.append([int(r.epoch), int(r.batch), None if pd.isna(r.lr) else float(r.lr), loss, str(r.logged_at)])
    best = {}
    for e, b, lr, loss, ts in rows:
        k = (e, b)
        cand = (ts, loss is not None, loss if loss is not None else 0.0)
        if k not in best or cand > best[k][0]:
            best[k] = (cand, [e, b, lr, loss, ts])
    kept = [v[1] for v in best.values()]
    state.update((json.dumps(kept),))
    kept.sort(key=lambda r: (r[0], r[1]))
    run = key[0]
    prev = {}
    s, out = 0.0, []
    for e, b, lr, loss, ts in kept:
        m = loss if loss is not None and np.isfinite(loss) else None
        if b == 0:
            x = m
        else:
            pm = prev.get((e, b - 1), "missing")
            x = m * (b + 1) - pm * b if (m is not None and pm not in ("missing", None)) else None
        prev[(e, b)] = m
        if x is not None:
            s = 0.9 * s + 0.1 * x
            out.append((run, e, b, s))
        else:
            out.append((run, e, b, None))
    yield pd.DataFrame(out, columns=["run_id", "epoch", "batch", "smoothed"])


def stream_loss_smoothing(spark: SparkSession, source: str, table: str, checkpoint: str, schema) -> DataFrame:
    """Exponentially smoothed batch loss per run, carried across micro-batches from zero state.

    Each run's resolved log is the state (bounded by its epochs times batches); a late
    re-logged row re-derives the run's values from its position on.
    """
    s = _source(spark, source, schema).select("run_id", *_LOG_COLS)
    out = s.groupBy("run_id").applyInPandasWithState(
        _smooth_run, "run_id string, epoch int, batch int, smoothed double", "rows string", "update", GroupStateTimeout.NoTimeout
    )

    _run(out.writeStream.outputMode("update").foreachBatch(_table_writer(table, ["run_id", "epoch", "batch"])), checkpoint)
    return read_newest(spark, table, out.schema)


# ---------------------------------------------------------------- ridership windows
def _route_windows(key, pdfs, state):
    days = json.loads(state.get[0]) if state.exists else {}
    for pdf in pdfs:
        for r in pdf.itertuples(index=False):
            d = str(r.service_date)
            bus = None if pd.isna(r.bus) else int(r.bus)
            rail = None if pd.isna(r.rail) else int(r.rail)
            cand = [str(r.loaded_at), bus is not None, bus or 0, rail is not None, rail or 0, str(r.day_type)]
            if d not in days or cand > days[d][0]:
                days[d] = [cand, rail]
    state.update((json.dumps(days),))
    if not days:
        return
    first = min(dt.date.fromisoformat(d) for d in days)
    last = max(dt.date.fromisoformat(d) for d in days)
    n = (last - first).days + 1
    out = []
    for w in range(n // 7):
        start = first + dt.timedelta(days=7 * w)
        vals = [days.get(str(start + dt.timedelta(days=i)), [None, None])[1] for i in range(7)]
        out.append((key[0], start, vals))
    yield pd.DataFrame(out, columns=["route", "start_date", "rail"])


def stream_ridership_windows(spark: SparkSession, source: str, table: str, checkpoint: str, schema) -> DataFrame:
    """Tumbling 7-day windows of each route's rail ridership, kept current as rows and late corrections arrive.

    The state is one route's resolved days (bounded by its calendar); a correction
    re-emits that route's windows, which replace the stored ones.
    """
    s = _source(spark, source, schema).select("route", "service_date", "day_type", "bus", "rail", "loaded_at")
    out = s.groupBy("route").applyInPandasWithState(
        _route_windows, "route string, start_date date, rail array<bigint>", "days string", "update", GroupStateTimeout.NoTimeout
    )

    _run(out.writeStream.outputMode("update").foreachBatch(_table_writer(table, ["route"])), checkpoint)
    return read_newest(spark, table, out.schema)


# ---------------------------------------------------------------- housing scoring
def stream_housing_scoring(spark: SparkSession, source: str, model_dir: str, table: str, quarantine: str, checkpoint: str, schema) -> DataFrame:
    """Score CSV lines arriving as a stream with a saved linear model; invalid lines go to a quarantine table.

    Both sinks are Parquet file sinks: with the checkpoint they commit each micro-batch
    exactly once, so a restart neither loses nor repeats rows.
    """
    model = LinearModel.load(spark, model_dir)
    parsed = parse_lines(_source(spark, source, schema))
    good = parsed.where(F.col("reason").isNull()).select("path", "line_no", "y", model.predict("features").alias("prediction"))
    bad = parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "reason")
    q1 = good.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint + "/scored").trigger(availableNow=True).start()
    q2 = bad.writeStream.format("parquet").option("path", quarantine).option("checkpointLocation", checkpoint + "/quarantine").trigger(availableNow=True).start()
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(table)
