"""Ridership forecasting models: next-day and 14-day linear forecasters and a seasonal ARIMA backtest."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.seasonal import fit_seasonal
from tessera.plans.ridership import (
    EVAL_END,
    EVAL_START,
    HORIZON,
    WINDOW_LENGTH,
    clean_series,
    multi_step_windows,
    multitask_windows,
    supervised_windows,
)
from tessera.session import scratch_path
from tessera.tables import stored

RIDERS = 1_000_000.0


def _by_route(series: DataFrame) -> DataFrame:
    """The series dealt out by route for model fits, over all tasks: a few bytes keep a core busy, so Spark must not merge small ones."""
    return series.repartition(int(series.sparkSession.conf.get("spark.sql.shuffle.partitions")), "route")


def _best_ridge(train: DataFrame, valid: DataFrame, label: str) -> LinearRegressionModel:
    """Ridge regression of ``label`` on ``x``, with the penalty that does best on the valid rows."""
    best = None
    for reg in (0.0, 1e-4, 1e-3, 1e-2):
        m = LinearRegression(featuresCol="x", labelCol=label, regParam=reg, elasticNetParam=0.0, solver="normal").fit(train)
        err = m.transform(valid).agg(F.avg(F.abs(F.col("prediction") - F.col(label)))).first()[0]
        if best is None or (err is not None and err < best[0]):
            best = (err, m)
    return best[1]


def ridership_window_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day rail from 56-day windows by ridge regression (penalty chosen on valid windows), vs the 7-day naive forecast."""
    w = supervised_windows(spark, data_dir).where(F.col("split").isin("train", "valid"))
    w = w.select("split", array_to_vector("inputs").alias("x"), "target", F.col("inputs")[WINDOW_LENGTH - 7].alias("naive")).cache()
    train, valid = w.where(F.col("split") == "train"), w.where(F.col("split") == "valid")
    p = _best_ridge(train, valid, "target").transform(w)
    return p.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_windows"),
        (F.avg(F.abs(F.col("prediction") - F.col("target"))) * RIDERS).alias("mae_riders"),
        (F.avg(F.abs(F.col("naive") - F.col("target"))) * RIDERS).alias("naive_mae_riders"),
    )


def ridership_multitask_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day bus and rail from both series and tomorrow's day type, per split and measure, vs the 7-day naive forecast.

    Both forecasts are linear in the same inputs.  Without train windows there is no forecast and its errors are NULL.
    """
    w = multitask_windows(spark, data_dir).where(F.col("split").isin("train", "valid"))
    w = w.select("split", array_to_vector("inputs").alias("x"), "bus", "rail", "bus_naive", "rail_naive").cache()
    train, valid = w.where(F.col("split") == "train"), w.where(F.col("split") == "valid")
    fitted = not train.isEmpty()
    errors, found = [F.count(F.lit(1)).alias("n_windows")], w
    for measure in ("bus", "rail"):
        guess = f"{measure}_guess"
        if fitted:
            found = _best_ridge(train, valid, measure).setPredictionCol(guess).transform(found)
        else:
            found = found.withColumn(guess, F.lit(None).cast("double"))
        errors += [(F.avg(F.abs(F.col(c) - F.col(measure))) * RIDERS).alias(c) for c in (guess, f"{measure}_naive")]
    splits = spark.createDataFrame([("train",), ("valid",)], "split string")
    scores = splits.join(found.groupBy("split").agg(*errors), "split", "left")
    rows = [
        F.struct(F.lit(m).alias("measure"), F.coalesce("n_windows", F.lit(0)).cast("long").alias("n_windows"),
                 F.col(f"{m}_guess").alias("mae_riders"), F.col(f"{m}_naive").alias("naive_mae_riders"))
        for m in ("bus", "rail")
    ]
    return scores.select("split", F.inline(F.array(*rows)))


def ridership_multistep_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 14 next days of rail at once (one least-squares model per horizon over the bus and rail inputs), per horizon."""
    w = multi_step_windows(spark, data_dir).where(F.col("split").isin("train", "valid"))
    w = w.select("split", array_to_vector(F.flatten("inputs")).alias("x"), "targets",
                 F.transform("inputs", lambda p: p[1]).alias("_rail")).cache()
    train = w.where(F.col("split") == "train")
    valid = w.where(F.col("split") == "valid")
    out = []
    for h in range(HORIZON):
        m = LinearRegression(featuresCol="x", labelCol="y", regParam=1e-3, solver="normal").fit(train.withColumn("y", F.col("targets")[h]))
        # The value a week before target day h: an input day for h < 7, else an earlier target.
        naive = F.col("_rail")[WINDOW_LENGTH + h - 7] if h < 7 else F.col("targets")[h - 7]
        s = m.transform(valid.withColumn("y", F.col("targets")[h])).agg(
            F.count(F.lit(1)).alias("n_windows"),
            (F.avg(F.abs(F.col("prediction") - F.col("y"))) * RIDERS).alias("mae_riders"),
            (F.avg(F.abs(naive - F.col("y"))) * RIDERS).alias("naive_mae_riders"),
        ).first()
        out.append((h + 1, s["n_windows"], s["mae_riders"], s["naive_mae_riders"]))
    return spark.createDataFrame(out, "horizon int, n_windows bigint, mae_riders double, naive_mae_riders double")


# ---------------------------------------------------------------- seasonal ARIMA backtest
def sarima_one_step(y: np.ndarray, season: int = 7, ar_lags: int = 14) -> float | None:
    """One-step forecast of SARIMA(1,0,0)(0,1,1,season) fitted by Hannan-Rissanen regression.

    z[t] = y[t] - y[t-season]; a long autoregression of z gives innovations e, then least
    squares of z[t] on z[t-1] and e[t-season] gives (phi, Theta).  Missing values are
    dropped from the regressions (innovations taken as 0 there).
    """
    y = np.asarray(y, dtype=float)
    if len(y) < season + ar_lags + 10:
        return None
    z = y[season:] - y[:-season]
    n = len(z)
    lagged = np.column_stack([z[ar_lags - k - 1 : n - k - 1] for k in range(ar_lags)])
    target = z[ar_lags:]
    ok = np.isfinite(target) & np.isfinite(lagged).all(axis=1)
    if ok.sum() < ar_lags + 5:
        return None
    coef, *_ = np.linalg.lstsq(np.column_stack([lagged[ok], np.ones(ok.sum())]), target[ok], rcond=None)
    e = np.zeros(n)
    fitted = np.column_stack([lagged, np.ones(len(target))]) @ coef
    e[ar_lags:] = np.where(np.isfinite(target) & np.isfinite(fitted), target - fitted, 0.0)
    start = max(ar_lags, season + 1)
    xz1 = z[start - 1 : n - 1]
    xe = e[start - season : n - season]
    yt = z[start:]
    ok = np.isfinite(xz1) & np.isfinite(yt)
    if ok.sum() < 10:
        return None
    (phi, theta), *_ = np.linalg.lstsq(np.column_stack([xz1[ok], xe[ok]]), yt[ok], rcond=None)
    if not np.isfinite(z[-1]):
        return None
    # Next step n: z[n] = phi z[n-1] + Theta e[n-season]; y[next] = y[next - season] + z[n].
    z_next = phi * z[-1] + theta * e[n - season]
    base = y[len(y) - season]
    if not np.isfinite(base):
        return None
    return float(base + z_next)


def ridership_sarima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a weekly seasonal ARIMA on all history up to each day of March-May 2019 and score the next-day rail forecast.

    A route's past is moved once and refitted in place for every day, so a task holds one
    route's series and no copies of it.
    """
    clean = clean_series(spark, data_dir).select("route", "service_date", "rail")
    lo, hi = dt.date.fromisoformat(EVAL_START), dt.date.fromisoformat(EVAL_END)
    cutoffs = [lo + dt.timedelta(days=i - 1) for i in range((hi - lo).days + 1)]

    def refit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("service_date")
        rail = rows["rail"].astype(float).to_numpy()
        known = np.searchsorted(rows["service_date"].to_numpy(), cutoffs, side="right")
        forecasts = [sarima_one_step(rail[:n]) for n in known]
        return pd.DataFrame({"route": rows["route"].iloc[0], "cutoff": cutoffs, "forecast": np.array(forecasts, dtype=float)})[known > 0]

    past = clean.where(F.col("service_date") <= cutoffs[-1])
    fc = _by_route(past).groupBy("route").applyInPandas(refit, "route string, cutoff date, forecast double")
    actual = clean.select("route", F.date_sub("service_date", 1).alias("cutoff"), F.col("rail").alias("actual"),
                          "service_date")
    lag7 = clean.select("route", F.date_add("service_date", 7).alias("service_date"), F.col("rail").alias("naive"))
    j = fc.join(actual, ["route", "cutoff"]).join(lag7, ["route", "service_date"], "left")
    ok = F.col("forecast").isNotNull() & F.col("actual").isNotNull()
    return j.groupBy("route").agg(
        F.count(F.when(ok, 1)).alias("n_days"),
        F.avg(F.when(ok, F.abs(F.col("forecast") - F.col("actual")))).alias("mae"),
        F.avg(F.when(ok & F.col("naive").isNotNull(), F.abs(F.col("naive") - F.col("actual")))).alias("naive_mae"),
    )


# ---------------------------------------------------------------- seasonal forecast
def seasonal_forecast(series: DataFrame, start: str, end: str, horizon: int = 14) -> DataFrame:
    """(route, measure, service_date, forecast, phi, theta): the ``horizon`` days after ``end`` for bus and rail.

    Every route and measure has its own model of the days from ``start`` to ``end``; missing
    days are skipped, not filled.  A task holds one route's days between the two dates.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    length = (last - first).days + 1

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        at = [(day - first).days for day in rows["service_date"]]
        for measure in ("bus", "rail"):
            values = np.full(length, np.nan)
            values[at] = rows[measure].astype(float)
            found = fit_seasonal(values, horizon)
            for i, value in enumerate(found.forecast):
                day = last + dt.timedelta(days=i + 1)
                out.append((rows["route"].iloc[0], measure, day, None if np.isnan(value) else value, found.phi, found.theta))
        return pd.DataFrame(out, columns=["route", "measure", "service_date", "forecast", "phi", "theta"]).astype(object).where(lambda c: c.notna(), None)

    days = series.where(F.col("service_date").between(first, last)).select("route", "service_date", "bus", "rail")
    return _by_route(days).groupBy("route").applyInPandas(fit, "route string, measure string, service_date date, forecast double, phi double, theta double")


def ridership_seasonal_forecast(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The first two weeks of June 2019 for every route, forecast from the months before, beside what came.

    The forecasts are stored as a table at ``folder``, by default a new one in the shared folder.
    """
    clean = clean_series(spark, data_dir)
    actual = clean.select("route", "service_date", F.expr("stack(2, 'bus', bus, 'rail', rail) as (measure, actual)"))
    forecast = seasonal_forecast(clean, "2019-01-01", "2019-05-31").join(actual, ["route", "measure", "service_date"], "left")
    forecast = forecast.select("route", "measure", "service_date", "forecast", "actual", "phi", "theta")
    return stored(forecast, folder or scratch_path(spark, "seasonal-forecast"))
