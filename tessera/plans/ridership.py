"""Daily transit ridership: cleaning, calendar features, seasonal baselines and windows.

Input table ``ridership(route, service_date, day_type, bus, rail, total, loaded_at)``
arrives in load order with re-sent months and late corrections.  Everything downstream
starts from :func:`clean_series`, one row per route and calendar day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key, nulls_low
from tessera.operators.series import fill_calendar, month_end_calendar, shift_days
from tessera.session import read_table, scratch_path
from tessera.tables import read_newest, stored, write_version

KEYS = ["route"]
DATE = "service_date"

# Time split of the series: train years, then validation and test periods of 2019.
TRAIN_START, TRAIN_END = "2016-01-01", "2018-12-31"
VALID_START, VALID_END = "2019-01-01", "2019-05-31"
TEST_START = "2019-06-01"
# Evaluation period of the one-day-ahead baselines.
EVAL_START, EVAL_END = "2019-03-01", "2019-05-31"
WINDOW_LENGTH = 56
HORIZON = 14


# ---------------------------------------------------------------- cleaning
def resolve_ridership(raw: DataFrame) -> DataFrame:
    """One row per (route, day): the latest load wins; ties go to larger bus, then rail (NULL lowest)."""
    order = [F.col("loaded_at"), *nulls_low("bus"), *nulls_low("rail"), F.col("day_type"), *nulls_low("total")]
    return latest_per_key(raw.select("route", DATE, "day_type", "bus", "rail", "total", "loaded_at"), ["route", DATE], order)


def fill_days(resolved: DataFrame) -> DataFrame:
    """Give every route every calendar day of its span."""
    filled = fill_calendar(resolved, KEYS, DATE, present_col="present")
    return filled.select("route", DATE, "day_type", "bus", "rail", "total", "present")


def clean_ridership(raw: DataFrame) -> DataFrame:
    """Resolve repeats and corrections, then give every route every calendar day of its span."""
    return fill_days(resolve_ridership(raw))


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean daily series of every route (route, service_date, day_type, bus, rail, total, present)."""
    return clean_ridership(read_table(spark, data_dir, "ridership"))


def ridership_clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: rows loaded, exact repeats dropped and corrections overridden."""
    raw = read_table(spark, data_dir, "ridership")
    distinct = raw.distinct()
    loaded = raw.groupBy("route").agg(F.count(F.lit(1)).alias("rows_loaded"))
    per_day = distinct.groupBy("route", DATE).agg(F.count(F.lit(1)).alias("_versions"))
    corr = per_day.groupBy("route").agg(
        F.count(F.lit(1)).alias("days"), F.sum(F.col("_versions") - 1).alias("corrections_overridden")
    )
    kept = distinct.groupBy("route").agg(F.count(F.lit(1)).alias("_distinct"))
    return (
        loaded.join(kept, "route")
        .join(corr, "route")
        .select(
            "route",
            "rows_loaded",
            (F.col("rows_loaded") - F.col("_distinct")).alias("repeats_dropped"),
            "corrections_overridden",
            "days",
        )
    )


def load_ridership(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge loaded days into the ridership tables at ``folder`` and return the whole clean series.

    Later loads replace earlier ones by route and day.  ``folder`` gets the tables ``days``
    (the latest load of every day), ``series`` (the clean series, partitioned by year) and
    ``report`` (repeats and corrections of this load).  By default it is a new folder in the shared one.
    """
    folder = folder or scratch_path(spark, "ridership")
    write_version(ridership_clean_report(spark, data_dir), f"{folder}/report")
    new = resolve_ridership(read_table(spark, data_dir, "ridership"))
    days = stored(resolve_ridership(read_newest(spark, f"{folder}/days", new.schema).unionByName(new)), f"{folder}/days")
    return stored(fill_days(days).withColumn("year", F.year(DATE)), f"{folder}/series", "year").drop("year")


RIDERSHIP_CLEAN_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY route, service_date
      ORDER BY loaded_at DESC, bus DESC NULLS LAST, rail DESC NULLS LAST, day_type DESC, total DESC NULLS LAST) AS rn
  FROM ridership),
best AS (SELECT * FROM ranked WHERE rn = 1),
span AS (SELECT route, min(service_date) AS lo, max(service_date) AS hi FROM best GROUP BY route),
cal AS (SELECT route, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS service_date FROM span)
SELECT c.route, c.service_date, b.day_type, b.bus, b.rail, b.total, b.route IS NOT NULL AS present
FROM cal c LEFT JOIN best b ON b.route = c.route AND b.service_date = c.service_date
"""

_CLEAN_CTE = RIDERSHIP_CLEAN_SQL.strip()


def _with_clean(body: str) -> str:
    inner = _CLEAN_CTE.replace("\n", "\n  ")
    return f"WITH clean AS (\n  {inner}\n)\n{body}"


# ---------------------------------------------------------------- seasonal baselines
def naive_forecast_errors(clean: DataFrame, start: str, end: str, lag_days: int = 7, measures: Sequence[str] = ("bus", "rail")) -> DataFrame:
    """Score ``y(d - lag_days)`` as the forecast of ``y(d)`` per route over ``[start, end]``: n, MAE and MAPE."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    cur = clean.where(F.col(DATE).between(F.lit(lo), F.lit(hi))).select("route", DATE, *measures)
    earlier = clean.where(
        F.col(DATE).between(F.lit(lo - dt.timedelta(days=lag_days)), F.lit(hi - dt.timedelta(days=lag_days)))
    ).select("route", F.date_add(DATE, lag_days).alias(DATE), *[F.col(m).alias(m + "_prev") for m in measures])
    joined = cur.join(earlier, ["route", DATE], "left")
    aggs = []
    for m in measures:
        y, p = F.col(m), F.col(m + "_prev")
        counted = y.isNotNull() & p.isNotNull()
        err = F.abs(y - p)
        aggs += [
            F.count(F.when(counted, 1)).alias(f"n_{m}"),
            F.avg(F.when(counted, err).cast("double")).alias(f"mae_{m}"),
            F.avg(F.when(counted & (y != 0), F.abs((y - p).cast("double") / y.cast("double")))).alias(f"mape_{m}"),
        ]
    return joined.groupBy("route").agg(*aggs)


def ridership_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well does last week's same day predict today, per route, over March to May 2019."""
    return naive_forecast_errors(clean_series(spark, data_dir), EVAL_START, EVAL_END).select(
        "route", "n_bus", "mae_bus", "mape_bus", "n_rail", "mae_rail", "mape_rail"
    )


RIDERSHIP_NAIVE_FORECAST_SQL = _with_clean("""
SELECT c.route,
  count(CASE WHEN c.bus IS NOT NULL AND p.bus IS NOT NULL THEN 1 END) AS n_bus,
  avg(CASE WHEN c.bus IS NOT NULL AND p.bus IS NOT NULL THEN abs(c.bus - p.bus) END) AS mae_bus,
  avg(CASE WHEN c.bus IS NOT NULL AND p.bus IS NOT NULL AND c.bus <> 0 THEN abs((c.bus - p.bus) / c.bus) END) AS mape_bus,
  count(CASE WHEN c.rail IS NOT NULL AND p.rail IS NOT NULL THEN 1 END) AS n_rail,
  avg(CASE WHEN c.rail IS NOT NULL AND p.rail IS NOT NULL THEN abs(c.rail - p.rail) END) AS mae_rail,
  avg(CASE WHEN c.rail IS NOT NULL AND p.rail IS NOT NULL AND c.rail <> 0 THEN abs((c.rail - p.rail) / c.rail) END) AS mape_rail
FROM clean c LEFT JOIN clean p ON p.route = c.route AND p.service_date = c.service_date - INTERVAL 7 DAY
WHERE c.service_date BETWEEN DATE '2019-03-01' AND DATE '2019-05-31'
GROUP BY c.route
""")


def ridership_seasonal_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day differences of bus and rail per route and day (calendar days, not rows)."""
    clean = clean_series(spark, data_dir).select("route", DATE, "bus", "rail")
    j = shift_days(clean, KEYS, DATE, ["bus", "rail"], 7, "_prev")
    return j.select(
        "route", DATE,
        (F.col("bus") - F.col("bus_prev")).alias("diff_bus"),
        (F.col("rail") - F.col("rail_prev")).alias("diff_rail"),
    )


RIDERSHIP_SEASONAL_DIFF_SQL = _with_clean("""
SELECT c.route, c.service_date, c.bus - p.bus AS diff_bus, c.rail - p.rail AS diff_rail
FROM clean c LEFT JOIN clean p ON p.route = c.route AND p.service_date = c.service_date - INTERVAL 7 DAY
""")


def ridership_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bus and rail per route and calendar month (labelled by month end), empty months kept."""
    clean = clean_series(spark, data_dir)
    months = month_end_calendar(clean, KEYS, DATE)
    agg = clean.groupBy("route", F.last_day(DATE).alias("month_end")).agg(
        F.avg("bus").alias("mean_bus"), F.avg("rail").alias("mean_rail"), F.count("bus").alias("n_days")
    )
    out = months.join(agg, ["route", "month_end"], "left")
    return out.select("route", "month_end", "mean_bus", "mean_rail", F.coalesce("n_days", F.lit(0)).alias("n_days"))


RIDERSHIP_MONTHLY_MEAN_SQL = _with_clean("""
, span AS (SELECT route, date_trunc('month', min(service_date)) AS lo, date_trunc('month', max(service_date)) AS hi FROM clean GROUP BY route)
, months AS (SELECT route, last_day(CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM span)
, agg AS (SELECT route, last_day(service_date) AS month_end, avg(bus) AS mean_bus, avg(rail) AS mean_rail, count(bus) AS n_days
          FROM clean GROUP BY route, last_day(service_date))
SELECT m.route, m.month_end, a.mean_bus, a.mean_rail, coalesce(a.n_days, 0) AS n_days
FROM months m LEFT JOIN agg a ON a.route = m.route AND a.month_end = m.month_end
""")


def ridership_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-month mean of the monthly means; NULL unless all 12 months have a value."""
    monthly = ridership_monthly_mean(spark, data_dir)
    w = Window.partitionBy("route").orderBy("month_end").rowsBetween(-11, 0)
    out = monthly
    for m in ("bus", "rail"):
        c = F.col(f"mean_{m}")
        out = out.withColumn(f"roll_{m}", F.when(F.count(c).over(w) == 12, F.avg(c).over(w)))
    return out.select("route", "month_end", "roll_bus", "roll_rail")


# ---------------------------------------------------------------- autocorrelation
MAX_LAG = 35


def autocorrelation(series: DataFrame, keys: Sequence[str], order_col: str, value_col: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Sample autocorrelation per series at lags 0..max_lag over non-null rows (one mean per series)."""
    keys = list(keys)
    y = series.where(F.col(value_col).isNotNull()).select(*keys, order_col, F.col(value_col).cast("double").alias("_y"))
    whole = Window.partitionBy(*keys)
    y = y.withColumn("_d", F.col("_y") - F.avg("_y").over(whole))
    w = Window.partitionBy(*keys).orderBy(order_col)
    lagged = y.select(*keys, "_d", *[F.lag("_d", k).over(w).alias(f"_l{k}") for k in range(1, max_lag + 1)])
    sums = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_d") * F.col("_d")).alias("_den"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, max_lag + 1)],
    )
    lags = F.array(
        F.struct(F.lit(0).alias("lag"), F.col("_den").alias("num")),
        *[F.struct(F.lit(k).alias("lag"), F.coalesce(F.col(f"_s{k}"), F.lit(0.0)).alias("num")) for k in range(1, max_lag + 1)],
    )
    out = sums.select(*keys, "_n", "_den", F.explode(lags).alias("_e"))
    out = out.where(F.col("_e.lag") < F.col("_n"))
    return out.select(
        *keys,
        F.col("_e.lag").alias("lag"),
        F.when(F.col("_den") != 0, F.col("_e.num") / F.col("_den")).alias("acf"),
    )


def ridership_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of each route's daily rail ridership at lags 0 to 35 (rows with a value)."""
    return autocorrelation(clean_series(spark, data_dir), KEYS, DATE, "rail")


RIDERSHIP_AUTOCORRELATION_SQL = _with_clean("""
, y AS (SELECT route, service_date, CAST(rail AS DOUBLE) AS y,
               row_number() OVER (PARTITION BY route ORDER BY service_date) AS t
        FROM clean WHERE rail IS NOT NULL)
, d AS (SELECT route, t, y - avg(y) OVER (PARTITION BY route) AS d, count(*) OVER (PARTITION BY route) AS n FROM y)
, lags AS (SELECT DISTINCT route, n, unnest(range(0, 36)) AS lag FROM d)
, den AS (SELECT route, sum(d * d) AS den FROM d GROUP BY route)
, num AS (SELECT l.route, l.lag, sum(a.d * b.d) AS num
          FROM lags l JOIN d a ON a.route = l.route JOIN d b ON b.route = a.route AND b.t = a.t - l.lag
          GROUP BY l.route, l.lag)
SELECT l.route, CAST(l.lag AS INTEGER) AS lag, CASE WHEN den.den <> 0 THEN coalesce(num.num, 0) / den.den END AS acf
FROM lags l JOIN den ON den.route = l.route LEFT JOIN num ON num.route = l.route AND num.lag = l.lag
WHERE l.lag < l.n
""")


def _pacf_group(pdf):
    import numpy as np
    import pandas as pd

    pdf = pdf.sort_values("lag")
    acf = dict(zip(pdf["lag"].astype(int), pdf["acf"]))
    rows = []
    for k in range(1, MAX_LAG + 1):
        if k not in acf:
            break
        r = [acf.get(i) for i in range(0, k + 1)]
        if any(v is None or (isinstance(v, float) and np.isnan(v)) for v in r):
            rows.append((k, None))
            continue
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)], dtype=float)
        try:
            phi = np.linalg.solve(toeplitz, np.array(r[1 : k + 1], dtype=float))
            val = float(phi[-1])
            rows.append((k, val if np.isfinite(val) else None))
        except np.linalg.LinAlgError:
            rows.append((k, None))
    route = pdf["route"].iloc[0]
    return pd.DataFrame({"route": [route] * len(rows), "lag": [k for k, _ in rows], "pacf": [v for _, v in rows]})


def ridership_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation at lags 1..35 from the Yule-Walker equations of each route's ACF.

    Each group is one route's 36 autocorrelations, a bounded input for a small solve.
    """
    acf = ridership_autocorrelation(spark, data_dir)
    return acf.groupBy("route").applyInPandas(_pacf_group, "route string, lag int, pacf double")


# ---------------------------------------------------------------- features and splits
def time_split(clean: DataFrame) -> DataFrame:
    """Label days train / valid / test by date and scale bus and rail to millions."""
    d = F.col(DATE)
    split = (
        F.when(d <= F.lit(dt.date.fromisoformat(TRAIN_END)), "train")
        .when(d <= F.lit(dt.date.fromisoformat(VALID_END)), "valid")
        .otherwise("test")
    )
    return clean.where(d >= F.lit(dt.date.fromisoformat(TRAIN_START))).select(
        "route", DATE, split.alias("split"),
        (F.col("bus") / F.lit(1e6)).alias("bus_m"),
        (F.col("rail") / F.lit(1e6)).alias("rail_m"),
    )


def ridership_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean route-day labelled train, valid or test with values in millions."""
    return time_split(clean_series(spark, data_dir))


RIDERSHIP_TIME_SPLIT_SQL = _with_clean("""
SELECT route, service_date,
  CASE WHEN service_date <= DATE '2018-12-31' THEN 'train'
       WHEN service_date <= DATE '2019-05-31' THEN 'valid' ELSE 'test' END AS split,
  bus / 1000000.0 AS bus_m, rail / 1000000.0 AS rail_m
FROM clean WHERE service_date >= DATE '2016-01-01'
""")


DAY_TYPES = ["SATURDAY", "SUNDAY_HOLIDAY", "WEEKDAY"]


def ridership_future_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's known day type as one 0/1 column per day type (all zeros when unknown)."""
    clean = clean_series(spark, data_dir).select("route", DATE, "day_type")
    j = shift_days(clean, KEYS, DATE, ["day_type"], -1, "_next")
    return j.select(
        "route", DATE,
        *[F.when(F.col("day_type_next") == t, 1.0).otherwise(0.0).alias("next_" + t.lower()) for t in DAY_TYPES],
    )


RIDERSHIP_FUTURE_DAY_TYPE_SQL = _with_clean("""
SELECT c.route, c.service_date,
  CASE WHEN n.day_type = 'SATURDAY' THEN 1.0 ELSE 0.0 END AS next_saturday,
  CASE WHEN n.day_type = 'SUNDAY_HOLIDAY' THEN 1.0 ELSE 0.0 END AS next_sunday_holiday,
  CASE WHEN n.day_type = 'WEEKDAY' THEN 1.0 ELSE 0.0 END AS next_weekday
FROM clean c LEFT JOIN clean n ON n.route = c.route AND n.service_date = c.service_date + INTERVAL 1 DAY
""")


def date_forms(dates: DataFrame, date_col: str = DATE) -> DataFrame:
    """Long English form ('April 02, 2019'), ISO text, day ordinal (0001-01-01 is 1) and the parsed long form."""
    long_form = F.date_format(date_col, "MMMM dd, yyyy")
    return dates.select(
        F.col(date_col).alias("service_date"),
        long_form.alias("long_form"),
        F.date_format(date_col, "yyyy-MM-dd").alias("iso"),
        (F.unix_date(F.col(date_col)) + F.lit(dt.date(1970, 1, 1).toordinal())).cast("long").alias("ordinal"),
        F.to_date(long_form, "MMMM dd, yyyy").alias("parsed"),
    )


def date_reformat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct service date in long English form, ISO form and as a day ordinal, parsed back."""
    return date_forms(read_table(spark, data_dir, "ridership").select(DATE).distinct())


DATE_REFORMAT_SQL = """
SELECT service_date, strftime(service_date, '%B %d, %Y') AS long_form, strftime(service_date, '%Y-%m-%d') AS iso,
  CAST(date_diff('day', DATE '0001-01-01', service_date) + 1 AS BIGINT) AS ordinal,
  CAST(strptime(strftime(service_date, '%B %d, %Y'), '%B %d, %Y') AS DATE) AS parsed
FROM (SELECT DISTINCT service_date FROM ridership)
"""


# ---------------------------------------------------------------- training windows
def _split_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership_time_split(spark, data_dir)


def supervised_window_rows(split_days: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """Windows of ``length`` days of rail_m and the next day's value, per route and split, NULL-free."""
    w = Window.partitionBy("route", "split").orderBy(DATE).rowsBetween(0, length)
    rail = F.col("rail_m")
    framed = split_days.select(
        "route", "split", F.col(DATE).alias("start_date"),
        F.count(rail).over(w).alias("_n"),
        F.collect_list(rail).over(w).alias("_vals"),
    )
    ok = framed.where(F.col("_n") == length + 1)
    return ok.select("route", "split", "start_date", F.slice("_vals", 1, length).alias("inputs"), F.col("_vals")[length].alias("target"))


def supervised_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """56-day rail input windows with the next day as target, within each route and time split."""
    return supervised_window_rows(_split_days(spark, data_dir))


SUPERVISED_WINDOWS_SQL = _with_clean("""
, s AS (
  SELECT route, service_date,
    CASE WHEN service_date <= DATE '2018-12-31' THEN 'train'
         WHEN service_date <= DATE '2019-05-31' THEN 'valid' ELSE 'test' END AS split,
    rail / 1000000.0 AS rail_m
  FROM clean WHERE service_date >= DATE '2016-01-01')
, f AS (
  SELECT route, split, service_date AS start_date,
    count(rail_m) OVER w AS n, list(rail_m) OVER w AS vals
  FROM s WINDOW w AS (PARTITION BY route, split ORDER BY service_date ROWS BETWEEN CURRENT ROW AND 56 FOLLOWING))
SELECT route, split, start_date, vals[1:56] AS inputs, vals[57] AS target FROM f WHERE n = 57
""")


def multitask_windows(spark: SparkSession, data_dir: str, length: int = WINDOW_LENGTH) -> DataFrame:
    """Windows of ``length`` days of bus, rail and the next day's type, flattened, with bus and rail of the day after.

    ``bus_naive`` and ``rail_naive`` are the values a week before that day.  Windows with a missing value are left out.
    """
    types = ridership_future_day_type(spark, data_dir)
    days = _split_days(spark, data_dir).join(types, KEYS + [DATE])
    names = ["bus_m", "rail_m", *[c for c in types.columns if c.startswith("next_")]]
    w = Window.partitionBy("route", "split").orderBy(DATE).rowsBetween(0, length)
    framed = days.select(
        "route", "split", F.col(DATE).alias("start_date"),
        F.count(F.col("bus_m") + F.col("rail_m")).over(w).alias("_n"), F.collect_list(F.array(*names)).over(w).alias("_days"),
    )
    day, week_before = F.col("_days")[length], F.col("_days")[length - 7]
    return framed.where(F.col("_n") == length + 1).select(
        "route", "split", "start_date", F.flatten(F.slice("_days", 1, length)).alias("inputs"),
        day[0].alias("bus"), day[1].alias("rail"), week_before[0].alias("bus_naive"), week_before[1].alias("rail_naive"),
    )


def _multi_frames(split_days: DataFrame, length: int, horizon: int, bus_days: int) -> DataFrame:
    """Frames of ``length + horizon`` days with all rail values and those of bus on the first ``bus_days``."""
    full = Window.partitionBy("route", "split").orderBy(DATE).rowsBetween(0, length + horizon - 1)
    head = Window.partitionBy("route", "split").orderBy(DATE).rowsBetween(0, bus_days - 1)
    vals = F.collect_list(F.struct(F.col("bus_m").alias("b"), F.col("rail_m").alias("r"))).over(full)
    return split_days.select(
        "route", "split", F.col(DATE).alias("start_date"),
        F.count(F.lit(1)).over(full).alias("_rows"),
        F.count("rail_m").over(full).alias("_rails"),
        F.count("bus_m").over(head).alias("_buses"),
        vals.alias("_vals"),
    ).where(
        (F.col("_rows") == length + horizon) & (F.col("_rails") == length + horizon) & (F.col("_buses") == bus_days)
    )


def multi_step_window_rows(split_days: DataFrame, length: int = WINDOW_LENGTH, horizon: int = HORIZON) -> DataFrame:
    """Windows of [bus_m, rail_m] for ``length`` days and the next ``horizon`` days of rail as targets."""
    f = _multi_frames(split_days, length, horizon, length)
    return f.select(
        "route", "split", "start_date",
        F.transform(F.slice("_vals", 1, length), lambda s: F.array(s["b"], s["r"])).alias("inputs"),
        F.transform(F.slice("_vals", length + 1, horizon), lambda s: s["r"]).alias("targets"),
    )


def multi_step_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """56-day bus and rail windows with the following 14 days of rail as targets."""
    return multi_step_window_rows(_split_days(spark, data_dir))


def seq2seq_window_rows(split_days: DataFrame, length: int = WINDOW_LENGTH, horizon: int = HORIZON) -> DataFrame:
    """Sequence-to-sequence samples: input day j carries rail of days j+1..j+horizon as its targets."""
    f = _multi_frames(split_days, length, horizon, length + horizon)
    rails = F.transform("_vals", lambda s: s["r"])
    return f.select(
        "route", "split", "start_date",
        F.transform(F.slice("_vals", 1, length), lambda s: F.array(s["b"], s["r"])).alias("inputs"),
        F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda j: F.slice(rails, j + 2, horizon)).alias("targets"),
    )


def seq2seq_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """56 input days, each with the next 14 days of rail as its own target list."""
    return seq2seq_window_rows(_split_days(spark, data_dir))


# ---------------------------------------------------------------- given linear models
# Default one-step model: the value seven days before the target (input 50 of 56).
SEASONAL_NAIVE_WEIGHTS = [0.0] * 49 + [1.0] + [0.0] * 6


def recursive_forecast_rows(windows: DataFrame, weights: Sequence[float], bias: float, steps: int = HORIZON) -> DataFrame:
    """Feed a linear one-step model its own predictions for ``steps`` steps, per window."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    n = len(weights)

    def predict(win):
        return F.lit(float(bias)) + F.aggregate(F.zip_with(win, w, lambda x, c: x * c), F.lit(0.0), lambda a, b: a + b)

    init = F.struct(F.col("inputs").alias("win"), F.array().cast("array<double>").alias("preds"))

    def step(acc, _i):
        p = predict(acc["win"])
        return F.struct(
            F.concat(F.slice(acc["win"], 2, n - 1), F.array(p)).alias("win"),
            F.concat(acc["preds"], F.array(p)).alias("preds"),
        )

    out = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)
    return windows.select("route", "start_date", out["preds"].alias("forecast"))


def recursive_forecast(spark: SparkSession, data_dir: str, weights: Sequence[float] | None = None, bias: float = 0.0) -> DataFrame:
    """14-day forecasts for every valid window, feeding a given linear model its own output."""
    windows = supervised_windows(spark, data_dir).where(F.col("split") == "valid")
    return recursive_forecast_rows(windows, weights or SEASONAL_NAIVE_WEIGHTS, bias)


def horizon_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the recursive forecasts for each step ahead, over all routes and origins."""
    fc = recursive_forecast(spark, data_dir)
    steps = fc.select(
        "route",
        F.posexplode("forecast").alias("_i", "forecast_h"),
        F.col("start_date"),
    ).select(
        "route",
        (F.col("_i") + 1).alias("horizon"),
        F.date_add("start_date", F.col("_i") + 1 + WINDOW_LENGTH - 1).alias(DATE),
        "forecast_h",
    )
    actual = ridership_time_split(spark, data_dir).select("route", DATE, F.col("rail_m").alias("actual"))
    j = steps.join(actual, ["route", DATE]).where(F.col("actual").isNotNull())
    return j.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("forecast_h") - F.col("actual"))).alias("mae")
    )


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step forecasts next to actual rail by route and date, dates of either side kept."""
    fc = recursive_forecast(spark, data_dir).select(
        "route", F.date_add("start_date", WINDOW_LENGTH).alias(DATE), F.col("forecast")[0].alias("forecast")
    )
    actual = ridership_time_split(spark, data_dir).select("route", DATE, F.col("rail_m").alias("actual"))
    j = fc.join(actual, ["route", DATE], "full")
    return j.select("route", DATE, "forecast", "actual", (F.col("actual") - F.col("forecast")).alias("error"))


# Default causal kernel, stride and dilation of the filter query.
CAUSAL_KERNEL = [0.25, 0.25, 0.5]


def causal_filter_rows(series: DataFrame, value_col: str, kernel: Sequence[float], stride: int = 1, dilation: int = 1) -> DataFrame:
    """out(t) = sum_j w_j * y(t - (K-1-j) * dilation), zero before the start, NULL if a used value is NULL."""
    k = len(kernel)
    w = Window.partitionBy("route").orderBy(DATE)
    y = F.col(value_col).cast("double")
    terms = [F.lit(float(kernel[j])) * (F.lag(y, (k - 1 - j) * dilation, 0.0).over(w) if (k - 1 - j) else y) for j in range(k)]
    out = series.select("route", DATE, (F.row_number().over(w) - 1).alias("_t"), sum(terms[1:], terms[0]).alias("out"))
    return out.where(F.col("_t") % stride == 0).drop("_t")


def causal_filter(spark: SparkSession, data_dir: str, kernel: Sequence[float] | None = None, stride: int = 1, dilation: int = 1) -> DataFrame:
    """A causal convolution of each route's daily rail series, the past padded with zeros."""
    return causal_filter_rows(clean_series(spark, data_dir), "rail", kernel or CAUSAL_KERNEL, stride, dilation)


CAUSAL_FILTER_SQL = _with_clean("""
, t AS (SELECT route, service_date, CAST(rail AS DOUBLE) AS y, row_number() OVER (PARTITION BY route ORDER BY service_date) - 1 AS t FROM clean)
SELECT a.route, a.service_date,
  0.25 * (CASE WHEN a.t < 2 THEN 0.0 ELSE c2.y END) + 0.25 * (CASE WHEN a.t < 1 THEN 0.0 ELSE c1.y END) + 0.5 * a.y AS out
FROM t a LEFT JOIN t c1 ON c1.route = a.route AND c1.t = a.t - 1 LEFT JOIN t c2 ON c2.route = a.route AND c2.t = a.t - 2
""")
