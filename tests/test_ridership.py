import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import ridership as R
from tests.oracle import assert_same

ORACLE_CASES = [
    (R.clean_series, R.RIDERSHIP_CLEAN_SQL),
    (R.ridership_naive_forecast, R.RIDERSHIP_NAIVE_FORECAST_SQL),
    (R.ridership_seasonal_diff, R.RIDERSHIP_SEASONAL_DIFF_SQL),
    (R.ridership_monthly_mean, R.RIDERSHIP_MONTHLY_MEAN_SQL),
    (R.ridership_autocorrelation, R.RIDERSHIP_AUTOCORRELATION_SQL),
    (R.ridership_time_split, R.RIDERSHIP_TIME_SPLIT_SQL),
    (R.ridership_future_day_type, R.RIDERSHIP_FUTURE_DAY_TYPE_SQL),
    (R.date_reformat, R.DATE_REFORMAT_SQL),
    (R.supervised_windows, R.SUPERVISED_WINDOWS_SQL),
    (R.causal_filter, R.CAUSAL_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_same(job(spark, d), d, sql)


def _series(spark, rows):
    schema = "route string, service_date date, day_type string, bus bigint, rail bigint, total bigint, loaded_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_resolve_latest_and_fill(spark):
    t = dt.datetime(2020, 1, 1, 6)
    d = dt.date(2019, 1, 1)
    rows = [
        ("A", d, "WEEKDAY", 10, 5, 15, t),
        ("A", d, "WEEKDAY", 10, 5, 15, t),  # exact repeat
        ("A", d, "WEEKDAY", 12, 5, 17, t + dt.timedelta(days=3)),  # later correction wins
        ("A", d + dt.timedelta(days=3), "WEEKDAY", None, 1, None, t),
        ("A", d + dt.timedelta(days=3), "WEEKDAY", 4, 1, 5, t),  # tie on time: larger bus wins over NULL
    ]
    out = {r["service_date"]: r for r in R.clean_ridership(_series(spark, rows)).collect()}
    assert len(out) == 4
    assert out[d]["bus"] == 12
    assert out[d + dt.timedelta(days=1)]["present"] is False
    assert out[d + dt.timedelta(days=3)]["bus"] == 4


def test_naive_forecast_null_and_zero(spark):
    t = dt.datetime(2020, 1, 1)
    base = dt.date(2019, 3, 1)
    rows = [("B", base - dt.timedelta(days=7), "WEEKDAY", 10, 0, 10, t), ("B", base, "WEEKDAY", 0, 5, 5, t)]
    clean = R.clean_ridership(_series(spark, rows))
    r = R.naive_forecast_errors(clean, "2019-03-01", "2019-05-31").collect()[0]
    assert r["n_bus"] == 1 and r["mae_bus"] == 10.0 and r["mape_bus"] is None
    assert r["mape_rail"] == 1.0


def test_windows_never_cross_split(spark, sf001):
    w = R.supervised_windows(spark, sf001)
    days = R.ridership_time_split(spark, sf001)
    ends = w.select("route", "split", F.date_add("start_date", 56).alias("service_date"))
    bad = ends.join(days.select("route", "service_date", F.col("split").alias("s2")), ["route", "service_date"], "left")
    assert bad.where("s2 IS NULL OR s2 <> split").count() == 0


def test_seq2seq_targets_shift(spark, sf001):
    r = R.seq2seq_windows(spark, sf001).orderBy("route", "start_date").first()
    rails = [p[1] for p in r["inputs"]]
    assert r["targets"][0][:13] == rails[1:14]
    assert len(r["targets"]) == 56 and all(len(t) == 14 for t in r["targets"])


def test_recursive_forecast_naive_weights(spark):
    rows = [("A", dt.date(2019, 1, 1), [float(i) for i in range(56)])]
    w = spark.createDataFrame(rows, "route string, start_date date, inputs array<double>")
    fc = R.recursive_forecast_rows(w, R.SEASONAL_NAIVE_WEIGHTS, 0.0).first()["forecast"]
    assert fc[:7] == [49.0, 50.0, 51.0, 52.0, 53.0, 54.0, 55.0]
    assert fc[7:14] == fc[:7]


def test_pacf_first_lag_equals_acf(spark, sf001):
    acf = R.ridership_autocorrelation(spark, sf001).where("lag = 1").collect()
    pacf = {r["route"]: r["pacf"] for r in R.ridership_partial_autocorrelation(spark, sf001).where("lag = 1").collect()}
    for r in acf:
        assert abs(r["acf"] - pacf[r["route"]]) < 1e-9


def test_models_beat_naive(spark, sf001):
    from tessera.plans import ridership_models as RM

    w = {r["split"]: r for r in RM.ridership_window_model(spark, sf001).collect()}
    assert w["valid"]["mae_riders"] < w["valid"]["naive_mae_riders"]
    m = RM.ridership_multistep_model(spark, sf001).collect()
    assert sum(r["mae_riders"] for r in m) < sum(r["naive_mae_riders"] for r in m)


def test_one_model_of_bus_and_rail_beats_naive(spark, sf001, odd):
    from tessera.plans import ridership_models as RM

    found = {(r["split"], r["measure"]): r for r in RM.ridership_multitask_model(spark, sf001).collect()}
    assert set(found) == {(s, m) for s in ("train", "valid") for m in ("bus", "rail")}
    for measure in ("bus", "rail"):
        r = found["valid", measure]
        assert r["n_windows"] > 0 and r["mae_riders"] < r["naive_mae_riders"]
    assert RM.ridership_multitask_model(spark, odd).count() == 4


def test_sarima_recovers_planted_process():
    import numpy as np

    from tessera.plans.ridership_models import sarima_one_step

    rng = np.random.default_rng(0)
    n, phi, theta = 800, 0.6, -0.5
    e = rng.normal(size=n)
    z = np.zeros(n)
    for t in range(8, n):
        z[t] = phi * z[t - 1] + e[t] + theta * e[t - 7]
    y = np.zeros(n)
    for t in range(n):
        y[t] = (y[t - 7] if t >= 7 else 100.0) + z[t]
    f = sarima_one_step(y)
    expect = y[n - 7] + phi * z[-1] + theta * e[n - 7]
    assert abs(f - expect) < 0.5


def test_backtest_moves_no_copies_of_a_route(spark, tiny):
    from tessera.plans.ridership_models import ridership_sarima_backtest

    assert "BroadcastNestedLoopJoin" not in ridership_sarima_backtest(spark, tiny)._jdf.queryExecution().toString()
