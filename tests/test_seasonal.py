import numpy as np
import pytest

from tessera.models.seasonal import fit_seasonal
from tessera.plans.ridership_models import ridership_seasonal_forecast, seasonal_forecast


def series(phi, theta, n, seed, gaps=0.0):
    rng = np.random.default_rng(seed)
    e = rng.standard_normal(n + 107)
    z = np.zeros(n + 107)
    for t in range(7, n + 107):
        z[t] = phi * z[t - 1] + e[t] + theta * e[t - 7]
    y = rng.uniform(50, 90, 7).tolist()
    for t in range(7, n):
        y.append(y[t - 7] + z[t + 100])
    y = np.array(y)
    y[rng.random(n) < gaps] = np.nan
    return y


def joint(phi, theta, n):
    """Covariance of a whole series whose first week has a huge variance, from its moving average form."""
    psi = np.array([phi**j + (theta * phi ** (j - 7) if j >= 7 else 0) for j in range(3000)])
    gamma = np.array([psi[: 3000 - h] @ psi[h:] for h in range(n)])
    z = gamma[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    build = np.zeros((n, n))
    for t in range(n):
        build[t, t % 7 : t + 1 : 7] = 1
    z[:7], z[:, :7] = 0, 0
    z[range(7), range(7)] = 1e7
    return build @ z @ build.T


@pytest.mark.parametrize("phi, theta, gaps", [(0.6, -0.5, 0.1), (-0.3, 0.4, 0.0), (0.2, -0.9, 0.2)])
def test_planted_parameters_and_expected_values(phi, theta, gaps):
    y = series(phi, theta, 420, 2, gaps)
    fit = fit_seasonal(y, 14)
    assert abs(fit.phi - phi) < 0.15 and abs(fit.theta - theta) < 0.15
    # The forecast is the expected value given all known days.
    known = np.flatnonzero(~np.isnan(y))
    cov = joint(fit.phi, fit.theta, 434)
    centre = np.nanmean(y)
    expected = centre + cov[420:, known] @ np.linalg.solve(cov[np.ix_(known, known)], y[known] - centre)
    assert np.allclose(fit.forecast, expected, atol=0.01)


def test_no_other_parameters_are_likelier():
    y = series(0.5, -0.7, 150, 4, 0.15)
    known = np.flatnonzero(~np.isnan(y))
    centred = y[known] - np.nanmean(y)

    def likelihood(phi, theta):
        cov = joint(phi, theta, 150)[np.ix_(known, known)]
        n = len(known) - 7
        return -0.5 * (n * np.log(centred @ np.linalg.solve(cov, centred) / n) + np.linalg.slogdet(cov)[1])

    fit = fit_seasonal(y, 1)
    best = likelihood(fit.phi, fit.theta)
    assert all(likelihood(p, t) < best + 0.01 for p in np.linspace(-0.95, 0.95, 9) for t in np.linspace(-1, 1, 9))


def test_series_without_information():
    week = np.arange(7.0)
    fit = fit_seasonal(np.where(np.tile(week, 5) == 3, np.nan, np.tile(week, 5)), 9)
    assert fit.phi is None and fit.theta is None
    assert fit.forecast[:3].tolist() == [0, 1, 2] and np.isnan(fit.forecast[3]) and fit.forecast[7:].tolist() == [0, 1]
    assert np.isnan(fit_seasonal(np.full(20, np.nan), 3).forecast).all() and len(fit_seasonal(np.empty(0), 3).forecast) == 3


def test_every_route_gets_two_weeks(spark, tiny):
    rows = ridership_seasonal_forecast(spark, tiny).toPandas()
    assert (rows.groupby(["route", "measure"]).size() == 14).all() and set(rows["measure"]) == {"bus", "rail"}
    known = rows.dropna(subset=["forecast", "actual"])
    assert len(known) and known["phi"].between(-1, 1).all()
    assert (known["forecast"] - known["actual"]).abs().mean() < known["actual"].mean() / 4


def test_fits_spread_over_all_tasks(spark):
    days = spark.sql("SELECT 'r' || id % 3 AS route, date_add(DATE'2019-01-01', CAST(id DIV 3 AS INT)) AS service_date, id AS bus, id AS rail FROM range(60)")
    wide = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert seasonal_forecast(days, "2019-01-01", "2019-01-20").rdd.getNumPartitions() == wide > 1
