"""A weekly seasonal model of a daily series with missing days, fitted by exact maximum likelihood.

    y[t] = y[t-7] + z[t],   z[t] = phi z[t-1] + e[t] + theta e[t-7]

The first week may be anything, so only differences between known values of one weekday
carry information.  Each is a sum of z over the weeks between the two, and together they are
normal with a covariance that follows from phi and theta.  A missing day just makes one sum longer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SEASON = 7
EDGE = 0.9999  # phi stays inside (-1, 1), where z is stationary


class SeasonalFit(NamedTuple):
    phi: float | None
    theta: float | None
    log_likelihood: float | None  # up to a constant, at the best variance
    forecast: np.ndarray


def _covariance(phi: float, theta: float, lags: np.ndarray) -> np.ndarray:
    """Covariances of z at ``lags`` for innovations of variance 1."""
    plain = lambda h: phi ** np.abs(h) / (1 - phi**2)
    return (1 + theta**2) * plain(lags) + theta * (plain(lags - SEASON) + plain(lags + SEASON))


def _differences(values: np.ndarray, upto: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Differences of successive known values of each weekday and the days whose z they add up.

    Also the last known value of each of the days from the end of ``values`` to ``upto``, with
    the days between the two; a weekday that was never known has no last value.
    """
    last = {}
    sums, found = [], []
    for day in range(upto):
        before = last.get(day % SEASON)
        if day < len(values) and np.isnan(values[day]):
            continue
        if before is not None or day >= len(values):
            row = np.zeros(upto)
            if before is not None:
                row[before + SEASON : day + 1 : SEASON] = 1
            sums.append(row)
            found.append(np.nan if before is None else values[before] if day >= len(values) else values[day] - values[before])
        if day < len(values):
            last[day % SEASON] = day
    ahead = upto - len(values)
    return np.array(sums).reshape(-1, upto), np.array(found[: len(found) - ahead]), np.array(found[len(found) - ahead :])


class _Likelihood:
    def __init__(self, sums: np.ndarray, differences: np.ndarray):
        self.differences = differences
        self.tried = {}  # the search comes back to most points
        row, day = np.nonzero(sums)  # every difference adds up one day or more
        self.first = np.searchsorted(row, np.arange(len(sums)))
        self.lags = np.abs(np.subtract.outer(day, day))

    def covariance(self, phi: float, theta: float) -> np.ndarray:
        days = _covariance(phi, theta, np.arange(self.lags.max() + 1))[self.lags]
        return np.add.reduceat(np.add.reduceat(days, self.first, axis=0), self.first, axis=1)

    def __call__(self, phi: float, thetas: np.ndarray) -> list[tuple[float, float, float]]:
        """(log likelihood, phi, theta) for each of ``thetas``."""
        new = [theta for theta in thetas if (round(phi, 12), round(theta, 12)) not in self.tried]
        if new:
            self.tried |= {(round(phi, 12), round(at[2], 12)): at for at in self._at(phi, new)}
        return [self.tried[round(phi, 12), round(theta, 12)] for theta in thetas]

    def _at(self, phi: float, thetas: list[float]) -> list[tuple[float, float, float]]:
        """The same without a look at earlier points.

        Every covariance at this phi is a mix of those at theta 0 and 1.  The differences join it as
        one more row, which the root then holds solved; the large last entry just keeps the root real.
        """
        n = len(self.differences)
        plain, one = self.covariance(phi, 0.0), self.covariance(phi, 1.0)
        whole = np.zeros((n + 1, n + 1))
        whole[n, :n], whole[n, n] = self.differences, 1e300
        found = []
        for theta in thetas:
            whole[:n, :n] = (1 - theta) ** 2 * plain + theta * one
            try:
                root = np.linalg.cholesky(whole)
            except np.linalg.LinAlgError:
                found.append((-np.inf, phi, theta))
                continue
            spread = root[n, :n]
            found.append((-0.5 * n * np.log(spread @ spread / n) - np.log(np.diag(root)[:n]).sum(), phi, theta))
        return found


def fit_seasonal(values: np.ndarray, ahead: int) -> SeasonalFit:
    """Fit phi and theta to ``values`` (NaN where missing) and forecast the ``ahead`` days that follow.

    If all known values of every weekday are equal, no maximum exists: phi and theta are None
    and a forecast is its weekday's last known value.  It is NaN for a weekday never known.
    """
    values = np.asarray(values, dtype=float)
    sums, differences, last = _differences(values, len(values) + ahead)
    size = np.abs(differences).max(initial=0.0)
    if size == 0:
        return SeasonalFit(None, None, None, last)
    known = len(differences)
    likelihood = _Likelihood(sums[:known, SEASON:], differences / size)
    # A coarse look at the whole square, then ever finer ones around the best points.
    marks = np.sin(np.linspace(-1, 1, 13) * np.pi / 2)
    found = sorted((at for p in marks for at in likelihood(p * EDGE, marks)), reverse=True)
    best = found[0]
    for start in found[:3]:
        step, here = 0.15, start
        while step > 1e-5:
            thetas = np.clip(here[2] + step * np.array([-1, 0, 1]), -1, 1)
            tried = max(at for p in np.clip(here[1] + step * np.array([-1, 0, 1]), -EDGE, EDGE) for at in likelihood(p, thetas))
            here, step = (tried, step) if tried[0] > here[0] + 1e-9 else (here, step / 3)
        best = max(best, here)
    top, phi, theta = best
    days = np.arange(sums.shape[1] - SEASON)
    covariance = sums[:, SEASON:] @ _covariance(phi, theta, np.subtract.outer(days, days)) @ sums[:, SEASON:].T
    expected = covariance[known:, :known] @ np.linalg.solve(covariance[:known, :known], differences)
    return SeasonalFit(float(phi), float(theta), float(top), last + expected)
