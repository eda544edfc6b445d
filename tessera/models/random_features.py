"""Nonlinear regression with several outputs on random hidden units.

The hidden layer is drawn, not trained: each unit is a rectified random direction of some
inputs.  What is left is least squares, so one pass that sums products of all units and
targets is enough to fit every output, to choose its penalty on held-out rows, and to leave
out rows whose target is missing.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REACH = 4.0  # hidden units see standardized inputs up to this size, so that outliers don't rule them
PENALTIES = 10.0 ** np.arange(-6, 7)  # shares of the units' mean square; the last ones leave little but the inputs themselves


@dataclass
class OutputModel:
    """Hidden units, and for each output its weights and the range of the values it was fitted to."""

    directions: np.ndarray
    offsets: np.ndarray
    weights: dict[str, np.ndarray]
    limits: dict[str, tuple[float, float]]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        """A constant, the inputs themselves and the units."""
        near = np.clip(x, -REACH, REACH)
        return np.hstack([np.ones((len(x), 1)), x, np.maximum(near @ self.directions + self.offsets, 0)])

    def predict(self, features: str) -> Column:
        """A struct with a field for each output; predictions stay within the values that were fitted."""
        names = list(self.weights)

        @F.pandas_udf(", ".join(f"{name} double" for name in names))
        def run(x: pd.Series) -> pd.DataFrame:
            hidden = self.hidden(np.array(x.tolist()).reshape(len(x), -1))
            return pd.DataFrame({name: np.clip(hidden @ self.weights[name], *self.limits[name]) for name in names})

        return run(features)


def _solve(gram: np.ndarray, moments: np.ndarray, penalized: np.ndarray, penalty: float) -> np.ndarray:
    ridge = np.diag(np.where(penalized, penalty * np.diag(gram)[penalized].mean() + 1e-12, 0.0))
    return np.linalg.lstsq(gram + ridge, moments, rcond=None)[0]


def fit_outputs(
    rows: DataFrame, features: str, inputs: Mapping[str, Sequence[int]], targets: Mapping[str, Column], split: str, units: int, seed: int
) -> OutputModel:
    """Fit an output for each of ``inputs`` (places in the array ``features``) and ``targets``, named input_target.

    Rows of split "train" are fitted and those of "valid" choose the penalty; a null target
    leaves its row out.  Each task sends one matrix for each split and pattern of missing targets.
    """
    width = len(rows.select(features).first()[0])
    random = np.random.default_rng(seed)
    directions = np.zeros((width, units * len(inputs)))
    used = {}
    for i, (name, places) in enumerate(inputs.items()):
        own = slice(units * i, units * (i + 1))
        directions[np.ix_(places, range(own.start, own.stop))] = random.standard_normal((len(places), units)) / np.sqrt(len(places))
        used[name] = np.concatenate([[0], np.array(places) + 1, np.arange(own.start, own.stop) + width + 1])
    model = OutputModel(directions, random.uniform(-1, 1, directions.shape[1]), {}, {})
    size = 1 + width + directions.shape[1] + len(targets)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            goals = np.array([np.array(g, dtype=float) for g in batch["goals"]]).reshape(len(batch), -1)
            pattern = (~np.isnan(goals)) @ (1 << np.arange(goals.shape[1]))
            for part, known in set(zip(batch["part"], pattern)):
                at = np.flatnonzero((batch["part"] == part) & (pattern == known))
                z = np.hstack([model.hidden(np.stack(batch["x"].iloc[at])), np.nan_to_num(goals[at])])
                sums[part, known] = sums.get((part, known), 0) + z.T @ z
        for (part, known), total in sums.items():
            yield pd.DataFrame({"part": part, "known": int(known), "i": range(size), "sums": list(total)})

    goals = F.array(*[t.cast("double") for t in targets.values()])
    sent = rows.where(F.col(split).isin("train", "valid")).select(F.col(split).alias("part"), F.col(features).alias("x"), goals.alias("goals"))
    sent = sent.mapInPandas(products, "part string, known int, i int, sums array<double>").select("part", "known", "i", F.posexplode("sums").alias("j", "s"))
    total: dict[tuple[str, int], np.ndarray] = {}
    for part, known, i, j, s in sent.groupBy("part", "known", "i", "j").agg(F.sum("s")).toPandas().itertuples(index=False):
        total.setdefault((part, known), np.zeros((size, size)))[i, j] = s

    ranges = rows.where(F.col(split) == "train").agg(*[f(t).alias(f"{n}{k}") for n, t in targets.items() for k, f in enumerate((F.min, F.max))]).first()
    for t, target in enumerate(targets):
        at = size - len(targets) + t
        train, valid = (sum((m for (p, known), m in total.items() if p == part and known >> t & 1), np.zeros((size, size))) for part in ("train", "valid"))
        for name, columns in used.items():
            gram, moments = train[np.ix_(columns, columns)], train[columns, at]
            penalized = columns > width

            tried = [_solve(gram, moments, penalized, p) for p in PENALTIES]
            errors = [w @ valid[np.ix_(columns, columns)] @ w - 2 * w @ valid[columns, at] + valid[at, at] for w in tried]
            # The strongest penalty within one standard error of the best: few held-out rows can't tell more.
            enough = min(errors) * (1 + np.sqrt(2 / max(valid[0, 0], 1)))
            weights = np.zeros(size - len(targets))
            weights[columns] = [w for w, e in zip(tried, errors) if e <= enough][-1]
            model.weights[f"{name}_{target}"] = weights
            model.limits[f"{name}_{target}"] = (ranges[f"{target}0"], ranges[f"{target}1"])
    return model
