import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.models.random_features import PENALTIES, fit_outputs
from tessera.plans.housing_models import housing_linear_fit, housing_two_output_fit


def test_curved_outputs_and_missing_targets(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3000, 3))
    y = np.abs(x[:, 0]) + 0.5 * x[:, 1]
    split = np.where(np.arange(3000) % 5 == 0, "valid", np.where(np.arange(3000) % 5 == 1, "test", "train"))
    rows = spark.createDataFrame([(str(s), v.tolist(), float(t)) for s, v, t in zip(split, x, y)], "split string, x array<double>, y double").repartition(4)
    targets = {"all": F.col("y"), "high": F.when(F.col("y") > 1, F.col("y") * 2)}
    model = fit_outputs(rows, "x", {"a": [0, 1, 2], "b": [1, 2]}, targets, "split", 40, 3)
    test = split == "test"
    hidden = model.hidden(x[test])
    assert np.mean((hidden @ model.weights["a_all"] - y[test]) ** 2) < 0.02 < np.var(y) / 10
    assert np.mean((hidden @ model.weights["b_all"] - y[test]) ** 2) > 0.2  # it cannot see the first input
    assert not model.weights["b_all"][[1, *range(4, 44)]].any()
    high = test & (y > 1)
    # The same weights as least squares on the rows that have the target.
    train = (split == "train") & (y > 1)
    z = model.hidden(x[train])[:, : 4 + 40]
    penalized = np.arange(44) > 3
    fits = []
    for p in PENALTIES:
        ridge = np.diag(np.where(penalized, p * (z**2).sum(axis=0)[penalized].mean() + 1e-12, 0))
        fits.append(np.linalg.lstsq(z.T @ z + ridge, z.T @ (2 * y[train]), rcond=None)[0])
    guess, weights = model.hidden(x[high])[:, :44], model.weights["a_high"][:44]
    assert min(np.abs(guess @ w - guess @ weights).max() for w in fits) < 1e-5


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_house_values_with_two_outputs(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    rows = {(r["split"], r["target"]): r for r in housing_two_output_fit(spark, folder).collect()}
    linear = {r["split"]: r for r in housing_linear_fit(spark, folder).collect()}
    assert set(rows) == {(s, t) for s in ("valid", "test") for t in ("plain", "log")}
    for (split, _), r in rows.items():
        assert r["n_rows"] == linear[split]["n_rows"] and abs(r["linear_mse"] - linear[split]["mse"]) < 1e-9
        assert abs(r["loss"] - 0.9 * r["main_mse"] - 0.1 * r["aux_mse"]) < 1e-12
    test = rows["test", "plain"]
    assert test["main_mse"] <= 1.05 * test["linear_mse"] and test["aux_mse"] < linear["test"]["baseline_mse"]
