"""Least-squares regression on array features, with its fitted state kept small and explicit.

The fit runs as MLlib's normal-equation solver (one distributed pass that builds the
Gram matrix); the result is a handful of coefficients, so scoring is a column
expression that runs inside code generation in batch and streaming plans alike.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.operators import encoders as E
from tessera.operators.metrics import huber
from tessera.tables import read_newest, write_version

STATE = StructType([StructField("state", StringType())])


@dataclass
class LinearModel:
    """Standardization moments plus linear coefficients over the standardized features."""

    means: list[float]
    stds: list[float]
    coefficients: list[float]
    intercept: float
    extra: dict = field(default_factory=dict)

    def standardized(self, features: Column | str) -> Column:
        return E.standardize_array(features, self.means, self.stds)

    def predict(self, features: Column | str) -> Column:
        x = self.standardized(features)
        w = F.array(*[F.lit(float(c)) for c in self.coefficients])
        dot = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return F.lit(float(self.intercept)) + dot

    def save(self, spark: SparkSession, path: str) -> None:
        """Persist moments and coefficients as the newest one-row JSON table under ``path``."""
        state = {"means": self.means, "stds": self.stds, "coefficients": self.coefficients, "intercept": self.intercept, "extra": self.extra}
        write_version(spark.createDataFrame([(json.dumps(state),)], STATE).coalesce(1), os.path.join(path, "linear_model"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        state = json.loads(read_newest(spark, os.path.join(path, "linear_model"), STATE).first()[0])
        return cls(state["means"], state["stds"], state["coefficients"], state["intercept"], state.get("extra", {}))


def fit_linear(train: DataFrame, features: str, label: str, reg_param: float = 0.0, elastic_net: float = 0.0, weight_col: str | None = None) -> LinearModel:
    """Standardize with population moments fitted on ``train``, then least squares (optionally penalised)."""
    means, stds = E.moments_lists(E.fit_moments(train, features))
    x = train.select(array_to_vector(E.standardize_array(features, means, stds)).alias("x"), F.col(label).alias("y"),
                     *([F.col(weight_col).alias("w")] if weight_col else []))
    lr = LinearRegression(featuresCol="x", labelCol="y", regParam=reg_param, elasticNetParam=elastic_net,
                          solver="normal" if elastic_net == 0 else "auto", standardization=False)
    if weight_col:
        lr = lr.setWeightCol("w")
    m = lr.fit(x)
    return LinearModel(means, stds, [float(c) for c in m.coefficients], float(m.intercept))


def fit_huber(train: DataFrame, features: str, label: str, start: LinearModel, delta: float = 1.0, tolerance: float = 1e-12) -> LinearModel:
    """The linear model with the least mean Huber loss on ``train``, found by Newton steps from ``start``.

    Errors within ``delta`` count squared, larger ones linearly.  A step is one distributed
    pass that sums the gradient and the Gram matrix of the small errors; a step that doesn't
    lower the loss is halved.
    """
    width = len(start.coefficients) + 1
    x = F.concat(F.array(F.lit(1.0)), start.standardized(features))
    rows = train.select(*[x[i].alias(f"x{i}") for i in range(width)], F.col(label).alias("y")).persist()
    pairs = [(i, j) for i in range(width) for j in range(i, width)]

    def measured(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss, its downhill gradient and its curvature."""
        error = F.col("y") - sum(F.col(f"x{i}") * float(w) for i, w in enumerate(weights))
        pull = F.greatest(F.lit(-delta), F.least(F.lit(delta), F.col("error")))
        small = F.when(F.abs("error") < delta, 1.0).otherwise(0.0)
        found = rows.withColumn("error", error).agg(
            F.avg(huber(F.col("error"), delta)), *[F.avg(pull * F.col(f"x{i}")) for i in range(width)],
            *[F.avg(small * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs],
        ).first()
        gram = np.zeros((width, width))
        for (i, j), value in zip(pairs, found[1 + width :]):
            gram[i, j] = gram[j, i] = value
        return found[0], np.array(found[1 : 1 + width]), gram

    weights = np.array([start.intercept, *start.coefficients])
    loss, gradient, gram = measured(weights)
    step = np.linalg.lstsq(gram, gradient)[0]
    while np.abs(step).max() > tolerance:
        tried = measured(weights + step)
        if tried[0] < loss:
            weights = weights + step
            loss, gradient, gram = tried
            step = np.linalg.lstsq(gram, gradient)[0]
        else:
            step = step / 2
    rows.unpersist()
    return LinearModel(start.means, start.stds, [float(w) for w in weights[1:]], float(weights[0]))
