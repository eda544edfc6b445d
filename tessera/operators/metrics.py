"""Evaluation metrics as additive aggregate expressions.

Every metric is a set of sums and counts plus a final formula, so it runs as a partial
(map-side) and final aggregate, and the same expressions serve batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-7


def usable(col: str | Column) -> Column:
    """True when a score is neither NULL nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def huber(err: Column, threshold: float = 1.0) -> Column:
    """Huber loss of an error: e^2/2 inside the threshold, linear outside."""
    a = F.abs(err)
    t = F.lit(float(threshold))
    return F.when(a < t, err * err / 2.0).otherwise(t * a - t * t / 2.0)


def clip_prob(p: Column) -> Column:
    """Clip a probability to [1e-7, 1 - 1e-7] before taking logs."""
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))


def binary_log_loss(y: Column, p: Column) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)) with p clipped."""
    q = clip_prob(p)
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def precision_parts(y_true: Column, y_pred: Column, threshold: float = 0.5) -> tuple[Column, Column]:
    """Aggregates (tp, fp) for scores above ``threshold`` counted positive."""
    pos = y_pred > F.lit(threshold)
    return F.count(F.when(pos & (y_true == 1), 1)), F.count(F.when(pos & (y_true != 1), 1))


def precision_from(tp: Column, fp: Column) -> Column:
    """tp / (tp + fp), 0.0 when nothing is predicted positive."""
    return F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))


def argmax_first(arr: Column) -> Column:
    """Index (from 0) of the first largest element."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


# -------------------------------------------------------------- activations
def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def softplus(z: Column) -> Column:
    """ln(1 + e^z) without overflow."""
    return F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0))


SELU_SCALE = 1.0507009873554805
SELU_ALPHA = 1.6732632423543772


def activations(z: Column) -> dict[str, Column]:
    """The common activation functions of one score."""
    return {
        "sigmoid": sigmoid(z),
        "tanh": F.tanh(z),
        "relu": F.greatest(z, F.lit(0.0)),
        "leaky": F.when(z >= 0, z).otherwise(F.lit(0.01) * z),
        "elu": F.when(z >= 0, z).otherwise(F.expm1(z)),
        "selu": F.lit(SELU_SCALE) * F.when(z > 0, z).otherwise(F.lit(SELU_ALPHA) * F.expm1(z)),
        "swish": z * sigmoid(z),
        "gelu": z * sigmoid(F.lit(1.702) * z),
        "softplus": softplus(z),
        "mish": z * F.tanh(softplus(z)),
    }
