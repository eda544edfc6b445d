"""Model evaluation over scored predictions.

Input table ``predictions(pred_id, model_id, task, sample_id, epoch, draw, y_true, y_pred,
probs, weight, scored_at, arrived_at)``; re-delivered rows are identical and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics as M
from tessera.session import read_table


def distinct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions with exact re-deliveries removed."""
    return read_table(spark, data_dir, "predictions").distinct()


def _counted(df: DataFrame, task: str | None = None, draw0: bool = True) -> DataFrame:
    if task:
        df = df.where(F.col("task") == task)
    if draw0:
        df = df.where(F.col("draw") == 0)
    return df.where(M.usable("y_pred"))


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and MAPE (a fraction, zero targets skipped) per regression model.

    A model without a usable prediction has ``n`` 0 and null errors.
    """
    d = distinct_predictions(spark, data_dir).where((F.col("task") == "regression") & (F.col("draw") == 0))
    e = F.when(M.usable("y_pred"), F.col("y_true") - F.col("y_pred"))
    out = d.groupBy("model_id").agg(
        F.count(e).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(F.when(F.col("y_true") != 0, F.abs(e / F.col("y_true")))).alias("mape"),
    )
    return out.select("model_id", "n", "mae", "mse", F.sqrt("mse").alias("rmse"), "mape")


_DISTINCT = "(SELECT DISTINCT * FROM predictions)"
_REG_ROWS = f"(SELECT * FROM {_DISTINCT} WHERE task = 'regression' AND draw = 0 AND y_pred IS NOT NULL AND NOT isnan(y_pred))"

REGRESSION_ERRORS_SQL = f"""
SELECT model_id, count(e) AS n, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
  avg(CASE WHEN y_true <> 0 THEN abs(e / y_true) END) AS mape
FROM (SELECT *, CASE WHEN NOT isnan(y_pred) THEN y_true - y_pred END AS e FROM {_DISTINCT} WHERE task = 'regression' AND draw = 0)
GROUP BY model_id
"""


def huber_loss(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """Mean Huber loss per regression model."""
    d = _counted(distinct_predictions(spark, data_dir), "regression")
    loss = M.huber(F.col("y_true") - F.col("y_pred"), threshold)
    return d.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("huber"))


_HUBER = "CASE WHEN abs(y_true - y_pred) < 1.0 THEN (y_true - y_pred) * (y_true - y_pred) / 2.0 ELSE abs(y_true - y_pred) - 0.5 END"

HUBER_LOSS_SQL = f"SELECT model_id, count(*) AS n, avg({_HUBER}) AS huber FROM {_REG_ROWS} GROUP BY model_id"


def weighted_metrics(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """Weighted Huber metric (divides by the weight sum) and weighted loss (divides by the row count)."""
    d = _counted(distinct_predictions(spark, data_dir), "regression")
    w = F.coalesce(F.col("weight"), F.lit(1.0))
    wl = w * M.huber(F.col("y_true") - F.col("y_pred"), threshold)
    agg = d.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), F.sum(wl).alias("_swl"), F.sum(w).alias("_sw"))
    return agg.select(
        "model_id", "n",
        F.when(F.col("_sw") != 0, F.col("_swl") / F.col("_sw")).alias("weighted_metric"),
        (F.col("_swl") / F.col("n")).alias("weighted_loss"),
    )


WEIGHTED_METRICS_SQL = f"""
SELECT model_id, count(*) AS n,
  CASE WHEN sum(coalesce(weight, 1.0)) <> 0 THEN sum(coalesce(weight, 1.0) * {_HUBER}) / sum(coalesce(weight, 1.0)) END AS weighted_metric,
  sum(coalesce(weight, 1.0) * {_HUBER}) / count(*) AS weighted_loss
FROM {_REG_ROWS} GROUP BY model_id
"""


def multi_output_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch: regression MSE, binary cross-entropy and their 0.9 / 0.1 weighted sum."""
    d = _counted(distinct_predictions(spark, data_dir)).where(F.col("task").isin("regression", "binary"))
    e = F.col("y_true") - F.col("y_pred")
    agg = d.groupBy("epoch").agg(
        F.avg(F.when(F.col("task") == "regression", e * e)).alias("main_loss"),
        F.avg(F.when(F.col("task") == "binary", M.binary_log_loss(F.col("y_true"), F.col("y_pred")))).alias("aux_loss"),
    )
    return agg.select("epoch", "main_loss", "aux_loss", (F.lit(0.9) * F.col("main_loss") + F.lit(0.1) * F.col("aux_loss")).alias("total_loss"))


_CLIP = "least(greatest(y_pred, 1e-7), 1 - 1e-7)"
_BCE = f"-(y_true * ln({_CLIP}) + (1 - y_true) * ln(1 - {_CLIP}))"

MULTI_OUTPUT_LOSS_SQL = f"""
SELECT epoch, main_loss, aux_loss, 0.9 * main_loss + 0.1 * aux_loss AS total_loss FROM (
  SELECT epoch,
    avg(CASE WHEN task = 'regression' THEN (y_true - y_pred) * (y_true - y_pred) END) AS main_loss,
    avg(CASE WHEN task = 'binary' THEN {_BCE} END) AS aux_loss
  FROM {_DISTINCT} WHERE draw = 0 AND y_pred IS NOT NULL AND NOT isnan(y_pred) AND task IN ('regression', 'binary')
  GROUP BY epoch)
"""


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct labels per classification model and epoch (binary scores cut at 0.5)."""
    d = _counted(distinct_predictions(spark, data_dir)).where(F.col("task").isin("binary", "multiclass"))
    label = F.when(F.col("task") == "binary", F.when(F.col("y_pred") > 0.5, 1.0).otherwise(0.0)).otherwise(F.col("y_pred"))
    return d.groupBy("model_id", "epoch").agg(
        F.count(F.lit(1)).alias("n"), F.avg((label == F.col("y_true")).cast("double")).alias("accuracy")
    )


CLASSIFICATION_ACCURACY_SQL = f"""
SELECT model_id, epoch, count(*) AS n,
  avg(CASE WHEN (CASE WHEN task = 'binary' THEN (CASE WHEN y_pred > 0.5 THEN 1.0 ELSE 0.0 END) ELSE y_pred END) = y_true THEN 1.0 ELSE 0.0 END) AS accuracy
FROM {_DISTINCT} WHERE draw = 0 AND y_pred IS NOT NULL AND NOT isnan(y_pred) AND task IN ('binary', 'multiclass')
GROUP BY model_id, epoch
"""


def binary_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision per binary model, scores above 0.5 counted positive; 0.0 with no positives."""
    d = _counted(distinct_predictions(spark, data_dir), "binary")
    tp, fp = M.precision_parts(F.col("y_true"), F.col("y_pred"))
    agg = d.groupBy("model_id").agg(tp.alias("tp"), fp.alias("fp"))
    return agg.select("model_id", "tp", "fp", M.precision_from(F.col("tp"), F.col("fp")).alias("precision"))


BINARY_PRECISION_SQL = f"""
SELECT model_id, tp, fp, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision FROM (
  SELECT model_id, count(CASE WHEN y_pred > 0.5 AND y_true = 1 THEN 1 END) AS tp,
    count(CASE WHEN y_pred > 0.5 AND y_true <> 1 THEN 1 END) AS fp
  FROM {_DISTINCT} WHERE task = 'binary' AND draw = 0 AND y_pred IS NOT NULL AND NOT isnan(y_pred) GROUP BY model_id)
"""


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss per binary model (from y_pred) and multiclass model (from probs[y_true])."""
    d = distinct_predictions(spark, data_dir).where(F.col("draw") == 0)
    binary = d.where((F.col("task") == "binary") & M.usable("y_pred")).select(
        "model_id", M.binary_log_loss(F.col("y_true"), F.col("y_pred")).alias("loss")
    )
    idx_ok = (
        F.col("probs").isNotNull()
        & (F.col("y_true") == F.floor("y_true"))
        & (F.col("y_true") >= 0)
        & (F.col("y_true") < F.size("probs"))
    )
    multi = d.where((F.col("task") == "multiclass") & idx_ok)
    multi = multi.select(
        "model_id",
        (-F.log(M.clip_prob(F.element_at("probs", F.col("y_true").cast("int") + 1).cast("double")))).alias("loss"),
    )
    both = binary.unionByName(multi)
    return both.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("log_loss"))


CROSS_ENTROPY_SQL = f"""
SELECT model_id, count(*) AS n, avg(loss) AS log_loss FROM (
  SELECT model_id, {_BCE} AS loss FROM {_DISTINCT}
  WHERE draw = 0 AND task = 'binary' AND y_pred IS NOT NULL AND NOT isnan(y_pred)
  UNION ALL
  SELECT model_id, -ln(least(greatest(CAST(probs[CAST(y_true AS INTEGER) + 1] AS DOUBLE), 1e-7), 1 - 1e-7)) AS loss FROM {_DISTINCT}
  WHERE draw = 0 AND task = 'multiclass' AND probs IS NOT NULL AND y_true = floor(y_true) AND y_true >= 0 AND y_true < len(probs))
GROUP BY model_id
"""


def _multiclass_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    d = distinct_predictions(spark, data_dir)
    return d.where((F.col("task") == "multiclass") & F.col("probs").isNotNull())


def probs_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each probability list and pick the first largest class."""
    d = _multiclass_probs(spark, data_dir)
    p = F.transform("probs", lambda x: x.cast("double"))
    has_null = F.exists("probs", lambda x: x.isNull())
    total = F.aggregate(p, F.lit(0.0), lambda a, b: a + b)
    norm = F.transform(p, lambda x: x / total)
    d = d.select("pred_id", F.when(~has_null, norm).alias("norm"))
    winner = M.argmax_first(F.col("norm"))
    return d.select("pred_id", "norm", winner.alias("winner"), F.element_at("norm", winner + 1).alias("top"))


def mc_dropout_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot-wise mean and population deviation of class probabilities over repeated passes, and the winner."""
    d = _multiclass_probs(spark, data_dir)
    sizes = d.groupBy("model_id", "sample_id").agg(
        F.count(F.lit(1)).alias("n_passes"), F.min(F.size("probs")).alias("_lo"), F.max(F.size("probs")).alias("_hi")
    )
    slots = d.select("model_id", "sample_id", F.posexplode("probs").alias("slot", "p"))
    per_slot = slots.groupBy("model_id", "sample_id", "slot").agg(
        F.avg(F.col("p").cast("double")).alias("m"), F.stddev_pop(F.col("p").cast("double")).alias("s")
    )
    lists = per_slot.groupBy("model_id", "sample_id").agg(F.array_sort(F.collect_list(F.struct("slot", "m", "s"))).alias("_v"))
    j = sizes.join(lists, ["model_id", "sample_id"], "left")
    same = F.col("_lo") == F.col("_hi")
    mean = F.when(same, F.transform("_v", lambda e: e["m"]))
    std = F.when(same, F.transform("_v", lambda e: e["s"]))
    out = j.select("model_id", "sample_id", "n_passes", mean.alias("mean_probs"), std.alias("std_probs"))
    return out.withColumn("winner", M.argmax_first(F.col("mean_probs")))


def score_histogram(spark: SparkSession, data_dir: str, buckets: int = 30) -> DataFrame:
    """Equal-width histogram of binary scores per model and epoch, empty buckets included."""
    d = _counted(distinct_predictions(spark, data_dir), "binary").select("model_id", "epoch", F.col("y_pred").alias("y"))
    stats = d.groupBy("model_id", "epoch").agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(buckets)))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("y") - F.col("lo")) / F.col("width")).cast("int"), F.lit(buckets - 1))
    )
    counts = d.join(stats, ["model_id", "epoch"]).groupBy("model_id", "epoch", b.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("model_id", "epoch", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    out = grid.join(counts, ["model_id", "epoch", "bucket"], "left")
    return out.select(
        "model_id", "epoch", "bucket",
        (F.col("lo") + F.col("bucket") * F.col("width")).alias("left_edge"),
        (F.col("lo") + (F.col("bucket") + 1) * F.col("width")).alias("right_edge"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


SCORE_HISTOGRAM_SQL = f"""
WITH d AS (SELECT model_id, epoch, y_pred AS y FROM {_DISTINCT}
           WHERE task = 'binary' AND draw = 0 AND y_pred IS NOT NULL AND NOT isnan(y_pred)),
s AS (SELECT model_id, epoch, min(y) AS lo, max(y) AS hi, (max(y) - min(y)) / 30.0 AS width FROM d GROUP BY model_id, epoch),
c AS (SELECT d.model_id, d.epoch,
        CASE WHEN s.hi = s.lo THEN 0 ELSE least(CAST(floor((d.y - s.lo) / s.width) AS INTEGER), 29) END AS bucket, count(*) AS n
      FROM d JOIN s USING (model_id, epoch) GROUP BY ALL),
g AS (SELECT model_id, epoch, lo, width, unnest(range(0, 30)) AS bucket FROM s)
SELECT g.model_id, g.epoch, CAST(g.bucket AS INTEGER) AS bucket, g.lo + g.bucket * g.width AS left_edge,
  g.lo + (g.bucket + 1) * g.width AS right_edge, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.model_id = g.model_id AND c.epoch = g.epoch AND c.bucket = g.bucket
"""


def activation_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common activation functions of every usable regression output."""
    d = distinct_predictions(spark, data_dir).where((F.col("task") == "regression") & M.usable("y_pred"))
    acts = M.activations(F.col("y_pred"))
    return d.select("pred_id", *[c.alias(k) for k, c in acts.items()])


def decode_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach class names to predicted and true class ids of multiclass predictions."""
    d = distinct_predictions(spark, data_dir).where(F.col("task") == "multiclass")
    # The class table is a fixed list of ten names; broadcasting it is always safe.
    classes = F.broadcast(read_table(spark, data_dir, "image_classes").select("class_id", "class_name"))

    def whole(c):
        col = F.col(c)
        ok = col.isNotNull() & ~F.isnan(col) & (col == F.floor(col)) & (F.abs(col) < 2**31)
        return F.when(ok, col.cast("int"))

    d = d.select("pred_id", whole("y_pred").alias("class_id"), whole("y_true").alias("_true_id"))
    d = d.join(classes, "class_id", "left")
    names = classes.select(F.col("class_id").alias("_true_id"), F.col("class_name").alias("true_name"))
    return d.join(names, "_true_id", "left").select("pred_id", "class_id", "class_name", "true_name")


DECODE_CLASS_NAMES_SQL = f"""
SELECT p.pred_id, p.class_id, a.class_name, b.class_name AS true_name FROM (
  SELECT pred_id,
    CASE WHEN y_pred IS NOT NULL AND NOT isnan(y_pred) AND y_pred = floor(y_pred) AND abs(y_pred) < 2147483648 THEN CAST(y_pred AS INTEGER) END AS class_id,
    CASE WHEN NOT isnan(y_true) AND y_true = floor(y_true) AND abs(y_true) < 2147483648 THEN CAST(y_true AS INTEGER) END AS true_id
  FROM {_DISTINCT} WHERE task = 'multiclass') p
LEFT JOIN image_classes a ON a.class_id = p.class_id LEFT JOIN image_classes b ON b.class_id = p.true_id
"""
