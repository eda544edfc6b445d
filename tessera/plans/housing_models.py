"""House-value models: a linear baseline, a wide-and-deep model, persistence and tuning."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.linear import LinearModel, fit_huber, fit_linear
from tessera.models.random_features import fit_outputs
from tessera.operators.metrics import huber
from tessera.plans.housing import housing_csv_ingest
from tessera.session import checkpointed, scratch_path

SPLITS = ["train", "valid", "test"]
PAIRED_AREAS = 1000  # the sums of so many areas take a task 4 MB


def _mse_by_split(scored: DataFrame, pred: str, label: str = "y") -> DataFrame:
    e = F.col(label) - F.col(pred)
    return scored.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(e * e).alias("mse"))


def fit_housing_linear(parsed: DataFrame) -> LinearModel:
    """Unpenalized least squares on standardized features, fitted on train rows only."""
    return fit_linear(parsed.where(F.col("split") == "train"), "features", "y")


def housing_linear_fit(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Linear model error per split, against predicting the train mean of y.

    The model is saved at ``folder`` (by default a new one in the shared folder).
    """
    parsed = housing_csv_ingest(spark, data_dir).cache()
    model = fit_housing_linear(parsed)
    model.save(spark, folder or scratch_path(spark, "housing-linear"))
    ybar = parsed.where(F.col("split") == "train").agg(F.avg("y")).first()[0]
    scored = parsed.select("split", "y", model.predict("features").alias("p"))
    err = F.col("y") - F.col("p")
    base = F.col("y") - F.lit(ybar)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(err * err).alias("mse"), F.avg(base * base).alias("baseline_mse")
    )


def housing_huber_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Huber loss per split of the linear model that minimizes it on train rows, and of the least-squares model.

    Outliers sway the first less, so a gap between the two shows how much they matter.
    """
    parsed = housing_csv_ingest(spark, data_dir).cache()
    squares = fit_housing_linear(parsed)
    robust = fit_huber(parsed.where(F.col("split") == "train"), "features", "y", squares)
    loss = lambda model: F.avg(huber(F.col("y") - model.predict("features"), 1.0))
    return parsed.groupBy("split").agg(F.count("*").alias("n_rows"), loss(robust).alias("huber"), loss(squares).alias("linear_huber"))


def housing_area_fit(spark: SparkSession, data_dir: str, penalty: float = 0.01) -> DataFrame:
    """Error per split of a linear model that also knows each row's area, a one-degree square, against the numeric model.

    Areas are indicators learned on train rows; rows of other areas (``n_unseen``) have none set.
    Squared coefficients cost ``penalty``, so that areas of few rows stay near zero.
    """
    # Parsing costs far more than all that follows, so its result is what is kept.
    parsed = housing_csv_ingest(spark, data_dir).select("split", "features", "y").cache()
    numeric = fit_housing_linear(parsed)
    degree = lambda i: F.floor(F.col("features")[i]).cast("string")
    rows = parsed.select(
        "split", "y", array_to_vector(numeric.standardized("features")).alias("numbers"),
        F.concat_ws(":", degree(6), degree(7)).alias("area"), numeric.predict("features").alias("p_numeric"),
    )
    train = rows.where(F.col("split") == "train")
    areas = StringIndexer(inputCol="area", outputCol="area_index", handleInvalid="keep").fit(train)  # unseen areas share a last index
    # Sums over all pairs of inputs give the model in one pass, but grow with the square of the areas.
    paired = len(areas.labels) <= PAIRED_AREAS
    # The fit measures its penalty in deviations of y: of the whole population if it takes one pass, else of a sample.
    deviation = train.agg((F.stddev_pop if paired else F.stddev_samp)("y")).first()[0]
    model = Pipeline(stages=[
        areas,
        OneHotEncoder(inputCol="area_index", outputCol="area_flags"),  # keeps no indicator for the last index
        VectorAssembler(inputCols=["numbers", "area_flags"], outputCol="x"),
        LinearRegression(featuresCol="x", labelCol="y", regParam=penalty * deviation, standardization=False,
                         solver="normal" if paired else "l-bfgs", tol=1e-12, maxIter=1000),
    ]).fit(train)
    unseen = F.col("area_index") == len(model.stages[0].labels)
    square = lambda predicted: F.avg((F.col("y") - F.col(predicted)) ** 2)
    return model.transform(rows).groupBy("split").agg(
        F.count("*").alias("n_rows"), F.count_if(unseen).alias("n_unseen"), square("prediction").alias("mse"), square("p_numeric").alias("linear_mse")
    )


def save_housing_linear(spark: SparkSession, data_dir: str, path: str) -> LinearModel:
    """Fit the linear model and persist its moments and coefficients under ``path``."""
    model = fit_housing_linear(housing_csv_ingest(spark, data_dir))
    model.save(spark, path)
    return model


def housing_model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split predictions of the fitted model and of the same model saved and loaded in a new session."""
    folder = scratch_path(spark, "housing-linear")
    model = save_housing_linear(spark, data_dir, folder)
    other = spark.newSession()
    loaded = LinearModel.load(other, folder)
    test = housing_csv_ingest(spark, data_dir).where(F.col("split") == "test")
    return test.select("path", "line_no", model.predict("features").alias("pred_saved"), loaded.predict("features").alias("pred_loaded"))


# ---------------------------------------------------------------- wide and deep
WIDE = list(range(0, 5))  # wide inputs: features 0-4
DEEP = list(range(2, 8))


def housing_nonlinear_fit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A wide-and-deep regressor: a linear part over the wide and deep inputs together, plus boosted
    trees over the deep inputs (features 2-7) that learn what the linear part misses.

    Both parts are fitted on train rows; the trees stop early on the valid rows, and the
    share of the tree output that is added (a tenth to all) is chosen on the valid rows too, so
    the deep part is only trusted as far as it lowers the validation error.
    """
    parsed = housing_csv_ingest(spark, data_dir).cache()
    lin_all = fit_housing_linear(parsed)
    x = parsed.select(
        "split", "y",
        lin_all.predict("features").alias("p_lin"),
        array_to_vector(F.slice(lin_all.standardized("features"), DEEP[0] + 1, len(DEEP))).alias("deep"),
    )
    x = x.withColumn("resid", F.col("y") - F.col("p_lin")).withColumn("is_valid", F.col("split") == "valid")
    fit_rows = x.where(F.col("split").isin("train", "valid"))
    gbt = GBTRegressor(featuresCol="deep", labelCol="resid", maxIter=60, maxDepth=3, stepSize=0.05, minInstancesPerNode=5,
                       seed=seed, validationIndicatorCol="is_valid", validationTol=0.001)
    model = gbt.fit(fit_rows)
    scored = model.transform(x)
    grid = [i / 10 for i in range(1, 11)]
    valid = scored.where(F.col("split") == "valid")
    errs = valid.agg(*[F.avg((F.col("resid") - F.lit(a) * F.col("prediction")) ** 2).alias(f"a{i}") for i, a in enumerate(grid)]).first()
    share = min(grid, key=lambda a: (errs[f"a{grid.index(a)}"] if errs[f"a{grid.index(a)}"] is not None else float("inf"), a))
    scored = scored.withColumn("p", F.col("p_lin") + F.lit(share) * F.col("prediction"))
    both = scored.where(F.col("split").isin("valid", "test"))
    e, el = F.col("y") - F.col("p"), F.col("y") - F.col("p_lin")
    return both.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(e * e).alias("mse"), F.avg(el * el).alias("linear_mse")
    )


# ---------------------------------------------------------------- two outputs
def housing_two_output_fit(spark: SparkSession, data_dir: str, units: int = 64, seed: int = 42) -> DataFrame:
    """Errors of a model with a main output, which sees all features, and an auxiliary one, which sees the deep ones.

    Both are fitted to y and to its logarithm from the same sums, on train rows; the penalty is
    chosen on valid rows.  Predictions of the logarithm are turned back by exp.
    """
    parsed = housing_csv_ingest(spark, data_dir)
    linear = fit_housing_linear(parsed)
    rows = parsed.select("split", "y", linear.standardized("features").alias("x"), linear.predict("features").alias("p")).transform(checkpointed)
    inputs = {"main": list(range(len(linear.means))), "aux": DEEP}
    targets = {"plain": F.col("y"), "log": F.when(F.col("y") > 0, F.log("y"))}
    model = fit_outputs(rows, "x", inputs, targets, "split", units, seed)
    scored = rows.where(F.col("split").isin("valid", "test")).withColumn("found", model.predict("x"))
    square = lambda predicted: F.avg((F.col("y") - predicted) ** 2)
    back = {"plain": lambda p: p, "log": F.exp}
    found = [
        scored.groupBy("split").agg(
            F.lit(target).alias("target"), F.count("*").alias("n_rows"), square(turned(F.col(f"found.main_{target}"))).alias("main_mse"),
            square(turned(F.col(f"found.aux_{target}"))).alias("aux_mse"), square(F.col("p")).alias("linear_mse"),
        )
        for target, turned in back.items()
    ]
    loss = 0.9 * F.col("main_mse") + 0.1 * F.col("aux_mse")
    return found[0].unionByName(found[1]).select("split", "target", "n_rows", "main_mse", "aux_mse", loss.alias("loss"), "linear_mse")


# ---------------------------------------------------------------- tuning
def _gbt_trial(x: DataFrame, params: dict, seed: int) -> tuple[float, object]:
    gbt = GBTRegressor(featuresCol="xv", labelCol="y", maxIter=params["n_neurons"], maxDepth=params["n_hidden"] + 1,
                       stepSize=params["learning_rate"], subsamplingRate=params["subsample"], seed=seed)
    model = gbt.fit(x.where(F.col("split") == "train"))
    v = model.transform(x.where(F.col("split") == "valid")).agg(F.avg((F.col("y") - F.col("prediction")) ** 2)).first()[0]
    return float(v), model


def _tuning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = housing_csv_ingest(spark, data_dir)
    lin = fit_housing_linear(parsed)
    return parsed.select("split", "y", array_to_vector(lin.standardized("features")).alias("xv")).cache()


OPTIMIZERS = {"sgd": 0.5, "full": 1.0}


def sample_trials(n_trials: int, seed: int) -> list[dict]:
    """Seeded draws: hidden layers 1-3, units 10-40 (boosting rounds), log-uniform rate, optimizer (subsampling)."""
    import random

    rnd = random.Random(seed)
    out = []
    for t in range(n_trials):
        opt = rnd.choice(sorted(OPTIMIZERS))
        out.append({
            "trial": t,
            "n_hidden": rnd.randint(1, 3),
            "n_neurons": rnd.randint(10, 40),
            "learning_rate": float(math.exp(rnd.uniform(math.log(0.01), math.log(0.3)))),
            "optimizer": opt,
            "subsample": OPTIMIZERS[opt],
        })
    return out


def random_search(spark: SparkSession, data_dir: str, n_trials: int = 6, seed: int = 42) -> DataFrame:
    """Seeded random search over boosted-tree settings, best by validation MSE, refitted on train + valid.

    Hidden layers map to tree depth, units to boosting rounds, the optimizer to row
    subsampling; each trial is one distributed fit on cached rows.
    """
    x = _tuning_rows(spark, data_dir)
    results = []
    for p in sample_trials(n_trials, seed):
        v, _ = _gbt_trial(x, p, seed)
        results.append((p, v))
    best_p, _ = min(results, key=lambda r: (r[1], r[0]["trial"]))
    refit = x.withColumn("split", F.when(F.col("split") == "valid", "train").otherwise(F.col("split")))
    final = GBTRegressor(featuresCol="xv", labelCol="y", maxIter=best_p["n_neurons"], maxDepth=best_p["n_hidden"] + 1,
                         stepSize=best_p["learning_rate"], subsamplingRate=best_p["subsample"], seed=seed).fit(refit.where(F.col("split") == "train"))
    test_mse = final.transform(x.where(F.col("split") == "test")).agg(F.avg((F.col("y") - F.col("prediction")) ** 2)).first()[0]
    rows = [
        (p["trial"], p["n_hidden"], p["n_neurons"], p["learning_rate"], p["optimizer"], v, p is best_p, test_mse if p is best_p else None)
        for p, v in results
    ]
    return spark.createDataFrame(rows, "trial int, n_hidden int, n_neurons int, learning_rate double, optimizer string, val_mse double, best boolean, test_mse double")


def halving_search(spark: SparkSession, data_dir: str, n_trials: int = 9, factor: int = 3, min_rounds: int = 5, seed: int = 42) -> DataFrame:
    """Successive halving: each round gives ``factor`` times more boosting rounds to the best third of trials."""
    x = _tuning_rows(spark, data_dir)
    alive = sample_trials(n_trials, seed)
    rows = []
    budget, rnd = min_rounds, 0
    while alive:
        scored = []
        for p in alive:
            q = dict(p, n_neurons=budget)
            v, _ = _gbt_trial(x, q, seed)
            scored.append((p, v))
        scored.sort(key=lambda r: (r[1], r[0]["trial"]))
        keep = max(1, len(scored) // factor) if len(scored) > 1 else 0
        for i, (p, v) in enumerate(scored):
            rows.append((rnd, p["trial"], budget, p["n_hidden"] + 1, p["learning_rate"], p["optimizer"], v, i < keep))
        alive = [p for p, _ in scored[:keep]] if len(scored) > 1 else []
        budget *= factor
        rnd += 1
    return spark.createDataFrame(rows, "round int, trial int, boosting_rounds int, max_depth int, learning_rate double, optimizer string, val_mse double, promoted boolean")
