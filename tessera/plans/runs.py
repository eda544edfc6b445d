"""Training-run history: resolving resumed runs, epoch summaries, early-stopping and rate finding.

Input table ``run_log(run_id, epoch, batch, lr, loss, val_loss, config, logged_at)`` holds
per-batch running-mean losses of many runs; a run resumed from a checkpoint logs some
epochs again with new values and later times.  Per-run windows hold one run's log
(bounded epochs times batches) per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key, nulls_low
from tessera.operators.ordering import with_position
from tessera.session import read_table, scratch_path
from tessera.tables import read_newest, stored, write_version

RUN_KEY = ["run_id", "epoch", "batch"]


def finite(col: str):
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def latest_logs(raw: DataFrame) -> DataFrame:
    """One row per (run, epoch, batch): the latest log wins, ties to the larger loss (NULL lowest)."""
    cols = raw.select(*RUN_KEY, "lr", "loss", "val_loss", "logged_at")
    return latest_per_key(cols, RUN_KEY, [F.col("logged_at"), *nulls_low("loss"), *nulls_low("val_loss"), F.col("lr")])


def resolve_runs(raw: DataFrame) -> DataFrame:
    """The latest logs with a mark of usable losses."""
    return latest_logs(raw).select(*RUN_KEY, "lr", "loss", "val_loss", finite("loss").alias("finite"))


def run_log_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved log: one clean row per run, epoch and batch."""
    return resolve_runs(read_table(spark, data_dir, "run_log"))


def load_run_logs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge newly arrived logs into the resolved log at ``folder`` and return the whole log.

    ``folder`` gets the tables ``logs`` and ``diverged``, the runs whose loss became NaN or
    infinite.  By default it is a new folder in the shared one.
    """
    folder = folder or scratch_path(spark, "run-logs")
    new = latest_logs(read_table(spark, data_dir, "run_log"))
    merged = stored(latest_logs(read_newest(spark, f"{folder}/logs", new.schema).unionByName(new)), f"{folder}/logs")
    resolved = resolve_runs(merged)
    write_version(diverged_runs(resolved), f"{folder}/diverged")
    return resolved


def diverged_runs(resolved: DataFrame) -> DataFrame:
    """Runs whose loss became NaN or infinite, with the first such (epoch, batch)."""
    bad = resolved.where(F.col("loss").isNotNull() & ~F.col("finite"))
    return bad.groupBy("run_id").agg(F.min(F.struct("epoch", "batch")).alias("first")).select(
        "run_id", F.col("first.epoch").alias("epoch"), F.col("first.batch").alias("batch")
    )


def run_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose resolved loss became NaN or infinite, with the first diverged epoch and batch."""
    return diverged_runs(run_log_resolve(spark, data_dir))


RUN_LOG_RESOLVE_SQL = """
SELECT run_id, epoch, batch, lr, loss, val_loss,
  (loss IS NOT NULL AND NOT isnan(loss) AND NOT isinf(loss)) AS finite FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch, batch
      ORDER BY logged_at DESC, loss DESC NULLS LAST, val_loss DESC NULLS LAST, lr DESC) AS rn
  FROM run_log) WHERE rn = 1
"""


def epoch_rows(resolved: DataFrame) -> DataFrame:
    """Per (run, epoch): the last batch's running mean and validation loss, and the batch count."""
    agg = resolved.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).cast("int").alias("n_batches"),
        F.max_by(F.struct("loss", "val_loss"), F.col("batch")).alias("_last"),
    )
    return agg.select("run_id", "epoch", "n_batches", F.col("_last.loss").alias("loss"), F.col("_last.val_loss").alias("val_loss"))


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and epoch with end-of-epoch training and validation loss."""
    return epoch_rows(run_log_resolve(spark, data_dir))


EPOCH_HISTORY_SQL = f"""
WITH r AS ({RUN_LOG_RESOLVE_SQL})
SELECT run_id, epoch, n_batches, last.l AS loss, last.v AS val_loss FROM (
  SELECT run_id, epoch, CAST(count(*) AS INTEGER) AS n_batches, arg_max(struct_pack(l := loss, v := val_loss), batch) AS last
  FROM r GROUP BY run_id, epoch)
"""


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's best finite validation epoch, and runs ranked by that loss."""
    h = epoch_history(spark, data_dir).where(finite("val_loss"))
    best = h.groupBy("run_id").agg(F.min_by(F.struct("val_loss", "epoch"), F.struct("val_loss", "epoch")).alias("_b"))
    best = best.select("run_id", F.col("_b.epoch").alias("best_epoch"), F.col("_b.val_loss").alias("best_val_loss"))
    ranked = with_position(best, ["best_val_loss", "run_id"], pos_col="_p")
    return ranked.select("run_id", "best_epoch", "best_val_loss", (F.col("_p") + 1).cast("int").alias("rank"))


BEST_RUNS_SQL = f"""
WITH h AS ({EPOCH_HISTORY_SQL}),
b AS (SELECT run_id, min(val_loss) AS best_val_loss, arg_min(epoch, struct_pack(v := val_loss, e := epoch)) AS best_epoch
      FROM h WHERE val_loss IS NOT NULL AND NOT isnan(val_loss) AND NOT isinf(val_loss) GROUP BY run_id)
SELECT run_id, best_epoch, best_val_loss, CAST(row_number() OVER (ORDER BY best_val_loss, run_id) AS INTEGER) AS rank FROM b
"""


def patience_points(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """Where early stopping with ``patience`` epochs would stop each run, and which epoch it restores."""
    h = epoch_history(spark, data_dir)
    w_prev = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    w_run = Window.partitionBy("run_id")
    v = F.when(finite("val_loss"), F.col("val_loss"))
    h = h.withColumn("_v", v).withColumn("_prev_min", F.min("_v").over(w_prev))
    h = h.withColumn("_imp", F.col("_v").isNotNull() & (F.col("_prev_min").isNull() | (F.col("_v") < F.col("_prev_min"))))
    h = h.withColumn("_last_imp", F.max(F.when(F.col("_imp"), F.col("epoch"))).over(w_upto))
    h = h.withColumn("_anchor", F.coalesce(F.col("_last_imp"), F.min("epoch").over(w_run)))
    per = h.groupBy("run_id").agg(
        F.min(F.when(F.col("_anchor") == F.col("epoch") - patience, F.col("epoch"))).alias("stop_epoch"),
        F.collect_list(F.when(F.col("_imp"), F.col("epoch"))).alias("_imps"),
    )
    restore = F.array_max(F.filter("_imps", lambda e: F.col("stop_epoch").isNull() | (e <= F.col("stop_epoch"))))
    return per.select("run_id", F.col("stop_epoch").cast("int"), restore.cast("int").alias("restore_epoch"))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training points moved back half an epoch, and the validation-to-training loss ratio."""
    h = epoch_history(spark, data_dir)
    ratio = F.when((F.col("loss") != 0) & F.col("loss").isNotNull() & F.col("val_loss").isNotNull(), F.col("val_loss") / F.col("loss"))
    return h.select(
        "run_id", "epoch",
        (F.col("epoch") - F.lit(0.5)).alias("train_x"), F.col("epoch").cast("double").alias("val_x"),
        "loss", "val_loss", ratio.alias("ratio"),
    )


LEARNING_CURVES_SQL = f"""
WITH h AS ({EPOCH_HISTORY_SQL})
SELECT run_id, epoch, epoch - 0.5 AS train_x, CAST(epoch AS DOUBLE) AS val_x, loss, val_loss,
  CASE WHEN loss <> 0 AND loss IS NOT NULL AND val_loss IS NOT NULL THEN val_loss / loss END AS ratio
FROM h
"""


def batch_loss_rows(resolved: DataFrame) -> DataFrame:
    """Each batch's own loss from the running mean: m_b (b + 1) - m_(b-1) b; the best learning rate per run."""
    w = Window.partitionBy("run_id", "epoch").orderBy("batch")
    m = F.when(finite("loss"), F.col("loss"))
    d = resolved.withColumn("_m", m).withColumn("_pm", F.lag("_m").over(w)).withColumn("_pb", F.lag("batch").over(w))
    own = F.when(F.col("batch") == 0, F.col("_m")).otherwise(
        F.when(F.col("_pb") == F.col("batch") - 1, F.col("_m") * (F.col("batch") + 1) - F.col("_pm") * F.col("batch"))
    )
    d = d.withColumn("batch_loss", own)
    best = d.where(F.col("batch_loss").isNotNull()).groupBy("run_id").agg(
        F.min_by(F.col("lr"), F.struct("batch_loss", "lr")).alias("best_lr")
    )
    return d.join(best, "run_id", "left").select("run_id", "epoch", "batch", "lr", "batch_loss", "best_lr")


def batch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch losses recovered from running means, and each run's learning rate with the least loss."""
    return batch_loss_rows(run_log_resolve(spark, data_dir))


BATCH_LOSSES_SQL = f"""
WITH r AS ({RUN_LOG_RESOLVE_SQL}),
m AS (SELECT *, CASE WHEN finite THEN loss END AS mm FROM r),
b AS (SELECT a.run_id, a.epoch, a.batch, a.lr,
        CASE WHEN a.batch = 0 THEN a.mm ELSE a.mm * (a.batch + 1) - p.mm * a.batch END AS batch_loss
      FROM m a LEFT JOIN m p ON p.run_id = a.run_id AND p.epoch = a.epoch AND p.batch = a.batch - 1),
best AS (SELECT run_id, arg_min(lr, struct_pack(l := batch_loss, r := lr)) AS best_lr FROM b WHERE batch_loss IS NOT NULL GROUP BY run_id)
SELECT b.run_id, b.epoch, b.batch, b.lr, b.batch_loss, best.best_lr FROM b LEFT JOIN best USING (run_id)
"""
