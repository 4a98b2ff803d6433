"""Training-log analysis: per-epoch metrics and early-stopping epochs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.sources.tables import read_table

LOG_KEY = ["run_id", "epoch", "phase", "batch"]
EPOCH_KEY = ["run_id", "epoch", "phase"]


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per (run, epoch, phase, batch); replays repeat rows exactly, the latest wins."""
    cols = [c for c in log.columns if c not in LOG_KEY]
    return (log.groupBy(*LOG_KEY).agg(F.max_by(F.struct(*cols), F.col("logged_at")).alias("_r"))
               .select(*LOG_KEY, "_r.*"))


def epoch_aggregates():
    nan = F.isnan("loss")
    return [
        (F.lit(100.0) * F.sum("n_correct") / F.sum("n_rows")).alias("accuracy"),
        F.avg(F.when(~nan, F.col("loss"))).alias("mean_loss"),
        F.count(F.lit(1)).alias("batches"),
        F.sum(nan.cast("long")).alias("nan_batches"),
    ]


def epoch_metrics(log: DataFrame) -> DataFrame:
    """Accuracy %, mean of non-NaN batch losses, and batch counts per run, epoch and phase."""
    return dedupe_log(log).groupBy(*EPOCH_KEY).agg(*epoch_aggregates())


def best_epoch(metrics: DataFrame, patience: int = 5, phase: str = "val", score: str = "accuracy") -> DataFrame:
    """First epoch with the best score, and the first epoch ending `patience` epochs without improvement."""
    v = metrics.filter(F.col("phase") == phase).select("run_id", "epoch", F.col(score).alias("_s"))
    w = Window.partitionBy("run_id").orderBy("epoch")
    prev_best = F.max("_s").over(w.rowsBetween(Window.unboundedPreceding, -1))
    v = v.withColumn("_pos", F.row_number().over(w)).withColumn("_prev", prev_best)
    v = v.withColumn("_imp", F.col("_prev").isNull() | (F.col("_s") > F.col("_prev")))
    v = v.withColumn("_last_imp", F.max(F.when(F.col("_imp"), F.col("_pos"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    v = v.withColumn("_stall", F.col("_pos") - F.col("_last_imp"))
    return v.groupBy("run_id").agg(
        F.min_by("epoch", F.struct(-F.col("_s"), F.col("epoch"))).alias("best_epoch"),
        F.max("_s").alias("best_score"),
        F.min(F.when(F.col("_stall") >= patience, F.col("epoch"))).alias("stop_epoch"))


def epoch_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    return epoch_metrics(read_table(spark, root, "training_log"))


def best_epoch_query(spark, root):
    return best_epoch(epoch_metrics_query(spark, root))


EPOCH_METRICS_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id, epoch, phase, batch) * FROM training_log
           ORDER BY run_id, epoch, phase, batch, logged_at DESC)
SELECT run_id, epoch, phase, 100.0 * sum(n_correct) / sum(n_rows) AS accuracy,
       avg(CASE WHEN NOT isnan(loss) THEN loss END) AS mean_loss, count(*) AS batches,
       sum(CASE WHEN isnan(loss) THEN 1 ELSE 0 END) AS nan_batches
FROM d GROUP BY run_id, epoch, phase
"""
