"""Run-stamped feature store: latest run, wide labelled matrix, long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.labels import label_three_class, labelled
from scanlake.sources.tables import read_table

META_COLUMNS = ["scan_id", "subject_id", "cdr", "label"]


def latest_run_id(store: DataFrame, prefix: str = "run_") -> str | None:
    """Run with the greatest max(written_at), ties to the greatest run_id."""
    row = (store.filter(F.col("run_id").startswith(prefix))
                .groupBy("run_id").agg(F.max("written_at").alias("t"))
                .orderBy(F.col("t").desc(), F.col("run_id").desc()).limit(1).collect())
    return row[0]["run_id"] if row else None


def latest_feature_run(store: DataFrame, prefix: str = "run_") -> DataFrame:
    """Distinct rows of the most recently written run."""
    runs = (store.filter(F.col("run_id").startswith(prefix))
                 .groupBy("run_id").agg(F.max("written_at").alias("_t")))
    best = runs.select(F.max_by("run_id", F.struct("_t", "run_id")).alias("run_id"))
    return (store.join(F.broadcast(best), "run_id", "left_semi")
                 .select("run_id", "scan_id", "feature", "value", "written_at").distinct())


def run_values(store: DataFrame, run_id: str) -> DataFrame:
    """One value per (scan_id, feature) of a run: latest write, ties to the greater value.

    Spark orders NULL below every number and NaN above, as the tie rule asks.
    """
    return (store.filter(F.col("run_id") == run_id)
                 .groupBy("scan_id", "feature")
                 .agg(F.max_by("value", F.struct("written_at", "value")).alias("value")))


def feature_names(values: DataFrame) -> list[str]:
    """Feature names present in a run, ascending (a short list)."""
    return [r["feature"] for r in values.select("feature").distinct().orderBy("feature").collect()]


def feature_matrix(store: DataFrame, labels: DataFrame, run_id: str | None = None) -> tuple[DataFrame, list[str]]:
    """One labelled row per scan with a double column per feature (null where absent)."""
    run_id = run_id or latest_run_id(store)
    vals = run_values(store, run_id)
    names = feature_names(vals)
    wide = vals.groupBy("scan_id").pivot("feature", names).agg(F.first("value"))
    for n in names:
        wide = wide.withColumn(n, F.col(f"`{n}`").cast("double"))
    lab = labels.select(*META_COLUMNS)
    out = wide.join(lab, "scan_id").select(*META_COLUMNS, *[F.col(f"`{n}`") for n in names])
    return out, names


def to_long(wide: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Unpivot feature columns to (keys..., feature, value); absent values stay null."""
    keep = keep or ["scan_id"]
    return wide.unpivot(keep, [f"`{n}`" for n in names], "feature", "value") if names else \
        wide.select(*keep, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("value"))


def to_wide(long: DataFrame, names: list[str], keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["scan_id"]
    w = long.groupBy(*keys).pivot("feature", names).agg(F.first("value"))
    return w.select(*keys, *[F.col(f"`{n}`").cast("double").alias(n) for n in names])


def cohort_matrix(spark: SparkSession, root: str, run_id: str | None = None) -> tuple[DataFrame, list[str]]:
    store = read_table(spark, root, "feature_store")
    return feature_matrix(store, labelled(spark, root), run_id)


def latest_feature_run_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_feature_run(read_table(spark, root, "feature_store"))


def feature_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    return cohort_matrix(spark, root)[0]


LATEST_FEATURE_RUN_SQL = """
WITH r AS (SELECT run_id, max(written_at) AS t FROM feature_store WHERE starts_with(run_id, 'run_') GROUP BY run_id),
b AS (SELECT run_id FROM r ORDER BY t DESC, run_id DESC LIMIT 1)
SELECT DISTINCT f.run_id, scan_id, feature, value, written_at FROM feature_store f JOIN b USING (run_id)
"""
