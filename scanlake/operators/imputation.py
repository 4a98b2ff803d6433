"""Impute non-finite feature values and standardise features (long form)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.operators.splits import subject_splits
from scanlake.sources.feature_store import cohort_matrix, to_long


def is_finite(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def feature_means(long: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """(feature, _mean): mean of the finite values over the fitting rows, null if there are none."""
    fit = long if fit_rows is None else long.join(fit_rows.select("scan_id").distinct(), "scan_id", "left_semi")
    return fit.groupBy("feature").agg(F.avg(F.when(is_finite("value"), F.col("value"))).alias("_mean"))


def impute_nonfinite(long: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """Replace NaN, +-Inf and null by the feature's finite mean over the fitting rows (0 if none).

    ``fit_rows`` holds the scan_ids to fit on; all rows fit when it is None.
    """
    means = feature_means(long, fit_rows)
    ok = is_finite("value")
    return (long.join(F.broadcast(means), "feature", "left")
                .withColumn("imputed", ~ok)
                .withColumn("value", F.when(ok, F.col("value")).otherwise(F.coalesce(F.col("_mean"), F.lit(0.0))))
                .drop("_mean"))


def fit_standardizer(long: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """Per-feature mean and population std (1 where the std is 0)."""
    fit = long if fit_rows is None else long.join(fit_rows.select("scan_id").distinct(), "scan_id", "left_semi")
    return fit.groupBy("feature").agg(
        F.avg("value").alias("_mu"),
        F.when(F.stddev_pop("value") == 0, F.lit(1.0)).otherwise(F.stddev_pop("value")).alias("_sd"))


def standardize_features(long: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """Z-score each feature with statistics of the fitting rows."""
    stats = fit_standardizer(long, fit_rows)
    return (long.join(F.broadcast(stats), "feature")
                .withColumn("value", (F.col("value") - F.col("_mu")) / F.coalesce(F.col("_sd"), F.lit(1.0)))
                .drop("_mu", "_sd"))


def prepared_features(spark: SparkSession, root: str, fit_split: str | None = None,
                      standardize: bool = False, with_splits: bool = False):
    """Feature matrix of the latest run, imputed (and optionally standardised), long form.

    Returns (long, wide matrix, feature names, splits) where splits are the
    subject-safe splits of the labelled scans in the matrix, built only for a
    ``fit_split`` or on request.
    """
    wide, names = cohort_matrix(spark, root)
    splits = None
    if fit_split or with_splits:
        splits = (subject_splits(spark, root).select("scan_id", "split")
                    .join(wide.select("scan_id", "label"), "scan_id"))
    fit_rows = None if fit_split is None else splits.filter(F.col("split") == fit_split)
    long = impute_nonfinite(to_long(wide, names), fit_rows)
    if standardize:
        long = standardize_features(long.drop("imputed"), fit_rows)
    return long, wide, names, splits


def impute_nonfinite_query(spark: SparkSession, root: str) -> DataFrame:
    return prepared_features(spark, root)[0].select("scan_id", "feature", "value", "imputed")


def standardize_features_query(spark: SparkSession, root: str) -> DataFrame:
    return prepared_features(spark, root, standardize=True)[0].select("scan_id", "feature", "value")
