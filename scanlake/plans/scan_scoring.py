"""Store a fitted classifier with all that scoring needs, and score new scans from the store alone."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.labels import labelled
from scanlake.operators.imputation import feature_means, fit_standardizer, impute_nonfinite, is_finite, standardize_features
from scanlake.operators.matrix import to_vectors
from scanlake.operators.models import logistic_regression
from scanlake.operators.splits import TRAIN, subject_splits
from scanlake.session import new_run_dir
from scanlake.sources.feature_store import cohort_matrix, latest_run_id, run_values, to_long
from scanlake.sources.tables import read_table


def save_classifier(model: PipelineModel, features: DataFrame, path: str) -> None:
    """Store a classifier under ``path``: the fitted pipeline, its parameters as text, and a table of its features.

    ``features`` has (position, feature, mean, mu, sd): the value for a missing entry, then the scaler.
    """
    spark = features.sparkSession
    model.write().overwrite().save(f"{path}/pipeline")
    features.write.mode("overwrite").parquet(f"{path}/features")
    last = model.stages[-1]
    settings = [(p.name, str(v)) for p, v in last.extractParamMap().items()]
    settings.append(("labels", ",".join(str(label) for label in range(last.numClasses))))
    spark.createDataFrame(settings, "name string, value string").coalesce(1).write.mode("overwrite").parquet(f"{path}/parameters")


def score_scans(values: DataFrame, path: str) -> DataFrame:
    """Class probabilities of every scan in ``values`` (scan_id, feature, value) by the classifier stored at ``path``.

    An absent or non-finite feature takes the stored mean; features that the classifier doesn't know are ignored.
    """
    spark = values.sparkSession
    # one row per feature of the classifier
    features = spark.read.parquet(f"{path}/features").orderBy("position").collect()
    known = F.when(is_finite("value") & F.col("feature").isin([f["feature"] for f in features]), F.struct("feature", "value"))
    scans = values.groupBy("scan_id").agg(F.map_from_entries(F.collect_list(known)).alias("held"))
    scaled = [(F.coalesce(F.try_element_at("held", F.lit(f["feature"])), F.lit(f["mean"])) - F.lit(f["mu"])) / F.lit(f["sd"]) for f in features]
    scored = PipelineModel.load(f"{path}/pipeline").transform(scans.select("scan_id", array_to_vector(F.array(*scaled)).alias("vec")))
    chances = scored.select("scan_id", vector_to_array("probability").alias("probability"))
    return chances.withColumn("prediction", (F.array_position("probability", F.array_max("probability")) - 1).cast("int"))


def fit_stored_classifier(spark: SparkSession, root: str, path: str) -> None:
    """Fit the logistic regression on the training scans of the latest feature run and store it at ``path``."""
    wide, names = cohort_matrix(spark, root)
    splits = subject_splits(spark, root).select("scan_id", "split").join(wide.select("scan_id", "label"), "scan_id")
    fitting = splits.where(F.col("split") == TRAIN)
    long = to_long(wide, names)
    filled = impute_nonfinite(long, fitting).drop("imputed")
    rows = to_vectors(standardize_features(filled, fitting), names).join(fitting, "scan_id")
    places = spark.createDataFrame(list(enumerate(names)), "position int, feature string")
    features = (places.join(feature_means(long, fitting), "feature").join(fit_standardizer(filled, fitting), "feature")
                .select("position", "feature", F.coalesce("_mean", F.lit(0.0)).alias("mean"), F.col("_mu").alias("mu"),
                        F.coalesce("_sd", F.lit(1.0)).alias("sd")))
    save_classifier(logistic_regression(rows, rows)[1], features, path)


def score_new_scans(spark: SparkSession, root: str, path: str, run: str | None = None) -> DataFrame:
    """Score all scans of a feature run, labelled or not, with the classifier stored at ``path``."""
    store = read_table(spark, root, "feature_store")
    scored = score_scans(run_values(store, run or latest_run_id(store)), path)
    return scored.join(labelled(spark, root).select("scan_id", "label"), "scan_id", "left").select(
        "scan_id", "label", "prediction", "probability")


def score_new_scans_query(spark: SparkSession, root: str) -> DataFrame:
    """Store the classifier fitted on the cohort, then score the latest feature run with it."""
    path = new_run_dir(spark, "scan_classifier")
    fit_stored_classifier(spark, root, path)
    return score_new_scans(spark, root, path)
