"""Metric reports of many evaluation runs as one table, tagged by origin, skipping what cannot be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.sources.tables import read_table

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc", "log_loss"]
# The names that reports use for a metric, the usual one first.
OTHER_NAMES = {"f1": ["f1", "f1_score"], "roc_auc": ["roc_auc", "roc_auc_ovr"]}


def _metric_columns(values: Column) -> list[Column]:
    """The metrics of a map from name to text; text that is no number gives null."""
    return [F.coalesce(*[F.try_element_at(values, F.lit(n)).try_cast("double") for n in OTHER_NAMES.get(m, [m])]).alias(m) for m in METRICS]


def read_run_metrics(reports: DataFrame) -> DataFrame:
    """One row per model of every readable report in ``reports`` (path, content).

    JSON reports hold an object from model name to its metrics; CSV reports are named for their model and hold a header
    and a line of values. Broken, empty and header-only reports give no rows. A model that failed has only ``error``.
    """
    tagged = reports.select(F.col("path").alias("origin"), F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("run"), "content")
    models = tagged.where("origin like '%.json'").select("origin", "run", F.explode(F.from_json("content", "map<string,string>")).alias("model", "text"))
    from_json = models.withColumn("v", F.from_json("text", "map<string,string>")).where("v is not null").select(
        "run", "model", *_metric_columns(F.col("v")),
        F.from_json(F.try_element_at("v", F.lit("confusion_matrix")), "array<array<bigint>>").alias("confusion_matrix"),
        F.try_element_at("v", F.lit("error")).alias("error"), "origin")
    lines = tagged.where("origin like '%.csv'").withColumn("lines", F.filter(F.split("content", r"\r?\n"), lambda line: F.trim(line) != ""))
    cells = lines.where("size(lines) > 1").select(
        "origin", "run", *[F.transform(F.split(F.get("lines", F.lit(i)), ","), F.trim).alias(name) for i, name in enumerate(("names", "fields"))])
    from_csv = cells.where("size(names) = size(fields) and size(array_distinct(names)) = size(names)").withColumn(
        "v", F.map_from_arrays("names", "fields")).select(
        "run", F.regexp_extract("origin", r"metrics_([^/]*)\.csv$", 1).alias("model"), *_metric_columns(F.col("v")),
        F.lit(None).cast("array<array<bigint>>").alias("confusion_matrix"), F.lit(None).cast("string").alias("error"), "origin")
    return from_json.unionByName(from_csv)


def read_run_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    return read_run_metrics(read_table(spark, root, "metric_files"))
