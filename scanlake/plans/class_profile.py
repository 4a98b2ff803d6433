"""Class profile: how scan intensity and central-region density differ by dementia stage.

Labelled sessions are joined to their stored volumes, the intensity and
central-box families are computed per volume, and the volumes are summarised
per three-class label: scan count and the mean of each feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.ids import norm_id
from scanlake.functions.labels import labelled
from scanlake.operators.features import statistical_features
from scanlake.operators.volumes import volumes
from scanlake.sources.tables import read_table

PROFILE_FEATURES = ["mean", "std", "median", "nonzero_ratio", "roi_mean", "roi_std", "roi_share"]


def class_profile(slices: DataFrame, labels: DataFrame) -> DataFrame:
    """Per label: labelled volumes and the mean of intensity and central-box features."""
    lab = labels.select("scan_id", "label")
    keep = (slices.select("file_id", norm_id("scan_id").alias("scan_id")).distinct()
                  .join(lab, "scan_id").select("file_id", "label"))
    planes = volumes(slices).join(keep.select("file_id"), "file_id", "left_semi")
    feats = statistical_features(planes, [1, 3]).filter(F.col("feature").isin(PROFILE_FEATURES))
    wide = feats.groupBy("file_id").pivot("feature", PROFILE_FEATURES).agg(F.first("value"))
    j = keep.join(wide, "file_id", "left")
    return (j.groupBy("label")
             .agg(F.countDistinct("file_id").alias("volumes"),
                  *[F.avg(c).alias(f"avg_{c}") for c in PROFILE_FEATURES])
             .orderBy("label"))


def class_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return class_profile(read_table(spark, root, "scan_slices"), labelled(spark, root))
