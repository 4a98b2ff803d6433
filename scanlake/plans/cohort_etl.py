"""Whole cohort job: choose each labelled scan's masked image, preprocess it, and store planes and features.

Steps: catalogue the listing and pick one processed, masked, readable image
per scan; keep labelled scans; restrict the planes to those files before
touching voxels; core-crop and min-max scale; write the planes (by label,
each file's planes in order, files spread over tasks) and the run-stamped
feature table; return one summary row per stored scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.operators.volumes import cohort_volumes, preprocess_volumes
from scanlake.plans.feature_table import chosen_files, feature_table, write_feature_table
from scanlake.session import new_run_dir, shuffle_partitions

SUMMARY = ["scan_id", "file_id", "label", "planes", "features"]


def cohort_etl(spark: SparkSession, root: str, out: str, run_id: str = "run_cohort", k: int = 35) -> DataFrame:
    files = chosen_files(spark, root)
    planes = cohort_volumes(spark, root).join(files.select("file_id"), "file_id", "left_semi")
    prep = preprocess_volumes(planes, core=True, k=k).join(files.select("file_id", "label"), "file_id")
    n = shuffle_partitions(spark)
    (prep.repartition(n, "file_id").sortWithinPartitions("file_id", "z")
         .write.mode("overwrite").partitionBy("label").parquet(f"{out}/planes"))
    write_feature_table(feature_table(files, planes, run_id), f"{out}/features")
    stored = spark.read.parquet(f"{out}/planes").groupBy("file_id").agg(F.count(F.lit(1)).alias("planes"))
    feats = (spark.read.parquet(f"{out}/features").filter(F.col("run_id") == run_id)
                  .groupBy("file_id").agg(F.count("value").alias("features")))
    return (files.join(stored, "file_id", "left").join(feats, "file_id", "left")
                 .select("scan_id", "file_id", "label", F.coalesce("planes", F.lit(0)).alias("planes"),
                         F.coalesce("features", F.lit(0)).alias("features")))


def cohort_etl_query(spark: SparkSession, root: str) -> DataFrame:
    return cohort_etl(spark, root, new_run_dir(spark, "cohort_etl"))
