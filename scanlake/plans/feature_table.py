"""Feature extraction job: the four statistical families for the chosen file of every labelled scan.

Files come from the catalogue's per-scan choice, restricted to labelled
scans before any voxel is read, so the feature aggregations only see the
planes they need.  Every (file, feature) pair is present in the output: a
feature that a computed file lacks is 0, while features that were computed as
undefined (non-finite voxels, an empty mask) and those of files without planes
stay null instead of failing the run.  The table is written partitioned by run id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.labels import labelled
from scanlake.operators.features import FAMILIES, statistical_features
from scanlake.operators.volumes import cohort_volumes
from scanlake.session import cut_lineage, output_dir
from scanlake.sources.catalog import _catalog, resolve_scan_file

COLUMNS = ["run_id", "scan_id", "file_id", "family", "feature", "value", "cdr", "label"]


def chosen_files(spark: SparkSession, root: str) -> DataFrame:
    """(scan_id, file_id, cdr, label) for labelled scans with a resolved image file."""
    lab = labelled(spark, root).select("scan_id", F.col("cdr").cast("double").alias("cdr"), "label")
    return resolve_scan_file(_catalog(spark, root)).select("scan_id", "file_id").join(lab, "scan_id")


def feature_table(files: DataFrame, planes: DataFrame, run_id: str) -> DataFrame:
    """Long feature rows of ``files`` (scan_id, file_id, cdr, label) computed from ``planes``."""
    names = F.array(*[F.struct(F.lit(i).alias("family"), F.lit(n).alias("feature"))
                      for i, (_, feats) in enumerate(FAMILIES, start=1) for n in feats])
    grid = files.select("scan_id", "file_id", "cdr", "label", F.explode(names).alias("_f")).select(
        "scan_id", "file_id", "cdr", "label", "_f.family", "_f.feature")
    mine = planes.join(files.select("file_id"), "file_id", "left_semi")
    computed = cut_lineage(statistical_features(mine)).select("file_id", "family", "feature", "value", F.lit(True).alias("_computed"))
    done = computed.select("file_id").distinct().withColumn("_done", F.lit(True))
    out = (grid.join(computed, ["file_id", "family", "feature"], "left").join(done, "file_id", "left")
               .withColumn("value", F.when(F.col("_computed").isNull() & F.col("_done"), F.lit(0.0)).otherwise(F.col("value"))))
    return out.select(F.lit(run_id).alias("run_id"), "scan_id", "file_id", F.col("family").cast("int"), "feature",
                      "value", "cdr", "label")


def write_feature_table(table: DataFrame, out: str) -> None:
    """Add or replace this run's partition of the feature store."""
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(out)


def feature_table_query(spark: SparkSession, root: str, run_id: str = "run_features") -> DataFrame:
    table = feature_table(chosen_files(spark, root), cohort_volumes(spark, root), run_id)
    out = output_dir(spark, "feature_store")
    write_feature_table(table, out)
    return spark.read.parquet(out).filter(F.col("run_id") == run_id).select(*COLUMNS)
