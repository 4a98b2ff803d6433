"""Find image volumes stored more than once, and copies that leak between train, validation and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.ids import norm_id
from scanlake.operators.splits import subject_splits
from scanlake.sources.tables import read_table


def volume_digests(slices: DataFrame) -> DataFrame:
    """(file_id, scan_id, digest) per volume; equal digests mean equal planes, sides and voxels.

    Planes are reduced to two 64-bit hashes where they are read, so no voxel is shuffled. The hashes treat -0 as 0 and
    every NaN alike; missing voxels are hashed by their places.
    """
    holes = F.transform("pixels", lambda v: v.isNull())
    planes = slices.select("file_id", norm_id("scan_id").alias("scan_id"), F.struct(
        "z", "nx", "ny", "nz", F.xxhash64("pixels", holes).alias("a"), F.xxhash64(F.lit(1), "pixels", holes).alias("b")).alias("plane"))
    # a repeated plane has the same struct; a volume has no more planes than its scanner makes
    return planes.groupBy("file_id").agg(
        F.min("scan_id").alias("scan_id"), F.sha2(F.to_json(F.array_sort(F.collect_set("plane"))), 256).alias("digest"))


def duplicate_volumes(slices: DataFrame, splits: DataFrame) -> DataFrame:
    """One row per volume that has a copy; ``leaks`` if the scans of its group lie in two or more splits."""
    volumes = volume_digests(slices)
    groups = (volumes.join(splits.select("scan_id", "split"), "scan_id", "left").groupBy("digest")
              .agg(F.min("file_id").alias("group_id"), F.count_distinct("file_id").alias("copies"),
                   F.count_distinct("scan_id").alias("scans"), (F.count_distinct("split") > 1).alias("leaks"))
              .where("copies > 1"))
    return volumes.join(groups, "digest").select("file_id", "scan_id", "group_id", "copies", "scans", "leaks")


def duplicate_volume_audit_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_volumes(read_table(spark, root, "scan_slices"), subject_splits(spark, root))
