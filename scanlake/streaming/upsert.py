"""Idempotent upsert of keyed rows into a partitioned Parquet table.

Only the partitions named by the update are read and rewritten (dynamic
partition overwrite), so a micro-batch costs the size of the partitions it
touches, not of the table.  Replaying the same update leaves the table
unchanged, which makes ``foreachBatch`` sinks exactly-once in effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.session import cut_lineage, path_exists


def upsert(updates: DataFrame, path: str, key: list[str], partition: str) -> None:
    """Replace rows of ``path`` whose key appears in ``updates`` and add the new ones."""
    spark = updates.sparkSession
    if path_exists(spark, path):
        touched = updates.select(partition).distinct()
        old = (spark.read.parquet(path).join(touched, partition, "left_semi")
                    .join(updates.select(*key), key, "left_anti"))
        merged = old.unionByName(updates.select(*old.columns))
    else:
        merged = updates
    # the table is read and rewritten by the same job: materialise the merge first
    merged = cut_lineage(merged)
    # one file per partition and update, however many tasks made the rows
    (merged.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(partition).parquet(path))


def bucket_of(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")
