"""Exact ranks and running sums that do not funnel a group into one task.

A window partitioned by a few labels (three classes, two splits) would run in
as many tasks, and a global ``row_number`` runs in one.  These helpers range
partition the rows by ``(group, order)`` into many buckets, rank or sum inside
each bucket, and add the totals of the earlier buckets of the same group.  The
per-bucket totals table has at most ``groups x buckets`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.session import cut_lineage, shuffle_partitions


def _bucketed(df: DataFrame, group_cols: list[str], order: list[Column], buckets: int | None) -> DataFrame:
    n = buckets or max(shuffle_partitions(df.sparkSession), 1)
    b = (df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
           .withColumn("_bucket", F.spark_partition_id()))
    # The bucket is a physical partition number: pin it before it is used twice.
    return cut_lineage(b)


def rank_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rank",
                buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group in ``order``.

    ``order`` must be a total order (break ties by a key).  Rows are shuffled once: they are numbered where they lie
    after sorting, and only the first number and the size of each group in a bucket are gathered.
    """
    n = buckets or max(shuffle_partitions(df.sparkSession), 1)
    groups = [F.col(c) for c in group_cols]
    at = F.monotonically_increasing_id()  # the bucket's number in the upper bits, the row's place in the lower 33
    b = cut_lineage(df.repartitionByRange(n, *groups, *order).sortWithinPartitions(*groups, *order)
                      .withColumn("_at", at).withColumn("_bucket", F.shiftright("_at", 33)))
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)], F.col("_bucket").alias("_b"),
                           (F.coalesce(F.sum("_n").over(w), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = F.col("_bucket") == F.col("_b")
    for i, c in enumerate(group_cols):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (b.join(starts, same).withColumn(name, (F.col("_at") + F.col("_shift")).cast("int"))
             .drop("_bucket", "_at", "_b", "_shift", *[f"_g{i}" for i in range(len(group_cols))]))


def cumulative_within(df: DataFrame, group_cols: list[str], order: list[Column], sum_cols: list[str],
                      buckets: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + c`` = running sum of ``c`` from the start of the group in ``order``.

    Rows that tie in ``order`` are summed together (a RANGE frame), so a
    threshold rule ``score >= s`` sees every row with that score.
    """
    b = _bucketed(df, group_cols, order, buckets)
    totals = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket",
                            *[F.coalesce(F.sum(f"_t_{c}").over(w), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    inner = (Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = b.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    for c in sum_cols:
        out = out.withColumn(prefix + c, F.sum(c).over(inner) + F.col(f"_o_{c}"))
    return out.drop("_bucket", *[f"_o_{c}" for c in sum_cols])
