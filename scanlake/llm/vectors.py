"""Helpers shared by the operators on embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good), F.lit(False))


def of_one_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vectors have the most frequent length (ties: the greater one)."""
    usual = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(vector) == (usual["size"] if usual else 0))


def block_size(rows: int, tasks: int) -> int:
    """Rows of a block that give small inputs work for all tasks, and large ones blocks that fit in memory."""
    return min(65536, max(1024, rows // (2 * tasks)))
