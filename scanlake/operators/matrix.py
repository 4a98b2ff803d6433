"""Feature matrices as vectors: long form to one array per scan, and MLlib vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_vectors(long: DataFrame, names: list[str], key: str = "scan_id") -> DataFrame:
    """(key, features array<double>) with features in ``names`` order; absent features are null."""
    pos = {n: i for i, n in enumerate(names)}
    idx = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(pos[n]))])
    g = (long.filter(F.col("feature").isin(names))
             .groupBy(key).agg(F.array_sort(F.collect_list(F.struct(idx[F.col("feature")].alias("i"),
                                                                    F.col("value").alias("v")))).alias("_s")))
    return g.select(key, F.transform("_s", lambda s: s["v"]).alias("features"))


def with_ml_vector(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return df.withColumn(out, array_to_vector(F.col(col)))
