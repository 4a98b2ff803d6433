"""Linear projections of the feature matrix: PCA scores, truncated SVD and 2-D/3-D plot coordinates.

The d x d Gramian (or covariance) is accumulated across executors by
MLlib's ``RowMatrix`` tree aggregation; only that small matrix (d is the
feature count) reaches the driver, where it is eigendecomposed.  Scores are
then plain column expressions (dot products of each row with a literal
basis vector), so projection stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.operators.imputation import prepared_features
from scanlake.operators.matrix import to_vectors
from scanlake.session import cut_lineage


def _row_matrix(rows: DataFrame, col: str = "features"):
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import RowMatrix
    return RowMatrix(rows.select(col).rdd.map(lambda r: Vectors.dense(r[0])))


def _gramian(rows: DataFrame, col: str = "features"):
    """X^T X of an array column, tree-aggregated on the executors."""
    import numpy as np
    return np.asarray(_row_matrix(rows, col).computeGramianMatrix().toArray())


def _covariance(rows: DataFrame, col: str = "features"):
    """(column means, covariance) of an array column; the scale of the covariance does not matter here."""
    import numpy as np
    mat = _row_matrix(rows, col)
    mean = np.asarray(mat.computeColumnSummaryStatistics().mean())
    return mean, np.asarray(mat.computeCovariance().toArray())


def signed(vectors):
    """Flip each column so its largest-magnitude entry (first on ties) is positive."""
    import numpy as np
    v = np.array(vectors, dtype=float)
    for j in range(v.shape[1]):
        i = int(np.argmax(np.abs(v[:, j])))
        if v[i, j] < 0:
            v[:, j] = -v[:, j]
    return v


def dot(col: str, weights, shift=None) -> Column:
    """sum_i (col[i] - shift[i]) * weights[i] as a JVM-side expression."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    c = F.col(col)
    if shift is not None:
        c = F.zip_with(c, F.array(*[F.lit(float(x)) for x in shift]), lambda a, b: a - b)
    return F.aggregate(F.zip_with(c, w, lambda a, b: a * b), F.lit(0.0), lambda s, t: s + t)


def pca_basis(rows: DataFrame, k: int | None = 10, fraction: float | None = None):
    """(mean, components d x k, variance shares) of the population covariance, decreasing eigenvalue."""
    import numpy as np
    mean, cov = _covariance(rows)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = np.maximum(vals[order], 0.0), vecs[:, order]
    total = vals.sum()
    share = vals / total if total > 0 else np.zeros_like(vals)
    if fraction is not None:
        keep = int(np.searchsorted(np.cumsum(share), fraction, side="right")) + 1
    else:
        keep = k
    keep = max(1, min(keep, len(vals)))
    return mean, signed(vecs[:, :keep]), share[:keep]


def pca_projection(rows: DataFrame, k: int | None = 10, fraction: float | None = None,
                   key: str = "scan_id") -> DataFrame:
    """(key, component, score, variance_share): centred principal component scores."""
    mean, comps, share = pca_basis(rows, k, fraction)
    scored = rows.select(key, F.array(*[dot("features", comps[:, j], mean) for j in range(comps.shape[1])]).alias("_s"))
    shares = F.array(*[F.lit(float(s)) for s in share])
    return scored.select(key, F.posexplode("_s").alias("_i", "score")).select(
        key, (F.col("_i") + 1).cast("int").alias("component"), "score",
        F.element_at(shares, F.col("_i") + 1).alias("variance_share"))


def truncated_svd(rows: DataFrame, k: int = 10, key: str = "scan_id") -> DataFrame:
    """(key, component, score): uncentred scores on the leading min(k, d-1) right singular vectors."""
    import numpy as np
    g = _gramian(rows)
    vals, vecs = np.linalg.eigh(g)
    order = np.argsort(-vals, kind="stable")
    d = g.shape[0]
    keep = max(1, min(k, d - 1))
    v = signed(vecs[:, order][:, :keep])
    scored = rows.select(key, F.array(*[dot("features", v[:, j]) for j in range(keep)]).alias("_s"))
    return scored.select(key, F.posexplode("_s").alias("_i", "score")).select(
        key, (F.col("_i") + 1).cast("int").alias("component"), "score")


def project_points(rows: DataFrame, dims: int = 2, key: str = "scan_id") -> DataFrame:
    """Point rows (kind 'point', id, label, coords) and per-label centroid rows in the same PCA basis."""
    if dims not in (2, 3):
        raise ValueError("dims must be 2 or 3")
    mean, comps, _ = pca_basis(rows, dims)
    pts = rows.select(F.lit("point").alias("kind"), F.col(key).alias("id"), F.col("label").cast("int").alias("label"),
                      F.array(*[dot("features", comps[:, j], mean) for j in range(comps.shape[1])]).alias("coords"))
    cent = pts.groupBy("label").agg(*[F.avg(F.col("coords")[j]).alias(f"_c{j}") for j in range(comps.shape[1])])
    cent = cent.select(F.lit("centroid").alias("kind"), F.col("label").cast("string").alias("id"), "label",
                       F.array(*[F.col(f"_c{j}") for j in range(comps.shape[1])]).alias("coords"))
    return pts.unionByName(cent)


# Cohort inputs ------------------------------------------------------------------------

def standardized_matrix(spark: SparkSession, root: str) -> DataFrame:
    """(scan_id, label, features) with every feature imputed and z-scored over all rows, in name order."""
    long, wide, names, _ = prepared_features(spark, root, standardize=True)
    return cut_lineage(to_vectors(long, names).join(wide.select("scan_id", "label"), "scan_id"))


def pca_projection_query(spark: SparkSession, root: str) -> DataFrame:
    return pca_projection(standardized_matrix(spark, root))


def truncated_svd_query(spark: SparkSession, root: str) -> DataFrame:
    return truncated_svd(standardized_matrix(spark, root))


def project_points_query(spark: SparkSession, root: str) -> DataFrame:
    return project_points(standardized_matrix(spark, root))
