"""Nearest vectors through randomly rotated one-bit codes.

The index keeps one bit per dimension of each vector: the signs of its randomly rotated direction, seen from the pivot
of its cell. Two scalars correct the estimate that such a code gives of an inner product: the distance to the pivot,
and how well the signs match the direction. A search counts bits, turns the counts into distances with error bounds,
and computes exact distances only for vectors whose bound lets them be among the nearest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm.vectors import block_size, finite, of_one_length
from scanlake.operators.cells import Cells, Measure, assign_cells, choose_pivots, matrix, search_cells
from scanlake.session import cut_lineage, shuffle_partitions


def rotation(dimensions: int, seed: int = 42) -> np.ndarray:
    """A random rotation from ``dimensions`` to the next multiple of 64 dimensions."""
    wide = -(-dimensions // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(wide, wide)))
    return (q * np.sign(np.diag(r)))[:dimensions]


def directions(vectors: np.ndarray, pivots: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Rotated unit vectors from the pivots to the vectors; zero where they meet."""
    away = vectors - pivots
    length = np.linalg.norm(away, axis=1, keepdims=True)
    return np.divide(away, length, out=np.zeros_like(away), where=length > 0) @ turn


def encode(rows: DataFrame, pivots: np.ndarray, turn: np.ndarray) -> DataFrame:
    """Add ``code``, the packed signs, and ``fit``, the inner product of the signs' unit vector and the direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                way = directions(matrix(batch.column("features")), pivots[batch.column("cell").to_numpy()], turn)
                code = np.packbits(way > 0, axis=1)
                fit = abs(way).sum(axis=1) / math.sqrt(way.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(fit)],
                                                 [*batch.schema.names, "code", "fit"])

    return rows.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", code binary, fit double")


def estimated_distances(pivots: np.ndarray, turn: np.ndarray, k: int, spread: float, query_bits: int = 4) -> Measure:
    """Estimate all distances from the codes, and compute those that can be among the ``k`` smallest.

    ``spread`` is the width of the error bound in standard deviations.
    """
    wide = turn.shape[1]

    def measure(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors, length, fit = matrix(rows["features"]), rows["from_pivot"].to_numpy(), np.maximum(rows["fit"].to_numpy(), 1e-9)
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(vectors), -1)
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        error = spread * np.sqrt(np.maximum(1 - fit ** 2, 0) / (wide - 1)) / fit
        asked = matrix(queries["features"])
        ways = directions(asked, pivots[queries["cell"].to_numpy()], turn)
        low = ways.min(axis=1)
        step = np.maximum((ways.max(axis=1) - low) / (2 ** query_bits - 1), 1e-12)
        levels = np.rint((ways - low[:, None]) / step[:, None]).astype(np.uint8)
        planes = [np.packbits(levels >> b & 1, axis=1).view(np.uint64) for b in range(query_bits)]
        for n, (query, way, away, reach) in enumerate(zip(asked, ways, queries["from_pivot"].to_numpy(), queries["reach"].to_numpy())):
            met = sum(np.bitwise_count(codes & planes[b][n]).sum(axis=1, dtype=np.int64) << b for b in range(query_bits))
            product = (2 * (low[n] * ones + step[n] * met) - way.sum()) / math.sqrt(wide) / fit
            nearest = np.maximum(length ** 2 + away ** 2 - 2 * length * away * (product + error + spread * step[n] / math.sqrt(3) / fit), 0)
            exact = lambda at: ((vectors[at] - query) ** 2).sum(axis=1) ** 0.5
            limit = reach * (1 + 1e-9)
            if len(vectors) > k:
                limit = min(limit, exact(np.argpartition(nearest, k)[:k + 1]).max())
            chosen = np.flatnonzero(nearest <= limit ** 2 * (1 + 1e-9))
            yield chosen, exact(chosen)

    return measure


def nearest_vectors(queries: DataFrame, rows: DataFrame, k: int = 10, spread: float = 2.5, cell_rows: int = 4096,
                    max_cells: int = 1024) -> DataFrame:
    """The ``k`` nearest ``rows`` of every query by Euclidean distance: query_id, rank (from 1), vec_id, score.

    Both sides have vec_id and embedding; a row is no neighbour of a query with its own id. The score is the exact
    distance; ties go to the smaller id. Vectors that are null or zero, that hold a null or a number that isn't finite,
    or that are not as long as most, take no part; nor do rows without an id. Of rows with one id the least vector
    counts. Other columns are ignored, and an empty table gives an empty result. ``spread`` trades work against the
    chance of missing a neighbour.
    """
    def clean(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        good = table.where(F.col("vec_id").isNotNull() & finite(vector) & F.exists(vector, lambda x: x != 0))
        return good.groupBy(F.col("vec_id").cast("bigint").alias("id")).agg(F.min(vector).alias("features"))

    points = cut_lineage(of_one_length(clean(rows), "features"))
    count = points.count()
    if not count:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    pivots = choose_pivots(points, min(max_cells, math.ceil(count / cell_rows)))
    turn = rotation(pivots.shape[1])
    index = cut_lineage(encode(assign_cells(points, pivots), pivots, turn))
    cells = Cells.of(index, pivots, "euclidean", None, block_size(count, shuffle_partitions(rows.sparkSession)))
    asked = clean(queries).where(F.size("features") == pivots.shape[1])
    found = search_cells(asked, index, cells, k, estimated_distances(pivots, turn, k, spread), exclude_self=True)
    return found.select(F.col("q_id").alias("query_id"), F.col("nn").cast("int").alias("rank"), F.col("r_id").alias("vec_id"), F.col("distance").alias("score"))


def nearest_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(rows.where(F.col("vec_id") % 100 == 0), rows)
