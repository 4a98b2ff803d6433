"""Searches for nearest rows that skip whole groups of rows.

Rows are grouped into cells around pivots, and every cell knows how many rows it has and how far they lie from its
pivot. A query first searches the cells that surely hold enough neighbours. The k-th distance found there bounds the
rest of the search: by the triangle inequality most other cells, and most rows of the cells still visited, can't
hold a nearer row. Only the best k rows of a query leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.session import cut_lineage

#: length of each row of differences
METRICS = {"euclidean": lambda d: ((d ** 2).sum(axis=-1)) ** 0.5, "manhattan": lambda d: abs(d).sum(axis=-1),
           "chebyshev": lambda d: abs(d).max(axis=-1)}

#: share of a distance that rounding can't reach
SLACK = 1e-9


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a float64 matrix."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False) if isinstance(vectors, pa.Array) else pc.list_flatten(vectors).to_numpy()
    return flat.astype(np.float64).reshape(len(vectors), -1)


def choose_pivots(rows: DataFrame, count: int) -> np.ndarray:
    """At most ``count`` different vectors of ``rows`` (id, features), drawn by a hash of the id."""
    drawn = rows.select("features").orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(2 * count).collect()
    return np.array(list(dict.fromkeys(tuple(r["features"]) for r in drawn))[:count], dtype=np.float64)


def to_pivots(points: np.ndarray, pivots: np.ndarray, metric: str) -> np.ndarray:
    """Distance of every point to every pivot, which doesn't depend on the other points."""
    return np.stack([METRICS[metric](points - p) for p in pivots], axis=1)


def nearest_pivot(points: np.ndarray, pivots: np.ndarray, metric: str) -> np.ndarray:
    if metric == "euclidean":  # much faster, and a near tie may go either way
        return ((pivots ** 2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
    return to_pivots(points, pivots, metric).argmin(axis=1)


def assign_cells(rows: DataFrame, pivots: np.ndarray, metric: str = "euclidean") -> DataFrame:
    """Add ``cell``, the nearest pivot of each row's ``features``, and ``from_pivot``, the distance to it."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch.column("features"))
                cell = nearest_pivot(points, pivots, metric)
                columns = [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(METRICS[metric](points - pivots[cell]))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cell", "from_pivot"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(assign, f"{fields}, cell int, from_pivot double")


@dataclass(frozen=True)
class Cells:
    """What a search must know of the cells: one entry per cell and value of the ``match`` column, if there is one."""

    pivots: np.ndarray
    metric: str
    match: str | None
    values: list
    cell: np.ndarray
    rows: np.ndarray
    radius: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, assigned: DataFrame, pivots: np.ndarray, metric: str, match: str | None, block_rows: int) -> Cells:
        keys = [match, "cell"] if match else ["cell"]
        found = assigned.groupBy(*keys).agg(F.count("*").alias("rows"), F.max("from_pivot").alias("radius")).orderBy(*keys).collect()
        rows = np.array([r["rows"] for r in found], np.int64)
        return cls(pivots, metric, match, [r[match] if match else None for r in found], np.array([r["cell"] for r in found], np.int32),
                   rows, np.array([r["radius"] for r in found], np.float64), -(-rows // block_rows))

    def visits(self, queries: DataFrame, k: int, rest: bool = False) -> DataFrame:
        """One row for every query (id, features) and block of a cell that it must search, with columns cell, block,
        from_pivot and ``reach``: no row farther than that is among the k nearest.

        The first search takes cells that surely hold k rows; with ``rest`` it takes all others within ``reach``,
        which ``queries`` must then have.
        """
        names = [c for c in queries.columns if c != "reach"]

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                groups = batch.column(self.match).to_pylist() if self.match else [None] * batch.num_rows
                for value in set(groups):
                    here = np.flatnonzero([v == value for v in self.values])
                    some = np.flatnonzero([g == value for g in groups])
                    if not len(here):
                        continue
                    part = batch.take(pa.array(some))
                    away = to_pivots(matrix(part.column("features")), self.pivots[self.cell[here]], self.metric)
                    far = (away + self.radius[here]) * (1 + SLACK)
                    order = far.argsort(axis=1, kind="stable")
                    before = self.rows[here][order].cumsum(axis=1) - self.rows[here][order]
                    first = np.zeros(away.shape, bool)
                    np.put_along_axis(first, order, before < k, axis=1)
                    if rest:
                        reach = part.column("reach").fill_null(math.inf).to_numpy()
                        q, c = np.nonzero(~first & (away <= (self.radius[here] + reach[:, None]) * (1 + SLACK)))
                    else:
                        reach = np.where(self.rows[here].sum() >= k, np.where(first, far, 0).max(axis=1), math.inf)
                        q, c = np.nonzero(first)
                    blocks = self.blocks[here[c]]
                    block = np.arange(blocks.sum()) - np.repeat(blocks.cumsum() - blocks, blocks)
                    q, c = np.repeat(q, blocks), np.repeat(c, blocks)
                    yield pa.RecordBatch.from_arrays(
                        [*part.select(names).take(pa.array(q)).columns, pa.array(self.cell[here[c]]), pa.array(block.astype(np.int32)),
                         pa.array(away[q, c]), pa.array(reach[q])], [*names, "cell", "block", "from_pivot", "reach"])

        fields = ", ".join(f"`{c}` {queries.schema[c].dataType.simpleString()}" for c in names)
        return queries.mapInArrow(visit, f"{fields}, cell int, block int, from_pivot double, reach double")


#: gets queries and rows of one block and yields, for every query, rows that hold its k nearest and their distances
Measure = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]


def direct_distances(metric: str) -> Measure:
    """Direct differences, which keep ties exact, for the rows whose distance to the pivot lets them be near enough."""
    def measure(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        Q, R, at = matrix(queries["features"]), matrix(rows["features"]), rows["from_pivot"].to_numpy()
        order = at.argsort(kind="stable")
        R, at = R[order], at[order]
        for q, away, reach in zip(Q, queries["from_pivot"].to_numpy(), queries["reach"].to_numpy()):
            slack = SLACK * (away + reach)
            a, b = np.searchsorted(at, [away - reach - slack, away + reach + slack]) if reach < math.inf else (0, len(at))
            yield order[a:b], METRICS[metric](R[a:b] - q)
    return measure


def search_blocks(visits: DataFrame, rows: DataFrame, cells: Cells, k: int, measure: Measure, exclude_self: bool = False,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """(q_id, r_id, distance, and the ``carry`` columns of ``rows``): the k nearest in every block visited, ties by id."""
    blocks = {(v, int(c)): int(b) for v, c, b in zip(cells.values, cells.cell, cells.blocks) if b > 1}
    block = F.lit(0)
    for (value, cell), n in blocks.items():
        here = (F.col("cell") == cell) & (F.col(cells.match).eqNullSafe(F.lit(value)) if cells.match else F.lit(True))
        block = F.when(here, F.pmod(F.xxhash64("id"), F.lit(n))).otherwise(block)
    keys = [*([cells.match] if cells.match else []), "cell", "block"]
    taken = ["q_id", "r_id", "distance", *carry]
    q_type, r_type = (frame.schema["id"].dataType.simpleString() for frame in (visits, rows))
    schema = ", ".join([f"q_id {q_type}", f"r_id {r_type}", "distance double", *(f"{c} {rows.schema[c].dataType.simpleString()}" for c in carry)])

    def search(queries: pa.Table, there: pa.Table) -> pa.Table:
        picked, of, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(queries) and len(there):
            ids, own = there["id"].to_numpy(), queries["id"].to_pylist()
            place = np.empty(len(ids), np.int64)
            place[ids.argsort(kind="stable")] = np.arange(len(ids))
            for n, (at, distance) in enumerate(measure(queries, there)):
                if exclude_self:
                    other = ids[at] != own[n]
                    at, distance = at[other], distance[other]
                if len(at) > 4 * k:  # sort only what can be among the k nearest
                    near = distance <= np.partition(distance, k - 1)[k - 1]
                    at, distance = at[near], distance[near]
                best = np.lexsort((place[at], distance))[:k]
                picked.append(at[best])
                distances.append(distance[best])
                of.append(np.full(len(best), n))
        picked, of = pa.array(np.concatenate(picked)), pa.array(np.concatenate(of))
        return pa.table([queries["id"].take(of), there["id"].take(picked), pa.array(np.concatenate(distances)),
                         *(there[c].take(picked) for c in carry)], taken)

    placed = rows.withColumn("block", block.cast("int"))
    return visits.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInArrow(search, schema)


def nearest(found: DataFrame, k: int) -> DataFrame:
    """Number the k nearest rows of each query in ``nn``, from 1; ties by id."""
    order = Window.partitionBy("q_id").orderBy("distance", "r_id")
    return found.withColumn("nn", F.row_number().over(order)).where(F.col("nn") <= k)


def search_cells(queries: DataFrame, rows: DataFrame, cells: Cells, k: int, measure: Measure, exclude_self: bool = False,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """The k nearest ``rows`` (id, features, cell, from_pivot) of every query (id, features), numbered in ``nn``."""
    need = k + exclude_self
    first = search_blocks(cells.visits(queries, need), rows, cells, k, measure, exclude_self, carry)
    if len(set(cells.cell)) == 1:
        return nearest(first, k)
    first = cut_lineage(nearest(first, k))
    reach = first.where(F.col("nn") == k).select(F.col("q_id").alias("id"), F.col("distance").alias("reach"))
    rest = cells.visits(queries.join(reach, "id", "left"), need, rest=True)
    return nearest(first.drop("nn").union(search_blocks(rest, rows, cells, k, measure, exclude_self, carry)), k)
