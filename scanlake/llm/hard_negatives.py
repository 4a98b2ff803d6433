"""Hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as well.

Scores are inner products. Rows are sorted by length into blocks, and a block keeps its unit vectors in one sorted list
per coordinate. A score above a threshold bounds the angle between anchor and row, and with it the values that the row
can have in any coordinate. So an anchor reads such a range from the lists of the coordinates where it is largest, and
only rows in all ranges are scored. Blocks whose longest row can't reach the threshold are never visited.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.llm.vectors import block_size, finite, of_one_length
from scanlake.operators.cells import matrix
from scanlake.session import cut_lineage, shuffle_partitions


class Block:
    """Rows of similar length with a sorted list per coordinate, made when it is first asked for."""

    def __init__(self, rows: pa.Table, focus: int = 3):
        self.ids, self.vectors, self.focus = rows["id"].to_numpy(), matrix(rows["features"]), focus
        length = np.linalg.norm(self.vectors, axis=1)
        self.longest = length.max()
        self.units = np.divide(self.vectors, length[:, None], out=np.zeros_like(self.vectors), where=length[:, None] > 0)
        labels = rows["label"].to_numpy()
        self.by_label, self.labels = labels.argsort(kind="stable"), np.sort(labels)
        self.label = labels
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def same_label(self, label: int) -> np.ndarray:
        return self.by_label[slice(*np.searchsorted(self.labels, [label, label + 1]))]

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = self.units[:, coordinate].argsort(kind="stable")
            self.lists[coordinate] = order, self.units[order, coordinate]
        return self.lists[coordinate]

    def feasible(self, anchor: np.ndarray, threshold: float) -> np.ndarray:
        """Rows that can score ``threshold`` or more, by the values of the anchor's largest coordinates."""
        length = np.linalg.norm(anchor)
        if threshold <= 0 or not length:
            return np.arange(len(self.ids))
        least = threshold / (length * self.longest) if self.longest else math.inf
        if least > 1 + 1e-9:
            return np.zeros(0, np.int64)
        angle, unit = math.acos(min(least, 1)) + 1e-7, anchor / length
        ranges = []
        for at in np.argsort(-abs(unit))[:self.focus].tolist():
            own = math.acos(max(-1, min(1, unit[at])))
            low, high = math.cos(min(math.pi, own + angle)), math.cos(max(0, own - angle))
            first, last = np.searchsorted(self.sorted_list(at)[1], [low - 1e-9, high + 1e-9])
            ranges.append((last - first, at, first, last, low - 1e-9, high + 1e-9))
        (_, at, first, last, *_), *others = sorted(ranges)
        found = self.sorted_list(at)[0][first:last]
        for _, at, _, _, low, high in others:
            values = self.units[found, at]
            found = found[(values >= low) & (values <= high)]
        return found

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Places of the ``k`` highest scores, ties by id."""
        if len(scores) > 4 * k:
            high = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            return high[np.lexsort((self.ids[rows[high]], -scores[high]))[:k]]
        return np.lexsort((self.ids[rows], -scores))[:k]


Found = Iterator[tuple]


def search_positives(k: int) -> Callable[[Block, dict], Found]:
    def search(block: Block, anchor: dict) -> Found:
        """(anchor, null, row, score): the anchor's ``k`` best rows with its own label."""
        vector = np.array(anchor["features"])
        own = block.same_label(anchor["label"])
        own = own[block.ids[own] != anchor["id"]]
        if len(own) > 8 * k:
            threshold = np.sort(block.vectors[own[:4 * k]] @ vector)[-k]
            reached = block.feasible(vector, threshold)
            own = reached[(block.label[reached] == anchor["label"]) & (block.ids[reached] != anchor["id"])]
        scores = block.vectors[own] @ vector
        for at in block.best(own, scores, k).tolist():
            yield anchor["id"], None, int(block.ids[own[at]]), float(scores[at])
    return search


def search_negatives(k: int, low: int, high: int) -> Callable[[Block, dict], Found]:
    def search(block: Block, anchor: dict) -> Found:
        """(anchor, positive, row, score): for each positive the ``k`` best rows of other labels within its limits."""
        vector = np.array(anchor["features"])
        rows = block.feasible(vector, min(p["score"] for p in anchor["positives"]) * low / 100)
        rows = rows[block.label[rows] != anchor["label"]]
        scores = block.vectors[rows] @ vector
        for positive in anchor["positives"]:
            fits = np.flatnonzero((100 * scores >= low * positive["score"]) & (100 * scores <= high * positive["score"]))
            for at in fits[block.best(rows[fits], scores[fits], k)].tolist():
                yield anchor["id"], positive["id"], int(block.ids[rows[at]]), float(scores[at])
    return search


def meet_blocks(rows: DataFrame, anchors: DataFrame, search: Callable[[Block, dict], Found]) -> DataFrame:
    """Let every anchor search the block that it names. A task holds one block and reads the anchors in batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number, block = [], None, None
        for batch in batches:
            key = 2 * batch.column("block").to_numpy().astype(np.int64) + batch.column("asks").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(key)]):
                part = batch.slice(a, b - a)
                if key[a] // 2 != number:
                    held, number, block = [], key[a] // 2, None
                if key[a] % 2 == 0:
                    held.append(part)
                elif held:
                    block = block or Block(pa.Table.from_batches(held))
                    found = list(zip(*(hit for anchor in part.to_pylist() for hit in search(block, anchor)))) or [[]] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                                                     ["anchor_id", "positive_id", "row_id", "score"])

    nothing = F.lit(None).cast("array<struct<id:bigint,score:double>>").alias("positives")
    both = (rows.select("block", F.lit(False).alias("asks"), "id", "label", "features", nothing)
            .union(anchors.select("block", F.lit(True), "id", "label", "features", "positives" if "positives" in anchors.columns else nothing)))
    dealt = both.repartition("block").sortWithinPartitions("block", "asks")
    return dealt.mapInArrow(run, "anchor_id bigint, positive_id bigint, row_id bigint, score double")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    ``rows`` has vec_id, label and embedding; ``is_anchor`` says by vec_id which of them are anchors. An anchor's
    positives are the ``positives`` other rows of its label with the highest inner products. For each, the result holds
    the ``negatives`` highest rows of other labels that score from ``low`` to ``high`` percent of the positive. Ties go
    to the smaller vec_id. Scores are computed in double precision, so they are exact for integers below 2^53. Rows
    take no part if their id, label or vector is null, if the vector holds a null or a number that isn't finite, or if
    it isn't as long as most. Of rows with one id the least vector and label count. Other columns are ignored; an empty
    table, or one label alone, gives an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    good = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(vector) & (F.size(vector) > 0))
    once = (good.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct(vector.alias("features"), F.col("label").cast("bigint").alias("label"))).alias("row"))
            .select("vec_id", "row.*"))
    points = cut_lineage(of_one_length(once, "features").withColumn("length", F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x * x))))
    count = points.count()
    blocks = math.ceil(count / block_size(count, shuffle_partitions(rows.sparkSession))) or 1
    placed = cut_lineage(points.repartitionByRange(blocks, F.desc("length"), F.xxhash64("vec_id")).withColumn("block", F.spark_partition_id()))
    anchors = placed.where(is_anchor).withColumnRenamed("vec_id", "id").drop("block")
    placed = placed.withColumnRenamed("vec_id", "id")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")
    found = meet_blocks(placed, anchors.join(placed.select("label", "block").distinct(), "label"), search_positives(positives))
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    pairs = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("row_id").alias("id"), "score")).alias("positives"))
    asking = cut_lineage(anchors.join(pairs, "id"))

    longest = F.array(*[F.struct(F.lit(r["block"]).alias("block"), F.lit(r["longest"]).alias("longest"))
                        for r in placed.groupBy("block").agg(F.max("length").alias("longest")).collect()] or [F.struct(F.lit(0).alias("block"), F.lit(0.0).alias("longest"))])
    least = F.array_min(F.transform("positives", lambda p: p["score"])) * low / 100
    near = F.filter(longest, lambda b: b["longest"] * F.col("length") * (1 + 1e-9) >= least)
    hits = meet_blocks(placed, asking.withColumn("block", F.explode(F.transform(near, lambda b: b["block"]))), search_negatives(negatives, low, high))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    scores = asking.select(F.col("id").alias("anchor_id"), F.explode("positives").alias("p")).select("anchor_id", F.col("p.id").alias("positive_id"), F.col("p.score").alias("positive_score"))
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).join(scores, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
