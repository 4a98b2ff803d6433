"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.session import cut_lineage


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them: the larger ones, or with ``both_ways`` off the smaller."""
    if both_ways:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(least, "a")
    if both_ways:
        pairs = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        pairs = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return pairs.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge, ``root`` being the smallest node that it reaches.

    ``edges`` has columns a and b of one orderable type. Large-star and small-star steps alternate until no edge
    changes; each step is an aggregation and a join, so no node's neighbours are gathered in one place, and the steps
    grow with the logarithm of the graph's size. Every round is written to the checkpoint folder.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges, before = cut_lineage(_stars(_stars(edges, True), False)), state
