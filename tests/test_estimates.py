"""Estimates from ranks and samples against direct calculation on small made-up rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlake.functions.ranking import rank_within


def digamma(n):
    return -0.5772156649015329 + sum(1 / k for k in range(1, n))


def information(x, y, k=3):
    """The estimate by its definition: count what lies nearer than the k-th neighbour of the same class."""
    kept = np.array([(y == c).sum() > 1 for c in y])
    x, y, total = x[kept], y[kept], 0.0
    for v, c in zip(x, y):
        own = np.sort(abs(x[y == c] - v))
        near = min(k, len(own) - 1)
        radius = own[near]
        inside = (abs(x - v) < radius).sum() if radius > 0 else (x == v).sum()
        total += digamma(near) - digamma(len(own)) - digamma(int(inside))
    return max(0.0, total / len(x) + digamma(len(x)))


def test_ranks_over_many_buckets(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(97)).alias("v"))
    found = rank_within(rows, ["g"], [F.desc("v"), F.col("id")], buckets=13).collect()
    for g in (None, 1, 2):
        mine = sorted((r for r in found if r["g"] == g), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 1001)) and mine == sorted(mine, key=lambda r: (-r["v"], r["id"]))
