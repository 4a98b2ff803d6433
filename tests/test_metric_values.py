"""Evaluation and exploration tables against plain Python on small made-up predictions and features."""

import datetime as dt
import math

import numpy as np
import pytest

from scanlake.operators import  training


@pytest.fixture(scope="module")
def answers():
    rng = np.random.default_rng(12)
    labels, shares = rng.integers(0, 3, 40), rng.dirichlet([1, 1, 1], 40).round(1)
    shares[:, 2] = 1 - shares[:, 0] - shares[:, 1]
    return labels, abs(shares.round(1)), rng.integers(0, 3, 40)


@pytest.fixture(scope="module")
def predictions(spark, answers):
    at = dt.datetime(2025, 1, 1)
    rows = [("r", "m", f"s{k}", int(a), int(b), p.tolist(), at) for k, (a, p, b) in enumerate(zip(*answers))]
    return spark.createDataFrame([*rows, rows[0]], "run_id string, model string, scan_id string, label int, prediction int, "
                                                   "probability array<double>, scored_at timestamp").cache()


def test_best_epoch_and_early_stop(spark):
    scores = [("a", e, "val", s) for e, s in enumerate([1.0, 3.0, 2.0, 3.0, 4.0, 1.0], 1)] + [("a", 1, "train", 9.0), ("b", 1, "val", 5.0)]
    table = spark.createDataFrame(scores, "run_id string, epoch int, phase string, accuracy double")
    assert {tuple(r) for r in training.best_epoch(table, patience=2).collect()} == {("a", 5, 4.0, 4), ("b", 1, 5.0, None)}


@pytest.fixture(scope="module")
def features(spark):
    rng = np.random.default_rng(13)
    values = {"a": rng.normal(size=30), "b": rng.exponential(size=30), "same": np.full(30, 2.0)}
    long = spark.createDataFrame([(f"s{k}", f, float(x)) for f, v in values.items() for k, x in enumerate(v)], "scan_id string, feature string, value double")
    return values, np.arange(30) % 2, long.cache(), spark.createDataFrame([(f"s{k}", k % 2) for k in range(30)], "scan_id string, label int")
