"""Classifier helpers on small made-up feature rows, and the classification jobs on the cohort."""

import json

import numpy as np
import pytest

from scanlake.operators import models
from scanlake.plans import classification

ROWS = "scan_id string, label int, features array<double>, split string"


@pytest.fixture(scope="module")
def blobs():
    """Three groups of points around far corners; the second feature says nothing."""
    rng = np.random.default_rng(9)
    return [(f"s{i:02d}", i % 3, [float(v) for v in (10 * (i % 3) + rng.normal(), rng.normal())]) for i in range(36)]


@pytest.fixture(scope="module")
def rows(spark, blobs):
    return spark.createDataFrame([(*r, "train" if i < 30 else "test") for i, r in enumerate(blobs)], ROWS)


def test_clusters_and_their_inertia(rows, blobs):
    found, _ = models.kmeans_clusters(rows, starts=3)
    got = {r["scan_id"]: r for r in found.collect()}
    assert len({(label, got[s]["cluster"]) for s, label, _ in blobs}) == 3 == len({r["cluster"] for r in got.values()})
    train = np.array([[label, *x] for _, label, x in blobs[:30]])
    inertia = sum(((part - part.mean(axis=0)) ** 2).sum() for part in (train[train[:, 0] == c, 1:] for c in range(3)))
    assert got["s00"]["inertia"] == pytest.approx(inertia)


def test_search_prefers_the_setting_that_fits_and_importance_names_the_feature(rows):
    pipe, lr = models.logistic_pipeline()
    grid = [{lr.regParam: 1e6}, {lr.regParam: 1e-3}]
    best, scores = models.tune_model(pipe, grid, models.ml_frame(rows))
    assert scores[1] == pytest.approx(1) and scores[0] < 0.9
    assert best.stages[-1].getRegParam() == 1e-3
    forest, rf = models.forest_pipeline()
    fitted = forest.fit(models.ml_frame(rows, weights=True), {rf.numTrees: 10})
    top = {r["model"]: r["feature"] for r in models.feature_importance(best, fitted, ["place", "noise"]).where("rank = 1").collect()}
    assert top == {"logistic_regression": "place", "random_forest": "place"}


def test_training_from_the_feature_store_with_balanced_classes(spark, sf01):
    table = {r["model"]: r for r in classification.train_from_feature_store(spark, sf01, balanced=True).collect()}
    assert set(table) == {"logistic_regression", "random_forest", "svm_classifier"}
    assert all(0 <= r[c] <= 1 for r in table.values() for c in ("accuracy", "weighted_f1", "macro_f1"))


def test_forest_remembers_nodes_and_predicts_the_same(spark):
    rows = spark.createDataFrame([(f"s{k}", k % 3, [float(k % 7), float(k * k % 11), float(k % 3 + k % 2)]) for k in range(90)],
                                 "scan_id string, label int, features array<double>")
    framed, found = models.ml_frame(rows).cache(), []
    for remembers in (True, False):
        pipe, forest = models.forest_pipeline(weights=False)
        assert forest.getCacheNodeIds()
        model = pipe.fit(framed, {forest.cacheNodeIds: remembers, forest.numTrees: 10, forest.maxDepth: 8})
        found.append(sorted(map(str, models.predictions(model, framed).collect())))
    assert found[0] == found[1]


def test_forest_search_fits_one_forest_for_all_sizes(rows, monkeypatch):
    fitted = []
    fit = models.Forest._fit
    monkeypatch.setattr(models.Forest, "_fit", lambda self, data: fitted.append((self.getNumTrees(), self.getMaxDepth())) or fit(self, data))
    framed = models.stratified_folds(models.ml_frame(rows, weights=True), 2)
    _, best = models.forest_search(models.fold_parts(framed), trees=(3, 6), depths=(4, 2), leaves=(1,), bootstrap=(True,))
    assert fitted == [(6, 4)] * 2 and {p.name: v for p, v in best.items()}["numTrees"] in (3, 6)


def test_forest_search_packs_rows_into_few_tasks(rows, monkeypatch):
    tasks = []
    fit = models.Forest._fit
    monkeypatch.setattr(models.Forest, "_fit", lambda self, data: tasks.append(data.rdd.getNumPartitions()) or fit(self, data))
    framed = models.ml_frame(rows, weights=True)
    models.forest_search([(framed.repartition(6), framed)], trees=(2,), depths=(2,), leaves=(1,), bootstrap=(True,))
    assert tasks == [1]
