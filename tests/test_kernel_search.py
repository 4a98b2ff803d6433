"""Support vector machines: kernel maps, the solver, and a search that finds the setting for planted signal."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from scanlake.operators.models import ml_frame, predictions, svm_classifier


def test_ring_needs_a_curved_kernel(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(240, 2)) * [1, 100]  # the second feature has another scale, the third never varies
    label = ((x / [1, 100]) ** 2).sum(axis=1) > 1.4
    rows = spark.createDataFrame([(f"s{k:03d}", int(c), [*map(float, v), 7.0]) for k, (v, c) in enumerate(zip(x, label))], "scan_id string, label int, features array<double>")
    train, test = rows.where("scan_id < 's160'"), rows.where("scan_id >= 's160'")
    found, model = svm_classifier(train, test, (1, 10), ("linear", "rbf"), ("scale", 1))
    found = {r["scan_id"]: r for r in found.collect()}
    assert model.stages[0].getOrDefault("kernel") == "rbf" and len(found) == 80
    assert np.mean([r["prediction"] == r["label"] for r in found.values()]) > 0.9
    assert all(sum(r["probability"]) == pytest.approx(1) for r in found.values())
    model.save(str(tmp_path / "model"))
    again = predictions(PipelineModel.load(str(tmp_path / "model")), ml_frame(test)).collect()
    assert {r["scan_id"]: r["probability"] for r in again} == {s: r["probability"] for s, r in found.items()}


def test_three_classes_on_a_line(spark):
    rows = spark.createDataFrame([(f"s{k:03d}", k % 3, [k % 3 * 4 + k / 100, 1.0]) for k in range(90)], "scan_id string, label int, features array<double>")
    found, model = svm_classifier(rows, rows, (1,), ("linear",), balanced=False)
    assert found.where("prediction = label").count() >= 85 and model.stages[0].getOrDefault("kernel") == "linear"
