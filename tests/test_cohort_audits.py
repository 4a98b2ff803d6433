"""Run drift, repeat scans, stored copies, group maps and scoring from a stored classifier, against plain NumPy."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlake.operators.feature_quality import feature_run_drift, retest_reliability
from scanlake.plans.duplicate_volumes import duplicate_volumes

NAN = float("nan")


def test_drift_is_the_widest_gap_between_the_runs(spark):
    rng = np.random.default_rng(3)
    old, new = rng.integers(0, 9, 30).astype(float), rng.integers(2, 12, 25).astype(float)
    rows = [(f"s{i}", run, "a", float(v), datetime(2025, month, 1)) for run, month, values in (("run_1", 1, old), ("run_2", 2, new))
            for i, v in enumerate(values)]
    rows += [("s1", "run_2", "b", NAN, datetime(2025, 2, 1)), ("s2", "run_2", "b", None, datetime(2025, 2, 1))]
    store = spark.createDataFrame(rows + rows[:4], "scan_id string, run_id string, feature string, value double, written_at timestamp")
    got = {r["feature"]: r for r in feature_run_drift(store).collect()}
    gaps = [abs((new <= v).mean() - (old <= v).mean()) for v in range(12)]
    assert got["a"]["ks"] == pytest.approx(max(gaps)) and (got["a"]["n_new"], got["a"]["n_old"]) == (25, 30)
    assert got["a"]["mean_new"] == pytest.approx(new.mean())
    assert (got["b"]["n_new"], got["b"]["bad_new"], got["b"]["bad_old"], got["b"]["ks"]) == (0, 25, 30, None)
    lone = feature_run_drift(store.where("run_id = 'run_1'")).collect()
    assert [(r["feature"], r["n_old"], r["bad_old"], r["ks"]) for r in lone] == [("a", 0, 0, None)]
    assert feature_run_drift(store.limit(0)).count() == 0


def test_repeat_scans_agree_by_the_intraclass_correlation(spark):
    x, y = np.array([1.0, 2.0, 4.0, 7.0]), np.array([1.5, 2.0, 3.0, 8.0])
    rows = [(f"NSC1_000000{i}_MR{s}", "a", float(v)) for i in range(4) for s, v in ((2, x[i]), (10, y[i]), (11, 99.0))]
    rows += [("NSC1_0000008_MR1", "a", 5.0), ("NSC1_0000009_MR1", "a", NAN), ("NSC1_0000009_MR2", "a", 1.0)]
    rows += [("NSC1_0000001_MR2", "flat", 3.0), ("NSC1_0000001_MR10", "flat", 3.0), ("NSC1_0000001_MR2", "lone", 3.0)]
    got = {r["feature"]: r for r in retest_reliability(spark.createDataFrame(rows, "scan_id string, feature string, value double")).collect()}
    within, between = ((y - x) ** 2).sum() / 8, 2 * ((x + y) / 2).var(ddof=1)
    assert got["a"]["subjects"] == 4 and got["a"]["mean_change"] == pytest.approx((y - x).mean())
    assert got["a"]["within_sd"] == pytest.approx(within ** 0.5)
    assert got["a"]["icc"] == pytest.approx((between - within) / (between + within))
    assert (got["flat"]["subjects"], got["flat"]["within_sd"], got["flat"]["icc"]) == (1, 0.0, None)
    assert (got["lone"]["subjects"], got["lone"]["within_sd"]) == (0, None)


def test_copies_are_found_and_one_voxel_tells_apart(spark):
    def volume(file_id, scan, last):
        return [(file_id, scan, z, 1, 3, 2, [0.0, NAN, last if z else 1.0]) for z in (0, 1)]
    rows = volume(1, "A", 5.0) + volume(2, " b", 5.0) + volume(3, "C", 5.5) + volume(4, "a", 5.0) + volume(5, "D", 6.0) + volume(6, "D", 6.0)
    rows[0] = (*rows[0][:6], [-0.0, NAN, 1.0])
    slices = spark.createDataFrame(rows + rows[:3], "file_id long, scan_id string, z int, nx int, ny int, nz int, pixels array<double>")
    splits = spark.createDataFrame([("A", "train"), ("B", "test"), ("D", "val")], "scan_id string, split string")
    got = sorted(tuple(r) for r in duplicate_volumes(slices, splits).collect())
    assert got == [(1, "A", 1, 3, 2, True), (2, "B", 1, 3, 2, True), (4, "A", 1, 3, 2, True), (5, "D", 5, 2, 1, False), (6, "D", 5, 2, 1, False)]


def test_stored_classifier_agrees_with_the_fitted_one(spark, sf01, tmp_path):
    from scanlake.operators.models import logistic_regression_query
    from scanlake.plans.scan_scoring import fit_stored_classifier, score_new_scans, score_scans
    fit_stored_classifier(spark, sf01, str(tmp_path))
    scored = {r["scan_id"]: r for r in score_new_scans(spark, sf01, str(tmp_path)).collect()}
    for r in logistic_regression_query(spark, sf01).collect():
        assert np.allclose(scored[r["scan_id"]]["probability"], r["probability"], atol=1e-6)
    odd = spark.createDataFrame([("new", "no such feature", 1.0)], "scan_id string, feature string, value double")
    assert sum(score_scans(odd, str(tmp_path)).first()["probability"]) == pytest.approx(1)
