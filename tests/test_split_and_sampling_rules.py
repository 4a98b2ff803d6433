"""Splits, class balance, synthetic rows and scoring: their rules checked row by row on made-up cohorts."""

import math
from collections import Counter

import numpy as np
import pytest

from scanlake.operators import imputation, sampling, scoring, splits


@pytest.fixture(scope="module")
def cohort(spark):
    rows = [(f"NSC1_{s:07d}_MR{k}", f"NSC1_{s:07d}", 0 if s % 4 else 1) for s in range(40) for k in range(1, 2 + s % 3)]
    return spark.createDataFrame(rows, "scan_id string, subject_id string, label int").cache()


def test_splits_by_ratio_range_and_class(cohort):
    by_subject = {(r["subject_id"], r["split"]) for r in splits.split_by_ratio(cohort).collect()}
    assert Counter(s for _, s in by_subject) == {"train": 28, "val": 6, "test": 6}
    scans = sorted(r["scan_id"] for r in cohort.collect())
    got = {r["scan_id"]: r["split"] for r in splits.split_by_range(cohort, 3, 49).collect()}
    rest = len(scans) - 47
    assert {s for s in got if got[s] == "train"} == set(scans[3:50]) and Counter(got.values())["test"] == math.floor(rest * 2 / 3 + 0.5)
    shares = Counter((r["label"], r["split"]) for r in splits.split_stratified(cohort).collect())
    counts = Counter(r["label"] for r in cohort.collect())
    for label, n in counts.items():
        assert abs(shares[label, "test"] - 0.2 * n) <= 1 and abs(shares[label, "val"] - 0.1 * n) <= 1.2
    assert sum(n for (_, s), n in shares.items() if s == "test") == math.ceil(0.2 * len(scans))


def test_grouped_folds_fill_the_lightest_first(cohort):
    sizes, loads, want = Counter(r["subject_id"] for r in cohort.collect()), [0] * 5, {}
    for subject in sorted(sizes, key=lambda s: (-sizes[s], s)):
        want[subject] = loads.index(min(loads))
        loads[want[subject]] += sizes[subject]
    rows = splits.group_kfold(cohort).collect()
    assert {r["subject_id"]: r["outer_fold"] for r in rows} == want
    assert all((r["split"] == "test") == (r["outer_fold"] == 0) for r in rows)


def test_label_scheme_from_ratings(spark):
    scheme = lambda *rows: splits.choose_label_scheme(spark.createDataFrame(rows, "split string, cdr double")).first()["scheme"]
    test = [("test", x) for x in (0.0, 0.5, 1.0)]
    assert scheme(("train", 0.0), ("train", 0.5), ("test", 0.0), ("test", 1.0)) == "binary"
    assert scheme(("train", 0.0), ("train", 1.0), *test) == "three_class"
    assert scheme(("train", 0.0), ("train", 1.0), ("test", 0.0), ("test", 1.0), ("test", 2.0)) == "unchanged"


def test_class_weights_targets_and_shares(spark):
    rows = spark.createDataFrame([(f"s{k}", int(k >= 6) + int(k >= 9), "train" if k % 2 else "test") for k in range(10)], "scan_id string, label int, split string")
    assert {r["label"]: r["weight"] for r in sampling.class_weights(rows).collect()} == pytest.approx({0: 10 / 18, 1: 10 / 9, 2: 10 / 3})
    shares = {(r["split"], r["label"]): (r["n"], r["percentage"]) for r in sampling.class_distribution(rows).collect()}
    assert shares["all", 0] == (6, 60.0) and shares["train", 2] == (1, 20.0) and ("test", 2) not in shares
    counts = {0: 100, 1: 30, 2: 90}
    assert sampling.sampling_targets(counts) == [(0, 100, 100, "auto"), (1, 30, 80, "grow"), (2, 90, 90, "auto")]
    assert sampling.sampling_targets(counts, focus=1)[1] == (1, 30, 60, "grow")
    assert [t for _, _, t, _ in sampling.sampling_targets(counts, {1: 0.5, 2: 0.95})] == [100, 50, 95]


def test_weighted_draws_and_batches(spark):
    rows = spark.createDataFrame([(f"s{k:03d}", int(k >= 90)) for k in range(100)], "scan_id string, label int")
    drawn = sampling.weighted_sample(rows, 3000).collect()
    assert len({r["draw"] for r in drawn}) == 3000 and 0.45 < sum(r["label"] for r in drawn) / 3000 < 0.55
    batches = sampling.shuffle_batches(rows, 32).collect()
    assert Counter(r["batch"] for r in batches) == {0: 32, 1: 32, 2: 32, 3: 4} and len({r["scan_id"] for r in batches}) == 100
    assert {r["batch"] for r in sampling.shuffle_batches(rows, 32, drop_last=True).collect()} == {0, 1, 2}


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(14)
    found = {f"p{k:02d}": (int(k >= 20), rng.normal(size=3) + (k >= 20)) for k in range(28)}
    return found, spark.createDataFrame([(i, c, x.tolist()) for i, (c, x) in found.items()], "id string, label int, features array<double>").cache()


def test_imputed_and_standardised_with_training_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", "f", 1.0), ("b", "f", 3.0), ("c", "f", nan), ("d", "f", inf), ("a", "g", None), ("b", "g", nan), ("c", "g", 7.0), ("d", "g", 7.0)]
    long, fit = spark.createDataFrame(rows, "scan_id string, feature string, value double"), spark.createDataFrame([("a",), ("b",)], "scan_id string")
    filled = imputation.impute_nonfinite(long, fit)
    assert {(r["scan_id"], r["feature"]): r["value"] for r in filled.where("imputed").collect()} == {
        ("c", "f"): 2.0, ("d", "f"): 2.0, ("a", "g"): 0.0, ("b", "g"): 0.0}
    scaled = {(r["scan_id"], r["feature"]): r["value"] for r in imputation.standardize_features(filled, fit).collect()}
    assert [scaled[s, "f"] for s in "abcd"] == [-1, 1, 0, 0] and scaled["c", "g"] == 7.0


def test_scores_of_a_linear_model(spark):
    rows = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0]), ("c", [float("nan"), 0.0])], "scan_id string, features array<double>")
    got = {r["scan_id"]: r for r in scoring.batch_score(rows, scoring.linear_predict_fn([[1, 0], [0, 1]], [0, 0]), 2, 2).collect()}
    assert set(got) == {"a", "b"} and got["a"]["prediction"] == 0 and got["b"]["prediction"] == 1
    assert got["b"]["probability"] == pytest.approx([1 / (1 + math.e ** 2), 1 / (1 + math.e ** -2)])
