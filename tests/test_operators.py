"""Volume, feature, evaluation, neighbour, split, sampler and segmentation operators
against brute-force NumPy or their laws, on small made-up rows (with copies, NaN and odd shapes)."""

import datetime as dt
import math

import numpy as np
import pytest

from scanlake.operators import  sampling, segmentation, splits, volumes

PLANE_SCHEMA = "file_id long, scan_id string, z int, nx int, ny int, nz int, pixels array<double>"


def make_volume(fid, sid, vol):
    nz, nx, ny = vol.shape
    return [(fid, sid, z, nx, ny, nz, [float(v) for v in vol[z].reshape(-1)]) for z in range(nz)]


@pytest.fixture(scope="module")
def vols():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 20, size=(6, 4, 5)).astype(float)
    b = rng.normal(size=(4, 3, 3))
    return {1: a, 2: b}


@pytest.fixture(scope="module")
def planes(spark, vols):
    rows = make_volume(1, "S1", vols[1]) + make_volume(2, "S2", vols[2])
    rows.append(rows[0])  # a plane written twice
    return volumes.volumes(spark.createDataFrame(rows, PLANE_SCHEMA))


def test_volumes_drop_copies_and_minmax(planes, vols):
    assert planes.count() == 10
    got = {(r["file_id"], r["z"]): np.array(r["pixels"]) for r in volumes.normalize_minmax(planes).collect()}
    for fid, v in vols.items():
        want = (v - v.min()) / (v.max() - v.min())
        for z in range(v.shape[0]):
            assert np.allclose(got[(fid, z)], want[z].reshape(-1))


def test_crop_and_core_renumber(planes):
    crop = volumes.crop_slices(planes, lo=1, hi=3).collect()
    assert sorted((r["file_id"], r["z"], r["source_z"]) for r in crop) == [
        (1, 0, 1), (1, 1, 2), (2, 0, 1), (2, 1, 2)]
    core = volumes.core_slices(planes, k=2).collect()
    assert sorted((r["file_id"], r["source_z"]) for r in core) == [(1, 2), (1, 3), (2, 1), (2, 2)]


def preds_frame(spark, rows):
    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([("r", "m", f"s{i}", lab, pred, prob, t) for i, (lab, pred, prob) in enumerate(rows)],
                                 "run_id string, model string, scan_id string, label int, prediction int, "
                                 "probability array<double>, scored_at timestamp")


def brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_split_by_subject_is_subject_safe(spark):
    rows = [(f"NSC1_{s:07d}_MR{k}", f"{s:07d}") for s in range(40) for k in range(1, 1 + s % 3 + 1)]
    df = spark.createDataFrame(rows, "scan_id string, subject_id string")
    out = splits.split_by_subject(df).collect()
    per_subject = {}
    for r in out:
        per_subject.setdefault(r["subject_id"], set()).add(r["split"])
    assert all(len(v) == 1 for v in per_subject.values())
    n_test = sum(1 for v in per_subject.values() if v == {"test"})
    assert n_test == math.ceil(0.2 * 40)
    assert len(out) == len(rows)


def test_oversample_and_undersample_counts(spark):
    rows = [(f"s{i}", 0) for i in range(10)] + [(f"t{i}", 1) for i in range(4)] + [(f"u{i}", 2) for i in range(1)]
    df = spark.createDataFrame(rows, "scan_id string, label int")
    over = sampling.class_counts(sampling.oversample(df))
    assert over == {0: 10, 1: 10, 2: 10}
    under = sampling.undersample(df).collect()
    assert sorted(r["label"] for r in under) == [0, 1, 2] and len({r["scan_id"] for r in under}) == 3


def test_largest_region_eight_connected():
    mask = np.zeros((6, 6), dtype=bool)
    mask[0, 0] = mask[1, 1] = mask[2, 2] = True          # diagonal chain: one 8-connected region of 3
    mask[4:6, 4:6] = True                                 # a 2x2 block
    mask[0, 5] = True                                     # a single pixel
    sizes = sorted(segmentation.label_regions(mask))
    assert sizes == [1, 3, 4]
