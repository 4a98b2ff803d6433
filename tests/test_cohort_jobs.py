"""Matching scans to files, choosing planes, and the jobs that turn a cohort into stored examples."""

import numpy as np
import pytest

from scanlake.operators import texture, volumes
from scanlake.plans.cohort_etl import cohort_etl
from scanlake.plans.feature_table import chosen_files
from scanlake.sources import catalog

PLANES = "file_id long, scan_id string, z int, nx int, ny int, nz int, pixels array<double>"


def planes_of(spark, cubes):
    return spark.createDataFrame([(f, f"S{f}", z, *v.shape[1:], len(v), v[z].ravel().tolist()) for f, v in cubes.items() for z in range(len(v))], PLANES)


def test_sessions_are_matched_by_the_id_in_the_path(spark):
    a, b = "NSC1_0000001_MR1", "NSC1_0000002_MR1"
    files = spark.createDataFrame([(1, f"x/{a}/raw.img"), (2, f"x/{a}/T88_b.img"), (3, f"x/{a}/t88_a.img"), (3, f"x/{a}/t88_a.img"), (4, f"x/{b}2/raw.img"), (5, "readme")], "file_id long, path string")
    got = catalog.match_scan_files(spark.createDataFrame([(a,), (b,), (a,)], "scan_id string"), files).collect()
    assert {r["scan_id"]: r["file_id"] for r in got if r["scan_id"] == a} == {a: 2}  # upper case sorts first


def test_first_scans_of_every_class(spark):
    slices = spark.createDataFrame([(s,) for s in (" nsc1_3", "NSC1_1", "NSC1_1", "NSC1_2", "NSC1_4", "NSC1_9")], "scan_id string")
    labels = spark.createDataFrame([("NSC1_1", 0), ("NSC1_2", 0), ("NSC1_3", 0), ("NSC1_4", 1), ("NSC1_5", 1)], "scan_id string, label int")
    got = catalog.examples_per_class(slices, labels, 2).collect()
    assert sorted((r["label"], r["rank"], r["scan_id"]) for r in got) == [(0, 1, "NSC1_1"), (0, 2, "NSC1_2"), (1, 1, "NSC1_4")]


def test_preprocessing_scales_by_the_kept_planes(spark):
    rng = np.random.default_rng(1)
    cubes = {1: rng.normal(size=(8, 3, 4)), 2: rng.normal(size=(2, 3, 4)), 3: np.full((4, 3, 4), np.nan)}
    cubes[1][0, 0, 0] = 1e6  # outside the core
    got = {(r["file_id"], r["z"]): r["pixels"] for r in volumes.preprocess_volumes(planes_of(spark, cubes), k=3).collect()}
    want = {1: cubes[1][2:5], 2: cubes[2]}
    assert set(got) == {(f, z) for f, v in want.items() for z in range(len(v))}
    for (f, z), pixels in got.items():
        v = want[f]
        assert np.allclose(pixels, ((v[z] - v.min()) / (v.max() - v.min())).ravel())


def test_informative_planes_by_weighted_variance(spark):
    rng = np.random.default_rng(2)
    cubes = {f: rng.random((44, 3, 4)) * rng.random((44, 1, 1)) for f in (1, 2)}
    cubes[3] = rng.random((12, 3, 4))  # too few planes inside the window
    got = {}
    for r in volumes.informative_slices(planes_of(spark, cubes)).collect():
        got.setdefault(r["file_id"], {})[r["rank"]] = r["z"]
    for f, v in cubes.items():
        scaled = ((v - v.min()) / (v.max() - v.min() + 1e-6))[4:39]
        found = {z: p.var() for z, p in enumerate(scaled) if p.mean() > 0.01}
        inside = {z: s * np.exp(-0.5 * ((z - 17.5) / 2.5) ** 2) for z, s in found.items() if 5 <= z <= 30}
        scores = inside if len(inside) >= 5 else found
        assert got[f] == dict(enumerate(sorted(sorted(scores, key=lambda z: (-scores[z], z))[:5]), 1))


def test_texture_is_averaged_over_three_planes(spark):
    rng = np.random.default_rng(3)
    cubes = {1: rng.random((8, 9, 9)), 2: rng.random((2, 9, 9))}
    got = {(r["file_id"], r["feature"]): r["value"] for r in texture.texture_over_slices(planes_of(spark, cubes)).collect()}
    for f, chosen in ((1, (2, 4, 6)), (2, (0, 1, 1))):  # a plane chosen twice counts twice
        for names, values in ((texture.GLCM_FEATURES, texture.glcm_values), (texture.LBP_FEATURES, texture.lbp_values), (texture.GABOR_FEATURES, texture.gabor_values)):
            want = np.mean([values(cubes[f][z]) for z in chosen], axis=0)
            assert np.allclose([got[f, n] for n in names], want)


def test_cohort_job_stores_core_planes_and_features(spark, sf01, tmp_path):
    summary = {r["file_id"]: r for r in cohort_etl(spark, sf01, str(tmp_path), k=5).collect()}
    assert set(summary) == {r["file_id"] for r in chosen_files(spark, sf01).collect()}
    stored = spark.read.parquet(f"{tmp_path}/planes").collect()
    assert stored and {r["z"] for r in stored} <= set(range(5))
    for r in stored:
        assert summary[r["file_id"]]["label"] == r["label"] and 0 <= min(r["pixels"]) and max(r["pixels"]) <= 1
    assert sum(r["planes"] for r in summary.values()) == len(stored)
    assert all(r["features"] > 0 for r in summary.values() if r["planes"])
