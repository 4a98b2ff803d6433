"""Volume, plane and region operators against direct NumPy calculations on small random volumes."""

import re

import numpy as np
import pytest

from scanlake import session
from scanlake.operators import segmentation, volumes

SCHEMA = "file_id long, scan_id string, z int, nx int, ny int, nz int, pixels array<double>"


@pytest.fixture(scope="module")
def cubes():
    rng = np.random.default_rng(5)
    return {1: rng.integers(0, 9, (6, 4, 8)).astype(float), 2: rng.normal(size=(5, 8, 4)), 3: np.zeros((2, 4, 4))}  # z, x, y


@pytest.fixture(scope="module")
def planes(spark, cubes):
    rows = [(f, f"S{f}", z, *v.shape[1:], v.shape[0], v[z].ravel().tolist()) for f, v in cubes.items() for z in range(len(v))]
    return spark.createDataFrame(rows, SCHEMA)


def by_plane(frame, *keys):
    return {tuple(r[k] for k in keys): r for r in frame.collect()}


def test_planes_along_every_axis(planes, cubes):
    got = by_plane(volumes.slice_dataset(planes), "file_id", "axis", "idx")
    for file, v in cubes.items():
        want = {(0, x): v[:, x, :].T for x in range(v.shape[1])} | {(1, y): v[:, :, y].T for y in range(v.shape[2])} | {(2, z): v[z] for z in range(len(v))}
        assert {k[1:] for k in got if k[0] == file} == set(want)
        for (axis, idx), image in want.items():
            row = got[file, axis, idx]
            assert (row["height"], row["width"]) == image.shape and row["pixels"] == image.ravel().tolist()


def test_resampling_is_linear_along_each_axis(planes, cubes):
    got = by_plane(volumes.resize_volumes(planes, (3, 5, 4)), "file_id", "z")
    for file, want in cubes.items():
        for axis, t in ((1, 3), (2, 5), (0, 4)):
            n = want.shape[axis]
            want = np.apply_along_axis(lambda line: np.interp(np.linspace(0, n - 1, t), np.arange(n), line), axis, want)
        for z in range(4):
            assert np.allclose(got[file, z]["pixels"], want[z].ravel())


def test_plane_statistics_scaling_patches_and_histograms(planes, cubes):
    stats, tiles = by_plane(volumes.slice_stats(planes), "file_id", "z"), by_plane(volumes.extract_patches(planes, 4), "file_id", "z", "patch")
    bins, scaled = by_plane(volumes.intensity_histogram(volumes.histogram_counts(planes, 7)), "file_id", "z", "bin"), by_plane(volumes.normalize_guarded(planes), "file_id", "z")
    for file, v in cubes.items():
        for z, image in enumerate(v):
            row = stats[file, z]
            assert [row["mean"], row["var_pop"], row["std_sample"]] == pytest.approx([image.mean(), image.var(), image.std(ddof=1)])
            span = v.max() - v.min()
            assert np.allclose(scaled[file, z]["pixels"], (image.ravel() - v.min()) / (span + 1e-6) if span else 0.5)
            cut = [image[x:x + 4, y:y + 4].ravel().tolist() for x in range(0, image.shape[0], 4) for y in range(0, image.shape[1], 4)]
            assert [tiles[file, z, k]["pixels"] for k in range(len(cut))] == cut
            if file == 2:
                assert np.allclose([bins[file, z, b]["density"] for b in range(7)], np.histogram(image, 7, density=True)[0])


def test_tiles_are_cut_in_compiled_code_and_keep_gaps(spark):
    """A tile must not cost a copy of its plane, nor a call for every voxel."""
    rows = [(1, "S", 0, 2, 4, 2, [0.0, None, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]), (1, "S", 1, 2, 4, 2, None), (2, "S", 0, 3, 4, 1, [0.0] * 12), (3, "S", 0, None, 4, 1, [0.0] * 4)]
    tiles = volumes.extract_patches(spark.createDataFrame(rows, SCHEMA), 2)
    assert re.match(r"\*\(\d+\) Project .*\n\+- \*\(\d+\) (Project .*\n +\+- \*\(\d+\) )?Generate", tiles._jdf.queryExecution().executedPlan().toString())
    assert {k: r["pixels"] for k, r in by_plane(tiles, "file_id", "z", "patch").items()} == {
        (1, 0, 0): [0, None, 4, 5], (1, 0, 1): [2, 3, 6, 7], (1, 1, 0): [None] * 4, (1, 1, 1): [None] * 4}
    short = spark.createDataFrame([(1, "S", 0, 2, 4, 1, [0.0] * 7)], SCHEMA)
    with pytest.raises(Exception, match="INVALID_ARRAY_INDEX"):
        volumes.extract_patches(short, 2).collect()


def test_sampled_plane_numbers(spark):
    one = spark.createDataFrame([(1, "S", 0, 4, 5, 30, [0.0])], SCHEMA)
    found = lambda **how: {a: sorted(r["idx"] for r in volumes.sample_planes(one, **how).collect() if r["axis"] == a) for a in range(3)}
    assert found(mode="centre") == {0: [2], 1: [2], 2: [15]}
    assert found(mode="around") == {0: [0, 2], 1: [0, 2, 4], 2: [11, 13, 15, 17, 19]}
    assert found(mode="even", k=3) == {0: [0, 1, 3], 1: [0, 2, 4], 2: [0, 14, 29]}
    assert found(mode="range") == {0: [], 1: [], 2: [10, 15]}


def test_blur_threshold_and_regions():
    rng = np.random.default_rng(6)
    image = rng.random((9, 11))
    scaled = (image - image.min()) / (image.max() - image.min() + 1e-8)
    weights = np.exp(-np.arange(-8, 9) ** 2 / 8)
    weights /= weights.sum()
    padded = np.pad(scaled, 8, mode="symmetric")
    want = [[(padded[x:x + 17, y:y + 17] * np.outer(weights, weights)).sum() for y in range(11)] for x in range(9)]
    assert np.allclose(segmentation.smooth_plane(image), want)
    assert 10 < segmentation.otsu_threshold(np.repeat([10.0, 50.0], [50, 20])) < 50
    for _ in range(50):
        mask = rng.random((7, 8)) < rng.random()
        assert sorted(segmentation.label_regions(mask)) == flooded(mask)


def flooded(mask):
    left, sizes = set(zip(*np.nonzero(mask))), []
    while left:
        todo, size = [left.pop()], 0
        while todo:
            x, y = todo.pop()
            size += 1
            near = {(x + a, y + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & left
            left -= near
            todo += near
        sizes.append(size)
    return sorted(sizes)


def test_area_profile_and_recommended_range(spark):
    areas = spark.createDataFrame([(f, z, a + f) for f in (0, 2) for z, a in enumerate([1, 70, 99, 69, 75, 0])], "file_id long, z int, area long")
    profile = segmentation.area_profile(areas)
    rows = {r["z"]: (r["volumes"], r["mean_area"], r["std_area"]) for r in profile.collect()}
    assert rows[2] == (2, 100.0, 1.0)
    assert tuple(segmentation.recommend_slice_range(profile).first()) == (2, 1, 4, 100.0)


def test_repeated_planes_are_dropped_in_place(spark, planes, tmp_path):
    planes.union(planes.where("z < 2")).union(planes.where("z = 1")).repartition(5).write.parquet(f"{tmp_path}/scan_slices.parquet")
    want = sorted(map(str, planes.collect()))
    found = volumes.cohort_planes(spark, str(tmp_path))
    assert sorted(map(str, found.collect())) == want == sorted(map(str, volumes.cohort_planes(spark, str(tmp_path), most_repeats=1).collect()))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_slice_dataset_moves_voxels_once_an_axis(spark, capsys):
    planes = spark.createDataFrame([(1, "a", 0, 2, 2, 1, [1.0, 2.0, 3.0, 4.0])], SCHEMA)
    labels = spark.createDataFrame([("A", 1)], "scan_id string, label int")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # labels of a large cohort are too many to broadcast
    try:
        for axis in (0, 1, 2):
            found = volumes.slice_dataset(planes, labels, axes=(axis,))
            found.explain("formatted")
            exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
            assert sum("pixels" in columns for columns in exchanges) == 1
            assert {r["label"] for r in found.collect()} == {1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_more_voxels_are_shuffled_to_more_tasks(planes, monkeypatch):
    few = volumes.volumes(planes)
    monkeypatch.setattr(session, "BYTES_A_TASK", 64)
    voxels = sum(r["nx"] * r["ny"] for r in planes.collect())
    many = volumes.volumes(planes)
    assert many.rdd.getNumPartitions() == -(-8 * voxels // 64) > 8
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))
