"""Jobs on single planes, over planes of several sizes and planes that aren't finite."""

import numpy as np
import pytest

from scanlake.operators import segmentation

SIDES = [(20, 24), (20, 24), (16, 30), (20, 24)]
PLANES = "file_id long, scan_id string, z int, nx int, ny int, nz int, pixels array<double>"


@pytest.fixture(scope="module")
def planes(spark):
    rng = np.random.default_rng(3)
    rows = []
    for z, (nx, ny) in enumerate(SIDES):
        image = rng.random((nx, ny))
        image[4:9 + z, 5:12] += 50
        if z == 3:
            image[0, 0] = np.inf
        rows.append((1, "s", z, nx, ny, len(SIDES), image.ravel().tolist()))
    return spark.createDataFrame(rows, PLANES).coalesce(1)


def test_planes_that_are_not_finite_blur_to_nan(planes):
    smoothed = {r["z"]: r["pixels"] for r in segmentation.smooth_slices(planes).collect()}
    assert [len(smoothed[z]) for z in range(4)] == [nx * ny for nx, ny in SIDES]
    assert all(v is not None and np.isnan(v) for v in smoothed[3]) and np.isfinite(smoothed[2]).all()
    masks = {r["z"]: r for r in segmentation.otsu_mask(segmentation.smooth_slices(planes)).collect()}
    assert masks[3]["threshold"] is None and masks[3]["mask_count"] == 0 and not any(masks[3]["mask"])
    assert all(masks[z]["mask_count"] == sum(np.array(smoothed[z]) > masks[z]["threshold"]) > 0 for z in range(3))


def test_regions_of_planes_of_several_sizes(planes):
    found = {r["z"]: r for r in segmentation.largest_region(segmentation.otsu_mask(segmentation.smooth_slices(planes))).collect()}
    masks = {r["z"]: r["mask_count"] for r in segmentation.otsu_mask(segmentation.smooth_slices(planes)).collect()}
    assert [(found[z]["area"], found[z]["regions"]) for z in range(4)] == [(masks[z], 1) for z in range(3)] + [(0, 0)]


def test_range_from_planes(planes):
    regions = segmentation.largest_region(segmentation.otsu_mask(segmentation.smooth_slices(planes)))
    areas = {r["z"]: r["area"] for r in regions.collect()}
    row = segmentation.recommend_slice_range(segmentation.area_profile(regions)).first()
    near = [z for z, area in areas.items() if area > 0.7 * max(areas.values())]
    assert (row["peak_area"], row["first_z"], row["last_z"]) == (max(areas.values()), min(near), max(near))


def test_works_on_planes_share_a_worker(planes):
    regions = segmentation.largest_region(segmentation.otsu_mask(segmentation.smooth_slices(planes)))
    assert regions._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    apart = segmentation.otsu_mask(segmentation.smooth_slices(planes)).select("file_id", "z", "mask", "nx", "ny")
    assert sorted(regions.collect()) == sorted(segmentation.largest_region(apart).collect())


def test_regions_of_neighbouring_planes_stay_apart(spark):
    rng = np.random.default_rng(4)
    masks = [rng.random((9, 7)) < share for share in (0.5, 1.1, 0.3, -1, 0.6)]
    rows = spark.createDataFrame([(1, z, 9, 7, m.ravel().tolist()) for z, m in enumerate(masks)], "file_id long, z int, nx int, ny int, mask array<boolean>")
    found = {r["z"]: (r["area"], r["regions"]) for r in segmentation.largest_region(rows.coalesce(1)).collect()}
    sizes = [segmentation.label_regions(m) for m in masks]
    assert found == {z: (max(s, default=0), len(s)) for z, s in enumerate(sizes)}
