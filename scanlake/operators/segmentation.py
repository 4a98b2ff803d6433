"""Plane smoothing, Otsu foreground masks and connected regions, and their cohort profile.

Smoothing, thresholding and region labelling are NumPy kernels on short
stacks of planes (planes never need their neighbours); the cohort profile and
the recommended plane range are native aggregates over one row per plane.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.operators.plane_stacks import as_lists, map_planes
from scanlake.operators.volumes import cohort_planes, without_copies
from scanlake.session import cut_lineage
from scanlake.sources.tables import read_table

SMOOTH_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("z", T.IntegerType()),
    T.StructField("nx", T.IntegerType()), T.StructField("ny", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType()))])

MASK_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("z", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("mask_count", T.LongType()),
    T.StructField("mask", T.ArrayType(T.BooleanType())), T.StructField("nx", T.IntegerType()),
    T.StructField("ny", T.IntegerType())])

REGION_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("z", T.IntegerType()),
    T.StructField("area", T.LongType()), T.StructField("regions", T.LongType())])


def gaussian_weights(sigma: float = 2.0, radius: int = 8):
    """Normalised Gaussian taps for offsets -radius..radius."""
    w = [math.exp(-(d * d) / (2 * sigma * sigma)) for d in range(-radius, radius + 1)]
    s = sum(w)
    return [x / s for x in w]


def smooth_plane(img, sigma: float = 2.0, radius: int = 8):
    """Scale an image, or each image of a stack, to [0, 1] (range + 1e-8) and blur it separably with mirrored edges."""
    low, high = img.min(axis=(-2, -1), keepdims=True), img.max(axis=(-2, -1), keepdims=True)
    with np.errstate(invalid="ignore"):
        x = (img - low) / (high - low + 1e-8)
        for axis in (-2, -1):
            n = x.shape[axis]
            p = np.take(x, np.pad(np.arange(n), radius, mode="symmetric"), axis=axis)
            x = np.zeros_like(x)
            for k, wk in enumerate(gaussian_weights(sigma, radius)):
                x += wk * (p[..., k:k + n, :] if axis == -2 else p[..., k:k + n])
    return np.where(np.isfinite(low) & np.isfinite(high), x, np.nan)


def smooth_slices(planes: DataFrame, sigma: float = 2.0) -> DataFrame:
    """Every plane min-max scaled and Gaussian-blurred (sigma 2, 17 taps)."""
    return map_planes(planes.select("file_id", "z", "nx", "ny", "pixels"),
                      lambda stack, _rows: {"pixels": as_lists(smooth_plane(stack, sigma))}, SMOOTH_SCHEMA)


def otsu_threshold(v, bins: int = 256) -> float:
    """Centre of the bin that maximises the between-class variance (first on ties)."""
    lo, hi = float(v.min()), float(v.max())
    if lo == hi:
        return lo
    counts, edges = np.histogram(v, bins=bins, range=(lo, hi))
    centres = (edges[:-1] + edges[1:]) / 2
    w0 = np.cumsum(counts)[:-1].astype(float)
    w1 = (v.size - w0)
    m0 = np.cumsum(counts * centres)[:-1] / np.where(w0 > 0, w0, 1)
    m1 = (np.sum(counts * centres) - np.cumsum(counts * centres)[:-1]) / np.where(w1 > 0, w1, 1)
    between = (w0 / v.size) * (w1 / v.size) * (m0 - m1) ** 2
    return float(centres[int(np.argmax(between))])


def otsu_mask(smoothed: DataFrame) -> DataFrame:
    """Otsu threshold, foreground mask (v > t) and its size for every smoothed plane."""
    def run(stack, _rows):
        thresholds = [otsu_threshold(v.ravel()) if np.isfinite(v).all() else None for v in stack]
        # nothing is above the missing threshold of a plane that isn't finite
        masks = stack > np.array([np.inf if t is None else t for t in thresholds])[:, None, None]
        return {"threshold": thresholds, "mask_count": masks.sum(axis=(1, 2)), "mask": as_lists(masks)}
    return map_planes(smoothed, run, MASK_SCHEMA)


def find_regions(mask) -> tuple[np.ndarray, np.ndarray]:
    """First row and size of each 8-connected region of a boolean image.

    Each row is cut into runs of foreground. Runs of neighbouring rows that touch, corners included, are linked, and
    all runs of a region take the number of its first run.
    """
    edges = np.diff(np.pad(mask, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, begin), end = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
    wide = mask.shape[1] + 2
    # runs of the row above that end at or after this run's begin, and begin at or before its end
    first = np.searchsorted(row * wide + end, (row - 1) * wide + begin)
    last = np.searchsorted(row * wide + begin, (row - 1) * wide + end, side="right")
    touching = np.maximum(last - first, 0)
    below = np.repeat(np.arange(len(row)), touching)
    above = np.arange(touching.sum()) - np.repeat(np.cumsum(touching) - touching, touching) + np.repeat(first, touching)
    region = np.arange(len(row))
    while (region[above] != region[below]).any():
        low, high = np.minimum(region[above], region[below]), np.maximum(region[above], region[below])
        np.minimum.at(region, high, low)
        while (region != region[region]).any():
            region = region[region]
    found = np.unique(region)
    return row[found], np.bincount(region, end - begin).astype(int)[found]


def label_regions(mask) -> list[int]:
    """Sizes of the 8-connected regions of a boolean image."""
    return find_regions(mask)[1].tolist()


def largest_region(masks: DataFrame) -> DataFrame:
    """Area of the largest 8-connected foreground region of each plane, and the region count."""
    def run(stack, _rows):
        # one tall image, where an empty row keeps the planes apart
        tall = np.pad(stack, ((0, 0), (0, 1), (0, 0)))
        row, size = find_regions(tall.reshape(-1, stack.shape[2]))
        plane, area = row // tall.shape[1], np.zeros(len(stack), int)
        np.maximum.at(area, plane, size)
        return {"area": area, "regions": np.bincount(plane, minlength=len(stack))}
    return map_planes(masks, run, REGION_SCHEMA, voxels="mask")


def area_profile(regions: DataFrame) -> DataFrame:
    """Per plane index: volumes, mean and population std of the largest-region area."""
    return regions.groupBy("z").agg(F.countDistinct("file_id").alias("volumes"),
                                    F.avg("area").alias("mean_area"), F.stddev_pop("area").alias("std_area"))


def recommend_slice_range(profile: DataFrame, share: float = 0.7) -> DataFrame:
    """Peak plane and the first and last plane whose mean area exceeds 70% of the peak's."""
    peak = profile.agg(F.min_by("z", F.struct(-F.col("mean_area"), F.col("z"))).alias("peak_z"),
                       F.max("mean_area").alias("peak_area")).first()  # one row
    j = profile.withColumn("peak_z", F.lit(peak["peak_z"])).withColumn("peak_area", F.lit(peak["peak_area"]))
    return (j.groupBy("peak_z", "peak_area")
             .agg(F.min(F.when(F.col("mean_area") > share * F.col("peak_area"), F.col("z"))).alias("first_z"),
                  F.max(F.when(F.col("mean_area") > share * F.col("peak_area"), F.col("z"))).alias("last_z"))
             .select("peak_z", "first_z", "last_z", "peak_area"))


# Queries -------------------------------------------------------------------------------

def smooth_slices_query(spark: SparkSession, root: str) -> DataFrame:
    return smooth_slices(cohort_planes(spark, root))


def otsu_mask_query(spark, root):
    return otsu_mask(smooth_slices(cohort_planes(spark, root))).drop("nx", "ny")


def largest_region_query(spark, root):
    """Regions of every stored plane; repeated planes are dropped from the result, which holds no pixels."""
    return without_copies(largest_region(otsu_mask(smooth_slices(read_table(spark, root, "scan_slices")))))


def area_profile_query(spark, root):
    return area_profile(largest_region_query(spark, root))


def recommend_slice_range_query(spark, root):
    return recommend_slice_range(cut_lineage(area_profile_query(spark, root)))
