"""Volume and plane operators over the ``slices`` layout.

A volume is the set of plane rows of one ``file_id``; voxel (x, y) of plane
z is ``pixels[x*ny + y]``.  Jobs over whole volumes shuffle the planes once, by
``file_id``, to drop repeated planes; per-volume statistics are then aggregated
in the same partitioning and joined back without another exchange.  Jobs that
take one plane at a time leave the pixels where they are: those with small
results drop repeats from the results, the others read ``cohort_planes``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.functions.ids import norm_id, subject_of
from scanlake.functions.labels import labelled
from scanlake.session import cut_lineage, new_run_dir, shuffle_by
from scanlake.sources.tables import read_table

INF = float("inf")
PLANE_COLUMNS = ["file_id", "scan_id", "z", "nx", "ny", "nz", "pixels"]
MOST_BROADCAST_REPEATS = 300_000  # about 60 MB of keys and file names


def finite(v: Column) -> Column:
    return ~F.isnan(v) & (F.abs(v) != F.lit(INF))


def has_nonfinite(pixels="pixels") -> Column:
    return F.exists(pixels, lambda v: ~finite(v))


def without_copies(planes: DataFrame) -> DataFrame:
    """One row per plane, hash-partitioned by ``file_id`` (rows equal in file_id, z are copies)."""
    return planes.repartition("file_id").dropDuplicates(["file_id", "z"])


def volumes(slices: DataFrame) -> DataFrame:
    """Distinct planes of whole volumes, hash-partitioned by ``file_id``. Jobs that use few planes choose them first and drop copies then.

    A first pass over the sides of the planes tells how many tasks the voxels need. ``slices`` should therefore be a stored
    table or a plain filter of it; joins come after.
    """
    voxels = slices.agg(F.sum(F.col("nx").cast("long") * F.col("ny"))).first()[0] or 0
    return shuffle_by(slices.select(*PLANE_COLUMNS), "file_id", 8 * voxels).dropDuplicates(["file_id", "z"])


def plane_stats(planes: DataFrame) -> DataFrame:
    """Per plane: min, max, sum, count and a non-finite flag (no pixels carried)."""
    return planes.select(
        "file_id", "z",
        F.array_min("pixels").alias("p_min"), F.array_max("pixels").alias("p_max"),
        has_nonfinite().alias("p_bad"), F.size("pixels").alias("p_n"))


def volume_range(planes: DataFrame) -> DataFrame:
    """Per volume: min, max over all voxels and whether any voxel is NaN or infinite."""
    return (plane_stats(planes).groupBy("file_id")
            .agg(F.min("p_min").alias("v_min"), F.max("p_max").alias("v_max"), F.max("p_bad").alias("v_bad")))


def _scale(lo: Column, span: Column) -> Column:
    return F.transform("pixels", lambda v: (v - lo) / span)


def normalize_minmax(planes: DataFrame) -> DataFrame:
    """(v - min) / (max - min) per volume, 0 for a constant volume; non-finite volumes dropped."""
    r = volume_range(planes).filter(~F.col("v_bad"))
    j = planes.join(r, "file_id")
    span = F.col("v_max") - F.col("v_min")
    px = F.when(span == 0, F.transform("pixels", lambda v: F.lit(0.0))).otherwise(_scale(F.col("v_min"), span))
    return j.withColumn("pixels", px).drop("v_min", "v_max", "v_bad")


def normalize_guarded(planes: DataFrame, eps: float = 1e-6) -> DataFrame:
    """(v - min) / (range + 1e-6); a volume with a non-finite voxel or range < 1e-6 becomes 0.5."""
    r = volume_range(planes)
    j = planes.join(r, "file_id")
    span = F.col("v_max") - F.col("v_min")
    flat = F.col("v_bad") | (span < eps)
    px = F.when(flat, F.transform("pixels", lambda v: F.lit(0.5))).otherwise(
        _scale(F.col("v_min"), span + F.lit(eps)))
    return j.withColumn("pixels", px).drop("v_min", "v_max", "v_bad")


def core_slices(planes: DataFrame, k: int = 35) -> DataFrame:
    """Keep the k central planes from floor((nz-k)/2); all planes when nz <= k; z rebased."""
    s = F.when(F.col("nz") <= k, F.lit(0)).otherwise(F.floor((F.col("nz") - k) / 2).cast("int"))
    out = planes.withColumn("_s", s).filter((F.col("z") >= F.col("_s")) & (F.col("z") < F.col("_s") + k))
    return (out.withColumn("source_z", F.col("z")).withColumn("z", F.col("z") - F.col("_s"))
               .withColumn("nz", F.least(F.col("nz"), F.lit(k))).drop("_s"))


def crop_slices(planes: DataFrame, lo: int = 4, hi: int = 39) -> DataFrame:
    """Keep planes lo <= z < min(hi, nz); z rebased to z - lo; nz the kept count."""
    top = F.least(F.lit(hi), F.col("nz"))
    out = planes.filter((F.col("z") >= lo) & (F.col("z") < top))
    return (out.withColumn("source_z", F.col("z")).withColumn("z", F.col("z") - lo)
               .withColumn("nz", (top - lo).cast("int")))


def _resize_axis(a, axis: int, t: int):
    import numpy as np
    n = a.shape[axis]
    if n == t:
        return a
    i = np.arange(t, dtype=np.float64)
    p = np.zeros(t) if t == 1 else i * (n - 1) / (t - 1)
    i0 = np.floor(p).astype(int)
    w = p - i0
    i1 = np.minimum(i0 + 1, n - 1)
    a0 = np.take(a, i0, axis=axis)
    a1 = np.take(a, i1, axis=axis)
    shape = [1] * a.ndim
    shape[axis] = t
    w = w.reshape(shape)
    with np.errstate(invalid="ignore"):
        return np.where(w == 0, a0, a0 * (1 - w) + a1 * w)


RESIZED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("scan_id", T.StringType()),
    T.StructField("z", T.IntegerType()), T.StructField("nx", T.IntegerType()),
    T.StructField("ny", T.IntegerType()), T.StructField("nz", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType())),
])


def resize_volumes(planes: DataFrame, target: tuple[int, int, int] = (44, 52, 44)) -> DataFrame:
    """Trilinear resampling to ``target`` applied separably along x, y and z.

    One volume is one group (bounded by the scan size, never by the cohort).
    Volumes already at the target shape pass through unchanged.
    """
    tx, ty, tz = target

    def fn(pdf):
        import numpy as np
        import pandas as pd
        pdf = pdf.sort_values("z")
        nx, ny = int(pdf["nx"].iloc[0]), int(pdf["ny"].iloc[0])
        vol = np.stack([np.asarray(p, dtype=np.float64).reshape(nx, ny) for p in pdf["pixels"]])  # z, x, y
        for axis, t in ((1, tx), (2, ty), (0, tz)):
            vol = _resize_axis(vol, axis, t)
        fid, sid = pdf["file_id"].iloc[0], pdf["scan_id"].iloc[0]
        return pd.DataFrame({"file_id": fid, "scan_id": sid, "z": np.arange(tz, dtype=np.int32),
                             "nx": tx, "ny": ty, "nz": tz, "pixels": [vol[k].reshape(-1) for k in range(tz)]})

    same = (F.col("nx") == tx) & (F.col("ny") == ty) & (F.col("nz") == tz)
    keep = planes.filter(same).select(*PLANE_COLUMNS)
    other = planes.filter(~same).select(*PLANE_COLUMNS).groupBy("file_id").applyInPandas(fn, RESIZED_SCHEMA)
    return keep.unionByName(other)


def preprocess_volumes(planes: DataFrame, resize: bool = False, target=(44, 52, 44), core: bool = True,
                       k: int = 35, normalize: bool = True) -> DataFrame:
    """Optional resize, then core crop, then min-max scaling over the kept planes."""
    r = volume_range(planes).filter(~F.col("v_bad")).select("file_id")
    out = planes.join(r, "file_id", "left_semi")
    if resize:
        out = resize_volumes(out, target)
    if core:
        out = core_slices(out, k).drop("source_z")
    if normalize:
        out = normalize_minmax(out)
    return out


DATASET_SCHEMA = "file_id long, scan_id string, axis int, idx int, height int, width int, pixels array<double>, label int"


def cut_across(planes: DataFrame, axis: int) -> DataFrame:
    """Images of every volume along axis 0 or 1: one line of each stored plane, side by side in z order.

    A volume is cut in one task (bounded by the scan size, never by the cohort). ``planes`` have a label.
    """
    def cut(volume: pa.Table) -> pa.Table:
        volume = volume.sort_by("z").combine_chunks()
        first = volume.slice(0, 1).to_pylist()[0]
        images = [p.values.to_numpy(zero_copy_only=False).reshape(nx, ny) for p, nx, ny in
                  zip(volume["pixels"], volume["nx"].to_pylist(), volume["ny"].to_pylist())]
        if axis == 1:
            images = [image.T for image in images]
        found = [np.stack([image[i] for image in images if i < len(image)], axis=1) for i in range(max(map(len, images)))]
        values = pa.array(np.concatenate([image.ravel() for image in found]))
        ends = np.cumsum([0, *(image.size for image in found)], dtype=np.int32)
        n = len(found)
        return pa.table({"file_id": pa.array([first["file_id"]] * n, pa.int64()), "scan_id": pa.array([first["scan_id"]] * n, pa.string()),
                         "axis": pa.array([axis] * n, pa.int32()), "idx": pa.array(range(n), pa.int32()),
                         "height": pa.array([image.shape[0] for image in found], pa.int32()),
                         "width": pa.array([image.shape[1] for image in found], pa.int32()), "pixels": pa.ListArray.from_arrays(ends, values),
                         "label": pa.array([first["label"]] * n, pa.int32())})

    across = "ny" if axis == 0 else "nx"
    return planes.groupBy("file_id", "scan_id", "label", across, "nz").applyInArrow(cut, DATASET_SCHEMA)


def slice_dataset(planes: DataFrame, labels: DataFrame | None = None, axes=(0, 1, 2)) -> DataFrame:
    """One labelled 2-D plane per row along each requested axis.

    Axis 2 is the stored plane. Axes 0 and 1 shuffle the planes once each, by volume. Labels are looked up for files
    first, so that planes join them by file: labels too many to broadcast then need no shuffle besides that one.
    """
    planes = planes.select(*PLANE_COLUMNS)
    if labels is None:
        rows = planes.withColumn("label", F.lit(None).cast("int"))
    else:
        by_scan = labels.select(F.col("scan_id").alias("_key"), F.col("label").cast("int").alias("label")).distinct()
        by_file = (planes.select("file_id", "scan_id").distinct().withColumn("_key", norm_id("scan_id")).join(by_scan, "_key")
                   .select("file_id", "scan_id", "label"))
        rows = planes.join(by_file, ["file_id", "scan_id"], "left")
    parts = [cut_across(rows, axis) for axis in (0, 1) if axis in axes]
    if 2 in axes:
        parts.append(rows.select("file_id", "scan_id", F.lit(2).alias("axis"), F.col("z").alias("idx"), F.col("nx").alias("height"),
                                 F.col("ny").alias("width"), "pixels", "label"))
    out = reduce(DataFrame.unionByName, parts)
    return out if labels is not None else out.drop("label")


def sample_planes(planes: DataFrame, mode: str = "around", k: int = 5, step: int = 5) -> DataFrame:
    """Representative plane indices per volume and axis: centre, around, even or range."""
    sides = planes.groupBy("file_id").agg(F.max("nx").alias("nx"), F.max("ny").alias("ny"), F.max("nz").alias("nz"))
    per_axis = sides.select("file_id", F.posexplode(F.array("nx", "ny", "nz")).alias("axis", "n"))
    n = F.col("n")
    if mode == "centre":
        idx = F.array((n / 2).cast("int"))
    elif mode == "around":
        idx = F.filter(F.transform(F.array(*[F.lit(d) for d in (-4, -2, 0, 2, 4)]),
                                   lambda d: (n / 2).cast("int") + d), lambda i: (i >= 0) & (i < n))
    elif mode == "even":
        if k == 1:
            idx = F.array(F.lit(0))
        else:
            idx = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                                               lambda i: F.floor(i * (n - 1) / (k - 1)).cast("int")))
    elif mode == "range":
        idx = F.when(n - 10 > 10, F.sequence(F.lit(10), n - 11, F.lit(step))).otherwise(F.array().cast("array<int>"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return per_axis.select("file_id", F.col("axis").cast("int"), F.explode(idx).alias("idx")) \
        .withColumn("idx", F.col("idx").cast("int"))


def slice_stats(planes: DataFrame) -> DataFrame:
    """Mean, population variance and sample standard deviation of every plane."""
    n = F.size("pixels")
    s = F.aggregate("pixels", F.lit(0.0), lambda a, v: a + v)
    p = planes.select("file_id", "z", "pixels", (s / n).alias("mean"), n.alias("_n"))
    ss = F.aggregate("pixels", F.lit(0.0), lambda a, v: a + (v - F.col("mean")) * (v - F.col("mean")))
    return p.select("file_id", "z", "mean", (ss / F.col("_n")).alias("var_pop"),
                    F.when(F.col("_n") > 1, F.sqrt(ss / (F.col("_n") - 1))).alias("std_sample"))


def informative_slices(planes: DataFrame, k: int = 5, lo: int = 4, hi: int = 39, window=(5, 30),
                       centre: float = 17.5, width: float = 2.5, min_mean: float = 0.01) -> DataFrame:
    """The k most informative planes per volume by centre-weighted variance, in z order."""
    prep = crop_slices(normalize_guarded(planes), lo, hi)
    st = slice_stats(prep).filter(F.col("mean") > min_mean)
    st = st.withColumn("_in", (F.col("z") >= window[0]) & (F.col("z") <= window[1]))
    st = st.withColumn("_score", F.col("var_pop") * F.exp(-0.5 * F.pow((F.col("z") - centre) / width, 2)))
    per = Window.partitionBy("file_id")
    st = st.withColumn("_n_in", F.sum(F.col("_in").cast("int")).over(per))
    use_window = F.col("_n_in") >= k
    st = st.filter(~use_window | F.col("_in"))
    st = st.withColumn("score", F.when(use_window, F.col("_score")).otherwise(F.col("var_pop")))
    top = st.withColumn("_r", F.row_number().over(per.orderBy(F.col("score").desc(), F.col("z"))))
    top = top.filter(F.col("_r") <= k)
    return top.select("file_id", F.row_number().over(per.orderBy("z")).alias("rank"), "z", "score")


def histogram_counts(planes: DataFrame, bins: int = 50) -> DataFrame:
    """One row per finite plane: its range ([v-0.5, v+0.5] if constant), its size and the voxels in each equal bin."""
    @F.arrow_udf("array<bigint>")
    def count(pixels: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
        found = []
        for plane, lo, hi in zip(pixels, lows.to_pylist(), highs.to_pylist()):
            place = np.floor((plane.values.to_numpy(zero_copy_only=False) - lo) / (hi - lo) * bins)
            found.append(np.bincount(np.minimum(place, bins - 1).astype(np.int64), minlength=bins))
        return pa.array(found, pa.list_(pa.int64()))

    low, high = F.array_min("pixels"), F.array_max("pixels")
    ranged = planes.filter((F.size("pixels") > 0) & ~has_nonfinite()).select(
        "file_id", "z", "pixels", F.when(low == high, low - 0.5).otherwise(low).alias("lo"),
        F.when(low == high, high + 0.5).otherwise(high).alias("hi"))
    return ranged.select("file_id", "z", "lo", "hi", F.size("pixels").alias("voxels"), count("pixels", "lo", "hi").alias("counts"))


def intensity_histogram(counts: DataFrame) -> DataFrame:
    """Density histogram of every plane, one row per bin, from ``histogram_counts``."""
    width = (F.col("hi") - F.col("lo")) / F.size("counts")
    return (counts.select("file_id", "z", "lo", "voxels", width.alias("width"), F.posexplode("counts").alias("bin", "n"))
            .select("file_id", "z", "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                    (F.col("n") / (F.col("voxels") * F.col("width"))).alias("density")))


def extract_patches(planes: DataFrame, p: int = 4) -> DataFrame:
    """Non-overlapping p x p tiles in row-major order, each flattened x-outer, y-inner.

    A tile joins p slices of its plane. A plane without all its voxels is an error under ANSI rules, else nulls stand for
    the missing ones; nulls also stand for those of a plane without pixels.
    """
    tiles_y = (F.col("ny") / p).cast("int")
    n_tiles = (F.col("nx") / p).cast("int") * tiles_y
    voxels = F.col("nx") * F.col("ny")
    whole = F.when(voxels.between(1, F.size("pixels")), F.col("pixels")).otherwise(
        F.transform(F.sequence(F.lit(0), voxels - 1), lambda q: F.col("pixels")[q]))
    ok = planes.filter((F.col("nx") % p == 0) & (F.col("ny") % p == 0)).withColumn("pixels", whole)
    t = ok.select("file_id", "z", "ny", "pixels", F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("patch"),
                  tiles_y.alias("_ty"))
    i = (F.col("patch") / F.col("_ty")).cast("int")
    j = F.col("patch") % F.col("_ty")
    lines = [F.slice("pixels", (i * p + x) * F.col("ny") + j * p + 1, p) for x in range(p)]
    return t.select("file_id", "z", F.col("patch").cast("int"), F.concat(*lines).alias("pixels"))


# Queries ------------------------------------------------------------------------------

def cohort_volumes(spark: SparkSession, root: str) -> DataFrame:
    return volumes(read_table(spark, root, "scan_slices"))


def cohort_planes(spark: SparkSession, root: str, most_repeats: int = MOST_BROADCAST_REPEATS) -> DataFrame:
    """Distinct planes without a shuffle of their pixels, for work on one plane at a time.

    A first pass reads only the keys and lists the planes stored more than once, each with the place of its first row.
    The pixels are then read in place, and rows elsewhere that repeat a listed plane are left out. A list of more than
    ``most_repeats`` planes is too long to send to every task: copies are then dropped by a shuffle.
    """
    table = read_table(spark, root, "scan_slices")
    placed = table.withColumn("place", F.struct("_metadata.file_path", "_metadata.row_index"))
    repeated = cut_lineage(placed.groupBy("file_id", "z").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
                           .where("rows > 1").select(F.col("file_id").alias("file"), F.col("z").alias("plane"), "first"))
    if repeated.count() > most_repeats:
        return volumes(table)
    repeats = F.col("file_id").eqNullSafe(F.col("file")) & F.col("z").eqNullSafe(F.col("plane")) & (F.col("place") != F.col("first"))
    return placed.join(F.broadcast(repeated), repeats, "left_anti").select(*PLANE_COLUMNS)


def normalize_minmax_query(spark, root):
    return normalize_minmax(cohort_volumes(spark, root)).select("file_id", "z", "nx", "ny", "nz", "pixels")


def normalize_guarded_query(spark, root):
    return normalize_guarded(cohort_volumes(spark, root)).select("file_id", "z", "nx", "ny", "nz", "pixels")


def core_slices_query(spark, root):
    return without_copies(core_slices(read_table(spark, root, "scan_slices"))).select("file_id", "z", "source_z", "nx", "ny", "nz", "pixels")


def crop_slices_query(spark, root):
    return without_copies(crop_slices(read_table(spark, root, "scan_slices"))).select("file_id", "z", "source_z", "nx", "ny", "nz", "pixels")


def resize_volumes_query(spark, root):
    return resize_volumes(cohort_volumes(spark, root)).select("file_id", "z", "nx", "ny", "nz", "pixels")


def preprocess_volumes_query(spark, root):
    """Preprocess all volumes and write them by label, in the order of scans and planes."""
    labels = labelled(spark, root).select(F.col("scan_id").alias("_key"), "label")
    ready = preprocess_volumes(cohort_volumes(spark, root)).withColumn("_key", norm_id("scan_id")).join(labels, "_key", "left").drop("_key")
    out = new_run_dir(spark, "preprocess_volumes")
    (ready.repartition("file_id").sortWithinPartitions("label", "scan_id", "file_id", "z")
     .write.mode("overwrite").partitionBy("label").parquet(out))
    return spark.read.parquet(out).select("file_id", "z", "nx", "ny", "nz", "pixels")


def slice_dataset_query(spark, root):
    """Write the labelled planes by axis, and a manifest of them without voxels.

    Each axis is written on its own: a single write would sort all planes by axis first.
    """
    out = new_run_dir(spark, "slice_dataset")
    stored, labels = cohort_planes(spark, root), labelled(spark, root)
    for axis in (0, 1, 2):
        planes = slice_dataset(stored, labels, axes=(axis,))
        planes.drop("axis").write.parquet(f"{out}/planes/axis={axis}", compression="zstd")
    written = spark.read.parquet(f"{out}/planes").select(*planes.columns)
    (written.select("scan_id", subject_of(norm_id("scan_id")).alias("subject_id"), "label", (F.col("label") > 0).alias("has_dementia"),
                    "file_id", "axis", "idx").write.mode("overwrite").parquet(f"{out}/manifest"))
    return written


def sample_planes_query(spark, root):
    return sample_planes(read_table(spark, root, "scan_slices"))


def slice_stats_query(spark, root):
    return without_copies(slice_stats(read_table(spark, root, "scan_slices")))


def informative_slices_query(spark, root):
    return informative_slices(cohort_volumes(spark, root))


def intensity_histogram_query(spark, root):
    return intensity_histogram(without_copies(histogram_counts(read_table(spark, root, "scan_slices"))))


def extract_patches_query(spark, root):
    return extract_patches(cohort_planes(spark, root))


SLICE_STATS_SQL = """
WITH p AS (SELECT DISTINCT ON (file_id, z) file_id, z, pixels FROM scan_slices ORDER BY file_id, z)
SELECT file_id, z, list_sum(pixels) / len(pixels) AS mean,
       list_sum(list_transform(pixels, lambda v: (v - list_sum(pixels) / len(pixels)) ^ 2)) / len(pixels) AS var_pop,
       CASE WHEN len(pixels) > 1 THEN sqrt(list_sum(list_transform(pixels,
            lambda v: (v - list_sum(pixels) / len(pixels)) ^ 2)) / (len(pixels) - 1)) END AS std_sample
FROM p
"""
