"""Texture features: co-occurrence (GLCM), local binary patterns, Gabor responses, 3-D Sobel edges.

All four are neighbourhood computations on one plane or one volume; they run
as small NumPy kernels inside
``mapInPandas`` (one plane per row) or ``applyInPandas`` (one volume per
group, bounded by the scan size).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.operators.features import finite_volumes
from scanlake.operators.volumes import cohort_volumes, has_nonfinite, volumes
from scanlake.sources.tables import read_table

GLCM_PROPS = ["contrast", "dissimilarity", "homogeneity", "energy", "correlation"]
GLCM_DISTANCES = [1, 3]
GLCM_ANGLES = [0, 45, 90, 135]
GLCM_FEATURES = ([f"glcm_{p}_d{d}_a{a}" for p in GLCM_PROPS for d in GLCM_DISTANCES for a in GLCM_ANGLES]
                 + [f"glcm_{p}_mean" for p in GLCM_PROPS])
GABOR_FREQUENCIES = [0.1, 0.2, 0.3, 0.4]
GABOR_ANGLES = [0, 45, 90, 135]
GABOR_FEATURES = [f"gabor_f{f}_a{a}_{s}" for f in GABOR_FREQUENCIES for a in GABOR_ANGLES
                  for s in ("mean", "std", "max", "mag_mean", "mag_std")]
LBP_POINTS, LBP_RADIUS = 24, 3
LBP_FEATURES = [f"lbp_bin_{i}" for i in range(LBP_POINTS + 2)] + ["lbp_mean", "lbp_std", "lbp_entropy"]
EDGE_FEATURES = ["edge_mean", "edge_std", "edge_max", "edge_high_share", "dom_x", "dom_y", "dom_z"]

PLANE_FEATURE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("z", T.IntegerType()),
    T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType())])


def central_plane(planes: DataFrame) -> DataFrame:
    return planes.filter(F.col("z") == (F.col("nz") / 2).cast("int"))


def grey_level_image(img):
    """floor(255*(I-min)/(max-min)); all 0 if max <= 0 or max == min."""
    import numpy as np
    mn, mx = float(img.min()), float(img.max())
    if mx <= 0 or mx == mn:
        return np.zeros(img.shape, dtype=np.int64)
    return np.floor(255.0 * (img - mn) / (mx - mn)).astype(np.int64)


def glcm_values(img, levels: int = 256):
    """The 45 GLCM values of one plane: symmetric, normalised co-occurrence per offset."""
    import numpy as np
    g = grey_level_image(img)
    nx, ny = g.shape
    ii, jj = np.meshgrid(np.arange(levels), np.arange(levels), indexing="ij")
    per_prop = {p: [] for p in GLCM_PROPS}
    out = {}
    for d in GLCM_DISTANCES:
        for a, (dx, dy) in zip(GLCM_ANGLES, [(0, d), (-d, d), (-d, 0), (-d, -d)]):
            xs = slice(max(0, -dx), nx - max(0, dx))
            ys = slice(max(0, -dy), ny - max(0, dy))
            src = g[xs, ys]
            dst = g[max(0, -dx) + dx:nx - max(0, dx) + dx, max(0, -dy) + dy:ny - max(0, dy) + dy]
            m = np.bincount((src * levels + dst).ravel(), minlength=levels * levels).reshape(levels, levels)
            m = (m + m.T).astype(np.float64)
            tot = m.sum()
            if tot == 0:
                vals = dict.fromkeys(GLCM_PROPS, None)
            else:
                pm = m / tot
                diff = ii - jj
                mu = float((ii * pm).sum())
                var = float((((ii - mu) ** 2) * pm).sum())
                vals = {"contrast": float((pm * diff ** 2).sum()), "dissimilarity": float((pm * np.abs(diff)).sum()),
                        "homogeneity": float((pm / (1.0 + diff ** 2)).sum()), "energy": float(np.sqrt((pm ** 2).sum())),
                        "correlation": 1.0 if var < 1e-15 else float((pm * (ii - mu) * (jj - mu)).sum() / var)}
            for p in GLCM_PROPS:
                out[f"glcm_{p}_d{d}_a{a}"] = vals[p]
                per_prop[p].append(vals[p])
    for p in GLCM_PROPS:
        v = [x for x in per_prop[p] if x is not None]
        out[f"glcm_{p}_mean"] = float(np.mean(v)) if v else None
    return [out[n] for n in GLCM_FEATURES]


def glcm_plane_features(planes: DataFrame) -> DataFrame:
    """The 45 GLCM features of each given plane (file_id, z); non-finite planes give nulls."""
    return _plane_kernel(planes, GLCM_FEATURES, glcm_values)


def glcm_features(planes: DataFrame) -> DataFrame:
    """GLCM texture of each volume's central plane."""
    return glcm_plane_features(central_plane(planes)).drop("z")


# NumPy kernels ---------------------------------------------------------------------------

def _minmax(img):
    import numpy as np
    mn, mx = float(np.min(img)), float(np.max(img))
    if mx == mn:
        return np.zeros_like(img)
    return (img - mn) / (mx - mn)


def _bilinear(img, r, c):
    """Bilinear samples at float positions with 0 outside the image."""
    import numpy as np
    h, w = img.shape
    r0, c0 = np.floor(r).astype(int), np.floor(c).astype(int)
    dr, dc = r - r0, c - c0
    out = np.zeros(r.shape)
    for rr, cc, wt in ((r0, c0, (1 - dr) * (1 - dc)), (r0 + 1, c0, dr * (1 - dc)),
                       (r0, c0 + 1, (1 - dr) * dc), (r0 + 1, c0 + 1, dr * dc)):
        ok = (rr >= 0) & (rr < h) & (cc >= 0) & (cc < w)
        vals = np.zeros(r.shape)
        vals[ok] = img[rr[ok], cc[ok]]
        out += np.where(wt != 0, wt * vals, 0.0)
    return out


def lbp_codes(img, points: int = LBP_POINTS, radius: float = LBP_RADIUS):
    """Rotation-invariant uniform LBP codes (0..P+1) of a 2-D image."""
    import numpy as np
    h, w = img.shape
    rows, cols = np.mgrid[0:h, 0:w]
    bits = []
    for p in range(points):
        dr = round(-radius * math.sin(2 * math.pi * p / points), 5)
        dc = round(radius * math.cos(2 * math.pi * p / points), 5)
        # grey levels are whole numbers: the margin only absorbs rounding, which would speckle flat areas
        bits.append((_bilinear(img, rows + dr, cols + dc) >= img - 1e-7).astype(int))
    bits = np.stack(bits)
    changes = np.sum(bits[:-1] != bits[1:], axis=0)
    return np.where(changes <= 2, bits.sum(axis=0), points + 1)


def lbp_values(img, points: int = LBP_POINTS, radius: float = LBP_RADIUS):
    import numpy as np
    levels = np.floor(255 * _minmax(img))
    codes = lbp_codes(levels, points, radius)
    hist = np.bincount(codes.ravel(), minlength=points + 2).astype(float) / codes.size
    ent = float(-np.sum(hist * np.log2(hist + 1e-10)))
    return list(hist) + [float(codes.mean()), float(codes.std()), ent]


def gabor_kernel(frequency: float, theta: float):
    import numpy as np
    sigma = (3 / math.pi) * math.sqrt(math.log(2) / 2) / frequency
    half = int(math.ceil(max(3 * sigma * abs(math.cos(theta)), 3 * sigma * abs(math.sin(theta)), 1)))
    b, a = np.mgrid[-half:half + 1, -half:half + 1]  # b along axis 0, a along axis 1
    g = np.exp(-(a ** 2 + b ** 2) / (2 * sigma ** 2)) / (2 * math.pi * sigma ** 2)
    return g * np.exp(2j * math.pi * frequency * (a * math.cos(theta) + b * math.sin(theta)))


def _convolve_mirror(img, kernel):
    """2-D convolution with mirrored edges (edge sample repeated), via FFT."""
    import numpy as np
    kh, kw = kernel.shape
    ph, pw = kh // 2, kw // 2
    pad = np.pad(img, ((ph, ph), (pw, pw)), mode="symmetric")
    shape = (pad.shape[0] + kh - 1, pad.shape[1] + kw - 1)
    full = np.fft.ifft2(np.fft.fft2(pad, shape) * np.fft.fft2(kernel, shape))
    return full[2 * ph:2 * ph + img.shape[0], 2 * pw:2 * pw + img.shape[1]]


def gabor_values(img):
    import numpy as np
    x = _minmax(img)
    out = []
    for f in GABOR_FREQUENCIES:
        for a in GABOR_ANGLES:
            resp = _convolve_mirror(x, gabor_kernel(f, math.radians(a)))
            re, mag = resp.real, np.abs(resp)
            out += [float(re.mean()), float(re.std()), float(re.max()), float(mag.mean()), float(mag.std())]
    return out


def _plane_kernel(planes: DataFrame, names: list[str], fn) -> DataFrame:
    """Run a per-plane NumPy kernel returning ``len(names)`` values; non-finite planes give nulls."""
    def run(batches):
        import numpy as np
        import pandas as pd
        for pdf in batches:
            rows = []
            for fid, z, nx, ny, px in zip(pdf.file_id, pdf.z, pdf.nx, pdf.ny, pdf.pixels):
                img = np.asarray(px, dtype=np.float64).reshape(int(nx), int(ny))
                vals = fn(img) if np.all(np.isfinite(img)) else [None] * len(names)
                rows.extend((fid, z, n, v) for n, v in zip(names, vals))
            yield pd.DataFrame(rows, columns=["file_id", "z", "feature", "value"])
    return planes.select("file_id", "z", "nx", "ny", "pixels").mapInPandas(run, PLANE_FEATURE_SCHEMA)


def lbp_plane_features(planes: DataFrame) -> DataFrame:
    return _plane_kernel(planes, LBP_FEATURES, lbp_values)


def gabor_plane_features(planes: DataFrame) -> DataFrame:
    return _plane_kernel(planes, GABOR_FEATURES, gabor_values)


def texture_planes(planes: DataFrame) -> DataFrame:
    """The quarter, half and three-quarter planes of each volume, with how often each was chosen (small volumes)."""
    chosen = sum((F.col("z") == (k * F.col("nz") / 4).cast("int")).cast("int") for k in (1, 2, 3))
    return planes.withColumn("times", chosen).where("times > 0")


def _over_slices(planes: DataFrame, plane_fn) -> DataFrame:
    """Mean over the chosen planes of the values that ``plane_fn`` finds."""
    chosen = texture_planes(planes)
    feats = plane_fn(chosen).join(chosen.select("file_id", "z", "times"), ["file_id", "z"])
    return feats.groupBy("file_id", "feature").agg(
        (F.sum(F.col("value") * F.col("times")) / F.sum(F.when(F.col("value").isNotNull(), F.col("times")))).alias("value"))


def lbp_features(planes: DataFrame) -> DataFrame:
    """Uniform LBP shares, mean, std and entropy, averaged over the three texture planes."""
    return _over_slices(planes, lbp_plane_features)


def gabor_features(planes: DataFrame) -> DataFrame:
    """Gabor response statistics of the central plane."""
    return gabor_plane_features(central_plane(planes)).drop("z")


def texture_over_slices(planes: DataFrame) -> DataFrame:
    """Mean of the GLCM, LBP and Gabor values over planes nz/4, nz/2 and 3nz/4 (repeats count twice)."""
    fn = lambda p: (glcm_plane_features(p).unionByName(lbp_plane_features(p)).unionByName(gabor_plane_features(p)))
    return _over_slices(planes, fn)


EDGE_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("feature", T.StringType()),
                            T.StructField("value", T.DoubleType())])


def sobel_values(vol):
    """Edge statistics of a volume indexed [x, y, z] with mirrored edges."""
    import numpy as np
    p = np.pad(vol, 1, mode="symmetric")
    nx, ny, nz = vol.shape

    def sl(ax, off):
        s = [slice(1, 1 + nx), slice(1, 1 + ny), slice(1, 1 + nz)]
        s[ax] = slice(1 + off, 1 + off + vol.shape[ax])
        return s

    grads = []
    for ax in range(3):
        d = p[tuple(sl(ax, 1))] - p[tuple(sl(ax, -1))]  # [-1, 0, 1] along ax, unpadded in the others
        full = np.pad(d, [(0, 0) if a == ax else (1, 1) for a in range(3)], mode="symmetric")
        for other in range(3):
            if other == ax:
                continue
            n = d.shape[other]
            lo = [slice(None)] * 3
            mid = [slice(None)] * 3
            hi = [slice(None)] * 3
            lo[other], mid[other], hi[other] = slice(0, n), slice(1, n + 1), slice(2, n + 2)
            full = full[tuple(lo)] + 2 * full[tuple(mid)] + full[tuple(hi)]
        grads.append(full)
    gx, gy, gz = grads
    mag = np.sqrt(gx ** 2 + gy ** 2 + gz ** 2)
    p90 = np.percentile(mag, 90)
    ax_, ay_, az_ = np.abs(gx), np.abs(gy), np.abs(gz)
    dx, dy, dz = (ax_ > ay_) & (ax_ > az_), (ay_ > ax_) & (ay_ > az_), (az_ > ax_) & (az_ > ay_)
    nd = dx.sum() + dy.sum() + dz.sum()
    return [float(mag.mean()), float(mag.std()), float(mag.max()), float(np.mean(mag > p90)),
            float(dx.sum() / (nd + 1e-10)), float(dy.sum() / (nd + 1e-10)), float(dz.sum() / (nd + 1e-10))]


def edge_features(planes: DataFrame) -> DataFrame:
    """3-D Sobel magnitude statistics and dominant-axis shares; one volume per group."""
    def fn(pdf):
        import numpy as np
        import pandas as pd
        pdf = pdf.sort_values("z")
        nx, ny = int(pdf.nx.iloc[0]), int(pdf.ny.iloc[0])
        vol = np.stack([np.asarray(p, dtype=np.float64).reshape(nx, ny) for p in pdf.pixels], axis=2)
        vals = sobel_values(vol)
        return pd.DataFrame({"file_id": pdf.file_id.iloc[0], "feature": EDGE_FEATURES, "value": vals})
    good = finite_volumes(planes).select("file_id", "z", "nx", "ny", "pixels")
    return good.groupBy("file_id").applyInPandas(fn, EDGE_SCHEMA)


# Queries -------------------------------------------------------------------------------

def glcm_features_query(spark: SparkSession, root: str) -> DataFrame:
    return glcm_features(volumes(central_plane(read_table(spark, root, "scan_slices"))))


def lbp_features_query(spark, root):
    return lbp_features(volumes(texture_planes(read_table(spark, root, "scan_slices"))))


def gabor_features_query(spark, root):
    return gabor_features(volumes(central_plane(read_table(spark, root, "scan_slices"))))


def edge_features_query(spark, root):
    return edge_features(cohort_volumes(spark, root))


def texture_over_slices_query(spark, root):
    return texture_over_slices(volumes(texture_planes(read_table(spark, root, "scan_slices"))))
