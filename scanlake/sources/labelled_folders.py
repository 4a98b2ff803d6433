"""Training sets stored as one folder per class, with an array file per scan."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLANES = pa.schema([("path", pa.string()), ("z", pa.int32()), ("nx", pa.int32()), ("ny", pa.int32()), ("nz", pa.int32()),
                    ("pixels", pa.list_(pa.float64())), ("error", pa.string())])


def read_array(content: bytes) -> np.ndarray:
    """The volume [x, y, z] in a .npy file of any byte order and layout; files with Python objects are refused."""
    volume = np.load(io.BytesIO(content), allow_pickle=False)
    if volume.ndim != 3 or not volume.size:
        raise ValueError(f"not a volume: sides {list(volume.shape)}")
    if volume.dtype.kind not in "biuf":
        raise ValueError(f"no numbers: {volume.dtype}")
    return volume.astype(np.float64)


def _planes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The planes of every file, or a row with the reason why it can't be read."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            try:
                volume = read_array(content.as_buffer().to_pybytes())
            except (ValueError, OSError, EOFError) as reason:
                yield pa.RecordBatch.from_pylist([{"path": path, "error": str(reason)}], PLANES)
                continue
            nx, ny, nz = volume.shape
            for z in range(nz):
                yield pa.RecordBatch.from_pylist([{"path": path, "z": z, "nx": nx, "ny": ny, "nz": nz, "pixels": volume[:, :, z].ravel()}], PLANES)


def read_labelled_folders(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """scan_id, class_name, label, z, nx, ny, nz, pixels of every <class>/<scan>/<name>.npy below ``folder``.

    A class is the name of its folder, its label the place among all class folders in name order. Voxel (x, y) of a
    plane is ``pixels[x*ny + y]``. Planes are written to ``out/decoded``, and the paths of unreadable arrays with a
    reason to ``out/unreadable``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    part = lambda column, place: F.element_at(F.split(column, "/"), place)
    # a handful of class names; their files are listed, not read
    classes = sorted(r["name"] for r in files.select(part("path", -3).alias("name")).distinct().collect())
    decoded = files.where("path like '%.npy'").select("path", "content").mapInArrow(
        _planes, "path string, z int, nx int, ny int, nz int, pixels array<double>, error string")
    decoded.write.mode("overwrite").parquet(f"{out}/decoded")
    held = spark.read.parquet(f"{out}/decoded")
    held.where("error is not null").select("path", "error").write.mode("overwrite").parquet(f"{out}/unreadable")
    label = F.array_position(F.array(*[F.lit(c) for c in classes]), part("path", -3)) - 1
    return held.where("error is null").select(part("path", -2).alias("scan_id"), part("path", -3).alias("class_name"), label.cast("int").alias("label"),
                                              "z", "nx", "ny", "nz", "pixels")
