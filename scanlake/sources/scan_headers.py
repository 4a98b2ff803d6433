"""Survey the geometry of an image store from the first bytes of its files."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.session import shuffle_partitions
from scanlake.sources.catalog import disc_number
from scanlake.sources.file_store import list_files, open_store
from scanlake.sources.image_files import HEADER_BYTES

GEOMETRY = pa.schema([("path", pa.string()), ("dims", pa.list_(pa.int32())), ("spacing", pa.list_(pa.float64())),
                      ("origin", pa.list_(pa.float64())), ("direction", pa.list_(pa.float64())), ("error", pa.string())])


def first_bytes(system: fs.FileSystem, path: str, count: int = HEADER_BYTES) -> bytes:
    """The first ``count`` bytes of a file; of its content, if it is gzipped."""
    with system.open_input_stream(path, compression=None) as file:
        if not path.endswith(".gz"):
            return file.read(count)
        unzip, found = zlib.decompressobj(31), b""
        while len(found) < count and (part := file.read(count)):
            found += unzip.decompress(part, count - len(found))
            while unzip.unconsumed_tail and len(found) < count:
                found += unzip.decompress(unzip.unconsumed_tail, count - len(found))
        return found


def turned(b: float, c: float, d: float, side: float) -> np.ndarray:
    """The rotation of a header's quaternion; ``side`` of -1 mirrors the third axis."""
    a = max(0.0, 1 - b * b - c * c - d * d) ** 0.5
    return np.array([[a * a + b * b - c * c - d * d, 2 * (b * c - a * d), 2 * (b * d + a * c)],
                     [2 * (b * c + a * d), a * a + c * c - b * b - d * d, 2 * (c * d - a * b)],
                     [2 * (b * d - a * c), 2 * (c * d + a * b), a * a + d * d - b * b - c * c]]) * [1, 1, side]


def read_geometry(header: bytes) -> dict:
    """dims, spacing, origin and direction (row by row) of an Analyze 7.5 or NIfTI-1 header.

    Origin and direction are given for axes that point left, to the back and up, as medical imaging tools do. Analyze
    files have none: their origin is zero and their direction the identity.
    """
    order = next((o for o in "<>" if len(header) >= HEADER_BYTES and np.frombuffer(header, o + "i4", 1)[0] == HEADER_BYTES), None)
    if order is None:
        raise ValueError("no image header")
    number = lambda kind, at, n: np.frombuffer(header, order + kind, n, at)
    rank = int(number("i2", 40, 1)[0])
    dims = [int(n) for n in number("i2", 42, min(max(rank, 0), 7))]
    if len(dims) < 3 or min(dims) < 1:
        raise ValueError(f"not a volume: sides {dims}")
    dims = dims[:3] if dims[3:] == [1] else dims
    side, *spacing = number("f4", 76, 4).astype(float).tolist()
    origin, direction = np.zeros(3), np.eye(3)
    if header[344:347] in (b"n+1", b"ni1"):
        by_rotation, by_matrix = number("i2", 252, 2)
        to_left_and_back = np.array([-1, -1, 1])
        if by_matrix > 0:
            affine = number("f4", 280, 12).astype(float).reshape(3, 4)
            steps = np.where(np.array(spacing) > 0, spacing, 1)
            origin, direction = affine[:, 3] * to_left_and_back, affine[:, :3] / steps * to_left_and_back[:, None]
        elif by_rotation > 0:
            b, c, d, *shift = number("f4", 256, 6).astype(float)
            origin, direction = shift * to_left_and_back, turned(b, c, d, -1.0 if side < 0 else 1.0) * to_left_and_back[:, None]
    return {"dims": dims, "spacing": spacing, "origin": (origin + 0.0).tolist(), "direction": (direction + 0.0).ravel().tolist()}


def scan_headers(spark: SparkSession, store: str, prefix: str = "") -> DataFrame:
    """One row per .hdr, .nii or .nii.gz file below ``store``: path, disc, readable, dims, spacing, origin, direction, error.

    Only headers are read. A file without a usable header has readable false, a reason in ``error``, and no geometry.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_store(store)
        for batch in batches:
            rows = []
            for path in batch.column("path").to_pylist():
                try:
                    rows.append({"path": path} | read_geometry(first_bytes(system, f"{root}/{path}")))
                except (ValueError, OSError, zlib.error) as reason:
                    rows.append({"path": path, "error": str(reason)})
            yield pa.RecordBatch.from_pylist(rows, GEOMETRY)

    files = list_files(spark, store, prefix).where(F.col("path").rlike(r"\.(hdr|nii|nii\.gz)$")).select("path")
    found = files.repartition(shuffle_partitions(spark)).mapInArrow(
        read, "path string, dims array<int>, spacing array<double>, origin array<double>, direction array<double>, error string")
    return found.select("path", disc_number("path").cast("int").alias("disc"), F.col("error").isNull().alias("readable"),
                        "dims", "spacing", "origin", "direction", "error")
