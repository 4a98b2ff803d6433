"""List the files of a store without opening them, folder by folder on the executors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.session import cut_lineage, shuffle_partitions

LISTING = "path string, is_folder boolean, length long, modification_time timestamp"


def open_store(store: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds the folder ``store`` (a path or an address such as s3://...), and its path there."""
    if re.match(r"file:|/|[^:]*$", store):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", store).rstrip("/")
    system, path = fs.FileSystem.from_uri(store)
    return system, path.rstrip("/")


def list_files(spark: SparkSession, store: str, prefix: str = "", per_batch: int = 10_000) -> DataFrame:
    """path (relative to ``store``), length and modification_time of every file whose path starts with ``prefix``.

    Folders that can't hold such a path are not listed. Every other folder is listed by one task, all folders of a
    level side by side. A missing store is an error; a prefix without files gives no rows.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_store(store)
        for folder in (f for batch in batches for f in batch.column("path").to_pylist()):
            found = system.get_file_info(fs.FileSelector(f"{root}/{folder}"))
            for k in range(0, len(found), per_batch):
                some = found[k:k + per_batch]
                folders = [i.type == fs.FileType.Directory for i in some]
                paths = [i.path.removeprefix(root).lstrip("/") + "/" * is_folder for i, is_folder in zip(some, folders)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths, pa.string()), pa.array(folders, pa.bool_()), pa.array([None if f else i.size for i, f in zip(some, folders)], pa.int64()),
                     pa.array([i.mtime_ns and i.mtime_ns // 1000 for i in some], pa.timestamp("us", "UTC"))],
                    ["path", "is_folder", "length", "modification_time"])

    wanted = F.col("path").startswith(prefix)
    level, files = spark.createDataFrame([("",)], "path string"), []
    while True:
        found = cut_lineage(level.mapInArrow(listed, LISTING))
        files.append(found.where(~F.col("is_folder") & wanted).drop("is_folder"))
        level = found.where(F.col("is_folder") & (wanted | F.lit(prefix).startswith(F.col("path")))).select("path")
        if not level.limit(1).count():
            return reduce(DataFrame.union, files)
        level = level.repartition(shuffle_partitions(spark))
