"""Declared schemas of the cohort tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scanlake.session import is_folder

SCAN_SESSIONS = T.StructType([
    T.StructField("scan_id", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("hand", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("educ", T.IntegerType()),
    T.StructField("ses", T.DoubleType()),
    T.StructField("mmse", T.IntegerType()),
    T.StructField("cdr", T.StringType()),
    T.StructField("etiv", T.IntegerType()),
    T.StructField("nwbv", T.DoubleType()),
    T.StructField("asf", T.DoubleType()),
    T.StructField("delay", T.IntegerType()),
    T.StructField("exported_at", T.TimestampType()),
])

SCAN_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()),
])

VOLUME_HEADERS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("dims", T.ArrayType(T.IntegerType())),
    T.StructField("spacing", T.ArrayType(T.DoubleType())),
    T.StructField("origin", T.ArrayType(T.DoubleType())),
    T.StructField("direction", T.ArrayType(T.DoubleType())),
    T.StructField("datatype", T.StringType()),
    T.StructField("byte_order", T.StringType()),
    T.StructField("scl_slope", T.DoubleType()),
    T.StructField("scl_inter", T.DoubleType()),
    T.StructField("error", T.StringType()),
])

SCAN_SLICES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("scan_id", T.StringType()),
    T.StructField("z", T.IntegerType()),
    T.StructField("nx", T.IntegerType()),
    T.StructField("ny", T.IntegerType()),
    T.StructField("nz", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType())),
])

FEATURE_STORE = T.StructType([
    T.StructField("scan_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
])

PREDICTIONS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("scan_id", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

TRAINING_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("n_correct", T.IntegerType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])

SCHEMAS = {
    "scan_sessions": SCAN_SESSIONS,
    "scan_files": SCAN_FILES,
    "volume_headers": VOLUME_HEADERS,
    "scan_slices": SCAN_SLICES,
    "feature_store": FEATURE_STORE,
    "predictions": PREDICTIONS,
    "training_log": TRAINING_LOG,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """A folder and a file pattern that together hold a table's files, for readers that watch folders.

    A table is stored either as one file or as a folder of files.
    """
    path = table_path(root, name)
    if is_folder(spark, path):
        return path, None
    return root, f"{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one cohort table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
