"""Streaming scan catalogue: per-scan readiness kept current as file listings land.

Each micro-batch of listing rows is merged into a file store keyed by
file_id (an anti-join makes replays harmless).  The scans named in the new
paths are the only ones re-catalogued: their stored files are paired with
the static header table exactly as the batch catalogue does, so a header
that arrives after its image still flips the image to readable.  Their
readiness rows are then upserted into a table bucketed by scan id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanlake.functions.ids import SCAN_ID_PATTERN, last_segment
from scanlake.sources.catalog import scan_file_catalog
from scanlake.session import path_exists, state_dir
from scanlake.sources.tables import SCAN_FILES, read_table, table_files
from scanlake.streaming.upsert import bucket_of, upsert

READY_COLUMNS = ["scan_id", "n_images", "n_ok", "first_seen", "last_seen", "ready"]
BUCKETS = 64


def path_scan_id() -> F.Column:
    m = F.regexp_extract(F.upper(last_segment("path")), f"({SCAN_ID_PATTERN})", 1)
    return F.when(m != "", m)


def readiness(files: DataFrame, headers: DataFrame) -> DataFrame:
    """(scan_id, n_images, n_ok, first_seen, last_seen, ready) of the catalogued image files."""
    cat = scan_file_catalog(files, headers).filter(F.col("scan_id").isNotNull())
    seen = files.dropDuplicates(["file_id"]).select("file_id", "modification_time")
    return (cat.join(seen, "file_id").groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.sum((F.col("status") == "ok").cast("long")).alias("n_ok"),
        F.min("modification_time").alias("first_seen"),
        F.max("modification_time").alias("last_seen"))
        .withColumn("ready", F.col("n_ok") > 0))


def start_scan_arrivals(spark: SparkSession, source: str, headers: DataFrame, base: str, glob: str | None = None,
                        files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the catalogue stream over Parquet listing files in ``source``; state lives under ``base``."""
    reader = spark.readStream.schema(SCAN_FILES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    listing = reader.parquet(source)
    store, table = f"{base}/files", f"{base}/readiness"

    def sink(batch: DataFrame, _batch_id: int) -> None:
        new = batch.dropDuplicates(["file_id"]).withColumn("_scan", path_scan_id())
        if path_exists(spark, store):
            new = new.join(spark.read.parquet(store).select("file_id"), "file_id", "left_anti")
        new = new.withColumn("_bucket", bucket_of("_scan", BUCKETS))
        new.repartition("_bucket").write.mode("append").partitionBy("_bucket").parquet(store)
        affected = batch.select(path_scan_id().alias("_scan")).filter(F.col("_scan").isNotNull()).distinct()
        if not path_exists(spark, store) or affected.limit(1).count() == 0:
            return
        files = (spark.read.parquet(store).join(affected.withColumn("_bucket", bucket_of("_scan", BUCKETS)),
                                                ["_bucket", "_scan"], "left_semi")
                      .select(*SCAN_FILES.fieldNames()))
        upd = readiness(files, headers).withColumn("_bucket", bucket_of("scan_id", BUCKETS))
        upsert(upd, table, ["scan_id"], "_bucket")

    w = listing.writeStream.foreachBatch(sink).option("checkpointLocation", f"{base}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_readiness(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/readiness").select(*READY_COLUMNS)


def stream_scan_arrivals_query(spark: SparkSession, root: str) -> DataFrame:
    """Read the scan_files table as a stream until drained; return the readiness table."""
    base = state_dir(spark, "stream_scan_arrivals", root, "scan_files.parquet")
    headers = read_table(spark, root, "volume_headers")
    source, glob = table_files(spark, root, "scan_files")
    start_scan_arrivals(spark, source, headers, base, glob=glob).awaitTermination()
    return read_readiness(spark, base)
