"""Streaming training monitor: per-epoch metrics of training runs, kept current as log rows land.

Log rows are de-duplicated on (run, epoch, phase, batch) by Structured
Streaming state, aggregated per (run, epoch, phase) in update mode, and
each micro-batch's changed epochs are upserted into a metrics table
partitioned by run.  The stream checkpoint and the idempotent upsert make
a restart resume without double counting; late and out-of-order rows just
update their epoch's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scanlake.operators.training import EPOCH_KEY, LOG_KEY, epoch_aggregates
from scanlake.session import state_dir
from scanlake.sources.tables import TRAINING_LOG, table_files
from scanlake.streaming.upsert import upsert

METRIC_COLUMNS = ["run_id", "epoch", "phase", "accuracy", "mean_loss", "batches", "nan_batches"]


def start_training_monitor(spark: SparkSession, source: str, base: str, glob: str | None = None,
                           files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the monitor over Parquet log files in ``source``; state and table live under ``base``."""
    reader = spark.readStream.schema(TRAINING_LOG)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    log = reader.parquet(source)
    metrics = log.dropDuplicates(LOG_KEY).groupBy(*EPOCH_KEY).agg(*epoch_aggregates())
    table = f"{base}/epoch_metrics"

    def sink(batch: DataFrame, _batch_id: int) -> None:
        upsert(batch.select(*METRIC_COLUMNS), table, EPOCH_KEY, "run_id")

    w = (metrics.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", f"{base}/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_metrics(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/epoch_metrics").select(*METRIC_COLUMNS)


def stream_training_monitor_query(spark: SparkSession, root: str) -> DataFrame:
    """Read the training_log table as a stream until it is drained; return the metrics table."""
    base = state_dir(spark, "stream_training_monitor", root, "training_log.parquet")
    source, glob = table_files(spark, root, "training_log")
    start_training_monitor(spark, source, base, glob=glob).awaitTermination()
    return read_metrics(spark, base)
