"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import hashlib
import math
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

BYTES_A_TASK = 2 ** 28


def build_session(app: str = "scanlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs rely on.

    AQE is on so shuffle partition counts and join strategies are re-planned
    from runtime sizes; timestamps are read in UTC; the web UI is off.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # planes are ~286 KiB each at full size: keep Arrow batches small
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
        "spark.sql.parquet.columnarReaderBatchSize": "256",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local runs.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local temporary folder is only made
    when the master is local and nothing is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scanlake-ckpt-"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; errors of the store itself are raised."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there and is a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path_exists(spark, path) and p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def shuffle_by(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``rows`` of about ``size`` bytes partitioned by ``key``, into more tasks than the session's number if they need them."""
    tasks = math.ceil(size / BYTES_A_TASK)
    return rows.repartition(tasks, key) if tasks > shuffle_partitions(rows.sparkSession) else rows.repartition(key)


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder for a job's written tables and reports.

    ``spark.scanlake.output.dir`` names the shared output root; without it the
    job writes beside the checkpoints, under ``<checkpoint dir>/../outputs``.
    """
    root = spark.conf.get("spark.scanlake.output.dir", None)
    if not root:
        ckpt = ensure_checkpoint_dir(spark).rstrip("/")
        root = ckpt.rsplit("/", 1)[0] + "/outputs"
    return f"{root.rstrip('/')}/{job}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job, so that readers of an earlier run keep their files."""
    return f"{output_dir(spark, job)}/{uuid.uuid4().hex}"


def remove_run_dir(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run got from ``new_run_dir``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def state_dir(spark: SparkSession, job: str, source: str, glob: str | None = None) -> str:
    """A job's folder for checkpoints and tables that later runs go on from, distinct per source."""
    tag = hashlib.sha1(f"{source}|{glob}".encode()).hexdigest()[:12]
    return f"{output_dir(spark, job)}/{tag}"


def new_version(table_dir: str) -> str:
    """A folder for the next version of a table; names sort by time."""
    return f"{table_dir}/{time.time_ns():020d}-{uuid.uuid4().hex}"


def newest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest version below ``table_dir`` that was written to its end, if any."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/*/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((f.getPath().getParent().toString() for f in done), default=None)
