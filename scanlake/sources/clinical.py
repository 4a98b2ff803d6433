"""Clinical export: validate, resolve versions, impute SES, keep rated sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scanlake.functions.ids import norm_id, session_of, subject_of
from scanlake.session import cut_lineage, new_version, newest_version, state_dir
from scanlake.sources.tables import SCAN_SESSIONS, read_table, table_path

# A CDR text is usable when it is a plain decimal number (no comma decimals, no NaN words).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

CLINICAL_COLUMNS = ["scan_id", "subject_id", "session", "sex", "hand", "age", "educ", "ses",
                    "ses_imputed", "mmse", "cdr", "etiv", "nwbv", "asf", "delay", "exported_at"]


def cdr_number(text_col="cdr"):
    t = F.trim(F.col(text_col))
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def latest_versions(sessions: DataFrame) -> DataFrame:
    """One row per normalised scan id: latest export, then greatest mmse, then greatest cdr text.

    ``max_by`` over a struct is a partial aggregate, so repeated versions
    collapse map-side before the shuffle.
    """
    cols = [c for c in sessions.columns if c != "scan_id"]
    keyed = sessions.withColumn("_key", norm_id("scan_id"))
    rank = F.struct(F.col("exported_at"), F.col("mmse"), F.col("cdr"))
    row = F.struct(*[F.col(c) for c in cols])
    return (keyed.groupBy("_key").agg(F.max_by(row, rank).alias("_w"))
                 .select(F.col("_key").alias("scan_id"), "_w.*"))


def clinical_ingest(sessions: DataFrame) -> DataFrame:
    """Cleaned clinical table: one row per session with a usable MMSE and CDR.

    SES is filled with the median of the resolved rows, taken before rows
    without ratings are dropped.
    """
    w = latest_versions(sessions).withColumn("cdr_value", cdr_number("cdr"))
    med = w.agg(F.median("ses")).first()[0]  # one number
    out = (w.withColumn("_ses_median", F.lit(med).cast("double"))
             .withColumn("ses_imputed", F.col("ses").isNull())
             .withColumn("ses", F.coalesce(F.col("ses"), F.col("_ses_median")))
             .filter(F.col("mmse").isNotNull() & F.col("cdr_value").isNotNull())
             .withColumn("subject_id", subject_of("scan_id"))
             .withColumn("session", session_of("scan_id"))
             .withColumn("cdr", F.col("cdr_value")))
    return out.select(*CLINICAL_COLUMNS)


def quarantined_cdr(sessions: DataFrame) -> DataFrame:
    """Resolved rows whose CDR text is present but not a number."""
    w = latest_versions(sessions)
    return w.filter(F.col("cdr").isNotNull() & (F.trim("cdr") != "") & cdr_number("cdr").isNull())


def clinical_rows(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned clinical rows of the tables under ``root``."""
    return clinical_ingest(read_table(spark, root, "scan_sessions"))


def clinical_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """Merge the export into the clinical table that earlier runs left, and return the cleaned rows of the export."""
    upsert_clinical(spark, table_path(root, "scan_sessions"), state_dir(spark, "clinical", root))
    return clinical_rows(spark, root)


def upsert_clinical(spark: SparkSession, export_path: str, table_dir: str) -> DataFrame:
    """Merge a new export into the clinical table at ``table_dir``; latest export wins. Returns the cleaned table.

    Each run writes a new version below ``versions``, ``quarantine`` (rows whose CDR text is not a number) and
    ``clinical`` and goes on from the newest complete one. A stopped run thus loses nothing, and readers of an older
    version keep their files; old versions stay until somebody removes them.
    """
    merged = spark.read.schema(SCAN_SESSIONS).parquet(export_path)
    if last := newest_version(spark, f"{table_dir}/versions"):
        merged = merged.unionByName(spark.read.schema(SCAN_SESSIONS).parquet(last))
    versions, quarantine, clinical = (new_version(f"{table_dir}/{t}") for t in ("versions", "quarantine", "clinical"))
    latest_versions(merged).select(*SCAN_SESSIONS.fieldNames()).write.parquet(versions)
    stored = spark.read.schema(SCAN_SESSIONS).parquet(versions)
    quarantined_cdr(stored).write.parquet(quarantine)
    clinical_ingest(stored).write.parquet(clinical)
    return spark.read.parquet(clinical)


def read_clinical_csv(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Clinical export from CSV files with a header line, columns in the order of ``SCAN_SESSIONS``.

    Empty fields and N/A are null, quoted or not; other text stays as it is. Lines that don't fit the declared columns
    are written to ``quarantine`` with their text and give no rows. Quoted text may hold line breaks, so that a file is
    read by one task: large exports belong in several files.
    """
    lines = cut_lineage(spark.read.schema(StructType([*SCAN_SESSIONS.fields, StructField("line", StringType())])).csv(
        path, header=True, multiLine=True, quote='"', escape='"', nullValue="N/A", emptyValue="N/A", mode="PERMISSIVE",
        columnNameOfCorruptRecord="line"))
    lines.where("line is not null").select("line").write.mode("overwrite").parquet(quarantine)
    return lines.where("line is null").drop("line")


CLINICAL_INGEST_SQL = r"""
WITH w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT upper(trim(scan_id)) AS key, *,
           row_number() OVER (PARTITION BY upper(trim(scan_id))
                              ORDER BY exported_at DESC, mmse DESC NULLS LAST, cdr DESC NULLS LAST) AS rn
    FROM scan_sessions) WHERE rn = 1),
v AS (
  SELECT *, CASE WHEN regexp_matches(trim(cdr), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                 THEN CAST(trim(cdr) AS DOUBLE) END AS cdr_value FROM w),
m AS (SELECT quantile_cont(ses, 0.5) AS med FROM v)
SELECT key AS scan_id, regexp_extract(key, '^([^_]*_[^_]*)', 1) AS subject_id,
       CAST(regexp_extract(key, 'MR([0-9]+)', 1) AS INTEGER) AS session,
       sex, hand, age, educ, coalesce(ses, m.med) AS ses, ses IS NULL AS ses_imputed, mmse,
       cdr_value AS cdr, etiv, nwbv, asf, delay, exported_at
FROM v, m WHERE mmse IS NOT NULL AND cdr_value IS NOT NULL
"""
