"""Labels derived from the clinical dementia rating (CDR)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.sources.clinical import CLINICAL_INGEST_SQL, clinical_rows

# Three-class stage names, indexed by label.
THREE_CLASS_NAMES = ["nondemented", "very_mild", "mild_to_moderate"]
# CDR values of the four-step scale, indexed by code.
SEVERITY_SCALE = [0.0, 0.5, 1.0, 2.0]


def label_binary(clinical: DataFrame) -> DataFrame:
    """0 for CDR 0, 1 otherwise; ``has_dementia`` is 1 only for CDR above 0."""
    return clinical.select(
        "scan_id", "cdr",
        F.when(F.col("cdr") == 0, 0).otherwise(1).alias("label"),
        F.when(F.col("cdr") > 0, 1).otherwise(0).alias("has_dementia"))


def three_class_label(cdr_col="cdr"):
    c = F.col(cdr_col)
    return (F.when(c == 0, 0).when(c == 0.5, 1).when((c == 1) | (c == 2), 2))


def label_three_class(clinical: DataFrame) -> DataFrame:
    """0 nondemented, 1 very mild, 2 mild to moderate; other CDR values are dropped."""
    names = F.array(*[F.lit(n) for n in THREE_CLASS_NAMES])
    return (clinical.withColumn("label", three_class_label())
                    .filter(F.col("label").isNotNull())
                    .select("scan_id", "subject_id", "cdr", "label",
                            F.element_at(names, F.col("label") + 1).alias("label_name")))


def recode_severity(clinical: DataFrame, fold: bool = False) -> DataFrame:
    """Code CDR 0, 0.5, 1, 2 as 0..3 (3 folded into 2 when asked) with the inverse map."""
    c = F.col("cdr")
    code = F.when(c == 0, 0).when(c == 0.5, 1).when(c == 1, 2).when(c == 2, 2 if fold else 3)
    back = F.element_at(F.array(*[F.lit(v) for v in SEVERITY_SCALE]), F.col("code") + 1)
    return (clinical.withColumn("code", code).filter(F.col("code").isNotNull())
                    .withColumn("cdr_back", back).select("scan_id", "cdr", "code", "cdr_back"))


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Three-class labelled sessions of the tables under ``root``."""
    return label_three_class(clinical_rows(spark, root))


def label_binary_query(spark: SparkSession, root: str) -> DataFrame:
    return label_binary(clinical_rows(spark, root))


def label_three_class_query(spark: SparkSession, root: str) -> DataFrame:
    return labelled(spark, root)


def recode_severity_query(spark: SparkSession, root: str) -> DataFrame:
    return recode_severity(clinical_rows(spark, root))


LABEL_THREE_CLASS_VIEW = f"""
(SELECT scan_id, subject_id, cdr,
        CASE WHEN cdr = 0 THEN 0 WHEN cdr = 0.5 THEN 1 WHEN cdr IN (1, 2) THEN 2 END AS label
 FROM ({CLINICAL_INGEST_SQL}) c WHERE cdr IN (0, 0.5, 1, 2))
"""

LABEL_BINARY_SQL = f"""
SELECT scan_id, cdr, CASE WHEN cdr = 0 THEN 0 ELSE 1 END AS label,
       CASE WHEN cdr > 0 THEN 1 ELSE 0 END AS has_dementia FROM ({CLINICAL_INGEST_SQL}) c
"""

LABEL_THREE_CLASS_SQL = f"""
SELECT scan_id, subject_id, cdr, label,
       ['nondemented', 'very_mild', 'mild_to_moderate'][label + 1] AS label_name
FROM {LABEL_THREE_CLASS_VIEW} l
"""

RECODE_SEVERITY_SQL = f"""
SELECT scan_id, cdr, CASE WHEN cdr = 0 THEN 0 WHEN cdr = 0.5 THEN 1 WHEN cdr = 1 THEN 2 ELSE 3 END AS code,
       cdr AS cdr_back
FROM ({CLINICAL_INGEST_SQL}) c WHERE cdr IN (0, 0.5, 1, 2)
"""
