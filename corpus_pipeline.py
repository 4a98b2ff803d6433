"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and returns the documents that go on, with the columns of ``documents``; the
last returns packed pieces. Stages hand over written tables, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm.exact_dedup import exact_duplicates, text_sha256
from scanlake.llm.packing import pack_documents
from scanlake.llm.secret_scan import mask_secrets
from scanlake.llm.simhash import near_duplicates
from scanlake.llm.toxicity import fit_toxicity, toxicity
from scanlake.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that score below one half; the scorer learns from the labels of all documents given."""
    score = toxicity(fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.where(score(F.col("text").cast("string"))["score"] < 0.5)


def _only(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``kept_key`` of ``kept``.

    ``key`` holds the id and a digest of the text, as ids may be missing or shared by different texts.
    """
    rows = docs.withColumn("row_key", key).dropDuplicates(["row_key"])
    return rows.join(kept, rows["row_key"] == kept["kept_key"], "left_semi").drop("row_key")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_sha256(F.col("text").cast("string")).alias("text_sha256"))
    return _only(docs, key, exact_duplicates(docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("kept_key")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; those without an id come last."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("bigint").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), id_type="struct<no_id:boolean,doc_id:bigint,digest:binary>")
    return _only(docs, key, found.where("doc_id = component_id").select(F.col("doc_id").alias("kept_key")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in every text, and count its characters anew."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_copies), ("near dedup", drop_near_copies), ("secret scan", hide_secrets),
          ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
