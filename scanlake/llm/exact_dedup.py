"""Exact duplicates by a tree-merge of sorted digest runs.

Every task turns its texts into a sorted run with one entry per digest. The runs then meet in rounds: in round r a
task exchanges entries only with the tasks whose number differs from its own in digit r, each of them taking the
digests of its own share, and merges the runs that it gets: they arrive one after the other, and Spark's sort (a
TimSort) finds such runs and merges them. After the last round every digest lies in one place. No
task ever holds more than its share of the distinct digests, and a text that makes up much of the corpus shrinks to
one entry per task before anything moves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm.texts import filled, text_slices
from scanlake.session import cut_lineage, shuffle_partitions


def text_sha256(text: Column) -> Column:
    """The ``text_sha256`` by which ``exact_duplicates`` knows a text."""
    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in pc.ascii_lower(filled(texts))], pa.string())

    return digest(text)


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, probe): SHA-256 of the text with A-Z lower-cased, and an independent 64-bit hash of it."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = [t.as_buffer() for t in pc.ascii_lower(filled(part.column("text")))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                     pa.array([xxhash.xxh64_intdigest(t) - (1 << 63) for t in texts], pa.int64())],
                    ["doc_id", "digest", "probe"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(digest, "doc_id bigint, digest binary, probe bigint")


ENTRY = pa.schema([("digest", pa.binary()), ("probe", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _merge(keep: str):
    """Merge a task's sorted entries: one entry per (digest, probe) with the id that stays and the row count.

    The greatest entry of a batch waits for the next one, which may hold more of the same text.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]).cast(ENTRY)
            if held is not None:
                rows = pa.concat_tables([held, rows])
            # two texts are the same entry only if the second hash confirms the digest
            merged = rows.group_by(["digest", "probe"], use_threads=False).aggregate(
                [("keep_id", keep), ("group_size", "sum")]).rename_columns(ENTRY.names).sort_by([("digest", "ascending"), ("probe", "ascending")])
            held = merged.slice(merged.num_rows - 1)
            yield from merged.slice(0, merged.num_rows - 1).to_batches()
        if held is not None:
            yield from held.to_batches()
    return merge


def merge_runs(digests: DataFrame, keep: str = "max", fan_in: int = 8) -> DataFrame:
    """(digest, probe, keep_id, group_size) with one row per distinct text.

    ``keep`` is ``max`` or ``min``: whether the largest or the smallest id of equal texts stays. ``fan_in`` bounds how
    many runs meet in one merge; the number of rounds is the logarithm of the task count to that base.
    """
    schema = "digest binary, probe bigint, keep_id bigint, group_size bigint"
    tasks = shuffle_partitions(digests.sparkSession)
    rounds = max(1, math.ceil(math.log(max(tasks, 2), fan_in) - 1e-9))
    base = math.ceil(tasks ** (1 / rounds) - 1e-9)
    merge = _merge(keep)
    runs = (digests.select("digest", "probe", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
            .sortWithinPartitions("digest", "probe").mapInArrow(merge, schema))
    share = F.pmod("probe", F.lit(base ** rounds))
    holder = F.pmod(F.spark_partition_id(), F.lit(base ** rounds))
    for r in range(rounds):
        step = base ** r
        digit = lambda c: F.floor(c / step) % base
        runs = (runs.withColumn("holder", (holder + (digit(share) - digit(holder)) * step).cast("int"))
                .repartitionById(base ** rounds, "holder").drop("holder")
                .sortWithinPartitions("digest", "probe").mapInArrow(merge, schema))
    return runs


def exact_duplicates(docs: DataFrame, keep: str = "max", fan_in: int = 8) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    A null text counts as empty. Of equal texts (A-Z lower-cased) the row with the largest id stays. Repeated rows
    with one id are all counted and all marked alike; a null id stays only if no row of its group has an id. Columns
    other than doc_id and text are ignored; an empty table gives an empty result.
    """
    digests = cut_lineage(text_digests(docs))
    groups = cut_lineage(merge_runs(digests, keep, fan_in).where("group_size > 1"))
    return (digests.join(groups, ["digest", "probe"], "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
                    F.lower(F.hex("digest")).alias("text_sha256"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Group equal documents and say which one stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
