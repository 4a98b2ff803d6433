"""SimHash near-duplicates found by meeting in the middle.

Two fingerprints that differ in at most 2r bits share a value that lies within r bits of both. So every distinct
fingerprint emits all values within r bits of itself, the values are shuffled, and fingerprints that meet on a value
are linked. All that meet there lie within 2r bits of each other, so linking each to the smallest of them loses no
connection and makes no pairs of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.llm.components import connected_components
from scanlake.llm.texts import filled, text_slices
from scanlake.session import cut_lineage

SEED = 42


def _fingerprint(text: bytes, shingle: int, block: int = 1 << 16) -> int:
    """The text's 64-bit SimHash: a bit is set if over half of the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts, stops = (ends[:n] - [len(w) + 1 for w in words[:n]]).tolist(), (ends[-n:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, n, block):
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[k:k + block], stops[k:k + block])), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_type: str = "bigint") -> DataFrame:
    """(doc_id, fingerprint bigint) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [_fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in filled(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.int64())],
                                                 ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast(id_type).alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


def linked_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most ``max_distance`` bits apart; the distance must be even."""
    if max_distance % 2:
        raise ValueError("max_distance must be even: half of it is the radius of the emitted ball")
    masks = [sum(1 << b for b in bits) for r in range(max_distance // 2 + 1) for bits in combinations(range(64), r)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in masks])
    met = (distinct.select("fingerprint", F.posexplode(signed).alias("mask_no", "mask"))
           .select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("middle"), F.col("mask_no").cast("smallint").alias("mask_no"))
           .repartition("middle")
           .select("middle", F.col("middle").bitwiseXOR(F.element_at(signed, F.col("mask_no") + 1)).alias("a")))
    return (met.withColumn("b", F.min("a").over(Window.partitionBy("middle")))
            .where(F.col("a") != F.col("b")).select("a", "b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_type: str = "bigint") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id that it reaches).

    A-Z is lower-cased; words are runs of non-blank characters. A text with fewer words than a shingle is one
    shingle; an empty or null text has fingerprint zero and is linked like any other. Repeated rows each get a row; a
    component without any id has a null component_id. An empty table gives an empty result. ``id_type`` is the type of
    the ids, which can be any that has an order.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_type))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    edges = linked_fingerprints(prints.select("fingerprint").distinct(), max_distance)
    reached = connected_components(edges).withColumnRenamed("node", "fingerprint")
    rooted = cut_lineage(nodes.join(reached, "fingerprint", "left")
                         .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(rooted.join(first, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word SimHash fingerprints chain at two or fewer differing bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
