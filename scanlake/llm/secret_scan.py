"""Secrets in texts: strong patterns, and weak candidates that are reported only as parts of one credential.

A key-like token or an account name alone says little. Together, close to each other or to the address of a service,
they are a credential. So weak candidates are joined with the parts found around them: both sides are cut into cells
as wide as the scope, met on (document, cell), and compared as intervals. A candidate with a complementary part in
reach is reported. All of it is DataFrame expressions; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.session import cut_lineage

#: reported wherever they stand: kind, pattern, group to measure, least length of that group
STRONG = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: reported only beside a complementary part
WEAK = [
    ("account", r"""(?i)\b(?:client_?id|access_?key_?id|account|user_?name|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]+)""", 1, 3),
    ("key", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{20,}={0,2}(?![A-Za-z0-9+/_=-])", 0, 20),
]
#: completes a credential but is no secret itself
ENDPOINT = [("endpoint", r"""(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", 0, 1)]
PATTERNS = STRONG + WEAK + ENDPOINT
ROLE = {"assign": "secret", "access": "identifier", "hex": "secret", "account": "identifier", "key": "secret",
        "endpoint": "endpoint"}
MASK = "[secret]"


def _found(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """Matches of one pattern as (order, no, gap, size, holds): code points since the last match, and in the match."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    one = lambda p, no: F.struct(
        F.lit(order).alias("kind"), no.alias("no"), F.length(p["gap"]).cast("bigint").alias("gap"),
        F.coalesce(F.length(p["found"]), F.lit(0)).cast("bigint").alias("size"),
        F.coalesce(F.length(F.regexp_extract(p["found"], pattern, group) if group else p["found"]) >= least, F.lit(False)).alias("holds"))
    none = F.array().cast("array<struct<kind:int,no:int,gap:bigint,size:bigint,holds:boolean>>")
    return F.when(text.rlike(pattern), F.transform(pairs, one)).otherwise(none)


def secret_spans(docs: DataFrame, scope: int = 200) -> DataFrame:
    """One row per document: key, doc_id and ``spans``, an array of (begin, order, end, kind, masked_to).

    Offsets count code points, the end exclusive. Spans are sorted by begin and kind; ``masked_to`` is how far the
    spans before reach. ``key`` names a row by doc_id and text. A null text counts as empty; repeated rows each get
    the same spans; other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = cut_lineage(docs.select(_key(docs).alias("key"), F.concat(
        *[_found(text, k, *pattern[1:]) for k, pattern in enumerate(PATTERNS)]).alias("found")))
    in_order = Window.partitionBy("key", "kind").orderBy("no")
    parts = (rows.where(F.size("found") > 0).dropDuplicates(["key"]).select("key", F.inline("found"))
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_order))
             .where("holds").select("key", "kind", (F.col("end") - F.col("size")).alias("begin"), "end"))
    parts = cut_lineage(parts)
    named = F.element_at(F.array(*[F.lit(p[0]) for p in PATTERNS]), F.col("kind") + 1)
    role = F.element_at(F.array(*[F.lit(ROLE[p[0]]) for p in PATTERNS]), F.col("kind") + 1)
    cells = lambda reach: F.explode(F.sequence(F.floor((F.col("begin") - reach) / scope), F.floor((F.col("end") + reach) / scope)))
    weak = F.col("kind").between(len(STRONG), len(STRONG) + len(WEAK) - 1)
    candidates = parts.where(weak).select("*", role.alias("role"), cells(scope).alias("cell"))
    others = parts.select(F.col("key").alias("of"), F.col("begin").alias("from"), F.col("end").alias("to"),
                          role.alias("other"), cells(0).alias("in_cell"))
    linked = candidates.join(others, (F.col("key") == F.col("of")) & (F.col("cell") == F.col("in_cell"))
                             & (F.col("role") != F.col("other")) & ((F.col("role") == "secret") | (F.col("other") == "secret"))
                             & (F.col("from") <= F.col("end") + scope) & (F.col("to") >= F.col("begin") - scope), "left_semi")
    reported = parts.where(F.col("kind") < len(STRONG)).union(linked.select(parts.columns).distinct())
    before = Window.partitionBy("key").orderBy("begin", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = (reported.withColumn("masked_to", F.coalesce(F.max("end").over(before), F.lit(0)))
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
                 "begin", F.col("kind").alias("order"), "end", named.alias("kind"), "masked_to"))).alias("spans")))
    return (rows.select("key").join(spans, "key", "left")
            .select("key", F.col("key.doc_id").alias("doc_id"),
                    F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))


def _key(docs: DataFrame) -> Column:
    return F.struct(docs["doc_id"].cast("bigint").alias("doc_id"), F.xxhash64(docs["text"].cast("string")).alias("text_hash"))


def mask_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """The documents with every reported span replaced by ``[secret]``; all columns and rows stay, null texts too."""
    spans = secret_spans(docs, scope).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    text = F.col("doc.text")
    cut = lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))
    kept = F.transform("spans", lambda s: F.when(s["begin"] >= s["masked_to"], F.concat(cut(s["masked_to"], s["begin"]), F.lit(MASK))).otherwise(""))
    end = F.array_max(F.transform("spans", lambda s: s["end"]))
    masked = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(kept, ""), cut(end, F.length(text).cast("bigint"))))
    joined = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), _key(docs).alias("key")).join(spans, "key", "left")
    return joined.select(*[masked.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def secret_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts by strong kind, and all spans as text."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    strong = F.filter("spans", lambda s: s["order"] < len(STRONG))
    return found.select("doc_id", *[count(kind) for kind, *_ in STRONG],
                        F.sha2(written(strong).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
