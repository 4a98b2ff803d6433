"""Web archives: writing records, with repeated payloads as revisits, and reading them back by verified boundaries.

Archives are read in splits. A task can't know whether the record marker it meets begins a record or stands inside a
payload, so it emits every one as a candidate, with the offset at which a record there would end. Following these
offsets from the start of the file, by pointers that double their reach in each step, tells the records from the rest.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.session import cut_lineage, ensure_checkpoint_dir

MARKER, BREAK, END = "WARC/1.1\r\n", "\r\n", "\r\n\r\n"
PAGE = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_digest: Column) -> Column:
    """Upper-case base 32 of a 40-digit hexadecimal SHA-1: five digits make four letters."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _parted(rows: DataFrame, copied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose digest is surely not in ``copied``, and the others, told without a shuffle.

    Every digest has a place in bitmaps of 8 MB in all, where those of ``copied`` are marked. Many marks only make the
    second part larger.
    """
    place = F.pmod(F.xxhash64("digest"), F.lit(2 ** 26))
    place = {"block": F.shiftright(place, 15), "bit": place.bitwiseAND(2 ** 15 - 1)}
    marks = copied.select(*[c.alias(name) for name, c in place.items()]).groupBy("block").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.shiftright("bit", 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, F.col("bit").bitwiseAND(7).cast("int")) == 1, F.lit(False))
    placed = rows.withColumns(place).join(F.broadcast(marks), "block", "left")
    return placed.where(~marked).select(rows.columns), placed.where(marked).select(rows.columns)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, records_per_file: int = 50_000) -> None:
    """Write a record per page into WARC files of ``folder``, which must not exist.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest page_id is a response and the
    others are revisits that name it. A null html is an empty payload; a null url is left out. Repeated rows of the
    page that stays are responses too. Columns other than page_id, url and html are ignored.

    Only digests are shuffled to find the copies. Payloads without a copy are written where they are read.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.regexp_replace(F.col("url").cast("string"), r"\s+", "%20").alias("url"),
                        payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    first = cut_lineage(rows.where(F.col("size") >= least_bytes).groupBy("digest", "size")
                        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    alone, others = _parted(rows, first)
    rows = alone.withColumn("kept_id", F.lit(None).cast("bigint")).unionByName(others.join(first, ["digest", "size"], "left"))
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("kept_id")) & F.col("kept_id").isNotNull(), F.lit(False))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))
    urn = lambda page_id: F.concat(F.lit(f"<{PAGE}"), page_id.cast("string"), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    record = F.concat(
        F.lit(MARKER), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
        line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)), line("WARC-Refers-To", F.when(revisit, urn(F.col("kept_id")))),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", length.cast("string")),
        F.lit(BREAK), http, F.when(revisit, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("maxRecordsPerFile", records_per_file).text(folder, lineSep=END)


def follow_chain(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which of the sorted ``offsets`` are reached from offset 0 by going from each to its successor."""
    n = len(offsets)
    at = np.searchsorted(offsets, successors)
    jump = np.append(np.where((at < n) & (offsets[np.minimum(at, n - 1)] == successors), at, n), n)
    reached = np.append(offsets == 0, False)
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all():
            return reached[:n]
        reached, jump = more, jump[jump]


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """What stands between markers, with its hash, its file and the split that it was read from.

    Files go by a hash of their path, as every row of the later joins repeats it.
    """
    read = spark.read.option("lineSep", MARKER).text(folder)
    return read.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                       F.monotonically_increasing_id().alias("no"), F.xxhash64("value").alias("hash"), "value")


def _parsed(value: Column) -> dict[str, Column]:
    """Fields of the record that begins a text; ``digest`` is null if its payload isn't there in full."""
    header = F.substring_index(value, END, 1)
    field = lambda name, form: F.nullif(F.regexp_extract(F.concat(F.lit("\n"), header), rf"\n{name}: *{form}\r?(?=\n|$)", 1), F.lit(""))
    length = F.try_to_number(field("Content-Length", r"(\d{1,18})"), F.lit("9" * 18)).cast("bigint")
    block = F.substring(value.cast("binary"), F.octet_length(header) + len(END) + 1, length.cast("int"))
    http = F.substring_index(block.cast("string"), END, 1)
    payload = F.substring(block, F.octet_length(http) + len(END) + 1, F.lit(2 ** 31 - 1))
    whole = F.octet_length(block) == length
    kind = field("WARC-Type", r"(\w+)")
    return {"size": F.octet_length(value).cast("bigint"), "length": F.octet_length(header) + len(END) + length, "kind": kind,
            "page_id": field("WARC-Record-ID", rf"<{PAGE}(-?\d+)>").cast("bigint"),
            "refers_to": field("WARC-Refers-To", rf"<{PAGE}(-?\d+)>").cast("bigint"),
            "stated_digest": field("WARC-Payload-Digest", r"sha1:(\w+)"),
            "stated_bytes": F.regexp_extract(http, r"Content-Length: *(\d+)", 1).try_cast("bigint"),
            "payload_bytes": F.when(whole, F.octet_length(payload).cast("bigint")), "digest": F.when(whole, F.sha1(payload))}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Digest and size of a response are those of the payload that was read, those of a revisit the ones it states.
    Markers inside payloads begin no record. Nothing after a record whose length is wrong is reached. A folder without
    records gives an empty result.
    """
    chunks = _chunks(spark, folder)
    found = cut_lineage(chunks.select("file", "split", "no", "hash", *[c.alias(name) for name, c in _parsed(F.col("value")).items()]))

    def boundaries(of_file: pd.DataFrame) -> pd.DataFrame:
        of_file = of_file.sort_values(["split", "no"])
        ends = np.cumsum(of_file["size"].to_numpy() + len(MARKER))
        offsets = ends - of_file["size"].to_numpy() - 2 * len(MARKER)
        length = of_file["length"].fillna(-1).to_numpy(np.int64)
        after = np.where(length < 0, -1, offsets + len(MARKER) + length + len(END))
        reached = follow_chain(offsets, after)
        owner = np.maximum.accumulate(np.where(reached, offsets, -1))
        return of_file[["file", "no"]].assign(offset=offsets, owner=owner)

    chain = (found.select("file", "split", "no", "size", "length").groupBy("file")
             .applyInPandas(boundaries, "file bigint, no bigint, offset bigint, owner bigint"))
    placed = cut_lineage(found.join(chain, ["file", "no"]))
    records = placed.where(F.col("offset") == F.col("owner"))
    broken = records.where("digest is null").select("file", "owner")
    if not broken.isEmpty():  # these payloads hold the marker: put their chunks together again
        pieces = placed.join(broken, ["file", "owner"], "left_semi").select("file", "hash", "owner", "offset")
        texts = chunks.join(pieces.select("file", "hash").distinct(), ["file", "hash"], "left_semi").dropDuplicates(["file", "hash"])
        whole = (pieces.join(texts.select("file", "hash", "value"), ["file", "hash"]).groupBy("file", "owner")
                 .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", "value"))), lambda x: x["value"]), MARKER).alias("value")))
        again = whole.select("file", "owner", *[c.alias(name) for name, c in _parsed(F.col("value")).items()])
        records = records.where("digest is not null").select(again.columns).union(again)
    revisit = F.col("kind") == "revisit"
    return records.select("page_id", F.when(revisit, F.col("stated_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                          F.when(revisit, F.col("stated_digest")).otherwise(base32(F.col("digest"))).alias("payload_digest"),
                          F.col("kind").alias("record_type"), "refers_to")


def archived_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    archive = f"{ensure_checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_archives(spark, archive)
