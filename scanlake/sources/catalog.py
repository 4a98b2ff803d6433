"""Scan-store catalogue: identifiers in paths, image/header pairing, file choice.

Containment of a scan identifier in a path is turned into an equi-join: every
identifier-shaped run in a path yields the identifiers it contains (the same
prefix with fewer session digits), which are joined on equality instead of
a nested-loop ``contains`` join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.ids import SCAN_ID_PATTERN, last_segment, norm_id, session_of, subject_of
from scanlake.functions.labels import labelled
from scanlake.functions.ranking import rank_within
from scanlake.session import new_run_dir, new_version, newest_version, path_exists, state_dir
from scanlake.sources.clinical import clinical_rows
from scanlake.sources.tables import read_table

IMAGE_SUFFIXES = (".img", ".nii.gz")
ANALYZE_SUFFIXES = (".img", ".hdr")
VOLUME_SUFFIXES = (".img", ".hdr", ".nii.gz")


def _ends_with_any(c: Column, suffixes) -> Column:
    cond = None
    for s in suffixes:
        e = c.endswith(s)
        cond = e if cond is None else cond | e
    return cond


def contained_ids(text: Column) -> Column:
    """Every scan identifier contained in ``text`` (an array, possibly with repeats).

    Each maximal match 'NSC1_<7 digits>_MR<d1..dk>' contains the identifiers
    with session digits d1..dj for j = 1..k.
    """
    runs = F.regexp_extract_all(text, F.lit(f"({SCAN_ID_PATTERN})"), 1)
    return F.flatten(F.transform(runs, lambda m: F.transform(
        F.sequence(F.lit(1), F.length(m) - F.lit(len("NSC1_0000000_MR")) ),
        lambda j: F.substring(m, 1, F.lit(len("NSC1_0000000_MR")) + j))))


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per file_id (listing repeats are exact copies)."""
    return files.dropDuplicates(["file_id"])


def parse_scan_ids(files: DataFrame) -> DataFrame:
    """Distinct identifiers matched in paths, with subject, session and containing-file counts."""
    f = distinct_files(files).select("file_id", F.upper("path").alias("_up"))
    matches = (f.select(F.explode(F.regexp_extract_all("_up", F.lit(f"({SCAN_ID_PATTERN})"), 1)).alias("scan_id"))
                .distinct())
    contains = f.select("file_id", F.explode(F.array_distinct(contained_ids(F.col("_up")))).alias("scan_id"))
    counts = contains.join(matches, "scan_id").groupBy("scan_id").agg(F.countDistinct("file_id").alias("n_files"))
    return counts.select("scan_id", subject_of("scan_id").alias("subject_id"),
                         session_of("scan_id").alias("session"), "n_files")


def filter_scan_files(files: DataFrame, mode: str = "masked") -> DataFrame:
    """Analyze image and header paths grouped by scan; 'masked', 'fseg' or 'all' files."""
    if mode not in ("all", "masked", "fseg"):
        raise ValueError(f"unknown mode {mode!r}")
    f = files.select("path").distinct().filter(_ends_with_any(F.col("path"), ANALYZE_SUFFIXES))
    seg = last_segment("path")
    if mode == "masked":
        f = f.filter(seg.contains("masked") & ~seg.contains("fseg"))
    elif mode == "fseg":
        f = f.filter(seg.contains("fseg"))
    m = F.regexp_extract(F.upper(seg), f"({SCAN_ID_PATTERN})", 1)
    f = f.withColumn("scan_id", m).filter(F.col("scan_id") != "")
    return (f.groupBy("scan_id").agg(F.array_sort(F.collect_set("path")).alias("files"))
             .withColumn("n_files", F.size("files")))


def header_dims() -> Column:
    d = F.col("dims")
    return F.when((F.size(d) == 4) & (F.element_at(d, 4) == 1), F.slice(d, 1, 3)).otherwise(d)


def profile_shapes(headers: DataFrame, factor: int = 4) -> DataFrame:
    """Readable volumes per shape, with space name, size in MiB and an odd-geometry flag."""
    h = headers.filter(F.col("error").isNull() & F.col("dims").isNotNull()).withColumn("dims", header_dims())
    g = h.groupBy("dims").agg(F.count(F.lit(1)).alias("volumes"))
    a, b = F.element_at("dims", 1), F.element_at("dims", 2)
    tal = ((a == 176 // factor) & (b == 208 // factor)) | ((a == 208 // factor) & (b == 176 // factor))
    nat = (a == 256 // factor) & (b == 256 // factor)
    prod = F.aggregate("dims", F.lit(1).cast("double"), lambda acc, x: acc * x)
    return g.select("dims",
                    F.when(tal, "talairach").when(nat, "native").otherwise("unknown").alias("space"),
                    (prod * 8 / float(2 ** 20)).alias("mib"), "volumes",
                    ((F.size("dims") != 3) | F.exists("dims", lambda x: x < 10)).alias("flagged"))


def scan_file_catalog(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Every image file with its scan, kind, mask flag, paired header, dimensions and status."""
    f = distinct_files(files)
    img = f.filter(_ends_with_any(F.col("path"), IMAGE_SUFFIXES))
    seg = last_segment("path")
    hdr_files = (f.filter(F.col("path").endswith(".hdr"))
                  .groupBy("path").agg(F.min("file_id").alias("_hdr_id"))
                  .withColumnRenamed("path", "_hdr_path"))
    img = img.withColumn("_hdr_path", F.when(F.col("path").endswith(".img"),
                                             F.concat(F.expr("substring(path, 1, length(path) - 4)"), F.lit(".hdr"))))
    j = img.join(hdr_files, "_hdr_path", "left")
    hid = F.when(F.col("path").endswith(".nii.gz"), F.col("file_id")).otherwise(F.col("_hdr_id"))
    j = j.withColumn("header_file_id", hid)
    hd = headers.select(F.col("file_id").alias("header_file_id"), header_dims().alias("_dims"),
                        F.col("error").alias("_error"), F.lit(True).alias("_has_header"))
    j = j.join(hd, "header_file_id", "left")
    m = F.regexp_extract(F.upper(seg), f"({SCAN_ID_PATTERN})", 1)
    status = (F.when(F.col("header_file_id").isNull(), "no_header")
               .when(F.col("_error").isNotNull(), "unreadable").otherwise("ok"))
    return j.select(
        "file_id", "path", F.when(m != "", m).alias("scan_id"),
        F.when(F.col("path").contains("/PROCESSED/"), "processed")
         .when(F.col("path").contains("/RAW/"), "raw").otherwise("other").alias("kind"),
        (seg.contains("masked") & ~seg.contains("fseg")).alias("masked"),
        F.col("header_file_id").cast("long").alias("header_file_id"),
        F.when(F.col("header_file_id").isNotNull() & F.col("_error").isNull(), F.col("_dims")).alias("dims"),
        status.alias("status"))


def disc_number(path) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    d = F.regexp_extract(c, r"(^|/)disc([0-9]+)/", 2)
    return F.when(d != "", d.cast("long"))


def resolve_scan_file(catalog: DataFrame) -> DataFrame:
    """One processed, masked, readable image per scan: lowest disc, n4 before n3, smallest path."""
    c = catalog.filter((F.col("status") == "ok") & (F.col("kind") == "processed") & F.col("masked")
                       & F.col("scan_id").isNotNull())
    seg = last_segment("path")
    disc = disc_number("path")
    prio = F.struct(disc.isNull().alias("a"), F.coalesce(disc, F.lit(0)).alias("b"),
                    F.when(seg.contains("_n4_"), 0).when(seg.contains("_n3_"), 1).otherwise(2).alias("c"),
                    F.col("path").alias("d"))
    return (c.groupBy("scan_id")
             .agg(F.min_by(F.struct("file_id", "path"), prio).alias("_w"), F.count(F.lit(1)).cast("int").alias("candidates"))
             .select("scan_id", "_w.file_id", "_w.path", "candidates"))


def match_scan_files(clinical: DataFrame, files: DataFrame) -> DataFrame:
    """For each clinical scan, a listed file whose path contains its id; 't88' files first."""
    f = files.select("file_id", "path").distinct()
    cont = f.select("file_id", "path", F.explode(F.array_distinct(contained_ids(F.col("path")))).alias("scan_id"))
    j = cont.join(clinical.select("scan_id").distinct(), "scan_id")
    prio = F.struct((~F.lower("path").contains("t88")).alias("a"), F.col("path").alias("b"), F.col("file_id").alias("c"))
    return (j.groupBy("scan_id").agg(F.min_by(F.struct("file_id", "path"), prio).alias("_w"))
             .select("scan_id", "_w.file_id", "_w.path"))


def restrict_cohort(slices: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored volumes whose normalised scan id is labelled, with their distinct plane count."""
    s = slices.select("file_id", "scan_id", "z").withColumn("_key", norm_id("scan_id"))
    keep = s.join(labels.select(F.col("scan_id").alias("_key")).distinct(), "_key", "left_semi")
    return keep.groupBy("file_id", "scan_id").agg(F.countDistinct("z").alias("planes"))


def missing_scans(clinical: DataFrame, slices: DataFrame) -> DataFrame:
    """Clinical sessions with no stored volume, with both distinct counts."""
    c = clinical.select("scan_id").distinct()
    d = slices.select(norm_id("scan_id").alias("scan_id")).distinct()
    n_clinical, n_on_disk = c.count(), d.count()
    return c.join(d, "scan_id", "left_anti").select(
        "scan_id", F.lit(n_clinical).cast("long").alias("n_clinical"), F.lit(n_on_disk).cast("long").alias("n_on_disk"))


def processing_status(sessions: DataFrame, clinical: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sessions counted as unlabelled, missing (no image), unreadable (no ok image) or processed."""
    s = sessions.select(norm_id("scan_id").alias("scan_id")).distinct()
    lab = clinical.select("scan_id", F.col("cdr").isin(0.0, 0.5, 1.0, 2.0).alias("_rated"))
    img = (catalog.filter(F.col("scan_id").isNotNull()).groupBy("scan_id")
                  .agg(F.count(F.lit(1)).alias("_imgs"), F.sum((F.col("status") == "ok").cast("int")).alias("_ok")))
    j = s.join(lab, "scan_id", "left").join(img, "scan_id", "left")
    st = (F.when(F.col("_rated").isNull() | ~F.col("_rated"), "unlabelled")
           .when(F.col("_imgs").isNull(), "missing")
           .when(F.col("_ok") == 0, "unreadable").otherwise("processed"))
    return j.groupBy(st.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def first_subjects(files: DataFrame, n: int = 5) -> DataFrame:
    """Files of the n smallest scan ids (string order) found in paths."""
    ids = parse_scan_ids(files).select("scan_id").orderBy("scan_id").limit(n)
    f = distinct_files(files).select("file_id", "path")
    cont = f.select("file_id", "path", F.explode(F.array_distinct(contained_ids(F.upper("path")))).alias("scan_id"))
    j = cont.join(F.broadcast(ids), "scan_id")  # at most n ids
    return j.groupBy("file_id", "path").agg(F.min("scan_id").alias("scan_id"))


def examples_per_class(slices: DataFrame, labels: DataFrame, n: int = 2) -> DataFrame:
    """The n smallest stored scan ids of every class."""
    s = slices.select(norm_id("scan_id").alias("scan_id")).distinct()
    s = s.join(labels.select("scan_id", "label"), "scan_id")
    r = rank_within(s, ["label"], [F.col("scan_id")], "rank")
    return r.filter(F.col("rank") <= n).select("label", "rank", "scan_id")


def incremental_candidates(files: DataFrame, watermark: str | Column = "2025-07-01 00:00:00") -> DataFrame:
    """Volume files marked 'skipped' if held by an earlier run (modified at or before W), else 'taken'."""
    c = (files.filter(_ends_with_any(F.col("path"), VOLUME_SUFFIXES))
              .groupBy("file_id", "path").agg(F.max("modification_time").alias("modification_time")))
    held = F.col("modification_time") <= (F.to_timestamp(F.lit(watermark)) if isinstance(watermark, str) else watermark)
    return c.select("file_id", "path", "modification_time",
                    F.when(held, "skipped").otherwise("taken").alias("action"))


def ingest_new_files(spark: SparkSession, files: DataFrame, store_dir: str,
                     default_watermark: str = "2025-07-01 00:00:00") -> DataFrame:
    """Append files not yet held to ``store_dir/files`` and write the new watermark below ``store_dir/watermark``.

    The file store itself is the source of truth: files already there are
    anti-joined away before the append, so a rerun or a restart after a
    stop between the append and the watermark update takes nothing twice.
    """
    store_path, last = f"{store_dir}/files", newest_version(spark, f"{store_dir}/watermark")
    # microseconds, as a timestamp would pass through the time zone of the machine that runs this
    wm = spark.read.parquet(last).agg(F.unix_micros(F.max("watermark"))).first()[0] if last else None
    cand = incremental_candidates(files, default_watermark if wm is None else F.timestamp_micros(F.lit(wm)))
    taken = cand.filter(F.col("action") == "taken")
    if path_exists(spark, store_path):
        held = spark.read.schema(taken.schema).parquet(store_path)  # a first run that was stopped leaves no files
        taken = taken.join(held.select("file_id"), "file_id", "left_anti")
    taken.write.mode("append").parquet(store_path)
    newest = spark.read.parquet(store_path).agg(F.max("modification_time").alias("watermark"))
    newest.write.parquet(new_version(f"{store_dir}/watermark"))
    return cand


# Queries ----------------------------------------------------------------------------

def _files(spark, root):
    return read_table(spark, root, "scan_files")


def _catalog(spark, root):
    return scan_file_catalog(_files(spark, root), read_table(spark, root, "volume_headers"))


def parse_scan_ids_query(spark, root):
    return parse_scan_ids(_files(spark, root))


def filter_scan_files_query(spark, root):
    return filter_scan_files(_files(spark, root))


def profile_shapes_query(spark, root):
    return profile_shapes(read_table(spark, root, "volume_headers"))


def scan_file_catalog_query(spark, root):
    out = new_run_dir(spark, "scan_file_catalog")
    _catalog(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def resolve_scan_file_query(spark, root):
    return resolve_scan_file(_catalog(spark, root))


def match_scan_files_query(spark, root):
    return match_scan_files(clinical_rows(spark, root), _files(spark, root))


def restrict_cohort_query(spark, root):
    return restrict_cohort(read_table(spark, root, "scan_slices"), labelled(spark, root))


def missing_scans_query(spark, root):
    return missing_scans(clinical_rows(spark, root), read_table(spark, root, "scan_slices"))


def processing_status_query(spark, root):
    return processing_status(read_table(spark, root, "scan_sessions"), clinical_rows(spark, root),
                             _catalog(spark, root))


def first_subjects_query(spark, root):
    return first_subjects(_files(spark, root))


def examples_per_class_query(spark, root):
    return examples_per_class(read_table(spark, root, "scan_slices"), labelled(spark, root))


def incremental_file_ingest_query(spark, root):
    """Take the listed files into the store that earlier runs filled.

    The report counts a file as taken if it came after the first watermark, in this run or an earlier one.
    """
    files = _files(spark, root)
    ingest_new_files(spark, files, state_dir(spark, "file_store", root))
    return incremental_candidates(files)


PROFILE_SHAPES_SQL = """
WITH h AS (
  SELECT CASE WHEN len(dims) = 4 AND dims[4] = 1 THEN dims[1:3] ELSE dims END AS dims
  FROM volume_headers WHERE error IS NULL AND dims IS NOT NULL)
SELECT dims,
       CASE WHEN (dims[1] = 44 AND dims[2] = 52) OR (dims[1] = 52 AND dims[2] = 44) THEN 'talairach'
            WHEN dims[1] = 64 AND dims[2] = 64 THEN 'native' ELSE 'unknown' END AS space,
       list_reduce(list_transform(dims, lambda x: x::DOUBLE), lambda a, b: a * b) * 8 / 1048576.0 AS mib,
       count(*) AS volumes,
       len(dims) <> 3 OR len(list_filter(dims, lambda x: x < 10)) > 0 AS flagged
FROM h GROUP BY dims
"""
