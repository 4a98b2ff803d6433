"""The scan-store catalogue on a small made-up listing: pairing, choice of files, and what is missing."""

import time

import pytest
from pyspark.sql import functions as F
from scanlake.sources import catalog

ID = "NSC1_000000{}_MR1"


def path(scan, disc, kind, suffix):
    return f"scans/disc{disc}/{ID.format(scan)}/PROCESSED/MPRAGE/T88_111/{ID.format(scan)}_mpr_{kind}_anon_111_t88_masked_gfc{suffix}"


@pytest.fixture(scope="module")
def files(spark):
    rows = [(1, path(1, 2, "n4", ".img")), (2, path(1, 2, "n4", ".hdr")), (3, path(1, 1, "n3", ".img")), (4, path(1, 1, "n3", ".hdr")),
            (5, path(2, 1, "n4", ".img")), (6, path(3, 1, "n4", ".img")), (7, path(3, 1, "n4", ".hdr")), (8, "scans/readme.txt"), (1, path(1, 2, "n4", ".img"))]
    return spark.createDataFrame(rows, "file_id long, path string")


@pytest.fixture(scope="module")
def listed(spark, files):
    headers = spark.createDataFrame([(2, [4, 5, 6, 1], None), (4, [4, 5, 6], None), (7, None, "cut short")], "file_id long, dims array<int>, error string")
    return catalog.scan_file_catalog(files, headers).cache()


def test_headers_are_paired_and_one_file_is_chosen(listed):
    got = {r["file_id"]: (r["header_file_id"], r["dims"], r["status"]) for r in listed.collect()}
    assert got == {1: (2, [4, 5, 6], "ok"), 3: (4, [4, 5, 6], "ok"), 5: (None, None, "no_header"), 6: (7, None, "unreadable")}
    assert [(r["scan_id"], r["file_id"], r["candidates"]) for r in catalog.resolve_scan_file(listed).collect()] == [(ID.format(1), 3, 2)]


def test_identifiers_in_paths(files):
    assert {r["scan_id"]: r["n_files"] for r in catalog.parse_scan_ids(files).collect()} == {ID.format(1): 4, ID.format(2): 1, ID.format(3): 2}
    assert {r["file_id"] for r in catalog.first_subjects(files, 1).collect()} == {1, 2, 3, 4}
    assert {r["scan_id"]: r["n_files"] for r in catalog.filter_scan_files(files).collect()} == {ID.format(1): 4, ID.format(2): 1, ID.format(3): 2}


def test_sessions_by_status_and_missing_scans(spark, listed):
    clinical = spark.createDataFrame([(ID.format(k), 0.0 if k < 5 else None) for k in range(1, 6)], "scan_id string, cdr double")
    sessions = clinical.selectExpr("lower(scan_id) || ' ' AS scan_id")
    assert {r["status"]: r["n"] for r in catalog.processing_status(sessions, clinical, listed).collect()} == {
        "processed": 1, "unreadable": 2, "missing": 1, "unlabelled": 1}
    planes = spark.createDataFrame([(1, f" {ID.format(1).lower()}", 0), (1, f" {ID.format(1).lower()}", 0), (9, "other", 0)], "file_id long, scan_id string, z int")
    missing = catalog.missing_scans(clinical, planes).collect()
    assert {r["scan_id"] for r in missing} == {ID.format(k) for k in range(2, 6)} and (missing[0]["n_clinical"], missing[0]["n_on_disk"]) == (5, 2)
    assert [(r["file_id"], r["planes"]) for r in catalog.restrict_cohort(planes, clinical).collect()] == [(1, 1)]


def test_a_second_run_takes_only_new_files_in_any_time_zone(spark, tmp_path, monkeypatch):
    listing = lambda *rows: spark.createDataFrame([(k, path(k, 1, "n4", ".img"), t) for k, t in rows], "file_id long, path string, t string").select(
        "file_id", "path", F.to_timestamp("t").alias("modification_time"))
    actions = lambda found: {r["file_id"]: r["action"] for r in found.collect()}
    first = listing((1, "2025-07-01 00:00:00"), (2, "2026-01-01 12:00:00"))
    assert actions(catalog.ingest_new_files(spark, first, str(tmp_path))) == {1: "skipped", 2: "taken"}
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    try:
        again = first.union(listing((3, "2026-01-01 12:30:00")))
        assert actions(catalog.ingest_new_files(spark, again, str(tmp_path))) == {1: "skipped", 2: "skipped", 3: "taken"}
    finally:
        monkeypatch.undo()
        time.tzset()
    assert sorted(r["file_id"] for r in spark.read.parquet(f"{tmp_path}/files").collect()) == [2, 3]
