"""Reading clinical CSV text and image files."""

import gzip
import struct

import numpy as np

from scanlake.sources.clinical import read_clinical_csv

HEADER = "ID,M/F,Hand,Age,Educ,SES,MMSE,CDR,eTIV,nWBV,ASF,Delay,Exported"


def test_csv_text_and_lines_that_do_not_fit(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join([
        HEADER, 'NSC1_0000001_MR1,F,N/A,70,,2.5,"",0.5,1500,0.1234567890123456,1.2,"N/A",2025-01-02T03:04:05.123456Z',
        '" a,""b"" \nc",M,R,71,2,1,30," 0,5",1500,0.7,1.2,40,2025-01-02T03:04:05Z', "x,F,R,old,2,3,29,0,1,1,1,1,2025-01-01T00:00:00Z", "y,F,R"]))
    rows = read_clinical_csv(spark, str(tmp_path / "export.csv"), str(tmp_path / "bad")).orderBy("age").collect()
    assert [r["scan_id"] for r in rows] == ["NSC1_0000001_MR1", ' a,"b" \nc']
    first = rows[0]
    assert [first[c] for c in ("hand", "educ", "mmse", "delay")] == [None] * 4
    assert first["nwbv"] == 0.1234567890123456 and first["exported_at"].microsecond == 123456 and rows[1]["cdr"] == " 0,5"
    assert {r["line"].split(",")[0] for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == {"x", "y"}


def test_exports_and_listings_load_once(spark, sf01, tmp_path):
    from scanlake.sources.catalog import ingest_new_files
    from scanlake.sources.clinical import upsert_clinical
    from scanlake.sources.tables import read_table, table_path
    table = str(tmp_path / "clinical")
    loads = [sorted(upsert_clinical(spark, table_path(sf01, "scan_sessions"), table).collect()) for _ in range(2)]
    assert loads[0] == loads[1] and len({r["scan_id"] for r in loads[0]}) == len(loads[0]) > 0
    store, files = str(tmp_path / "store"), read_table(spark, sf01, "scan_files")
    taken = ingest_new_files(spark, files, store).where("action = 'taken'").count()
    ingest_new_files(spark, files, store)
    assert spark.read.parquet(f"{store}/files").count() == taken > 0


def test_ingests_go_on_from_earlier_runs(spark, tmp_path):
    from scanlake.session import newest_version, state_dir
    from scanlake.sources.catalog import incremental_file_ingest_query
    from scanlake.sources.clinical import clinical_ingest_query
    session = "'F' AS sex, 'R' AS hand, 70 AS age, 2 AS educ, 2D AS ses, 1500 AS etiv, 0.7D AS nwbv, 1.2D AS asf, CAST(null AS int) AS delay"
    export = lambda *rows: spark.sql(" UNION ALL ".join(f"SELECT '{s}' AS scan_id, {session}, {m} AS mmse, '0.5' AS cdr, timestamp'{t}' AS exported_at" for s, m, t in rows))
    listing = lambda *rows: spark.createDataFrame(rows, "file_id long, path string, day string").selectExpr("file_id", "path", "1L AS length", "timestamp(day) AS modification_time")
    root = str(tmp_path)
    for sessions, files in ((export(("NSC1_1_MR1", 20, "2025-01-01"), ("NSC1_2_MR1", 25, "2025-01-01")), listing((1, "a.img", "2025-01-01"), (2, "b.img", "2025-09-01"))),
                            (export(("nsc1_1_mr1", 29, "2025-02-01")), listing((2, "b.img", "2025-09-01"), (3, "c.img", "2025-10-01")))):
        sessions.write.mode("overwrite").parquet(f"{root}/scan_sessions.parquet")
        files.write.mode("overwrite").parquet(f"{root}/scan_files.parquet")
        clinical = clinical_ingest_query(spark, root).collect()
        actions = {r["file_id"]: r["action"] for r in incremental_file_ingest_query(spark, root).collect()}
    assert [(r["scan_id"], r["mmse"]) for r in clinical] == [("NSC1_1_MR1", 29)] and actions == {2: "taken", 3: "taken"}
    table = spark.read.parquet(newest_version(spark, f"{state_dir(spark, 'clinical', root)}/clinical"))
    assert {r["scan_id"]: r["mmse"] for r in table.collect()} == {"NSC1_1_MR1": 29, "NSC1_2_MR1": 25}
    store = spark.read.parquet(f"{state_dir(spark, 'file_store', root)}/files")
    assert sorted(r["file_id"] for r in store.collect()) == [2, 3]
