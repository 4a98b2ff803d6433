"""Streaming jobs: arrival order, replays and restarts leave the batch result unchanged."""

import datetime as dt
import math
import random

from scanlake.operators.training import epoch_metrics
from scanlake.sources.catalog import scan_file_catalog
from scanlake.sources.tables import SCAN_FILES, TRAINING_LOG, VOLUME_HEADERS
from scanlake.streaming import scan_arrivals, training_monitor

T0 = dt.datetime(2025, 1, 1)


def log_rows():
    rows = []
    for run in ("r1", "r2"):
        for epoch in (1, 2, 3):
            for phase in ("train", "val"):
                for batch in range(4):
                    loss = float("nan") if (epoch, batch) == (2, 1) else 1.0 / (epoch + batch + 1)
                    n = 8 if batch < 3 else 3  # last batch shorter
                    rows.append((run, epoch, phase, batch, loss, (epoch + batch) % (n + 1), n,
                                 T0 + dt.timedelta(minutes=epoch * 10 + batch)))
    return rows


def write_chunks(spark, rows, folder, schema, chunks, start=0):
    import os

    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        pq.write_table(spark.createDataFrame(chunk, schema).toArrow(), f"{folder}/part{start + i:03d}.parquet")


def same(a, b, cols):
    def key(r):
        return tuple(r[c] for c in cols[:3])
    ra, rb = sorted(a.collect(), key=key), sorted(b.collect(), key=key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for c in cols:
            u, v = x[c], y[c]
            if isinstance(u, float) and isinstance(v, float):
                assert (math.isnan(u) and math.isnan(v)) or math.isclose(u, v, rel_tol=1e-12), (c, u, v)
            else:
                assert u == v, (c, u, v)


def test_monitor_out_of_order_with_replays_and_restart(spark, tmp_path):
    rows = log_rows()
    rng = random.Random(4)
    shuffled = rows[:] + rng.sample(rows, 10)  # replays repeat rows exactly
    rng.shuffle(shuffled)
    src, base = str(tmp_path / "logs"), str(tmp_path / "state")
    first, rest = shuffled[:30], shuffled[30:]
    write_chunks(spark, first, src, TRAINING_LOG, [first[:15], first[15:]])
    training_monitor.start_training_monitor(spark, src, base, files_per_trigger=1).awaitTermination()
    # restart with the same checkpoint after more (late) files land
    write_chunks(spark, rest, src, TRAINING_LOG, [rest[i:i + 20] for i in range(0, len(rest), 20)], start=2)
    training_monitor.start_training_monitor(spark, src, base, files_per_trigger=2).awaitTermination()
    got = training_monitor.read_metrics(spark, base)
    want = epoch_metrics(spark.createDataFrame(rows, TRAINING_LOG))
    same(got, want, training_monitor.METRIC_COLUMNS)


def test_scan_arrivals_header_after_image(spark, tmp_path):
    a, b = "NSC1_0000001_MR1", "NSC1_0000002_MR1"
    img_a = f"scans/disc1/{a}/PROCESSED/MPRAGE/T88_111/{a}_mpr_n4_anon_111_t88_masked_gfc"
    img_b = f"scans/disc1/{b}/PROCESSED/MPRAGE/T88_111/{b}_mpr_n4_anon_111_t88_masked_gfc"
    files = [
        (1, img_a + ".img", 10, T0), (2, img_a + ".hdr", 1, T0 + dt.timedelta(days=3)),
        (3, img_b + ".img", 10, T0 + dt.timedelta(days=1)),  # header never arrives
        (4, f"scans/disc1/{b}/readme.txt", 1, T0),
    ]
    headers = spark.createDataFrame([(2, img_a + ".hdr", [44, 52, 44], None, None, None, "float", "<", None, None, None)],
                                    VOLUME_HEADERS)
    src, base = str(tmp_path / "listing"), str(tmp_path / "state")
    # image first, header later, and a repeated listing row
    write_chunks(spark, files, src, SCAN_FILES, [[files[0], files[2]], [files[3], files[0]], [files[1]]])
    scan_arrivals.start_scan_arrivals(spark, src, headers, base, files_per_trigger=1).awaitTermination()
    got = {r["scan_id"]: r for r in scan_arrivals.read_readiness(spark, base).collect()}
    assert got[a]["n_images"] == 1 and got[a]["n_ok"] == 1 and got[a]["ready"]
    assert got[b]["n_images"] == 1 and got[b]["n_ok"] == 0 and not got[b]["ready"]
    assert got[a]["first_seen"] == T0 and got[b]["last_seen"] == T0 + dt.timedelta(days=1)
    batch = scan_arrivals.readiness(spark.createDataFrame(files, SCAN_FILES), headers)
    assert sorted(map(tuple, batch.select(*scan_arrivals.READY_COLUMNS).collect())) == \
        sorted(map(tuple, scan_arrivals.read_readiness(spark, base).collect()))
    assert scan_file_catalog(spark.createDataFrame(files, SCAN_FILES), headers).count() == 2


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    root, rows = str(tmp_path), log_rows()
    scan = "NSC1_0000003_MR1"
    path = f"scans/disc1/{scan}/PROCESSED/MPRAGE/T88_111/{scan}_mpr_n4_anon_111_t88_masked_gfc"
    files = [(1, path + ".img", 10, T0), (2, path + ".hdr", 1, T0)]
    headers = [(2, path + ".hdr", [44, 52, 44], None, None, None, "float", "<", None, None, None)]
    write_chunks(spark, rows, f"{root}/training_log.parquet", TRAINING_LOG, [rows[:20], rows[20:]])
    write_chunks(spark, files, f"{root}/scan_files.parquet", SCAN_FILES, [files[:1], files[1:]])
    write_chunks(spark, headers, f"{root}/volume_headers.parquet", VOLUME_HEADERS, [headers])
    same(training_monitor.stream_training_monitor_query(spark, root), epoch_metrics(spark.createDataFrame(rows, TRAINING_LOG)),
         training_monitor.METRIC_COLUMNS)
    assert [(r["scan_id"], r["n_ok"]) for r in scan_arrivals.stream_scan_arrivals_query(spark, root).collect()] == [(scan, 1)]
