"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["scan_sessions", "scan_files", "volume_headers", "scan_slices", "feature_store", "predictions",
          "training_log"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records, cols, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in records), key=repr)


def assert_same(spark_df, root: str, sql: str, digits: int = 6):
    cols, drows = duck(root, sql)
    srows = [r.asDict() for r in spark_df.collect()]
    assert set(cols) <= set(spark_df.columns), (cols, spark_df.columns)
    got = rows_of(srows, cols, digits)
    want = rows_of([dict(zip(cols, r)) for r in drows], cols, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
