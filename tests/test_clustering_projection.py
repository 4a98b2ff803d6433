"""Clustering quality and projections against brute-force NumPy on small hand-built rows."""

import math

import numpy as np
import pytest

from scanlake.operators import projection

POINTS = [  # id, cluster, features; includes a singleton cluster and two identical points
    ("a", 0, [0.0, 0.0, 1.0]), ("b", 0, [0.5, 0.1, 1.0]), ("c", 0, [0.5, 0.1, 1.0]),
    ("d", 1, [3.0, 3.0, 0.0]), ("e", 1, [3.5, 2.5, 0.5]), ("f", 1, [2.0, 4.0, -1.0]),
    ("g", 2, [-4.0, 1.0, 2.0]),
]


def brute_silhouette(pts):
    X = np.array([p[2] for p in pts])
    c = np.array([p[1] for p in pts])
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    s = []
    for i in range(len(pts)):
        own = (c == c[i])
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, c == k].mean() for k in set(c) if k != c[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def brute_db(pts):
    X = np.array([p[2] for p in pts])
    c = np.array([p[1] for p in pts])
    ks = sorted(set(c))
    cen = {k: X[c == k].mean(0) for k in ks}
    s = {k: np.linalg.norm(X[c == k] - cen[k], axis=1).mean() for k in ks}
    out = []
    for i in ks:
        r = []
        for j in ks:
            if i != j:
                d = np.linalg.norm(cen[i] - cen[j])
                r.append(0.0 if d == 0 else (s[i] + s[j]) / d)
        out.append(max(r))
    return float(np.mean(out))


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(POINTS, "id string, cluster int, features array<double>")


def test_pca_scores_match_numpy(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(40, 4)) @ np.diag([3.0, 2.0, 1.0, 0.5])
    df = spark.createDataFrame([(f"s{i}", 0, [float(v) for v in X[i]]) for i in range(40)],
                               "scan_id string, label int, features array<double>")
    got = {(r["scan_id"], r["component"]): (r["score"], r["variance_share"])
           for r in projection.pca_projection(df, k=3).collect()}
    Xc = X - X.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(Xc.T, bias=True))
    order = np.argsort(-vals)
    vecs = projection.signed(vecs[:, order])
    share = vals[order] / vals.sum()
    scores = Xc @ vecs
    for i in range(40):
        for j in range(3):
            s, v = got[(f"s{i}", j + 1)]
            assert math.isclose(s, scores[i, j], abs_tol=1e-8)
            assert math.isclose(v, share[j], rel_tol=1e-8)


def test_truncated_svd_matches_numpy(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(30, 5)) + 1.0
    df = spark.createDataFrame([(f"s{i}", [float(v) for v in X[i]]) for i in range(30)],
                               "scan_id string, features array<double>")
    got = {(r["scan_id"], r["component"]): r["score"] for r in projection.truncated_svd(df, k=10).collect()}
    assert {c for _, c in got} == {1, 2, 3, 4}  # min(k, d - 1)
    _, _, vt = np.linalg.svd(X, full_matrices=False)
    v = projection.signed(vt.T[:, :4])
    want = X @ v
    for (sid, c), s in got.items():
        assert math.isclose(s, want[int(sid[1:]), c - 1], abs_tol=1e-8)


def test_project_points_centroids(spark):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(20, 3))
    df = spark.createDataFrame([(f"s{i}", i % 2, [float(v) for v in X[i]]) for i in range(20)],
                               "scan_id string, label int, features array<double>")
    out = projection.project_points(df, dims=2).collect()
    pts = [r for r in out if r["kind"] == "point"]
    cents = {r["id"]: r for r in out if r["kind"] == "centroid"}
    assert len(pts) == 20 and set(cents) == {"0", "1"}
    for lab in (0, 1):
        mine = np.array([r["coords"] for r in pts if r["label"] == lab])
        assert np.allclose(mine.mean(0), cents[str(lab)]["coords"])
