"""Vector operators against all pairs, with rows that take no part, repeated rows and ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlake.llm.hard_negatives import mine_hard_negatives
from scanlake.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, features string, distance int"
NAN = float("nan")


@pytest.fixture(scope="module")
def vectors(spark):
    """3,000 vectors in clusters, a third of them equal, of very different lengths; then rows that take no part."""
    rng = np.random.default_rng(11)
    points = np.rint(rng.normal(size=(3000, 24)) * 20 + rng.normal(size=(30, 24))[np.arange(3000) % 30] * 60)
    points *= (1 + np.arange(3000) % 3)[:, None]
    points[::3] = points[0]
    labels = np.arange(3000) // 7 % 5
    rows = [(k, x.tolist(), int(c), "x", 1) for k, (x, c) in enumerate(zip(points, labels))]
    odd = [None, [], [0.0] * 24, [NAN] * 24, [None] * 24, [float("inf")] * 24, [1.0, 2.0]]
    extra = [(5000 + k, x, 1, None, None) for k, x in enumerate(odd)] + [(None, [1.0] * 24, 1, None, None), rows[5], rows[100]]
    return points, labels, spark.createDataFrame(rows + extra, SCHEMA)


@pytest.mark.parametrize("cell_rows", [10_000, 200])
def test_nearest_vectors(vectors, cell_rows):
    points, _, rows = vectors
    found = {}
    for r in nearest_vectors(rows.where("vec_id % 50 = 0"), rows, cell_rows=cell_rows).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id, r.score
    hits = 0
    assert set(range(0, 3000, 50)) <= set(found) <= set(range(0, 3000, 50)) | {5000}
    for q in range(0, 3000, 50):
        away = np.linalg.norm(points - points[q], axis=1)
        away[q] = np.inf
        best = np.lexsort((np.arange(3000), away))[:10]
        assert sorted(found[q]) == list(range(1, 11))
        assert all(score == pytest.approx(away[i]) for i, score in found[q].values())
        hits += len({i for i, _ in found[q].values()} & set(best.tolist()))
    assert hits >= 0.97 * 600


def test_few_or_no_vectors(vectors):
    _, _, rows = vectors
    assert nearest_vectors(rows.where("vec_id < 4"), rows.where("vec_id < 4")).count() == 12
    assert nearest_vectors(rows.limit(0), rows).count() == nearest_vectors(rows, rows.limit(0)).count() == 0


def test_hard_negatives(vectors):
    points, labels, rows = vectors
    found = {tuple(r) for r in mine_hard_negatives(rows.where("vec_id != 5002"), F.col("vec_id") % 100 == 0).collect()}
    ids, expected = np.arange(3000), set()
    for a in range(0, 3000, 100):
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        other = order[labels[order] != labels[a]]
        for p in order[(labels[order] == labels[a]) & (order != a)][:5]:
            fits = other[(100 * scores[other] >= 30 * scores[p]) & (100 * scores[other] <= 90 * scores[p])][:10]
            expected |= {(a, int(p), n + 1, int(i), scores[p], scores[i]) for n, i in enumerate(fits)}
    assert found == expected and len(found) > 1000


def test_hard_negatives_need_two_labels(vectors):
    _, _, rows = vectors
    anchor = F.col("vec_id") % 100 == 0
    assert mine_hard_negatives(rows.where("label = 1"), anchor).count() == mine_hard_negatives(rows.limit(0), anchor).count() == 0
