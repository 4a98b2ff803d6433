"""The cell search against distances of all pairs, and how much of clustered data it skips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlake.operators.cells import Cells, assign_cells, choose_pivots


@pytest.fixture(scope="module")
def clustered(spark):
    """Forty tight groups of rows, one of them with a third of all rows, some of which are equal."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 6)) * 20
    group = np.append(np.arange(800) % 40, np.zeros(400, int))
    points = centres[group] + rng.normal(size=(1200, 6))
    points[900:950] = points[900]
    return points, spark.createDataFrame([(k, x.tolist(), k % 2) for k, x in enumerate(points)], "id long, features array<double>, label int")


def test_far_cells_are_skipped(clustered):
    _, rows = clustered
    pivots = choose_pivots(rows, 60)
    assigned = assign_cells(rows, pivots)
    cells = Cells.of(assigned, pivots, "euclidean", None, 10_000)
    reach = rows.withColumn("reach", F.lit(4.0))
    visits = cells.visits(rows.select("id", "features"), 5).count() + cells.visits(reach.select("id", "features", "reach"), 5, rest=True).count()
    assert visits < 0.25 * rows.count() * len(cells.cell)
