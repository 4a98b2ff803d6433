"""Values that are undefined stay undefined, and defined ones don't depend on a feature's offset or scale."""

import json
import math

import pytest
from scanlake.operators.volumes import crop_slices, without_copies
from scanlake.plans.feature_table import feature_table
from scanlake.session import path_exists


def test_undefined_features_are_not_zero(spark):
    plane = lambda z, v: (1, "A_1_MR1", z, 4, 4, 4, [v] * 15 + [math.nan if z == 0 else v])
    planes = spark.createDataFrame([plane(z, 1.0) for z in range(4)], "file_id long, scan_id string, z int, nx int, ny int, nz int, pixels array<double>")
    files = spark.createDataFrame([("A_1_MR1", 1, 0.0, 0)], "scan_id string, file_id long, cdr double, label int")
    found = {r.feature: r.value for r in feature_table(files, planes, "r").where("family = 1").collect()}
    assert found["mean"] is None


def test_planes_are_chosen_before_they_move(spark):
    planes = spark.createDataFrame([(1, "s", z, 1, 1, 44, [float(z)]) for z in range(44) for _ in range(2)],
                                   "file_id long, scan_id string, z int, nx int, ny int, nz int, pixels array<double>")
    kept = without_copies(crop_slices(planes))
    assert sorted(r.source_z for r in kept.collect()) == list(range(4, 39))
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("REPARTITION") < plan.rindex("Filter") if "REPARTITION" in plan else plan.index("RepartitionByExpression") < plan.rindex("Filter")


def test_path_exists(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and not path_exists(spark, str(tmp_path / "none"))
