"""Are stored features fit for use? Drift between two runs, and how well features repeat on a second scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.functions.ids import session_of, subject_of
from scanlake.functions.ranking import cumulative_within
from scanlake.operators.imputation import is_finite
from scanlake.session import cut_lineage
from scanlake.sources.feature_store import latest_run_id, run_values
from scanlake.sources.tables import read_table


def feature_run_drift(store: DataFrame) -> DataFrame:
    """Compare the newest run with the one before it, a row per feature of either run.

    Gives the usable and the bad values of both runs, their means, and the Kolmogorov-Smirnov distance between the
    usable values (null if a run has none). A lone run is compared with nothing: the counts of the old run are 0.
    """
    new = latest_run_id(store)
    old = latest_run_id(store.where(F.col("run_id") != new))
    values = cut_lineage(run_values(store, new).withColumn("is_new", F.lit(1)).unionByName(
        run_values(store, old).withColumn("is_new", F.lit(0))))
    scans = values.groupBy("is_new").agg(F.count_distinct("scan_id")).collect()
    in_new, in_old = (dict(scans).get(side, 0) for side in (1, 0))
    ok, of_new = is_finite("value"), F.col("is_new") == 1
    summary = values.groupBy("feature").agg(
        F.count_if(ok & of_new).alias("n_new"), F.count_if(ok & ~of_new).alias("n_old"),
        F.avg(F.when(ok & of_new, F.col("value"))).alias("mean_new"),
        F.avg(F.when(ok & ~of_new, F.col("value"))).alias("mean_old"))
    steps = values.where(ok).groupBy("feature", "value").agg(F.sum("is_new").alias("new"), F.sum(1 - F.col("is_new")).alias("old"))
    reached = cumulative_within(steps, ["feature"], [F.col("value")], ["new", "old"]).join(summary, "feature")
    # a run without usable values leaves the distance null
    apart = F.abs(F.try_divide("cum_new", "n_new") - F.try_divide("cum_old", "n_old"))
    return summary.join(reached.groupBy("feature").agg(F.max(apart).alias("ks")), "feature", "left").select(
        "feature", "n_new", "n_old", (F.lit(in_new) - F.col("n_new")).alias("bad_new"),
        (F.lit(in_old) - F.col("n_old")).alias("bad_old"), "mean_new", "mean_old", "ks")


def retest_reliability(values: DataFrame) -> DataFrame:
    """Agreement of each feature between the first two sessions of a subject.

    ``values`` has one (scan_id, feature, value) of a run. ``icc`` is the one-way intraclass correlation of the pairs,
    null for fewer than two pairs or if all values are equal; ``within_sd`` is the spread within a subject.
    """
    scans = values.select("scan_id", subject_of("scan_id").alias("subject_id"), session_of("scan_id").alias("session")).distinct()
    first_two = scans.where("session is not null").withColumn(
        "visit", F.row_number().over(Window.partitionBy("subject_id").orderBy("session", "scan_id"))).where("visit <= 2")
    at = lambda visit: F.max(F.when((F.col("visit") == visit) & is_finite("value"), F.col("value")))
    pairs = (values.join(first_two, "scan_id", "left").groupBy("feature", "subject_id").agg(at(1).alias("x"), at(2).alias("y")))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    change, middle = F.when(both, F.col("y") - F.col("x")), F.when(both, (F.col("x") + F.col("y")) / 2)
    sums = pairs.groupBy("feature").agg(
        F.count_if(both).alias("subjects"), F.avg(change).alias("mean_change"), (F.avg(change * change) / 2).alias("within"),
        (2 * F.var_samp(middle)).alias("between"), F.min(F.when(both, F.least("x", "y"))).alias("low"),
        F.max(F.when(both, F.greatest("x", "y"))).alias("high"))
    return sums.select(
        "feature", "subjects", "mean_change", F.sqrt("within").alias("within_sd"),
        F.when((F.col("subjects") > 1) & (F.col("low") < F.col("high")),
               (F.col("between") - F.col("within")) / (F.col("between") + F.col("within"))).alias("icc"))


def feature_run_drift_query(spark: SparkSession, root: str) -> DataFrame:
    return feature_run_drift(read_table(spark, root, "feature_store"))


def retest_reliability_query(spark: SparkSession, root: str) -> DataFrame:
    store = read_table(spark, root, "feature_store")
    return retest_reliability(run_values(store, latest_run_id(store)))
