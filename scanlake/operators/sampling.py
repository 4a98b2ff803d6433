"""Class balance: distributions, weights, targets and resampling of training rows.

Draws with replacement are generated as a distributed ``range`` of draw
numbers; each draw picks an in-class position from a seeded hash and joins
to the class's ranked rows, so no class is ever exploded in one task.
"""

from __future__ import annotations

import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.hashing import u
from scanlake.functions.ranking import rank_within
from scanlake.operators.splits import TRAIN, subject_splits
from scanlake.session import cut_lineage
from scanlake.sources.feature_store import latest_run_id
from scanlake.sources.tables import read_table


def class_counts(rows: DataFrame, label_col: str = "label") -> dict[int, int]:
    """Rows per class (one small row per class reaches the driver)."""
    return {r[label_col]: r["count"] for r in rows.groupBy(label_col).count().collect()}


def class_distribution(rows: DataFrame, split_col: str = "split", label_col: str = "label") -> DataFrame:
    """Count and percentage per class within each split and over all rows ('all')."""
    per = rows.groupBy(split_col, label_col).agg(F.count(F.lit(1)).alias("n"))
    alls = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).withColumn(split_col, F.lit("all"))
    both = per.unionByName(alls)
    tot = both.groupBy(split_col).agg(F.sum("n").alias("_t"))
    return (both.join(tot, split_col)
                .select(split_col, label_col, "n", (F.lit(100.0) * F.col("n") / F.col("_t")).alias("percentage")))


def class_weights(rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Balanced weights n / (K * n_c)."""
    counts = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    tot = counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("k")).first()  # two numbers
    total, k = tot["total"] or 0, tot["k"] or 0
    return counts.select(label_col, "n", (F.lit(float(total)) / (F.lit(k) * F.col("n"))).alias("weight"))


def sampling_targets(counts: dict[int, int], ratio: float | dict[int, float] = 0.8, focus: int | None = None) -> list[tuple]:
    """Target per class: int(M*ratio), or int(M*0.5) / int(M*0.6) for the focus class.

    ``ratio`` may also name a ratio for each class; classes that it leaves out keep their count.
    """
    m = max(counts.values())
    out = []
    for c in sorted(counts):
        if focus is None:
            t = int(m * (ratio.get(c, 0) if isinstance(ratio, dict) else ratio))
        else:
            t = int(m * (0.6 if c == focus else 0.5))
        out.append((c, counts[c], t, "grow") if t > counts[c] else (c, counts[c], counts[c], "auto"))
    return out


def _ranked(rows: DataFrame, label_col: str, key: str, purpose: str, seed: int) -> DataFrame:
    return rank_within(rows.withColumn("_u", u(purpose, key, seed=seed)), [label_col],
                       [F.col("_u"), F.col(key)], "_pos").drop("_u")


def draws(spark: SparkSession, plan: dict[int, int], label_col: str = "label") -> DataFrame:
    """(label, draw) for draw = 1..plan[label], generated across tasks."""
    labels = [c for c in sorted(plan) if plan[c] > 0]
    if not labels:
        return spark.createDataFrame([], f"{label_col} int, draw int")
    total = sum(plan[c] for c in labels)
    ident = F.col("id")
    lab, start = None, 0
    starts = {}
    for c in labels:
        starts[c] = start
        cond = ident < start + plan[c]
        lab = F.when(cond, F.lit(c)) if lab is None else lab.when(cond, F.lit(c))
        start += plan[c]
    start_col = None
    for c in labels:
        cond = F.col(label_col) == c
        start_col = F.when(cond, F.lit(starts[c])) if start_col is None else start_col.when(cond, F.lit(starts[c]))
    return (spark.range(total).withColumn(label_col, lab.cast("int"))
                 .select(label_col, (F.col("id") - start_col + 1).cast("int").alias("draw")))


def draw_with_replacement(rows: DataFrame, plan: dict[int, int], counts: dict[int, int],
                          label_col: str = "label", key: str = "scan_id", purpose: str = "draw",
                          seed: int = 42) -> DataFrame:
    """``plan[c]`` rows drawn uniformly with replacement from class c."""
    spark = rows.sparkSession
    ranked = _ranked(rows, label_col, key, "order", seed)
    d = draws(spark, plan, label_col)
    size = None
    for c, n in counts.items():
        cond = F.col(label_col) == c
        size = F.when(cond, F.lit(n)) if size is None else size.when(cond, F.lit(n))
    d = d.withColumn("_pos", (F.floor(u(purpose, label_col, "draw", seed=seed) * size) + 1).cast("int"))
    return d.join(ranked, [label_col, "_pos"]).drop("_pos")


def oversample(rows: DataFrame, label_col: str = "label", key: str = "scan_id", seed: int = 42) -> DataFrame:
    """Keep the largest class; replace every other by M draws with replacement."""
    counts = class_counts(rows, label_col)
    m = max(counts.values())
    keep = min(c for c in counts if counts[c] == m)
    kept = _ranked(rows.filter(F.col(label_col) == keep), label_col, key, "order", seed) \
        .withColumnRenamed("_pos", "draw")
    plan = {c: m for c in counts if c != keep}
    drawn = draw_with_replacement(rows.filter(F.col(label_col) != keep), plan, counts, label_col, key, "over", seed)
    return kept.unionByName(drawn)


def undersample(rows: DataFrame, label_col: str = "label", key: str = "scan_id", seed: int = 42) -> DataFrame:
    """Keep the minority count of distinct rows in every class, chosen by hash."""
    counts = class_counts(rows, label_col)
    m = min(counts.values())
    return _ranked(rows, label_col, key, "under", seed).filter(F.col("_pos") <= m).drop("_pos")


def resample_to_median(rows: DataFrame, label_col: str = "label", key: str = "scan_id",
                       seed: int = 42) -> DataFrame:
    """Below the median m: int(m) draws; above 2m: int(1.5m) distinct rows; else unchanged."""
    counts = class_counts(rows, label_col)
    med = statistics.median(counts.values())
    grow = {c: int(med) for c, n in counts.items() if n < med}
    cap = {c: int(1.5 * med) for c, n in counts.items() if n > 2 * med}
    ranked = _ranked(rows, label_col, key, "median", seed).withColumnRenamed("_pos", "draw")
    same = ranked.filter(~F.col(label_col).isin(list(grow) + list(cap)) if (grow or cap) else F.lit(True))
    parts = [same]
    for c, t in cap.items():
        parts.append(ranked.filter((F.col(label_col) == c) & (F.col("draw") <= t)))
    if grow:
        parts.append(draw_with_replacement(rows.filter(F.col(label_col).isin(list(grow))), grow, counts,
                                           label_col, key, "median_draw", seed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weighted_sample(rows: DataFrame, n: int | None = None, label_col: str = "label", key: str = "scan_id",
                    seed: int = 42) -> DataFrame:
    """n draws with replacement, row weight 1/n_c: each draw picks a class uniformly, then a row."""
    spark = rows.sparkSession
    counts = class_counts(rows, label_col)
    labels = sorted(counts)
    n = sum(counts.values()) if n is None else n
    k = len(labels)
    lab_arr = F.array(*[F.lit(c) for c in labels])
    size_arr = F.array(*[F.lit(counts[c]) for c in labels])
    idx = (F.floor(u("weighted_class", "draw", seed=seed) * k) + 1).cast("int")
    d = (spark.range(n).select((F.col("id") + 1).cast("int").alias("draw"))
              .withColumn("_i", idx)
              .withColumn(label_col, F.element_at(lab_arr, F.col("_i")))
              .withColumn("_pos", (F.floor(u("weighted_row", "draw", seed=seed)
                                           * F.element_at(size_arr, F.col("_i"))) + 1).cast("int")))
    ranked = _ranked(rows, label_col, key, "order", seed)
    return d.join(ranked, [label_col, "_pos"]).select("draw", key, label_col)


def shuffle_batches(rows: DataFrame, size: int = 32, drop_last: bool = False, key: str = "scan_id",
                    seed: int = 42, epoch: int = 0) -> DataFrame:
    """Hash-permute rows and cut batches of ``size``; optionally drop a short last batch."""
    ranked = rank_within(rows.withColumn("_u", u("shuffle", F.lit(epoch), key, seed=seed)), [],
                         [F.col("_u"), F.col(key)], "_rank")
    out = ranked.select(((F.col("_rank") - 1) / size).cast("int").alias("batch"),
                        ((F.col("_rank") - 1) % size).cast("int").alias("position"), key)
    if drop_last:
        n = rows.count()
        full = n // size
        out = out.filter(F.col("batch") < full)
    return out


# Queries -------------------------------------------------------------------------

def labelled_splits(spark: SparkSession, root: str) -> DataFrame:
    return subject_splits(spark, root)


def train_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Train rows of the latest feature run (scan_id, label), held because every sampler reads them several times."""
    store = read_table(spark, root, "feature_store")
    scans = store.where(F.col("run_id") == latest_run_id(store)).select("scan_id").distinct()
    train = subject_splits(spark, root).where(F.col("split") == TRAIN)
    return cut_lineage(train.join(scans, "scan_id", "left_semi").select("scan_id", "label"))


def class_distribution_query(spark: SparkSession, root: str) -> DataFrame:
    return class_distribution(labelled_splits(spark, root))


def class_weights_query(spark: SparkSession, root: str) -> DataFrame:
    return class_weights(labelled_splits(spark, root).filter(F.col("split") == TRAIN))


def sampling_targets_query(spark: SparkSession, root: str) -> DataFrame:
    counts = class_counts(labelled_splits(spark, root).filter(F.col("split") == TRAIN))
    return spark.createDataFrame(sampling_targets(counts), "label int, n bigint, target bigint, mode string")


def oversample_query(spark: SparkSession, root: str) -> DataFrame:
    return oversample(train_feature_rows(spark, root)).select("scan_id", "label", "draw")


def undersample_query(spark: SparkSession, root: str) -> DataFrame:
    return undersample(train_feature_rows(spark, root)).select("scan_id", "label")


def resample_to_median_query(spark: SparkSession, root: str) -> DataFrame:
    return resample_to_median(train_feature_rows(spark, root)).select("scan_id", "label", "draw")


def weighted_sample_query(spark: SparkSession, root: str) -> DataFrame:
    return weighted_sample(train_feature_rows(spark, root))


def shuffle_batches_query(spark: SparkSession, root: str) -> DataFrame:
    return shuffle_batches(train_feature_rows(spark, root))
