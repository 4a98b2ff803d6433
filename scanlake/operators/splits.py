"""Subject-safe and stratified train / validation / test splits.

Every random order comes from the seeded hash ``u`` so a split does not
depend on partitioning.  Cut sizes are computed from counts on the driver
(a handful of integers); ranks come from the bucketed ranking helper so no
split step runs in a single task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.session import output_dir
from scanlake.functions.hashing import u
from scanlake.functions.labels import labelled
from scanlake.functions.ranking import rank_within

TRAIN, VAL, TEST = "train", "val", "test"


def _frac(x: float) -> Fraction:
    return Fraction(str(x))


def subject_split_sizes(n: int, test: float = 0.2, val: float = 0.1) -> tuple[int, int]:
    """Test and validation subject counts from rounded-up fractions."""
    n_test = math.ceil(_frac(test) * n)
    if val <= 0:
        return n_test, 0
    n_val = math.ceil(_frac(val) / (1 - _frac(test)) * (n - n_test))
    return n_test, n_val


def _cut(rank_col: str, first: int, first_name: str, second: int, second_name: str, rest: str):
    r = F.col(rank_col)
    return (F.when(r <= first, F.lit(first_name))
             .when(r <= first + second, F.lit(second_name))
             .otherwise(F.lit(rest)))


def split_by_subject(rows: DataFrame, test: float = 0.2, val: float = 0.1, seed: int = 42,
                     purpose: str = "split", group_col: str = "subject_id") -> DataFrame:
    """Assign whole subjects: first ceil(test*n) hashed subjects to test, then validation."""
    subjects = (rows.select(group_col).distinct()
                    .withColumn("_u", u(purpose, group_col, seed=seed)))
    ranked = rank_within(subjects, [], [F.col("_u"), F.col(group_col)], "_rank")
    n = subjects.count()
    n_test, n_val = subject_split_sizes(n, test, val)
    cut = ranked.select(group_col, _cut("_rank", n_test, TEST, n_val, VAL, TRAIN).alias("split"))
    return rows.join(cut, group_col)


def split_by_ratio(rows: DataFrame, train: float = 0.7, val: float = 0.15, seed: int = 42,
                   group_col: str = "subject_id") -> DataFrame:
    """Shuffle subjects; floor(0.7n) train, floor(0.15n) validation, the rest test."""
    subjects = rows.select(group_col).distinct().withColumn("_u", u("ratio", group_col, seed=seed))
    ranked = rank_within(subjects, [], [F.col("_u"), F.col(group_col)], "_rank")
    n = subjects.count()
    n_train = math.floor(_frac(train) * n)
    n_val = math.floor(_frac(val) * n)
    cut = ranked.select(group_col, _cut("_rank", n_train, TRAIN, n_val, VAL, TEST).alias("split"))
    return rows.join(cut, group_col)


def split_by_range(rows: DataFrame, lo: int | None = 0, hi: int | None = None, test: float = 0.2,
                   val: float = 0.1, seed: int = 42, key: str = "scan_id") -> DataFrame:
    """Rows at positions lo..hi (inclusive, by key order) are train; the rest split test:val."""
    n = rows.count()
    if hi is None:
        hi = math.floor(_frac(0.7) * n) - 1
    if lo is None or lo < 0 or hi >= n or lo > hi:
        return split_by_subject(rows, test, val, seed).select(key, "split")
    pos = rank_within(rows.select(key), [], [F.col(key)], "_pos").withColumn("_pos", F.col("_pos") - 1)
    in_range = (F.col("_pos") >= lo) & (F.col("_pos") <= hi)
    r = n - (hi - lo + 1)
    share = _frac(test) / (_frac(test) + _frac(val))
    n_test = math.floor(r * share + Fraction(1, 2))  # round half up
    rest = (pos.filter(~in_range).withColumn("_u", u("range", key, seed=seed)))
    rest = rank_within(rest, [], [F.col("_u"), F.col(key)], "_rank")
    rest = rest.select(key, F.when(F.col("_rank") <= n_test, TEST).otherwise(VAL).alias("split"))
    train_rows = pos.filter(in_range).select(key, F.lit(TRAIN).alias("split"))
    return train_rows.unionByName(rest)


def largest_remainder(counts: dict[int, int], total: int, n: int) -> dict[int, int]:
    """Share ``total`` among classes in proportion to ``counts`` (sum ``n``)."""
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = sorted(counts, key=lambda c: (-((total * counts[c]) % n), c))
    left = total - sum(base.values())
    for c in rem[:left]:
        base[c] += 1
    return base


def split_stratified(rows: DataFrame, test: float = 0.2, val: float = 0.1, seed: int = 42,
                     label_col: str = "label", key: str = "scan_id", min_class: int = 3) -> DataFrame:
    """Row-level split with each class's share of test and validation by largest remainder."""
    counts = {r[label_col]: r["count"] for r in rows.groupBy(label_col).count().collect()}
    if not counts or min(counts.values()) < min_class:
        return split_by_subject(rows, test, val, seed)
    n = sum(counts.values())
    n_test = math.ceil(_frac(test) * n)
    q_test = largest_remainder(counts, n_test, n)
    remaining = {c: counts[c] - q_test[c] for c in counts}
    n_val = math.ceil(_frac(val) / (1 - _frac(test)) * (n - n_test)) if val > 0 else 0
    q_val = largest_remainder(remaining, n_val, n - n_test)
    quotas = rows.sparkSession.createDataFrame(
        [(int(c), int(q_test[c]), int(q_val[c])) for c in counts], f"{label_col} int, _qt int, _qv int")
    ranked = rank_within(rows.withColumn("_u", u("strat", key, seed=seed)), [label_col],
                         [F.col("_u"), F.col(key)], "_rank")
    r = F.col("_rank")
    return (ranked.join(F.broadcast(quotas), label_col)
                  .withColumn("split", F.when(r <= F.col("_qt"), TEST)
                                        .when(r <= F.col("_qt") + F.col("_qv"), VAL).otherwise(TRAIN))
                  .drop("_u", "_rank", "_qt", "_qv"))


def _greedy_block_plan(loads: list[int], size: int, m: int) -> tuple[list[int], list[int], list[int]]:
    """Folds taken by ``m`` equal groups of ``size`` under 'lightest fold first'.

    Returns (prefix folds, cycle order, new loads).  Once every load lies
    within ``size`` of the lightest, picks repeat in a fixed cycle, so only
    a short prefix is simulated however many groups there are.
    """
    k = len(loads)
    loads = list(loads)
    prefix: list[int] = []
    while len(prefix) < m and max(loads) - min(loads) >= size:
        f = min(range(k), key=lambda i: (loads[i], i))
        prefix.append(f)
        loads[f] += size
    cycle = sorted(range(k), key=lambda i: (loads[i], i))
    rest = m - len(prefix)
    rounds, left = divmod(rest, k)
    for j, f in enumerate(cycle):
        loads[f] += size * (rounds + (j < left))
    return prefix, cycle, loads


def greedy_group_folds(groups: DataFrame, k: int, group_col: str, size_col: str) -> DataFrame:
    """Assign groups, largest first (ties by id), each to the fold with the fewest rows so far.

    The plan is simulated on the driver only per distinct group size; each
    group's fold follows from its position within its size block.
    """
    spark = groups.sparkSession
    sizes = sorted(((r[size_col], r["count"]) for r in groups.groupBy(size_col).count().collect()),
                   key=lambda t: -t[0])
    loads = [0] * k
    plans = []
    for size, m in sizes:
        prefix, cycle, loads = _greedy_block_plan(loads, size, m)
        plans.append((int(size), prefix, cycle))
    plan_df = spark.createDataFrame(
        [(s, p, c) for s, p, c in plans], f"{size_col} int, _prefix array<int>, _cycle array<int>")
    ranked = rank_within(groups, [size_col], [F.col(group_col)], "_pos")
    p = F.col("_pos")
    fold = F.when(p <= F.size("_prefix"), F.element_at("_prefix", p)).otherwise(
        F.element_at("_cycle", ((p - F.size("_prefix") - 1) % k) + 1))
    return (ranked.join(F.broadcast(plan_df), size_col)
                  .select(group_col, size_col, fold.alias("fold")))


def group_kfold(rows: DataFrame, k: int = 5, group_col: str = "subject_id") -> DataFrame:
    """Nested grouped folds: outer fold 0 is test, inner fold 0 of the rest is validation."""
    sizes = rows.groupBy(group_col).agg(F.count(F.lit(1)).cast("int").alias("_size"))
    outer = greedy_group_folds(sizes, k, group_col, "_size").withColumnRenamed("fold", "outer_fold")
    rest = outer.filter(F.col("outer_fold") != 0).select(group_col, "_size")
    inner = greedy_group_folds(rest, k, group_col, "_size").select(group_col, F.col("fold").alias("_inner"))
    assigned = (outer.join(inner, group_col, "left")
                     .select(group_col, "outer_fold",
                             F.when(F.col("outer_fold") == 0, TEST)
                              .when(F.col("_inner") == 0, VAL).otherwise(TRAIN).alias("split")))
    return rows.join(assigned, group_col)


# Queries over the cohort tables ------------------------------------------------

def subject_splits(spark: SparkSession, root: str) -> DataFrame:
    """Labelled sessions with their subject-safe split (default parameters)."""
    return split_by_subject(labelled(spark, root))


def split_by_subject_query(spark: SparkSession, root: str) -> DataFrame:
    splits = subject_splits(spark, root).select("scan_id", "subject_id", "split")
    write_splits(splits, output_dir(spark, "splits"))
    return splits


def split_by_ratio_query(spark: SparkSession, root: str) -> DataFrame:
    return split_by_ratio(labelled(spark, root)).select("scan_id", "subject_id", "split")


def split_by_range_query(spark: SparkSession, root: str) -> DataFrame:
    return split_by_range(labelled(spark, root))


def split_stratified_query(spark: SparkSession, root: str) -> DataFrame:
    return split_stratified(labelled(spark, root)).select("scan_id", "label", "split")


def group_kfold_query(spark: SparkSession, root: str) -> DataFrame:
    return group_kfold(labelled(spark, root)).select("scan_id", "subject_id", "outer_fold", "split")


def write_splits(splits: DataFrame, out_dir: str, key: str = "scan_id") -> None:
    """Persist split membership, one folder per split."""
    splits.select(key, "split").write.mode("overwrite").partitionBy("split").parquet(out_dir)


def choose_label_scheme(rows: DataFrame, split_col: str = "split", cdr_col: str = "cdr") -> DataFrame:
    """'binary', 'three_class' or 'unchanged' from the CDR values present in train and test."""
    test, train = F.col(split_col) == TEST, F.col(split_col) == TRAIN
    half_cdr = (F.col(cdr_col) == 0.5).cast("int")
    j = rows.agg(F.countDistinct(F.when(test, F.col(cdr_col))).alias("test_classes"),
                 F.max(F.when(test, half_cdr)).alias("_t05"),
                 F.countDistinct(F.when(train, F.col(cdr_col))).alias("train_classes"),
                 F.max(F.when(train, half_cdr)).alias("_r05"))
    half = F.coalesce(F.col("_t05"), F.lit(0)) + F.coalesce(F.col("_r05"), F.lit(0)) > 0
    scheme = (F.when((F.col("test_classes") <= 2) | ((F.col("train_classes") > 2) & (F.col("_r05") == 1)), "binary")
               .when(half, "three_class").otherwise("unchanged"))
    return j.select(scheme.alias("scheme"), F.col("train_classes").cast("int"), F.col("test_classes").cast("int"))


def choose_label_scheme_query(spark: SparkSession, root: str) -> DataFrame:
    return choose_label_scheme(subject_splits(spark, root))
