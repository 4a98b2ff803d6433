"""Whole classification jobs: baseline, class-balanced, and fixed-parameter training from a feature store.

The chain is clinical ingest -> feature matrix -> subject-safe split ->
imputation fitted on train -> train-fitted feature selection -> (optional
sampling of train rows) -> scaling fitted on train -> several MLlib
classifiers -> evaluation.  Each model is fitted in its own ``try`` so one
failure is recorded and the others still run.  Every output is written
under one run folder stamped with the run id.
"""

from __future__ import annotations

import json
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.operators import neighbors, sampling
from scanlake.operators.evaluation import write_evaluation_reports
from scanlake.operators.imputation import prepared_features, standardize_features
from scanlake.operators.models import (compact, fold_count, forest_pipeline, forest_search, logistic_pipeline,
                                       logistic_regression, logistic_search, ml_frame, predictions, random_forest,
                                       stratified_folds, svm_classifier, svm_search)
from scanlake.operators.selection import apply_selection
from scanlake.operators.splits import TEST, TRAIN, choose_label_scheme, write_splits
from scanlake.session import cut_lineage, output_dir

MODELS = ("logistic_regression", "random_forest", "svm_classifier", "knn_classify")
SAMPLING = ("none", "oversample", "undersample", "median", "smote", "smote_tomek", "adasyn")
OUTPUT = ["model", "scan_id", "label", "prediction", "probability"]
log = logging.getLogger(__name__)


def by_position(long: DataFrame) -> DataFrame:
    """(scan_id, split, label?, features) from selected long rows ordered by position."""
    return long.groupBy("scan_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda s: s["value"]).alias("features"))


def scaled(long: DataFrame, train_ids: DataFrame) -> DataFrame:
    """Z-score selected long rows with statistics of the train rows."""
    return standardize_features(long, train_ids)


def sample_train(rows: DataFrame, method: str, focus: int | None = None) -> tuple[DataFrame, list[int]]:
    """Resample train rows (id, label, features) by ``method``; ids stay unique.

    Also returns the classes a synthetic sampler left unchanged because they
    have too few rows.
    """
    if method == "none":
        return rows, []
    if method in ("oversample", "undersample", "median"):
        fn = {"oversample": sampling.oversample, "undersample": sampling.undersample,
              "median": sampling.resample_to_median}[method]
        drawn = fn(rows.select(F.col("id").alias("scan_id"), "label"))
        draw = F.col("draw") if "draw" in drawn.columns else F.lit(0)
        d = drawn.select(F.col("scan_id").alias("id"), draw.alias("_d"))
        return (d.join(rows, "id").select(F.concat_ws("#", "id", F.col("_d").cast("string")).alias("id"),
                                          "label", "features")), []
    targets = neighbors.train_targets(rows, focus=focus)
    if method == "smote":
        out, small = neighbors.smote(rows, targets)
    elif method == "smote_tomek":
        out, small = neighbors.smote(rows, targets)
        out = neighbors.tomek_clean(out)
    elif method == "adasyn":
        out, small = neighbors.adasyn(rows, targets)
    else:
        raise ValueError(f"unknown sampling method {method!r}")
    return out.select(F.col("row_id").cast("string").alias("id"), "label", "features"), small


def standardize_rows(train: DataFrame, others: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Z-score array features of train and other rows with train means and population deviations."""
    e = train.select(F.posexplode("features").alias("i", "v"))
    st = e.groupBy("i").agg(F.avg("v").alias("mu"), F.stddev_pop("v").alias("sd")).collect()
    d = len(st)
    mu = [0.0] * d
    sd = [1.0] * d
    for r in st:
        mu[r["i"]] = r["mu"]
        sd[r["i"]] = r["sd"] if r["sd"] else 1.0
    mus, sds = F.array(*[F.lit(float(x)) for x in mu]), F.array(*[F.lit(float(x)) for x in sd])

    def z(df):
        return df.withColumn("features", F.zip_with(F.zip_with("features", mus, lambda a, b: a - b), sds,
                                                    lambda a, b: a / b))
    return z(train), z(others)


def fit_all(train_raw: DataFrame, test_raw: DataFrame, models=MODELS, out: str | None = None):
    """Fit each model on train rows (scan_id, label, features); return (predictions, failures).

    Logistic, SVM and kNN see features z-scored on train; the forest sees
    them unscaled.  Fitted MLlib models are saved under ``out/models``.
    """
    tr_z, te_z = standardize_rows(train_raw, test_raw)
    tr_z, te_z = cut_lineage(tr_z), cut_lineage(te_z)
    fits = {"logistic_regression": lambda: logistic_regression(tr_z, te_z),
            "random_forest": lambda: random_forest(train_raw, test_raw),
            "svm_classifier": lambda: svm_classifier(tr_z, te_z),
            "knn_classify": lambda: (neighbors.knn_classify(tr_z, te_z), None)}
    return fit_each({name: fits[name] for name in models}, out)


def fit_each(fits: dict, out: str | None):
    """Run the fits side by side, save their models under ``out/models``, and return (predictions, failures)."""
    def run(name):
        start = time.time()
        try:
            pred, model = fits[name]()
            pred = cut_lineage(pred.select(F.lit(name).alias("model"), *OUTPUT[1:]))
            if out and model is not None:
                model.write().overwrite().save(f"{out}/models/{name}")
            log.info("%s fitted in %.1fs", name, time.time() - start)
            return pred, None
        except Exception as reason:  # record the failure; the other models go on
            log.warning("model %s failed: %s", name, reason)
            return None, str(reason)

    with ThreadPoolExecutor(max_workers=max(len(fits), 1)) as pool:
        done = dict(zip(fits, pool.map(run, fits)))
    found = [pred for pred, _ in done.values() if pred is not None]
    return reduce(DataFrame.unionByName, found) if found else None, {name: why for name, (_, why) in done.items() if why is not None}


def resampled_parts(rows: DataFrame, method: str, focus: int | None, n_folds: int = 5) -> list[tuple[DataFrame, DataFrame]]:
    """(training rows, validation rows) per fold of ``rows`` (id, label, features); only the training rows are resampled."""
    k = fold_count(rows, n_folds)
    folded = compact(stratified_folds(rows, k, key="id"))

    def part(f):
        train, _ = sample_train(folded.where(F.col("fold") != f).select("id", "label", "features"), method, focus)
        # the weights count the classes of rows that are drawn once
        return (ml_frame(compact(train.withColumnRenamed("id", "scan_id")), weights=True).cache(),
                ml_frame(compact(folded.where(F.col("fold") == f).withColumnRenamed("id", "scan_id"))).cache())

    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(part, range(k)))


def fit_in_folds(name: str, parts: list[tuple[DataFrame, DataFrame]], sampled: DataFrame, test: DataFrame):
    """A class-weighted model, searched over ``parts`` (see ``resampled_parts``).

    The best setting is fitted on ``sampled``, the resampled training rows. All rows have unscaled features; scaling is
    a stage of the models that need it. Returns (test predictions, model).
    """
    whole = compact(ml_frame(sampled.withColumnRenamed("id", "scan_id"), weights=True))
    if name == "svm_classifier":
        model = svm_search([*parts, (whole, None)])
    else:
        pipe, best = logistic_search(sampled.count(), parts, weights=True) if name == "logistic_regression" else forest_search(parts)
        model = pipe.fit(whole, best)
    return predictions(model, ml_frame(test)), model


def selected_rows(spark: SparkSession, root: str, k: int, run_dir: str | None):
    """Imputed, train-selected long rows, split membership and the cohort matrix (labels)."""
    long, wide, names, splits = prepared_features(spark, root, fit_split=TRAIN)
    report = f"{run_dir}/selected_features" if run_dir else None
    long, wide, splits = cut_lineage(long.drop("imputed")), cut_lineage(wide), cut_lineage(splits)
    sel = cut_lineage(apply_selection(long, splits, wide, names, k=k, report_path=report))
    return sel, wide, splits


def baseline_classification(spark: SparkSession, root: str, models=MODELS, k: int = 20, method: str = "none",
                            focus: int | None = None, run_id: str | None = None) -> DataFrame:
    """Run the chain and return test predictions of every model that succeeded (plus sampling rows)."""
    run_id = run_id or time.strftime("run_%Y%m%d_%H%M%S", time.gmtime())
    run_dir = f"{output_dir(spark, 'classification')}/{run_id}"
    sel, wide, splits = selected_rows(spark, root, k, run_dir)
    write_splits(splits, f"{run_dir}/splits")
    vec = compact(by_position(sel).join(wide.select("scan_id", "label"), "scan_id").join(splits.select("scan_id", "split"), "scan_id"))
    train = vec.filter(F.col("split") == TRAIN).select(F.col("scan_id").alias("id"), "label", "features")
    test = vec.filter(F.col("split") == TEST).select("scan_id", "label", "features")
    before = sampling.class_counts(train)
    sampled, too_small = sample_train(train, method, focus)
    sampled = compact(sampled)
    after = sampling.class_counts(sampled)
    weights = sampling.class_weights(sampled).select("label", "weight").collect()
    report = {"run_id": run_id, "method": method, "focus": focus, "before": before, "after": after,
              "too_small": too_small,
              "weights": {int(r["label"]): float(r["weight"]) for r in weights}}
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{run_dir}/sampling")
    if method == "none":
        pred, failed = fit_all(sampled.withColumnRenamed("id", "scan_id"), test, models, run_dir)
    else:
        # searches resample inside each training fold; kNN has none and fits on the resampled train
        in_folds = [m for m in models if m != "knn_classify"]
        pred, failed = fit_all(sampled.withColumnRenamed("id", "scan_id"), test, [m for m in models if m not in in_folds], run_dir)
        parts = resampled_parts(train, method, focus) if in_folds else []
        more, also_failed = fit_each({m: partial(fit_in_folds, m, parts, sampled, test) for m in in_folds}, run_dir)
        failed |= also_failed
        found = [p for p in (pred, more) if p is not None]
        pred = reduce(DataFrame.unionByName, found) if found else None
    spark.createDataFrame([(m, e) for m, e in failed.items()] or [("", "")], "model string, error string") \
        .filter(F.col("model") != "").write.mode("overwrite").json(f"{run_dir}/failed_models")
    if pred is None:
        pred = spark.createDataFrame([], "model string, scan_id string, label int, prediction int, "
                                         "probability array<double>")
    stamped = pred.withColumn("run_id", F.lit(run_id)).withColumn("scored_at", F.current_timestamp())
    stamped.write.mode("overwrite").parquet(f"{run_dir}/predictions")
    write_evaluation_reports(stamped, f"{run_dir}/evaluation", list(failed))
    out = spark.read.parquet(f"{run_dir}/predictions").select(*OUTPUT)
    if method == "none":
        return out
    labels = sorted(set(before) | set(after))
    counts = spark.createDataFrame(
        [("sampling", None, int(c), None, [float(before.get(c, 0)), float(after.get(c, 0))]) for c in labels],
        "model string, scan_id string, label int, prediction int, probability array<double>")
    return out.unionByName(counts)


def baseline_classification_query(spark: SparkSession, root: str) -> DataFrame:
    return baseline_classification(spark, root, run_id=f"baseline_{uuid4().hex}")


def balanced_classification_query(spark: SparkSession, root: str) -> DataFrame:
    return baseline_classification(spark, root, method="smote", run_id=f"balanced_smote_{uuid4().hex}")


# Fixed-parameter training on a stored feature table -----------------------------------

def fixed_models(train: DataFrame, test: DataFrame, weighted: bool = False) -> dict[str, DataFrame]:
    """Logistic C=1, 100-tree forest and RBF SVM C=1 (gamma 'scale') predictions on test rows."""
    n = train.count()
    tr_z, te_z = standardize_rows(train, test)
    out = {}
    pipe, lr = logistic_pipeline()
    lr.setRegParam(1.0 / n)
    if weighted:
        lr.setWeightCol("weight")
    out["logistic_regression"] = predictions(pipe.fit(ml_frame(tr_z, weights=weighted)), ml_frame(te_z))
    pipe, rf = forest_pipeline(weights=weighted)
    rf.setNumTrees(100)
    out["random_forest"] = predictions(pipe.fit(ml_frame(train, weights=weighted)), ml_frame(test))
    out["svm_classifier"] = svm_classifier(tr_z, te_z, (1,), ("rbf",), ("scale",), weighted)[0]
    return out


def comparison(preds: dict[str, DataFrame]) -> DataFrame:
    """(model, accuracy, weighted_f1, macro_f1) of each model's test predictions."""
    rows = None
    for name, p in preds.items():
        pc = p.select("label", "prediction")
        hit = (F.col("label") == F.col("prediction")).cast("long")
        by_true = pc.groupBy(F.col("label").alias("c")).agg(F.sum(hit).alias("tp"), F.sum(1 - hit).alias("fn"))
        by_pred = pc.groupBy(F.col("prediction").alias("c")).agg(F.sum(1 - hit).alias("fp"))
        per = by_true.join(by_pred, "c", "full").fillna(0, ["tp", "fn", "fp"])
        f1 = F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
                    2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0)
        support = F.col("tp") + F.col("fn")
        m = per.agg(F.sum("tp").alias("_tp"), F.sum(support).alias("_n"), F.sum(f1 * support).alias("_wf"),
                    F.avg(f1).alias("macro_f1"))
        r = m.select(F.lit(name).alias("model"), (F.col("_tp") / F.col("_n")).alias("accuracy"),
                     (F.col("_wf") / F.col("_n")).alias("weighted_f1"), "macro_f1")
        rows = r if rows is None else rows.unionByName(r)
    return rows


def train_from_feature_store(spark: SparkSession, root: str, feature_list: str | None = None,
                             balanced: bool = False, out: str | None = None) -> DataFrame:
    """Fit the three fixed models on the stored feature run; optionally restrict to a saved feature list."""
    long, wide, names, splits = prepared_features(spark, root, fit_split=TRAIN)
    long = long.drop("imputed")
    if feature_list:
        keep = [r["feature"] for r in spark.read.parquet(feature_list).select("feature").collect()]
        names = [n for n in names if n in set(keep)] or names
        long = long.filter(F.col("feature").isin(names))
    pos = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, position int")
    vec = by_position(long.join(F.broadcast(pos), "feature")).join(
        wide.select("scan_id", "label", "cdr"), "scan_id").join(splits.select("scan_id", "split"), "scan_id")
    if balanced:
        scheme = choose_label_scheme(vec).first()["scheme"]
        if scheme == "binary":
            vec = vec.withColumn("label", (F.col("label") > 0).cast("int"))
    vec = cut_lineage(vec)
    train = vec.filter(F.col("split") == TRAIN).select("scan_id", "label", "features")
    test = vec.filter(F.col("split") == TEST).select("scan_id", "label", "features")
    table = comparison(fixed_models(train, test, weighted=balanced))
    if out:
        table.write.mode("overwrite").parquet(out)
        table = spark.read.parquet(out)
    return table


def train_from_feature_store_query(spark: SparkSession, root: str) -> DataFrame:
    """Train the three fixed models on all stored features and write their comparison."""
    return train_from_feature_store(spark, root, out=output_dir(spark, "train_from_feature_store") + "/comparison")
