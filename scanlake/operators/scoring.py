"""Batch scoring of plane examples with a trained model, and learning curves of the classifiers.

``batch_score`` wraps a caller-supplied model in ``predict_batch_udf`` (Arrow
batches, the model loaded once per Python worker) and does the rest as
native expressions: softmax with the maximum subtracted, argmax, and the
removal of rows whose outputs are not finite.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.functions.hashing import u
from scanlake.functions.labels import labelled
from scanlake.functions.ranking import rank_within
from scanlake.operators.splits import TRAIN, split_by_subject
from scanlake.operators.volumes import volume_range, without_copies
from scanlake.session import cut_lineage
from scanlake.sources.tables import read_table

log = logging.getLogger(__name__)


def block_means(planes: DataFrame, blocks: int = 4) -> DataFrame:
    """(file_id, scan_id, z, features): mean of each of blocks x blocks tiles of every plane, empty tiles left out."""
    @F.arrow_udf("array<double>")
    def means(pixels: pa.Array, nx: pa.Array, ny: pa.Array) -> pa.Array:
        found = []
        for plane, a, b in zip(pixels, nx.to_pylist(), ny.to_pylist()):
            tile = (np.arange(a) * blocks // a)[:, None] * blocks + np.arange(b) * blocks // b
            voxels = np.bincount(tile.ravel(), minlength=blocks ** 2)
            total = np.bincount(tile.ravel(), plane.values.to_numpy(zero_copy_only=False), blocks ** 2)
            found.append(total[voxels > 0] / voxels[voxels > 0])
        return pa.array(found, pa.list_(pa.float64()))

    return planes.select("file_id", "scan_id", "z", means("pixels", "nx", "ny").alias("features"))


def scaled_block_means(slices: DataFrame) -> DataFrame:
    """Block means of every distinct plane, scaled to [0, 1] by the range of its volume; non-finite volumes dropped.

    Scaling the means equals scaling the voxels, so only the means are shuffled. A constant volume gives zeros.
    """
    ranges = volume_range(slices).where(~F.col("v_bad"))
    span = F.col("v_max") - F.col("v_min")
    scaled = F.transform("features", lambda m: F.when(span == 0, 0.0).otherwise((m - F.col("v_min")) / span))
    return without_copies(block_means(slices)).join(ranges, "file_id").select("file_id", "scan_id", "z", scaled.alias("features"))


def softmax(logits: Column) -> Column:
    top = F.array_max(logits)
    e = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(e, F.lit(0.0), lambda a, b: a + b)
    return F.transform(e, lambda x: x / total)


def batch_score(examples: DataFrame, make_predict_fn, n_classes: int, dim: int, batch_size: int = 256) -> DataFrame:
    """Logits of ``features`` from the model built by ``make_predict_fn``; softmax, argmax; NaN outputs dropped."""
    score = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                              input_tensor_shapes=[[dim]])
    out = examples.withColumn("logits", score("features"))
    finite = ~F.exists("logits", lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    out = out.filter(F.col("logits").isNotNull() & (F.size("logits") == n_classes) & finite)
    out = out.withColumn("probability", softmax(F.col("logits")))
    return out.withColumn("prediction", (F.array_position("probability", F.array_max("probability")) - 1).cast("int"))


def linear_predict_fn(weights, intercepts):
    """A model factory for ``batch_score``: logits = x W^T + b."""
    w = np.asarray(weights, dtype=np.float64)
    b = np.asarray(intercepts, dtype=np.float64)

    def make():
        def predict(x):
            return x @ w.T + b
        return predict
    return make


def batch_score_query(spark: SparkSession, root: str) -> DataFrame:
    """Fit a softmax-linear scorer on train-split planes, then score every plane of every volume."""
    lab = labelled(spark, root)
    splits = split_by_subject(lab).select("scan_id", "split")
    ex = cut_lineage(scaled_block_means(read_table(spark, root, "scan_slices")))
    finite = ~F.exists("features", lambda x: F.isnan(x))
    train = (ex.filter(finite).join(splits.filter(F.col("split") == TRAIN), "scan_id")
               .join(lab.select("scan_id", "label"), "scan_id")
               .select(array_to_vector("features").alias("vec"), F.col("label").cast("double").alias("label_d")))
    lr = LogisticRegression(featuresCol="vec", labelCol="label_d", family="multinomial", regParam=0.01).fit(train)
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    out = batch_score(ex, linear_predict_fn(w, b), n_classes=w.shape[0], dim=w.shape[1])
    return out.select("file_id", "scan_id", "z", "logits", "probability", "prediction")


# Learning curves ----------------------------------------------------------------------

FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)
CURVE_MODELS = ("logistic_regression", "random_forest", "svm_classifier", "knn_classify")


def _accuracy(pred: DataFrame) -> float:
    return pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def _fit_predict(name: str, train: DataFrame, evals: list[DataFrame], fitted=None) -> list[float]:
    """Default-parameter model fitted on ``train``, unless it is given as ``fitted``; accuracy on each frame of ``evals``.

    A small ``train`` may lack classes: the model then knows only those it has seen, and always names a single one.
    """
    from scanlake.operators import models, neighbors
    from scanlake.plans.classification import standardize_rows
    seen = sorted(r["label"] for r in train.select("label").distinct().collect())
    if len(seen) == 1:
        return [_accuracy(e.withColumn("prediction", F.lit(seen[0]))) for e in evals]
    classes = F.array(*map(F.lit, seen))
    n = train.count()
    if name == "knn_classify":
        out = []
        for e in evals:
            tr_z, e_z = standardize_rows(train, e)
            out.append(_accuracy(neighbors.knn_classify(tr_z, e_z, k=min(5, n))))
        return out
    if name == "logistic_regression":
        pipe, lr = models.logistic_pipeline()
        params = {lr.regParam: 1.0 / n}
    elif name == "random_forest":
        pipe, rf = models.forest_pipeline(weights=False)
        params = {rf.numTrees: 100}
    coded = train.withColumn("label", F.array_position(classes, F.col("label")).cast("int") - 1)
    if fitted is not None:
        m = fitted
    elif name == "svm_classifier":
        m = models.svm_classifier(coded, coded, (1,), ("rbf",), ("scale",), balanced=False)[1]
    else:
        m = pipe.fit(models.ml_frame(coded), params)
    named = F.element_at(classes, F.col("prediction") + 1)
    return [_accuracy(models.predictions(m, models.ml_frame(e)).withColumn("prediction", named)) for e in evals]


def _fit_machines(ranked: DataFrame, sizes: list[int]) -> dict:
    """Support vector machines by (part, size), all fitted in the same passes over the rows; none for rows of a single class.

    They number the classes of their rows from 0, like the models of ``_fit_predict``.
    """
    from scanlake.operators.models import svm_side_by_side
    chosen = ranked.select("part", "scan_id", "label", "features", F.explode(F.filter(F.array(*map(F.lit, sizes)), lambda n: F.col("_r") <= n)).alias("size"))
    seen = chosen.groupBy("part", "size").agg(F.sort_array(F.collect_set("label")).alias("classes")).where("size(classes) > 1").orderBy("part", "size").collect()
    keys = [(r["part"], r["size"]) for r in seen]
    known = ranked.sparkSession.createDataFrame([(i, *key, r["classes"]) for i, (key, r) in enumerate(zip(keys, seen))],
                                                "search int, part int, size int, classes array<int>")
    coded = chosen.join(F.broadcast(known), ["part", "size"]).select(
        "search", "scan_id", (F.array_position("classes", F.col("label")) - 1).cast("int").alias("label"), "features")
    return {keys[search]: model for search, model in svm_side_by_side(coded).items()} if keys else {}


def learning_curve(rows: DataFrame, models=CURVE_MODELS, fractions=FRACTIONS, n_folds: int = 5,
                   seed: int = 42, parallelism: int = 8) -> DataFrame:
    """Mean and population std over stratified folds of train and validation accuracy per (model, fraction).

    Every fold trains on the same absolute sizes, taken from the smallest training part: the first ``size`` rows of
    the part in seeded hash order. A model that can't be fitted on a subset of any fold is logged and has null
    accuracies for that size, as a mean over the other folds would not compare.
    """
    from scanlake.operators.models import compact, fold_count, stratified_folds
    k = fold_count(rows, n_folds)
    folded = stratified_folds(rows, k, seed=seed).withColumn("_u", u("curve", "scan_id", seed=seed))
    parts = folded.withColumn("part", F.explode(F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("fold"))))
    ranked = cut_lineage(rank_within(parts, ["part"], [F.col("_u"), F.col("scan_id")], "_r"))
    n_train = min(r["count"] for r in ranked.groupBy("part").count().collect())  # a row per fold
    sizes = [(f, max(1, int(f * n_train))) for f in fractions]
    folded = cut_lineage(folded)

    def subset(job):
        part, size = job
        chosen = ranked.where((F.col("part") == part) & (F.col("_r") <= size)) if size else folded.where(F.col("fold") == part)
        return compact(chosen.select("scan_id", "label", "features")).cache()

    def run(job):
        model, fraction, size, part = job
        train, validation = held[part, size], held[part, 0]
        try:
            return (*job, *_fit_predict(model, train, [train, validation], machines.get((part, size)) if model == "svm_classifier" else None))
        except Exception as reason:
            log.warning("%s can't be fitted on %d rows of fold %d: %s", model, size, part, reason)
            return (*job, None, None)

    machines = {}
    if "svm_classifier" in models:
        try:
            machines = _fit_machines(ranked, sorted({n for _, n in sizes}))
        except Exception as reason:  # fit each on its own, so that only those that fail are missing
            log.warning("machines can't be fitted together: %s", reason)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        wanted = sorted({(part, size) for part in range(k) for size in (0, *(n for _, n in sizes))})
        held = dict(zip(wanted, pool.map(subset, wanted)))
        found = list(pool.map(run, [(m, f, n, part) for m in models for f, n in sizes for part in range(k)]))
    for rows_held in held.values():
        rows_held.unpersist()
    scores = rows.sparkSession.createDataFrame(found, "model string, fraction double, size int, fold int, train double, val double")
    whole = lambda stat, c: F.when(F.count(c) == k, stat(c))
    return scores.groupBy("model", "fraction", "size").agg(
        whole(F.avg, "train").alias("train_mean"), whole(F.stddev_pop, "train").alias("train_std"),
        whole(F.avg, "val").alias("val_mean"), whole(F.stddev_pop, "val").alias("val_std"))


def learning_curve_query(spark: SparkSession, root: str) -> DataFrame:
    from scanlake.operators.imputation import prepared_features
    from scanlake.operators.matrix import to_vectors
    long, wide, names, splits = prepared_features(spark, root, fit_split=TRAIN)
    train = splits.filter(F.col("split") == TRAIN).select("scan_id", "label")
    rows = to_vectors(long.drop("imputed"), names).join(train, "scan_id")
    return learning_curve(rows)
