"""MLlib classifiers with stratified cross-validated grid search, clustering, and importances.

Each model is an MLlib ``Pipeline``: scaling is a pipeline stage, so it is
fitted inside every training fold.  Folds are assigned from the seeded hash
within each class.  Only fitted parameters and per-setting scores reach the
driver.
"""

from __future__ import annotations

import logging
import math
import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel, LogisticRegression, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.functions.hashing import u
from scanlake.functions.ranking import rank_within
from scanlake.operators import sampling
from scanlake.operators.forest_sizes import size_scores
from scanlake.operators.imputation import prepared_features
from scanlake.operators.kernel_svm import search_machines, search_side_by_side
from scanlake.operators.matrix import to_vectors
from scanlake.operators.splits import TEST, TRAIN
from scanlake.session import cut_lineage, output_dir

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = ["scan_id", "label", "prediction", "probability"]


def stratified_folds(rows: DataFrame, n_folds: int, seed: int = 42, key: str = "scan_id") -> DataFrame:
    """fold = position within class (hash order) modulo n_folds."""
    r = rank_within(rows.withColumn("_u", u("fold", key, seed=seed)), ["label"], [F.col("_u"), F.col(key)], "_r")
    return r.withColumn("fold", ((F.col("_r") - 1) % n_folds).cast("int")).drop("_u", "_r")


def fold_count(rows: DataFrame, cap: int = 5) -> int:
    counts = sampling.class_counts(rows)
    return max(2, min(cap, min(counts.values())))


def packed(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """``rows`` in as many partitions as their number asks for, at most."""
    return rows.coalesce(max(1, math.ceil(rows.count() / rows_per_task)))


def compact(rows: DataFrame, rows_per_task: int = 20_000) -> DataFrame:
    """Materialised rows in as many partitions as their number asks for.

    An iterative fit starts every task anew at each step, so hundreds of nearly empty partitions cost more than the fit.
    """
    return packed(cut_lineage(rows), rows_per_task)


def ml_frame(rows: DataFrame, weights: bool = False) -> DataFrame:
    """Add MLlib columns: vec (features vector), label_d and optionally balanced weights."""
    out = rows.withColumn("vec", array_to_vector("features")).withColumn("label_d", F.col("label").cast("double"))
    if weights:
        w = sampling.class_weights(rows.select("label")).select("label", "weight")
        out = out.join(F.broadcast(w), "label")
    return out


def predictions(model, rows: DataFrame, prob_col: str = "probability") -> DataFrame:
    """scan_id, label, argmax prediction (smaller label on ties) and the probability array."""
    out = model.transform(rows).withColumn("_p", vector_to_array(prob_col))
    return out.select("scan_id", "label",
                      (F.array_position("_p", F.array_max("_p")) - 1).cast("int").alias("prediction"),
                      F.col("_p").alias("probability"))


def cross_validated(pipeline, grid, train: DataFrame, metric: str, parallelism: int = 8):
    """Fit the grid over the fold column; return (best model, scores per setting). Defaults on failure."""
    ev = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="prediction", metricName=metric)
    try:
        n_folds = int(train.agg(F.max("fold")).first()[0]) + 1
        cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=ev, foldCol="fold",
                            numFolds=n_folds, parallelism=parallelism, seed=42)
        m = cv.fit(train)
        return m.bestModel, list(m.avgMetrics)
    except Exception as exc:  # search failed: refit with default parameters
        log.warning("grid search failed, using defaults: %s", str(exc)[:500])
        return pipeline.fit(train), []


def fold_parts(rows: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """(training rows, validation rows) of every fold."""
    folds = int(rows.agg(F.max("fold")).first()[0]) + 1
    return [(rows.where(F.col("fold") != f).cache(), rows.where(F.col("fold") == f).cache()) for f in range(folds)]


def best_setting(pipeline, grid: list[dict], parts, metric: str, limit: Param, reached, parallelism: int = 8) -> dict:
    """The setting of ``grid`` with the best mean metric over ``parts``; the first of equals.

    ``limit`` is a parameter that only stops a fit, such as its depth or iterations, and ``reached`` tells how far a
    fitted model went. Settings whose limits a fit stays below give that same model, so it is fitted once for all.
    A setting that fails on any part is logged and can't win.
    """
    metric_of = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="prediction", metricName=metric)
    alike = {}
    for i, setting in enumerate(grid):
        alike.setdefault(tuple((p.name, v) for p, v in setting.items() if p != limit), []).append(i)

    def scores_on(job):
        settings, (train, validation) = job
        found, free_up_to, free_score = {}, None, None
        for i in sorted(settings, key=lambda i: -grid[i][limit]):
            if free_up_to is None or grid[i][limit] <= free_up_to:
                try:
                    model = pipeline.fit(train, grid[i])
                    free_score, free_up_to = metric_of.evaluate(model.transform(validation)), reached(model)
                except Exception as reason:
                    log.warning("setting %s failed: %s", {p.name: v for p, v in grid[i].items()}, reason)
                    free_score, free_up_to = float("-inf"), float("inf")
            found[i] = free_score
        return found

    return best_on_average(grid, parts, scores_on, alike.values(), parallelism)


def best_on_average(grid: list[dict], parts, scores_on, groups, parallelism: int = 8) -> dict:
    """The setting with the best mean score over ``parts``; the first of equals.

    ``scores_on`` gets a group of settings, as places in ``grid``, and a part, and returns a score for each of them.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(scores_on, [(settings, part) for settings in groups for part in parts]))
    for train, validation in parts:
        train.unpersist(), validation.unpersist()
    totals = [sum(f[i] for f in found if i in f) for i in range(len(grid))]
    return grid[max(range(len(grid)), key=lambda i: (totals[i], -i))]


def logistic_pipeline():
    scaler = StandardScaler(inputCol="vec", outputCol="scaled", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="scaled", labelCol="label_d", standardization=False)
    return Pipeline(stages=[scaler, lr]), lr


def logistic_search(n: int, parts, cs=(0.01, 0.1, 1, 10, 100), iters=(100, 200), weights: bool = False):
    """The logistic pipeline and its best C and iterations for ``n`` rows, by weighted F1 over ``parts``."""
    pipe, lr = logistic_pipeline()
    if weights:
        lr.setWeightCol("weight")
    grid = ParamGridBuilder().addGrid(lr.regParam, [1.0 / (c * n) for c in cs]).addGrid(lr.maxIter, list(iters)).build()
    return pipe, best_setting(pipe, grid, parts, "weightedFMeasure", lr.maxIter, lambda m: m.stages[-1].summary.totalIterations)


def logistic_regression(train: DataFrame, test: DataFrame, cs=(0.01, 0.1, 1, 10, 100), iters=(100, 200)):
    """L2 logistic regression, C and iterations chosen by stratified CV on weighted F1.

    All classes are fitted in one multinomial model. Scaling is a stage of the model, which takes unscaled features.
    """
    n = train.count()
    train = compact(stratified_folds(ml_frame(train), fold_count(train)))
    pipe, best = logistic_search(n, fold_parts(train), cs, iters)
    model = pipe.fit(train, best)
    return predictions(model, ml_frame(test)), model


class ForestModel(RandomForestClassificationModel):
    """A fitted forest that wraps its trees for Python only when asked.

    MLlib's own class wraps all of them whenever its parameters are listed, which takes far longer than a small fit.
    """

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return [DecisionTreeClassificationModel(tree) for tree in self._call_java("trees")]

    @property
    def depth(self) -> int:
        """Depth of the deepest tree."""
        return max(tree.depth() for tree in self._call_java("trees"))


class Forest(RandomForestClassifier):
    """MLlib's random forest, fitted to a ``ForestModel``."""

    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


def forest_pipeline(weights: bool = True):
    """A pipeline with a forest, and the forest.

    Rows remember the node they are in. Otherwise each pass sends all trees to the tasks, where every row walks down
    every tree again. Checkpoints only keep the lineage of these places short.
    """
    rf = Forest(featuresCol="vec", labelCol="label_d", seed=42, cacheNodeIds=True, checkpointInterval=50)
    if weights:
        rf.setWeightCol("weight")
    return Pipeline(stages=[rf]), rf


def forest_search(parts, trees=(100, 200, 300), depths=(30, 10, 20), leaves=(1, 2, 4), bootstrap=(True, False),
                  draws: int | None = None):
    """The class-balanced forest pipeline and its best setting by weighted F1 over ``parts``.

    Settings that differ only in the number of trees and their depth are judged by parts of one forest. With ``draws``,
    only that many settings, drawn at random from the grid, are tried.

    Every task of a fit sends statistics of all nodes, however few of its rows are there. The forests grow side by side,
    so each takes few tasks with many rows.
    """
    pipe, rf = forest_pipeline()
    grid = (ParamGridBuilder().addGrid(rf.numTrees, list(trees)).addGrid(rf.maxDepth, list(depths))
            .addGrid(rf.minInstancesPerNode, list(leaves)).addGrid(rf.bootstrap, list(bootstrap)).build())
    if draws is not None:
        grid = random.Random(42).sample(grid, min(draws, len(grid)))
    alike = {}
    for i, setting in enumerate(grid):
        alike.setdefault((setting[rf.minInstancesPerNode], setting[rf.bootstrap]), []).append(i)

    def scores_on(job):
        settings, (train, validation) = job
        sizes = [(grid[i][rf.numTrees], grid[i][rf.maxDepth]) for i in settings]
        most, deepest = map(max, zip(*sizes))
        try:
            model = pipe.fit(packed(train, 100_000), grid[settings[0]] | {rf.numTrees: most, rf.maxDepth: deepest})
            return dict(zip(settings, size_scores(model.stages[-1], validation, sizes)))
        except Exception as reason:
            log.warning("forests of %s failed: %s", {p.name: v for p, v in grid[settings[0]].items()}, reason)
            return dict.fromkeys(settings, float("-inf"))

    return pipe, best_on_average(grid, parts, scores_on, alike.values())


def random_forest(train: DataFrame, test: DataFrame, **search):
    """Class-balanced forest on unscaled features, chosen by stratified CV on weighted F1.

    ``search`` are the settings of ``forest_search``. Unlimited depth is MLlib's maximum, 30.  A minimum split size
    has no MLlib equivalent; the minimum leaf size is searched instead.
    """
    tr = compact(stratified_folds(ml_frame(train, weights=True), fold_count(train)))
    pipe, best = forest_search(fold_parts(tr), **search)
    model = pipe.fit(tr, best)
    return predictions(model, ml_frame(test)), model


SVM_COSTS, SVM_KERNELS, SVM_GAMMAS = (0.1, 1, 10, 100), ("rbf", "poly", "linear"), ("scale", "auto", 0.001, 0.01, 0.1, 1)


def svm_search(parts: list[tuple[DataFrame, DataFrame | None]], cs=SVM_COSTS, kernels=SVM_KERNELS, gammas=SVM_GAMMAS) -> PipelineModel:
    """The machine with the best mean accuracy over ``parts`` (training rows, validation rows), fitted on the last part.

    Training rows have a weight; the last part has no validation rows.
    """
    rows = [frame.select(F.lit(k).alias("part"), F.lit(fits).alias("fits"), F.col("label").cast("int").alias("label"), "features",
                         (F.col("weight").cast("double") if fits else F.lit(1.0)).alias("weight"))
            for k, part in enumerate(parts) for fits, frame in zip((True, False), part) if frame is not None]
    model, scores = search_machines(compact(reduce(DataFrame.union, rows)), kernels, gammas, cs)
    log.info("accuracy by kernel, gamma and C: %s", scores)
    return model


def svm_classifier(train: DataFrame, test: DataFrame, cs=SVM_COSTS, kernels=SVM_KERNELS, gammas=SVM_GAMMAS, balanced: bool = True):
    """One-vs-rest support vector machine with calibrated probabilities, chosen by cross-validated accuracy.

    Every setting is fitted and judged on all training rows. Features are scaled inside every fold; classes have
    balanced weights unless ``balanced`` is false.
    """
    weighted = ml_frame(train, weights=balanced)
    rows = cut_lineage(stratified_folds(weighted if balanced else weighted.withColumn("weight", F.lit(1.0)), fold_count(train)))
    folds = int(rows.agg(F.max("fold")).first()[0]) + 1
    model = svm_search([*((rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)) for f in range(folds)), (rows, None)], cs, kernels, gammas)
    return predictions(model, ml_frame(test)), model


def svm_side_by_side(rows: DataFrame, cost: float = 1, kernel: str = "rbf", gamma: float | str = "scale") -> dict[int, PipelineModel]:
    """The machine that ``svm_classifier`` fits with one setting and equal weights, for every ``search`` of ``rows``.

    ``rows`` has (search, scan_id, label, features), with the labels of each search numbered from 0. A row is fitted in most folds
    of a search, but all searches share their passes over the rows.
    """
    smallest = {r["search"]: r["least"] for r in rows.groupBy("search", "label").count().groupBy("search").agg(F.min("count").alias("least")).collect()}
    plan, first = [], 0
    for search, least in sorted(smallest.items()):
        folds = max(2, min(5, least))
        plan.append((search, first, folds))
        first += folds + 1
    ranked = rank_within(rows.withColumn("_u", u("fold", "scan_id", seed=42)), ["search", "label"], [F.col("_u"), F.col("scan_id")], "_r")
    placed = ranked.join(F.broadcast(rows.sparkSession.createDataFrame(plan, "search int, first int, folds int")), "search")
    place = F.explode(F.transform(F.sequence(F.lit(0), F.col("folds")), lambda fold: F.struct(
        (F.col("first") + fold).alias("part"), (fold != (F.col("_r") - 1) % F.col("folds")).alias("fits"))))
    parts = placed.select("search", place.alias("place"), "label", "features").select("search", "place.*", "label", "features", F.lit(1.0).alias("weight"))
    return {search: model for search, (model, _) in search_side_by_side(compact(parts), (kernel,), (gamma,), (cost,)).items()}


def kmeans_clusters(rows: DataFrame, k: int | None = None, starts: int = 10, max_iter: int = 300):
    """Best of ``starts`` k-means runs (lowest training inertia) on train rows; clusters for all rows."""
    train = rows.filter(F.col("split") == TRAIN).withColumn("vec", array_to_vector("features"))
    if k is None:
        k = train.select("label").distinct().count() or 3
    best, cost = None, None
    for s in range(starts):
        m = KMeans(k=k, maxIter=max_iter, seed=s, featuresCol="vec", predictionCol="cluster", tol=1e-8).fit(train)
        c = m.summary.trainingCost
        if cost is None or c < cost:
            best, cost = m, c
    allrows = rows.withColumn("vec", array_to_vector("features"))
    out = best.transform(allrows).select("scan_id", "split", F.col("cluster").cast("int"), F.lit(float(cost)).alias("inertia"))
    return out, best


def feature_importance(lr_model, rf_model, names: list[str], top: int = 20) -> DataFrame:
    """Top features by |coefficient| (mean |coef| for multiclass) and by forest impurity importance."""
    from pyspark.sql import SparkSession as _S
    spark = _S.getActiveSession()
    rows = []
    lr = lr_model.stages[-1]
    cm = lr.coefficientMatrix.toArray()
    if cm.shape[0] == 1:
        vals = list(cm[0])
    else:
        vals = list(abs(cm).mean(axis=0))
    rows += [("logistic_regression", n, float(v)) for n, v in zip(names, vals)]
    rf = rf_model.stages[-1]
    rows += [("random_forest", n, float(v)) for n, v in zip(names, rf.featureImportances.toArray())]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.abs("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top) \
        .select("model", F.col("rank").cast("int"), "feature", "importance")


def tune_model(pipeline, grid, train: DataFrame, metric: str = "weightedFMeasure", n_folds: int = 5):
    """Stratified k-fold search over ``grid`` and refit on all rows; defaults if the search fails."""
    tr = compact(stratified_folds(train, min(n_folds, fold_count(train))))
    return cross_validated(pipeline, grid, tr, metric)


# Cohort inputs -------------------------------------------------------------------------

def model_splits(spark: SparkSession, root: str, standardize: bool = True):
    """Train and test rows (scan_id, label, split, features) imputed (and standardised) on train."""
    long, wide, names, splits = prepared_features(spark, root, fit_split=TRAIN, standardize=standardize)
    vec = cut_lineage(to_vectors(long, names).join(splits, "scan_id"))
    return vec.filter(F.col("split") == TRAIN), vec.filter(F.col("split") == TEST), names, vec


def logistic_regression_query(spark: SparkSession, root: str) -> DataFrame:
    """Test predictions; the saved model holds its scaler, so that it can score imputed features as they are."""
    train, test, _, _ = model_splits(spark, root, standardize=False)
    found, model = logistic_regression(train, test)
    model.write().overwrite().save(output_dir(spark, "logistic_regression"))
    return found


def random_forest_query(spark, root):
    train, test, _, _ = model_splits(spark, root, standardize=False)
    found, model = random_forest(train, test)
    model.write().overwrite().save(output_dir(spark, "random_forest"))
    return found


def svm_classifier_query(spark, root):
    train, test, _, _ = model_splits(spark, root, standardize=False)
    return svm_classifier(train, test)[0]


def kmeans_clusters_query(spark, root):
    _, _, _, vec = model_splits(spark, root)
    return kmeans_clusters(vec)[0]


def feature_importance_query(spark, root):
    """Importances in both models, which are fitted side by side on the same features; the logistic model scales them itself."""
    train, test, names, _ = model_splits(spark, root, standardize=False)
    with ThreadPoolExecutor(max_workers=2) as pool:
        (_, lr), (_, rf) = pool.map(lambda fit: fit(train, test), (logistic_regression, random_forest))
    return feature_importance(lr, rf, names)


def tune_model_query(spark, root):
    """Search the logistic grid with stratified folds and report the cross-validated score per setting."""
    train, _, _, _ = model_splits(spark, root)
    n = train.count()
    pipe, lr = logistic_pipeline()
    cs = (0.01, 0.1, 1, 10, 100)
    grid = ParamGridBuilder().addGrid(lr.regParam, [1.0 / (c * n) for c in cs]).addGrid(lr.maxIter, [100, 200]).build()
    _, scores = tune_model(pipe, grid, ml_frame(train))
    rows = [(float(c), int(it), float(s)) for (c, it), s in zip([(c, it) for c in cs for it in (100, 200)], scores)]
    df = spark.createDataFrame(rows, "C double, max_iter int, weighted_f1 double")
    w = Window.orderBy(F.col("weighted_f1").desc(), F.col("C"), F.col("max_iter"))
    return df.withColumn("best", F.row_number().over(w) == 1)
