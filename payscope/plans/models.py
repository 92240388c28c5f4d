"""Model jobs: pay regressors, level and work-setting classifiers, and survey clusters.

Training rows come from a seeded, stratified holdout of the clean postings,
written once to the shared folder so every fit and every score in a job sees
the same rows.  Fitted models and holdout residuals are saved there too.
"""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import median, parse_years, pct
from payscope.operators import boosting, ml
from payscope.operators.cleaning import EXPERIENCE_ORDER
from payscope.operators.concurrent import side_by_side
from payscope.operators.keys import materialize, running_total
from payscope.plans.inputs import clean_postings, survey_pay_subset
from payscope.sources.storage import new_run_folder, store, write_table

# The six posting attributes the pay models learn from.
POSTING_FEATURES = ["experience_level", "employment_type", "work_setting", "company_size", "job_category", "company_location"]
# Classifier inputs: pay plus these attributes (the title is left out as leakage).
LEVEL_FEATURES = ["employment_type", "work_setting", "company_size", "job_category", "company_location"]
SETTING_FEATURES = ["experience_level", "employment_type", "company_size", "job_category", "company_location"]
LEVEL_COLUMNS = ["p_entry", "p_mid", "p_senior", "p_executive"]
SEED = 42


def split_postings(spark: SparkSession, data_dir: str, stratum: str = "experience_level") -> DataFrame:
    """Clean postings with a stratified 80/20 ``split``, written once and read back."""
    df = ml.stratified_split(clean_postings(spark, data_dir, with_id=True), "job_id", stratum, 0.2, SEED)
    return materialize(df, "postings_split")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable stratified holdout of postings: 20 percent test within each level."""
    return split_postings(spark, data_dir).select("job_id", "experience_level", "split")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot rows of six posting attributes, categories learned on rows up to 2023."""
    postings = clean_postings(spark, data_dir, with_id=True)
    train = postings.filter(F.col("work_year") <= 2023)
    return ml.long_one_hot(postings, "job_id", POSTING_FEATURES, train, numeric=["work_year"])


def _regression_rows(split: DataFrame) -> DataFrame:
    return split.withColumn("label", F.log1p(F.col("salary_in_usd").cast("double")))


def _regressor(kind: str):
    if kind == "linear":
        return LinearRegression(featuresCol="features", labelCol="label", weightCol="weight")
    if kind == "forest":
        return RandomForestRegressor(featuresCol="features", labelCol="label", weightCol="weight", numTrees=200, seed=SEED)
    return GBTRegressor(featuresCol="features", labelCol="label", weightCol="weight", seed=SEED)


def fit_regressor(train: DataFrame, kind: str):
    """A pay model learnt from the mean label and the number of the postings of each kind."""
    rows = ml.drawn_apart(ml.alike(train, POSTING_FEATURES, "label"))
    return ml.fit_model(ml.one_hot_stages(POSTING_FEATURES, []), _regressor(kind), rows, [*POSTING_FEATURES, "draw"])


def _dollars(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", F.expm1(F.col("prediction"))).withColumn(
        "actual", F.col("salary_in_usd").cast("double")
    )


def salary_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, forest and boosted models of log pay, compared on the holdout in dollars.

    Each fitted model and the holdout residuals are saved under the shared folder.
    """
    rows = _regression_rows(split_postings(spark, data_dir))
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    folder = new_run_folder(spark, "pay_models")

    def fit_and_score(kind: str) -> DataFrame:
        model = fit_regressor(train, kind)
        model.write().overwrite().save(f"{folder}/{kind}")
        scored = _dollars(model.transform(test))
        write_table(
            scored.select("job_id", "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual")),
            f"{folder}/{kind}_residuals",
        )
        return ml.regression_metrics(scored, "actual", "predicted").select(F.lit(kind).alias("model"), "mae", "rmse", "r2")

    return _stack(side_by_side(fit_and_score, ("linear", "forest", "boosted")))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _boosted_holdout(spark: SparkSession, data_dir: str):
    rows = _regression_rows(split_postings(spark, data_dir))
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    model = fit_regressor(train, "boosted")
    return model, train, test


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the boosted pay model in dollars, with residual quartiles."""
    model, _, test = _boosted_holdout(spark, data_dir)
    return ml.regression_metrics(_dollars(model.transform(test)), "actual", "predicted")


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold log-scale R squared of the boosted model on training rows, and their mean.

    The training rows are written once; the fold fits are independent, so
    they are submitted together and Spark runs their jobs side by side.
    """
    train = ml.fold_column(_regression_rows(split_postings(spark, data_dir)).filter(F.col("split") == "train"), "job_id", folds, SEED)
    train = materialize(train, "cv_rows")

    def score(k: int) -> float:
        model = fit_regressor(train.filter(F.col("fold") != k), "boosted")
        return float(ml.r2_by(model.transform(train.filter(F.col("fold") == k)), [], "label", "prediction").first()["r2"])

    scores = side_by_side(score, range(1, folds + 1))
    rows = [(k, r2, None) for k, r2 in zip(range(1, folds + 1), scores)]
    rows.append((0, float(np.mean(scores)), float(np.std(scores))))
    return spark.createDataFrame(rows, "fold int, r2 double, std double")


# Boosted-tree search space: trees, depth, learning rate, share of rows per tree.
SEARCH = [boosting.Setting(*x) for x in product((100, 200, 300), (2, 3, 4, 5), (0.01, 0.05, 0.1), (0.7, 0.85, 1.0))]


def random_search(spark: SparkSession, data_dir: str, tries: int = 15, folds: int = 3) -> DataFrame:
    """Score 15 seeded draws of boosted-tree settings by 3-fold log-scale R squared.

    The best is refitted on all training rows; its trees are stored as the table
    ``best_pay_model``, replaced on each run.
    """
    drawn = random.Random(SEED).sample(SEARCH, tries)
    train = ml.fold_column(_regression_rows(split_postings(spark, data_dir)).filter(F.col("split") == "train"), "job_id", folds, SEED)
    sums = materialize(boosting.sums_by_features(train, POSTING_FEATURES, "label", "fold", "job_id"), "search_sums")
    scores = boosting.cross_validate(sums, POSTING_FEATURES, drawn, range(1, folds + 1), SEED).groupBy("model").agg(F.avg("r2").alias("r2"))
    by_model = {row["model"]: row["r2"] for row in scores.collect()}  # one row per setting
    best = max(range(tries), key=lambda i: by_model[i])
    store(boosting.fit(sums, POSTING_FEATURES, drawn[best], SEED), "best_pay_model")
    rows = [(*setting, by_model[i], i == best) for i, setting in enumerate(drawn)]
    return spark.createDataFrame(rows, "trees int, depth int, rate double, subsample double, cv_r2 double, best boolean")


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10) -> DataFrame:
    """Fall in holdout log-scale R squared when each raw attribute is shuffled."""
    model, _, test = _boosted_holdout(spark, data_dir)
    test = materialize(test.select("job_id", "label", "work_year", *POSTING_FEATURES), "holdout")
    baseline = ml.r2_by(model.transform(test), [], "label", "prediction").first()["r2"]
    moved = ml.permuted_columns(test, "job_id", POSTING_FEATURES, repeats, SEED)
    variants = moved.join(test, "job_id")
    for f in POSTING_FEATURES:
        variants = variants.withColumn(f, F.when(F.col("feature") == f, F.col("_new")).otherwise(F.col(f)))
    scores = ml.r2_by(model.transform(variants.drop("_new")), ["feature", "rep"], "label", "prediction")
    drops = scores.withColumn("drop", F.lit(float(baseline)) - F.col("r2"))
    return drops.groupBy("feature").agg(F.avg("drop").alias("importance"), F.stddev_pop("drop").alias("std"))


def predict_with_range(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Boosted prediction per holdout posting, a residual-quartile range, and the
    percent of its category's postings paid at or below the prediction."""
    model, _, test = _boosted_holdout(spark, data_dir)
    scored = materialize(_dollars(model.transform(test)).select("job_id", "job_category", "actual", "predicted"), "scored")
    q = ml.regression_metrics(scored, "actual", "predicted").select("residual_p25", "residual_p75").first()
    postings = clean_postings(spark, data_dir)
    hist = postings.groupBy("job_category", F.col("salary_in_usd").cast("double").alias("v")).agg(
        F.count(F.lit(1)).cast("double").alias("c")
    )
    # Postings sort before predictions of equal value, so "at or below" counts them.
    events = hist.select("job_category", "v", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("job_id"), "c").unionByName(
        scored.select("job_category", F.col("predicted").alias("v"), F.lit(1).alias("kind"), "job_id", F.lit(0.0).alias("c"))
    )
    ordered = running_total(events, ["job_category", "v", "kind", "job_id"], "c", "_before")
    starts = hist.groupBy("job_category").agg(F.sum("c").alias("_n"))
    firsts = running_total(starts, ["job_category"], "_n", "_start")
    at = ordered.filter(F.col("kind") == 1).join(firsts.select("job_category", "_start", "_n"), "job_category", "left")
    share = F.when(F.col("_n") >= min_rows, F.lit(100.0) * (F.col("_before") - F.col("_start")) / F.col("_n"))
    out = at.select("job_id", share.alias("pct_in_category")).join(scored, "job_id")
    return out.select(
        "job_id",
        "predicted",
        (F.col("predicted") + F.lit(q["residual_p25"])).alias("low"),
        (F.col("predicted") + F.lit(q["residual_p75"])).alias("high"),
        "pct_in_category",
    )


def what_if(spark: SparkSession, data_dir: str, feature: str = "experience_level") -> DataFrame:
    """Vary one attribute over its training values for every holdout posting, the
    others held at the posting's own values; predictions in dollars and their spread."""
    model, train, test = _boosted_holdout(spark, data_dir)
    # The attribute's domain: its distinct training labels.
    values = sorted(r[0] for r in train.select(feature).distinct().collect() if r[0] is not None)
    varied = test.select("job_id", "work_year", *[c for c in POSTING_FEATURES if c != feature], F.explode(F.array(*[F.lit(v) for v in values])).alias(feature))
    scored = model.transform(varied).withColumn("predicted", F.expm1("prediction"))
    spread = scored.groupBy("job_id").agg((F.max("predicted") - F.min("predicted")).alias("spread"))
    return scored.select("job_id", F.lit(feature).alias("feature"), F.col(feature).alias("value"), "predicted").join(spread, "job_id")


def _level_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_postings(spark, data_dir).filter(F.col("experience_level_rank").isNotNull())
    return split.withColumn("label", (F.col("experience_level_rank") - 1).cast("double"))


def _classifier(kind: str):
    if kind == "logistic":
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", family="multinomial", maxIter=100)
    return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=200, seed=SEED)


def fit_classifier(train: DataFrame, features: list[str], kind: str, with_pay: bool = True):
    """A classifier learnt from the numbers of postings alike in label, ``features`` and pay; a forest sees pay in bins."""
    numeric = ["salary_in_usd"] if with_pay else []
    if kind != "forest":
        by = [*features, *numeric, "label"]
        return ml.fit_model(ml.one_hot_stages(features, numeric), _classifier(kind), ml.alike(train, by), by)
    binning, bins = ml.binned(train, numeric)
    by = [*features, *bins, "label"]
    rows = ml.drawn_apart(ml.alike(binning.transform(train), by))
    model = ml.fit_model(ml.one_hot_stages(features, bins), _classifier(kind), rows, [*by, "draw"])
    return PipelineModel([*binning.stages, *model.stages])


def _predicted_level(scored: DataFrame) -> DataFrame:
    arr = F.array(*[F.lit(v) for v in EXPERIENCE_ORDER])
    return scored.withColumn("actual", F.col("experience_level")).withColumn(
        "predicted", F.element_at(arr, F.col("prediction").cast("int") + 1)
    )


def level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience level from pay and posting attributes: per model and class,
    precision, recall, F1 and support on the holdout."""
    rows = _level_rows(spark, data_dir)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    def report(kind: str) -> DataFrame:
        scored = _predicted_level(fit_classifier(train, LEVEL_FEATURES, kind).transform(test))
        return ml.class_report(scored, EXPERIENCE_ORDER).select(
            F.lit(kind).alias("model"), "class", "precision", "recall", "f1", "support"
        )

    return _stack(side_by_side(report, ("logistic", "forest")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted holdout counts of the level forest, zero-filled."""
    rows = _level_rows(spark, data_dir)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    scored = _predicted_level(fit_classifier(train, LEVEL_FEATURES, "forest").transform(test))
    return ml.confusion_counts(scored, EXPERIENCE_ORDER)


def _logistic_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _level_rows(spark, data_dir)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    scored = fit_classifier(train, LEVEL_FEATURES, "logistic").transform(test)
    arr = vector_to_array(F.col("probability"))
    return scored.select("job_id", "experience_level", *[arr[i].alias(c) for i, c in enumerate(LEVEL_COLUMNS)])


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout posting's level probabilities from the logistic model, and the likeliest."""
    probs = _logistic_probabilities(spark, data_dir)
    best = F.greatest(*[F.col(c) for c in LEVEL_COLUMNS])
    likeliest = None
    for c, level in zip(LEVEL_COLUMNS, EXPERIENCE_ORDER):
        likeliest = F.when(F.col(c) == best, F.lit(level)) if likeliest is None else likeliest.when(F.col(c) == best, F.lit(level))
    return probs.select("job_id", *LEVEL_COLUMNS, likeliest.alias("likeliest"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-against-rest ROC points and area per level from the logistic probabilities."""
    probs = materialize(_logistic_probabilities(spark, data_dir), "level_probabilities")
    out = None
    for c, level in zip(LEVEL_COLUMNS, EXPERIENCE_ORDER):
        pts = ml.roc_points(probs, c, F.col("experience_level") == level, level)
        out = pts if out is None else out.unionByName(pts)
    return out


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy and per-class F1 of the level forest with and without pay."""
    rows = _level_rows(spark, data_dir)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    def scores(variant_and_pay: tuple[str, bool]) -> DataFrame:
        variant, with_pay = variant_and_pay
        scored = _predicted_level(fit_classifier(train, LEVEL_FEATURES, "forest", with_pay).transform(test))
        rep = ml.class_report(scored, EXPERIENCE_ORDER)
        acc = ml.summary_scores(rep).select(F.lit(variant).alias("variant"), F.lit("accuracy").alias("class"), F.col("accuracy").alias("f1"))
        return rep.select(F.lit(variant).alias("variant"), "class", "f1").unionByName(acc)

    return _stack(side_by_side(scores, (("all", True), ("without_salary", False))))


def _setting_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    split = split_postings(spark, data_dir, "work_setting").filter(F.col("work_setting").isNotNull())
    # The label domain: the distinct work settings of the postings.
    labels = sorted(r[0] for r in split.select("work_setting").distinct().collect())
    arr = F.array(*[F.lit(v) for v in labels])
    return split.withColumn("label", (F.array_position(arr, F.col("work_setting")) - 1).cast("double")), labels


def work_setting_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work setting from pay and posting attributes: accuracy, macro and weighted F1 per model."""
    rows, labels = _setting_rows(spark, data_dir)
    arr = F.array(*[F.lit(v) for v in labels])
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    def scores(kind: str) -> DataFrame:
        scored = fit_classifier(train, SETTING_FEATURES, kind).transform(test)
        scored = scored.withColumn("actual", F.col("work_setting")).withColumn(
            "predicted", F.element_at(arr, F.col("prediction").cast("int") + 1)
        )
        return ml.summary_scores(ml.class_report(scored, labels)).select(F.lit(kind).alias("model"), "accuracy", "macro_f1", "weighted_f1")

    return _stack(side_by_side(scores, ("logistic", "forest")))


def compare_models_by_cv(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Scores of every compared model on each fold of its task's training rows, and as fold 0 their mean and deviation.

    Pay models are scored by R squared of log pay, classifiers by F1 weighted
    by class support, on folds that hold equal shares of each class.  All
    models of a task share its folds.  They learn from, and are scored on, one
    weighted row for all postings of a fold that are alike to them.
    Categories are learnt from all training rows: one that only the held-out
    fold has never varies in the others, so no model can use it.  So are the
    bins in which forests see pay, which don't depend on the labels.
    """
    f1 = MulticlassClassificationEvaluator(metricName="f1", weightCol="weight")
    tasks = {
        "pay": (_regression_rows(split_postings(spark, data_dir)), POSTING_FEATURES, [], _regressor, ("linear", "forest", "boosted"), ml.r2_of_means),
        "experience_level": (_level_rows(spark, data_dir), LEVEL_FEATURES, ["salary_in_usd"], _classifier, ("logistic", "forest"), f1.evaluate),
        "work_setting": (_setting_rows(spark, data_dir)[0], SETTING_FEATURES, ["salary_in_usd"], _classifier, ("logistic", "forest"), f1.evaluate),
    }

    def encoded(task: str) -> dict[bool, DataFrame]:
        """The task's weighted rows for forests (True) and for its other models."""
        rows, features, numeric, *_ = tasks[task]
        train = rows.filter(F.col("split") == "train").select("job_id", "label", *features, *numeric)
        train = materialize(ml.stratified_folds(train, "job_id", "label", folds, SEED) if numeric else ml.fold_column(train, "job_id", folds, SEED), "folds")
        binning, bins = ml.binned(train, numeric)
        found = {}
        for forest, seen in ((False, numeric), (True, bins)):
            by = ["fold", *features, *seen, *(["label"] if numeric else [])]
            alike = ml.alike(binning.transform(train), by, None if numeric else "label")
            if forest:
                alike, by = ml.drawn_apart(alike), [*by, "draw"]
            model = ml.fit_pipeline(ml.one_hot_stages(features, seen), alike)
            columns = [c for c in ("fold", "label", "weight", "within", "features") if c in alike.columns or c == "features"]
            found[forest] = materialize(model.transform(ml.dealt_evenly(alike, *by)).select(*columns), f"{task}_folds")
        return found

    train = dict(zip(tasks, side_by_side(encoded, tasks)))
    # One row per fold.
    sizes = {task: {r.fold: int(r.n) for r in train[task][False].groupBy("fold").agg(F.sum("weight").alias("n")).collect()} for task in tasks}

    def score(fit: tuple[str, str, int]) -> float | None:
        task, kind, fold = fit
        *_, estimator, _, evaluate = tasks[task]
        if fold not in sizes[task]:
            return None
        rows = train[task][kind == "forest"]
        model = estimator(kind).fit(rows.filter(F.col("fold") != fold))
        return evaluate(model.transform(rows.filter(F.col("fold") == fold)))

    fits = [(task, kind, fold) for task in tasks for kind in tasks[task][4] for fold in range(1, folds + 1)]
    scores = dict(zip(fits, side_by_side(score, fits)))
    rows = [(task, kind, fold, sizes[task].get(fold, 0), scores[task, kind, fold], None) for task, kind, fold in fits]
    for task, kind in dict.fromkeys(fit[:2] for fit in fits):
        known = [x for fit, x in scores.items() if fit[:2] == (task, kind) and x is not None]
        rows.append((task, kind, 0, sum(sizes[task].values()), float(np.mean(known)), float(np.std(known))))
    return spark.createDataFrame(rows, "task string, model string, fold int, n long, score double, std double")


# ---------------------------------------------------------------- clusters

#: Numbers of clusters that are tried.
KS = range(3, 9)


def _cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid respondents with standardised ln(1 + pay) and years of coding, plus
    one-hot remote work, assembled as ``features``."""
    paid = survey_pay_subset(spark, data_dir).select(
        F.col("ResponseId").alias("response_id"),
        F.log1p(F.greatest(F.col("ConvertedCompYearly"), F.lit(0.0))).alias("log_pay"),
        parse_years("YearsCodePro").alias("years"),
        "RemoteWork",
    )
    paid = materialize(paid, "cluster_rows")
    imputer = Imputer(inputCols=["years"], outputCols=["years_filled"], strategy="mean")
    numeric = VectorAssembler(inputCols=["log_pay", "years_filled"], outputCol="num_raw")
    scaler = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
    stages = [imputer, numeric, scaler] + ml.one_hot_stages(["RemoteWork"], ["num"], output="features")
    model = ml.fit_pipeline(stages, paid)
    return materialize(model.transform(paid).select("response_id", "features"), "cluster_features")


def _silhouette(spark: SparkSession, assigned: DataFrame, k: int, size: int = 5000) -> float:
    """Euclidean silhouette over a seeded sample of ``size`` rows."""
    sample = assigned.orderBy(ml.seeded_hash(["response_id"], SEED), "response_id").limit(size)
    # A fixed-size sample: its points are shipped to the tasks that score it.
    rows = sample.select(vector_to_array("features").alias("x"), F.col("prediction").alias("c")).collect()
    if len(rows) < 2:
        return float("nan")
    sx = np.array([r["x"] for r in rows], dtype=float)
    sc = np.array([r["c"] for r in rows], dtype=int)
    scored = sample.select(vector_to_array("features").alias("x"), F.col("prediction").alias("c")).mapInPandas(
        ml.silhouette_batches(sx, sc, k), "s double"
    )
    return float(scored.agg(F.avg("s")).first()[0])


def _sweep(spark: SparkSession, feats: DataFrame, ks: range) -> tuple[list, int]:
    """(k, model, inertia, silhouette) for each k, and the position of the best silhouette."""

    def fit(k: int) -> tuple:
        model = KMeans(k=k, seed=SEED, maxIter=50, featuresCol="features").fit(feats)
        return k, model, float(model.summary.trainingCost), _silhouette(spark, model.transform(feats), k)

    fits = side_by_side(fit, ks)
    return fits, int(np.argmax([-math.inf if math.isnan(silhouette) else silhouette for *_, silhouette in fits]))


def kmeans_sweep(spark: SparkSession, data_dir: str, ks: range = KS) -> DataFrame:
    """K-means for k = 3..8: inertia, Euclidean silhouette on a 5000-row sample, best by silhouette."""
    fits, best = _sweep(spark, _cluster_features(spark, data_dir), ks)
    out = [(k, inertia, silhouette, i == best) for i, (k, _, inertia, silhouette) in enumerate(fits)]
    return spark.createDataFrame(out, "k int, inertia double, silhouette double, best boolean")


def _assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _cluster_features(spark, data_dir)
    fits, best = _sweep(spark, feats, KS)
    return fits[best][1].transform(feats).select("response_id", F.col("prediction").cast("int").alias("cluster"))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paid respondent labelled with a cluster of the best k."""
    return _assignments(spark, data_dir)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: respondents, median pay, commonest developer type, remote percent."""
    labels = _assignments(spark, data_dir)
    paid = survey_pay_subset(spark, data_dir).select(F.col("ResponseId").alias("response_id"), "ConvertedCompYearly", "DevType", "RemoteWork")
    j = labels.join(paid, "response_id")
    n = F.count(F.lit(1))
    return j.groupBy("cluster").agg(
        n.alias("n"),
        median("ConvertedCompYearly").alias("median_pay"),
        F.mode("DevType", True).alias("top_devtype"),
        pct(F.count_if(F.col("RemoteWork") == "Remote"), n).alias("remote_pct"),
    )
