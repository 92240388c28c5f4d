"""Machine learning operators on MLlib: splits, encodings, fits and evaluation.

Every fit is an MLlib estimator, so training is a distributed job.  The
evaluation operators take any table of predictions and reduce it with
aggregates; none collects scored rows.  Splits, folds and permutations come
from seeded hashes of a row id, so they repeat exactly on every run and on a
retried task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.operators.quantiles import exact_quantiles
from payscope.operators.keys import dense_key, materialize, running_total


def seeded_hash(cols: Sequence[Column | str], seed: int) -> Column:
    """A uniform value in [0, 1) from a seeded hash of the given columns."""
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols], F.lit(seed))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def stratified_split(df: DataFrame, id_col: str, stratum: str, test: float = 0.2, seed: int = 42, accuracy: int = 100000) -> DataFrame:
    """Add ``split`` ('train' or 'test'): within each stratum the rows with the
    smallest seeded hashes, a ``test`` share of them, form the test set.

    The cut per stratum is a mergeable quantile sketch of the hashes (rank
    error below 1/accuracy of the stratum), so a stratum holding a third of
    the rows never lands in one task.
    """
    h = seeded_hash([id_col], seed)
    tagged = df.withColumn("_h", h)
    cuts = tagged.groupBy(stratum).agg(F.percentile_approx("_h", test, accuracy).alias("_cut"))
    joined = tagged.join(F.broadcast(cuts), tagged[stratum].eqNullSafe(cuts[stratum]), "left").drop(cuts[stratum])
    return joined.withColumn("split", F.when(F.col("_h") <= F.col("_cut"), "test").otherwise("train")).drop("_h", "_cut")


def fold_column(df: DataFrame, id_col: str, k: int, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 1..k from a seeded hash of the id."""
    return df.withColumn("fold", (F.floor(seeded_hash([id_col], seed + 1) * k) + 1).cast("int"))


def stratified_folds(df: DataFrame, id_col: str, stratum: str, k: int, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 1..k; the folds' shares of each ``stratum`` differ by one row at most."""
    order = [seeded_hash([id_col], seed + 1), id_col]
    return dense_key(df, order, "fold", 0, [stratum]).withColumn("fold", (F.col("fold") % k + 1).cast("int"))


def one_hot_stages(categorical: Sequence[str], numeric: Sequence[str], output: str = "features", scale: bool = False):
    """Indexers, encoders and an assembler: one slot per category seen in training,
    all zeros for an unseen or null value, numeric columns passed through."""
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep", stringOrderType="alphabetAsc"))
        # The indexer puts unseen and null values last; the slot that is dropped is theirs.
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", dropLast=True))
        encoded.append(f"{c}__vec")
    inputs = encoded + list(numeric)
    if scale:
        stages.append(VectorAssembler(inputCols=inputs, outputCol=f"{output}__raw", handleInvalid="keep"))
        stages.append(StandardScaler(inputCol=f"{output}__raw", outputCol=output, withMean=True, withStd=True))
    else:
        stages.append(VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="keep"))
    return stages


def long_one_hot(df: DataFrame, id_col: str, categorical: Sequence[str], train: DataFrame, numeric: Sequence[str] = ()) -> DataFrame:
    """One row per (row, feature, category) with 1.0 or 0.0, categories learned on ``train``.

    An unseen or null value gives 0.0 in every category of its feature;
    numeric columns appear as (feature, null category, value).
    """
    cats = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in categorical])).alias("p")
    ).select("p.*").filter(F.col("category").isNotNull()).distinct()
    values = df.select(
        F.col(id_col),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("v")) for c in categorical])).alias("p"),
    ).select(id_col, "p.*")
    # One row per feature with its list of categories, so that rows stay where
    # they are instead of meeting in one task per feature.
    lists = cats.groupBy("feature").agg(F.collect_set("category").alias("categories"))
    long = values.join(F.broadcast(lists), "feature").withColumn("category", F.explode("categories")).select(
        id_col, "feature", "category", F.when(F.col("v") == F.col("category"), 1.0).otherwise(0.0).alias("value")
    )
    for n in numeric:
        long = long.unionByName(
            df.select(F.col(id_col), F.lit(n).alias("feature"), F.lit(None).cast("string").alias("category"), F.col(n).cast("double").alias("value"))
        )
    return long


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, MAE, RMSE, R squared and residual quartiles of (label, prediction) rows."""
    y, yhat = F.col(label).cast("double"), F.col(prediction).cast("double")
    r = y - yhat
    # The total sum of squares is n times the population variance: one pass.
    out = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(r)).alias("mae"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(r * r), F.count(F.lit(1)) * F.var_pop(y))).alias("r2"),
    )
    # Residuals hardly repeat, so their quartiles are read at their places in sorted order.
    quartiles = exact_quantiles(scored, r, {"residual_p25": 0.25, "residual_p75": 0.75})
    return out.join(quartiles, F.lit(True), "left")  # one row each


def r2_by(scored: DataFrame, by: Sequence[str], label: str, prediction: str) -> DataFrame:
    """R squared of (label, prediction) per group."""
    y, yhat = F.col(label).cast("double"), F.col(prediction).cast("double")
    return scored.groupBy(*by).agg(
        (F.lit(1.0) - F.try_divide(F.sum((y - yhat) * (y - yhat)), F.count(F.lit(1)) * F.var_pop(y))).alias("r2")
    )


def r2_of_means(scored: DataFrame) -> float | None:
    """R squared over all rows that the weighted means of :func:`alike` stand for."""
    w, y, within = F.col("weight"), F.col("label"), F.sum("within")
    error = within + F.sum(w * (y - F.col("prediction")) ** 2)
    spread = within + F.sum(w * y * y) - F.sum(w * y) ** 2 / F.sum(w)
    return scored.select(1 - F.try_divide(error, spread)).first()[0]


def confusion_counts(scored: DataFrame, labels: Sequence[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Actual by predicted counts over every label pair, absent pairs 0."""
    counts = scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    grid = scored.sparkSession.createDataFrame([(a, p) for a in labels for p in labels], "actual string, predicted string")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def class_report(scored: DataFrame, labels: Sequence[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per class: precision, recall, F1 and support; an undefined ratio is 0."""
    # Written, so that its readers don't score every row again.
    cm = materialize(confusion_counts(scored, labels, actual, predicted), "confusion_counts")
    per = cm.groupBy(F.col("actual").alias("class")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp")
    )
    pred = cm.groupBy(F.col("predicted").alias("class")).agg(F.sum("n").alias("predicted_n"))
    j = per.join(pred, "class")
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted_n")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    out = j.select("class", precision.alias("precision"), recall.alias("recall"), F.col("support").cast("bigint"), "tp")
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)


def summary_scores(report: DataFrame) -> DataFrame:
    """Accuracy, macro F1 and support-weighted F1 of a class report."""
    return report.agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


def roc_points(scored: DataFrame, score: str, positive: Column, level: str) -> DataFrame:
    """One-against-rest ROC: (threshold, fpr, tpr) at every distinct score, and the area.

    Scores are reduced to a histogram of positives and negatives per distinct
    value; cumulative counts from the highest score down come from the
    distributed running total.
    """
    hist = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(positive).cast("double").alias("pos"), F.count_if(~positive).cast("double").alias("neg")
    ).withColumn("_desc", -F.col("threshold"))
    tot = hist.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p_tot, n_tot = tot["P"] or 0.0, tot["N"] or 0.0
    with_pos = running_total(hist, "_desc", "pos", "_pos_before")
    with_both = running_total(with_pos, "_desc", "neg", "_neg_before")
    pts = with_both.select(
        "threshold",
        ((F.col("_neg_before") + F.col("neg")) / F.lit(n_tot if n_tot else float("nan"))).alias("fpr"),
        ((F.col("_pos_before") + F.col("pos")) / F.lit(p_tot if p_tot else float("nan"))).alias("tpr"),
        (F.col("_neg_before") / F.lit(n_tot if n_tot else float("nan"))).alias("_fpr0"),
        (F.col("_pos_before") / F.lit(p_tot if p_tot else float("nan"))).alias("_tpr0"),
    )
    # The area is a sum of trapezoids, each from a point and the one before it.
    auc = pts.agg(F.sum((F.col("fpr") - F.col("_fpr0")) * (F.col("tpr") + F.col("_tpr0")) / 2.0).alias("auc")).scalar()
    return pts.select(F.lit(level).alias("level"), "threshold", "fpr", "tpr", auc.alias("auc"))


def permuted_columns(df: DataFrame, id_col: str, features: Sequence[str], repeats: int, seed: int = 42) -> DataFrame:
    """Stack (feature, repeat) variants of ``df`` in which that feature's column is
    permuted across rows.

    In each repeat, row i takes the values of the row whose position in a second
    seeded order equals i's position in the first, so one permutation serves all
    features.  Positions come from the distributed dense numbering, so no repeat
    is ranked in one task.
    """
    base = df.select(id_col, *features, F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("rep"))

    def placed(salt: int) -> DataFrame:
        return dense_key(base, ["rep", seeded_hash([id_col, "rep"], seed + salt), id_col], "_pos")

    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("_new")) for f in features])
    donors = placed(7919).select("_pos", F.inline(values))
    return placed(0).select(id_col, "rep", "_pos").join(donors, "_pos").select(id_col, "feature", "rep", "_new")


def silhouette_batches(sample_x: np.ndarray, sample_c: np.ndarray, k: int):
    """A mapInPandas step: Euclidean silhouette of each row against a fixed sample."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.bincount(sample_c, minlength=k).astype(float)
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack(batch["x"].to_numpy())
            c = batch["c"].to_numpy().astype(int)
            d = np.sqrt(np.maximum(((x[:, None, :] - sample_x[None, :, :]) ** 2).sum(axis=2), 0.0))
            sums = np.zeros((len(x), k))
            for j in range(k):
                sums[:, j] = d[:, sample_c == j].sum(axis=1)
            own_n = counts[c] - 1.0
            a = np.where(own_n > 0, sums[np.arange(len(x)), c] / np.maximum(own_n, 1.0), 0.0)
            other = np.where(counts[None, :] > 0, sums / np.maximum(counts[None, :], 1.0), np.inf)
            other[np.arange(len(x)), c] = np.inf
            b = other.min(axis=1)
            s = np.where(own_n > 0, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0)
            yield pd.DataFrame({"s": s})

    return run


def fit_pipeline(stages, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=list(stages)).fit(train)


#: Rows that one task learns from; encoded as features, a posting takes about a kilobyte of memory.
_LEARNT_PER_TASK = 50_000

#: Bins of a numeric column between which trees split; it is MLlib's own number, too.
_BINS = 32

#: A tree of a forest draws from rows that each stand for one row, or for this part of all if that is more.
_DRAWN_FROM = 100_000


def dealt_evenly(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` over as many tasks as their number asks for, the same ones in each task on every run."""
    return rows.repartition(rows.count() // _LEARNT_PER_TASK + 1, *by).sortWithinPartitions(*by)


def binned(rows: DataFrame, numeric: Sequence[str]) -> tuple[PipelineModel, list[str]]:
    """A model that adds the bin of each ``numeric`` column, and the names of these bins.

    The bins hold about equal numbers of ``rows``; nulls have one of their own.
    """
    names = [f"{c}__bin" for c in numeric]
    stages = [QuantileDiscretizer(numBuckets=_BINS, inputCol=c, outputCol=b, handleInvalid="keep") for c, b in zip(numeric, names)]
    return fit_pipeline(stages, rows), names


def alike(rows: DataFrame, by: Sequence[str], label: str | None = None) -> DataFrame:
    """One row for all that agree in ``by``, with their number as ``weight``.

    With a numeric ``label``, it also has their mean label, and as ``within``
    the sum of their squared distances from it.  Least squares, and trees that
    minimise them, learn the same from these means as from all rows.
    """
    n = F.count(F.lit(1)).cast("double")
    means = [F.avg(label).alias(label), (n * F.var_pop(label)).alias("within")] if label else []
    return materialize(rows.groupBy(*by).agg(n.alias("weight"), *means), "alike_rows")


def drawn_apart(rows: DataFrame) -> DataFrame:
    """Weighted ``rows`` for a forest: heavy ones in several ``draw``s of equal weight.

    A tree draws each row as a whole, so a row that stood for a large part of
    the table would be missing from a third of the trees.
    """
    most = F.greatest(F.lit(1.0), rows.select(F.sum("weight") / _DRAWN_FROM).scalar())
    draws = rows.withColumn("_n", F.ceil(F.col("weight") / most).cast("int"))
    shared = {c: F.col(c) / F.col("_n") for c in ("weight", "within") if c in rows.columns}
    return draws.withColumns(shared).withColumn("draw", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")


def fit_model(encoders, estimator, rows: DataFrame, by: Sequence[str]) -> PipelineModel:
    """``encoders`` and then ``estimator`` fitted on ``rows``, which the columns ``by`` tell apart.

    An estimator goes over its rows again and again and keeps them in memory, so
    they are dealt evenly first, however few files they were read from.
    """
    encoding = fit_pipeline(encoders, rows)
    learnt = estimator.fit(encoding.transform(dealt_evenly(rows, *by)))
    return PipelineModel([*encoding.stages, learnt])


def probabilities(scored: DataFrame, labels: Sequence[str], prob_col: str = "probability") -> DataFrame:
    """Probability columns ``p_0..`` from an MLlib probability vector."""
    arr = vector_to_array(F.col(prob_col))
    return scored.select("*", *[arr[i].alias(f"_p{i}") for i in range(len(labels))])
