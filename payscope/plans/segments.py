"""Segments of postings by k-means over their category, level, setting, company size and pay."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import median, pct
from payscope.operators import ml
from payscope.operators.concurrent import side_by_side
from payscope.operators.keys import materialize
from payscope.plans.inputs import clean_postings
from payscope.sources.storage import store

ATTRIBUTES = ["job_category", "experience_level", "work_setting", "company_size"]
SIZES = range(3, 9)
STARTS = 10
#: Centres are sought on cells of pay: at most this part of a standard deviation wide, and within one percentile.
CELL = 0.05


def pay_cells(points: DataFrame) -> DataFrame:
    """One point for all ``points`` with equal attributes and nearly equal ``pay``: their number and mean pay.

    The number of cells follows from the attributes and the spread of pay, not
    from the number of points.  Percentiles keep cells narrow where a few
    extreme values make up most of the deviation.
    """
    percentile = QuantileDiscretizer(numBuckets=100, inputCol="pay", outputCol="percentile", handleInvalid="keep").fit(points)
    cells = percentile.transform(points).groupBy(*ATTRIBUTES, "percentile", F.floor(F.col("pay") / CELL).alias("cell"))
    return cells.agg(F.count(F.lit(1)).cast("double").alias("weight"), F.avg("pay").alias("pay"))


def inertia(assigned: DataFrame) -> float:
    """Sum of squared distances of weighted points to the mean of their cluster."""
    summary = Summarizer.metrics("mean", "normL2").summary(F.col("features"), F.col("weight"))
    clusters = assigned.groupBy("prediction").agg(F.sum("weight").alias("n"), summary.alias("s")).collect()  # one row per cluster
    return float(sum((r.s.normL2.toArray() ** 2).sum() - r.n * (r.s.mean.toArray() ** 2).sum() for r in clusters))


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Per cluster: postings, median pay, commonest category and level (ties: the smallest), percent remote."""
    n = F.count(F.lit(1))
    return segmented.groupBy("cluster").agg(
        n.alias("postings"),
        median("salary_in_usd").alias("median_pay"),
        F.mode("job_category", True).alias("top_category"),
        F.mode("experience_level", True).alias("top_level"),
        pct(F.count_if(F.col("work_setting") == "Remote"), n).alias("remote_pct"),
    )


def segment_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting with its segment; the number of segments, 3 to 8, is the one with the best mean silhouette.

    Each number of segments is tried from ten starts, of which the tightest
    counts.  These runs look for centres on :func:`pay_cells`; every posting then
    goes to the centre nearest to its own pay and attributes, and the scores are
    those of all postings.  Three tables are stored, and replaced on each run:
    ``segment_scores`` (inertia and silhouette per number), ``segment_postings``
    (posting ids with their cluster) and ``segment_profile``.
    """
    postings = materialize(clean_postings(spark, data_dir, with_id=True).select("job_id", *ATTRIBUTES, "salary_in_usd"), "segment_input")
    pay = F.col("salary_in_usd").cast("double")
    mean, deviation = postings.agg(F.avg(pay), F.stddev_pop(pay)).first()
    scaled = postings.withColumn("pay", (pay - F.lit(mean)) / F.lit(deviation or 1.0))
    cells = materialize(pay_cells(scaled), "segment_cells")
    encoding = ml.fit_pipeline(ml.one_hot_stages(ATTRIBUTES, ["pay"]), cells)
    cells = materialize(encoding.transform(cells).select("weight", "features"), "segment_cells")
    points = scaled.groupBy(*ATTRIBUTES, "pay").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    points = materialize(encoding.transform(points).select("weight", "features"), "segment_points")

    def fit(job: tuple[int, int]):
        k, start = job
        return KMeans(k=k, seed=start, maxIter=50, weightCol="weight").fit(cells)

    # The fits don't depend on each other, so their small Spark jobs run side by side.
    jobs = [(k, start) for k in SIZES for start in range(STARTS)]
    tightest = {}
    for (k, _), model in zip(jobs, side_by_side(fit, jobs)):
        if k not in tightest or model.summary.trainingCost < tightest[k].summary.trainingCost:
            tightest[k] = model
    # Over squared distances, the mean silhouette of all rows follows from sums per cluster.
    evaluator = ClusteringEvaluator(weightCol="weight")

    def score(k: int) -> tuple[float, float]:
        assigned = tightest[k].transform(points)
        return inertia(assigned), evaluator.evaluate(assigned)

    found = dict(zip(SIZES, side_by_side(score, SIZES)))
    best = max(SIZES, key=lambda k: found[k][1])
    scores = [(k, *found[k], k == best) for k in SIZES]
    store(spark.createDataFrame(scores, "k int, inertia double, silhouette double, best boolean"), "segment_scores")

    labelled = tightest[best].transform(encoding.transform(scaled))
    segmented = materialize(labelled.select(*postings.columns, F.col("prediction").alias("cluster")), "segmented")
    store(segmented.select("job_id", "cluster"), "segment_postings")
    store(segment_profile(segmented), "segment_profile")
    return segmented
