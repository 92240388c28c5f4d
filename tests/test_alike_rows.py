"""Models learn from one weighted row for all alike postings: as many whatever the table's size, with the same outcome."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payscope.operators import ml
from payscope.plans import models


@pytest.fixture(scope="module")
def postings(spark):
    """20,000 postings of 24 kinds, a third of them of one kind, with pay that hardly repeats."""
    kind = F.when(F.col("job_id") % 3 == 0, 0).otherwise(F.col("job_id") % 24)
    rows = spark.range(1, 20_001).withColumnRenamed("id", "job_id").withColumn("kind", kind)
    pay = (50_000 + 3_000 * F.col("kind") + F.pmod(F.xxhash64("job_id"), F.lit(40_000))).cast("bigint")
    values = {c: F.concat(F.lit("v"), (F.col("kind") % n).cast("string")) for c, n in zip(models.POSTING_FEATURES, (4, 3, 3, 2, 8, 6))}
    rows = rows.withColumns(values | {"salary_in_usd": pay})
    return ml.materialize(rows.withColumn("label", F.log1p(pay.cast("double"))), "test_postings")


class Fitted(Exception):
    """Ends a job at the point where it fits its model."""


class Estimator:
    def fit(self, rows):
        raise Fitted(rows.count(), rows.agg(F.sum("weight")).first()[0], rows.agg(F.max("weight")).first()[0])


@pytest.mark.parametrize("kind", ["linear", "forest", "boosted"])
def test_pay_models_learn_from_kinds_of_postings(postings, monkeypatch, kind):
    monkeypatch.setattr(models, "_regressor", lambda kind: Estimator())
    monkeypatch.setattr(ml, "_DRAWN_FROM", 100)
    with pytest.raises(Fitted) as fitted:
        models.fit_regressor(postings, kind)
    rows, weight, most = fitted.value.args
    assert rows <= 24 + 100 and weight == pytest.approx(20_000) and most <= 200


def test_level_forest_sees_pay_in_bins(postings, monkeypatch):
    monkeypatch.setattr(models, "_classifier", lambda kind: Estimator())
    monkeypatch.setattr(ml, "_DRAWN_FROM", 100)
    levels = postings.withColumn("label", (F.col("kind") % 4).cast("double"))
    with pytest.raises(Fitted) as fitted:
        models.fit_classifier(levels, models.LEVEL_FEATURES, "forest")
    assert fitted.value.args[0] <= 24 * 32 + 100 and fitted.value.args[1] == pytest.approx(20_000)


def test_boosted_model_is_that_of_all_rows(postings):
    every = postings.withColumn("weight", F.lit(1.0))
    plain = ml.fit_model(ml.one_hot_stages(models.POSTING_FEATURES, []), models._regressor("boosted"), every, ["job_id"])
    kinds = postings.dropDuplicates(models.POSTING_FEATURES)
    one, other = ({r.job_id: r.prediction for r in m.transform(kinds).collect()} for m in (plain, models.fit_regressor(postings, "boosted")))
    assert one == pytest.approx(other, rel=1e-6) and len(set(one.values())) > 10


def test_r2_of_means_is_that_of_all_rows(postings):
    guess = F.lit(11.0) + F.length("job_category") / 50
    plain = ml.r2_by(postings.withColumn("prediction", guess), [], "label", "prediction").first().r2
    alike = ml.drawn_apart(ml.alike(postings, models.POSTING_FEATURES, "label"))
    assert ml.r2_of_means(alike.withColumn("prediction", guess)) == pytest.approx(plain)


@pytest.mark.parametrize(
    "job",
    [
        models.compare_models_by_cv,
        models.feature_ablation,
        models.permutation_importance,
        models.predict_with_range,
        models.regression_metrics,
        models.what_if,
        models.level_classifier,
        models.cross_validate,
        models.work_setting_classifier,
        models.confusion_matrix,
    ],
)
def test_jobs_learn_from_weighted_rows(spark, sf0001, monkeypatch, job):
    seen = []

    class Recorder(Estimator):
        def __init__(self, kind):
            self.kind = kind

        def fit(self, rows):
            seen.append((self.kind, rows.count(), rows.agg(F.sum("weight")).first()[0]))
            raise Fitted

    monkeypatch.setattr(models, "_regressor", Recorder)
    monkeypatch.setattr(models, "_classifier", Recorder)
    monkeypatch.setattr(ml, "_DRAWN_FROM", 1)
    postings = spark.read.parquet(f"{sf0001}/job_postings.parquet").count()
    with pytest.raises(Fitted):
        job(spark, sf0001)
    # Hardly any pay repeats in a small table, and a logistic model sees it as it is.
    assert all(rows < weight < postings for kind, rows, weight in seen if kind != "logistic")
    assert {kind for kind, *_ in seen} - {"logistic"}
