"""Models learn from rows dealt over many tasks, however few files these come from."""

from __future__ import annotations

import pytest

from payscope.operators import ml
from payscope.plans import models


class Fitted(Exception):
    """Ends a job at the point where it fits its model."""


class Estimator:
    def fit(self, rows):
        raise Fitted(rows.rdd.getNumPartitions())


@pytest.mark.parametrize(
    "job",
    [
        models.salary_regressors,
        models.permutation_importance,
        models.predict_with_range,
        models.regression_metrics,
        models.what_if,
        models.cross_validate,
        models.confusion_matrix,
    ],
)
def test_training_rows_are_dealt_evenly(spark, sf0001, monkeypatch, job):
    monkeypatch.setattr(models, "_regressor", lambda kind: Estimator())
    monkeypatch.setattr(models, "_classifier", lambda kind: Estimator())
    monkeypatch.setattr(ml, "_LEARNT_PER_TASK", 50)
    with pytest.raises(Fitted) as fitted:
        job(spark, sf0001)
    assert fitted.value.args[0] > 4


def test_dealt_rows_stay_in_their_tasks(spark):
    rows = spark.range(0, 120_001, 1, 1)
    first, second = (ml.dealt_evenly(rows, "id").rdd.glom().map(lambda part: [r.id for r in part]).collect() for _ in range(2))
    assert first == second and len(first) == 3 and max(map(len, first)) < 60_000
