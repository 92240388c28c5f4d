"""Cross-validated comparison of the models, by what must hold for any data."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from payscope.operators import ml
from payscope.plans import models


def test_folds_hold_equal_shares_of_each_class(spark):
    rows = [(i, "common" if i % 10 else "rare") for i in range(407)] + [(1000, None), (1001, None)]
    found = ml.stratified_folds(spark.createDataFrame(rows, "id long, kind string").repartition(5), "id", "kind", 5).collect()
    assert sorted((r.id, r.kind or "") for r in found) == sorted((i, kind or "") for i, kind in rows)
    for kind in ("common", "rare", None):
        sizes = Counter(r.fold for r in found if r.kind == kind)
        assert max(sizes.values()) - min(sizes.get(k, 0) for k in range(1, 6)) <= 1


def test_every_model_is_scored_on_every_fold(spark, sf0001):
    found = defaultdict(dict)
    for r in models.compare_models_by_cv(spark, sf0001).collect():
        found[r.task, r.model][r.fold] = r
    assert sorted(Counter(task for task, _ in found).items()) == [("experience_level", 2), ("pay", 3), ("work_setting", 2)]
    for (task, _), folds in found.items():
        scores = [folds[k].score for k in range(1, 6)]
        assert folds[0].n == sum(folds[k].n for k in range(1, 6)) and all(folds[k].std is None for k in range(1, 6))
        assert (folds[0].score, folds[0].std) == (pytest.approx(np.mean(scores)), pytest.approx(np.std(scores)))
        assert max(scores) <= 1 and (task == "pay" or min(scores) >= 0)
