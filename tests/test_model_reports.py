"""Model jobs on the small tables: what their reports must satisfy for any data, and where two must agree."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from payscope.plans import models
from payscope.plans.inputs import survey_pay_subset


def test_level_report_agrees_with_the_confusion_matrix(spark, sf0001):
    counts = {(r.actual, r.predicted): r.n for r in models.confusion_matrix(spark, sf0001).collect()}
    report = {r["class"]: r for r in models.level_classifier(spark, sf0001).collect() if r.model == "forest"}
    assert len(counts) == 16 and len(report) == 4
    for level, r in report.items():
        actual = sum(n for (a, _), n in counts.items() if a == level)
        predicted = sum(n for (_, p), n in counts.items() if p == level)
        assert r.support == actual
        assert r.recall == pytest.approx(counts[level, level] / actual if actual else 0)
        assert r.precision == pytest.approx(counts[level, level] / predicted if predicted else 0)


def test_level_probabilities(spark, sf0001):
    held_out = {r.job_id for r in models.train_test_split(spark, sf0001).filter("split = 'test'").collect()}
    found = models.class_probabilities(spark, sf0001).collect()
    assert {r.job_id for r in found} == held_out and len(found) == len(held_out)
    for r in found:
        p = [r[c] for c in models.LEVEL_COLUMNS]
        assert sum(p) == pytest.approx(1) and min(p) >= 0 and p[models.EXPERIENCE_ORDER.index(r.likeliest)] == max(p)


def test_importance_of_each_attribute(spark, sf0001):
    found = {r.feature: r for r in models.permutation_importance(spark, sf0001, repeats=3).collect()}
    assert sorted(found) == sorted(models.POSTING_FEATURES) and all(r.std >= 0 for r in found.values())
    assert max(r.importance for r in found.values()) > 0


def test_predicted_ranges_and_what_if(spark, sf0001):
    ranges = models.predict_with_range(spark, sf0001).collect()
    width = {round(r.high - r.low, 3) for r in ranges}
    assert len(width) == 1 and width.pop() > 0 and all(r.pct_in_category is None or 0 <= r.pct_in_category <= 100 for r in ranges)
    varied = defaultdict(list)
    for r in models.what_if(spark, sf0001).collect():
        varied[r.job_id].append(r)
    assert len(varied) == len(ranges)
    for rows in varied.values():
        predicted = [r.predicted for r in rows]
        assert len({r.value for r in rows}) == len(rows) and rows[0].spread == pytest.approx(max(predicted) - min(predicted))


def test_clusters_cover_every_paid_respondent(spark, sf0001):
    sweep = models.kmeans_sweep(spark, sf0001).collect()
    best = next(r for r in sweep if r.best)
    assert [r.k for r in sweep] == list(models.KS) and best.silhouette == max(r.silhouette for r in sweep) and -1 <= best.silhouette <= 1
    labels = models.assign_clusters(spark, sf0001).collect()
    assert sorted(r.response_id for r in labels) == sorted(r.ResponseId for r in survey_pay_subset(spark, sf0001).collect())
    sizes = Counter(r.cluster for r in labels)
    assert len(sizes) == best.k and {r.cluster: r.n for r in models.cluster_profile(spark, sf0001).collect()} == sizes
