"""Operators against answers worked out by hand or with NumPy, on small rows made up for the test."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest

from payscope.functions.columns import recode
from payscope.operators import ml, quality, ranking, statistics
from payscope.plans import statistics as pay_statistics
from payscope.plans.inputs import clean_postings


def test_table_diff_counts_nulls_rows_and_tolerance(spark):
    a = spark.createDataFrame([(1, 1.0, "x"), (2, 2.0, None), (3, None, "z"), (4, 4.0, "w")], "id long, pay double, name string")
    b = spark.createDataFrame([(1, 1.4, "x"), (2, 5.0, None), (3, None, "Z"), (5, 4.0, "w")], "key long, sum double, label string")
    found = {r.column_name: tuple(r)[1:] for r in quality.table_diff(a, b, "id", "key", {"pay": "sum", "name": "label"}, tol=0.5).collect()}
    # Rows 4 and 5 stand on one side only; 2 differs in pay, and 3 in name.
    assert found == {"pay": (5, 3, 0.4, 3.0), "name": (5, 3, 0.4, None)}


def test_cleaning_summary(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 2)], "id long, name string, old long")
    after = spark.createDataFrame([(1, "a", True), (2, None, False)], "id long, name string, odd boolean")
    assert tuple(quality.cleaning_summary(before, after, "odd").first()) == (3, 2, 1, 1, "odd", "old", True)


def test_sample_is_repeatable_and_whole_rows(spark):
    df = spark.range(5000).selectExpr("id", "id * 2 as twice")
    one, other = ({tuple(r) for r in ranking.sample_n(df.repartition(n), "id", 100).collect()} for n in (3, 7))
    assert one == other and len(one) == 100 and all(twice == 2 * i for i, twice in one)
    assert ranking.sample_n(df.limit(5), "id", 100).count() == 5


def test_intervals_and_their_overlap(spark):
    rows = [("low", x) for x in (1.0, 2.0, 3.0, 4.0, 5.0)] + [("mid", x) for x in (5.0, 6.0, 7.0)] + [("top", 90.0), ("top", 91.0), ("alone", 1.0), ("low", None)]
    intervals = statistics.mean_confidence_interval(spark.createDataFrame(rows, "level string, v double"), "level", "v")
    found = {r.level: r for r in intervals.collect()}
    # t quantiles at 0.975 for 4, 2 and 1 degrees of freedom, from printed tables.
    for level, n, mean, sd, t in (("low", 5, 3, 2.5**0.5, 2.776), ("mid", 3, 6, 1, 4.303), ("top", 2, 90.5, 0.5**0.5, 12.706)):
        half = t * sd / n**0.5
        assert (found[level].n, found[level].mean) == (n, mean)
        assert (found[level].lower, found[level].upper) == (pytest.approx(mean - half, abs=2e-3), pytest.approx(mean + half, abs=2e-3))
    assert len(found) == 3
    overlaps = statistics.interval_overlap(intervals, "level", ["low", "absent", "mid", "top"]).collect()
    assert {(r.level, r.next_level): r.overlaps for r in overlaps} == {("low", "mid"): True, ("mid", "top"): False}


def test_normal_plot_points(spark):
    x = np.random.default_rng(8).lognormal(size=301)
    found = sorted(statistics.qq_points(spark, spark.createDataFrame([(float(v),) for v in x] + [(None,)], "v double"), "v", 20).collect())
    p = (np.arange(1, 21) - 0.5) / 20
    assert [r.i for r in found] == list(range(1, 21)) and np.allclose([r.p for r in found], p)
    assert np.allclose([r.sample_q for r in found], np.quantile(x, p))
    assert np.allclose([r.normal_q for r in found], [NormalDist().inv_cdf(v) for v in p], atol=1e-6)


def test_pay_regression_equals_least_squares(spark, sf0001):
    found = {r.term: r for r in pay_statistics.ols_pay_regression(spark, sf0001).collect()}
    rows = clean_postings(spark, sf0001).toPandas().dropna(subset=["experience_level_rank"])
    columns = {"intercept": np.ones(len(rows)), "level": rows.experience_level_rank.to_numpy(float) - 1}
    for column in ("work_setting", "company_size"):
        columns |= {f"{column}={v}": (rows[column] == v).to_numpy(float) for v in sorted(rows[column].dropna().unique())[1:]}
    x, y = np.stack(list(columns.values()), axis=1), rows.salary_in_usd.to_numpy(float)
    coefficients = np.linalg.lstsq(x, y, rcond=None)[0]
    r2 = 1 - ((y - x @ coefficients) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert {term: r.coef for term, r in found.items()} == pytest.approx(dict(zip(columns, coefficients)), rel=1e-6)
    k = len(columns) - 1
    assert found["level"].r_squared == pytest.approx(r2)
    assert found["level"].f_stat == pytest.approx(r2 / k / ((1 - r2) / (len(y) - k - 1)))


def test_errors_of_predictions(spark):
    rows = [(10.0, 8.0), (20.0, 21.0), (30.0, 33.0), (40.0, 40.0)]
    found = ml.regression_metrics(spark.createDataFrame(rows, "y double, guess double"), "y", "guess").first()
    # Residuals 2, -1, -3 and 0.
    expected = {"n": 4, "mae": 1.5, "rmse": 3.5**0.5, "r2": 1 - 14 / 500, "residual_p25": -1.5, "residual_p75": 0.5}
    assert {name: found[name] for name in expected} == pytest.approx(expected)


def test_class_report_and_confusion(spark):
    pairs = [("a", "a")] * 3 + [("a", "b")] + [("b", "a")] * 2 + [("b", "b")] * 2 + [("c", "a")] * 2
    scored = spark.createDataFrame(pairs, "actual string, predicted string")
    counts = {(r.actual, r.predicted): r.n for r in ml.confusion_counts(scored, "abc").collect()}
    assert len(counts) == 9 and sum(counts.values()) == 10 and counts["b", "a"] == 2 and counts["c", "c"] == 0
    report = ml.class_report(scored, "abc")
    found = {r["class"]: (r.precision, r.recall, r.f1, r.support) for r in report.collect()}
    assert found["a"] == pytest.approx((3 / 7, 3 / 4, 6 / 11, 4)) and found["b"] == pytest.approx((2 / 3, 1 / 2, 4 / 7, 4))
    assert found["c"] == (0, 0, 0, 2)  # never predicted
    scores = ml.summary_scores(report).first()
    assert tuple(scores) == pytest.approx((0.5, (6 / 11 + 4 / 7) / 3, 4 * (6 / 11 + 4 / 7) / 10))


def test_one_hot_rows_leave_unseen_values_at_zero(spark):
    df = spark.createDataFrame([(1, "x", 5), (2, "y", 6), (3, "new", 7), (4, None, 8)], "id long, kind string, size long")
    rows = {(r.id, r.feature, r.category): r.value for r in ml.long_one_hot(df, "id", ["kind"], df.filter("id < 3"), ["size"]).collect()}
    expected = {(i, "kind", c): float((i, c) in ((1, "x"), (2, "y"))) for i in range(1, 5) for c in "xy"}
    assert rows == expected | {(i, "size", None): i + 4.0 for i in range(1, 5)}


def test_codes_become_labels(spark):
    df = spark.createDataFrame([("S",), ("L",), ("?",), (None,)], "code string")
    assert [r[0] for r in df.select(recode("code", {"S": "small", "L": "large"})).collect()] == ["small", "large", None, None]
