"""Boosted trees on sums, exact quantiles, and the pay model search, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payscope.operators import boosting
from payscope.operators.quantiles import exact_quantiles
from payscope.plans import models
from payscope.sources.storage import stored_path


def rows(n: int = 600) -> pd.DataFrame:
    r = np.random.default_rng(5)
    df = pd.DataFrame({"id": range(n), "a": r.choice(["x", "y", "z"], n), "b": r.choice(["p", "q"], n)})
    df["label"] = 3.0 * (df.a == "x") - 2.0 * ((df.a == "y") & (df.b == "q")) + r.normal(0, 0.01, n)
    df["fold"] = df.id % 3 + 1
    return df


def test_sums_train_like_rows():
    df = rows(200)
    codes = np.stack([df.a.map({"x": 0, "y": 1, "z": 2}), df.b.map({"p": 3, "q": 4})], axis=1).astype(np.int64)
    one, setting = np.ones(len(df)), boosting.Setting(30, 2, 0.3, 1.0)
    by_row, _ = boosting.boost(codes, 5, np.zeros(len(df), int), one, df.label.to_numpy(), setting, 1)
    cells, where = np.unique(codes, axis=0, return_inverse=True)
    n, total = np.bincount(where.ravel()).astype(float), np.bincount(where.ravel(), df.label)
    by_cell, _ = boosting.boost(cells, 5, np.zeros(len(cells), int), n, total, setting, 1)
    assert np.allclose(by_row, by_cell[where.ravel()])


def test_first_split_is_the_best_one():
    codes = np.array([[0, 3], [0, 4], [1, 3], [1, 4], [2, 3]])
    splits, means, leaf = boosting.grow_tree(codes, 5, np.ones(5), np.array([9.0, 9.0, 1.0, 1.0, 1.0]), 1)
    assert splits.tolist() == [0] and means.tolist() == [1.0, 9.0] and leaf.tolist() == [1, 1, 0, 0, 0]


def test_models_are_compared_and_stored(spark):
    df = spark.createDataFrame(rows()).repartition(4)
    sums = boosting.sums_by_features(df, ["a", "b"], "label", "fold", "id")
    settings = [boosting.Setting(1, 2, 0.1, 1.0), boosting.Setting(80, 2, 0.2, 0.7)]
    scores = {(r.model, r.held_out): r.r2 for r in boosting.cross_validate(sums, ["a", "b"], settings, (1, 2, 3)).collect()}
    assert len(scores) == 6 and all(scores[0, k] < 0.5 and scores[1, k] > 0.99 for k in (1, 2, 3))
    # The stored nodes predict as described.
    nodes = {(r.tree, r.node): r for r in boosting.fit(sums, ["a", "b"], settings[1]).collect()}

    def predict(row: dict) -> float:
        total = nodes[0, 1].adds
        for tree in range(1, 81):
            node = nodes[tree, 1]
            while node.adds is None:
                node = nodes[tree, 2 * node.node + (node.feature is not None and row[node.feature] == node.value)]
            total += node.adds
        return total

    assert predict({"a": "x", "b": "p"}) == pytest.approx(3, abs=0.1) and predict({"a": "y", "b": "q"}) == pytest.approx(-2, abs=0.1)


def test_search_draws_from_the_grid(spark, sf0001):
    out = models.random_search(spark, sf0001).collect()
    assert len({tuple(r)[:4] for r in out}) == len(out) == 15 and sum(r.best for r in out) == 1
    assert all(tuple(r)[:4] in models.SEARCH and r.cv_r2 <= 1 for r in out)
    best = next(r for r in out if r.best)
    assert best.cv_r2 == max(r.cv_r2 for r in out)
    assert spark.read.parquet(stored_path(spark, "best_pay_model")).agg(F.max("tree")).first()[0] == best.trees


def test_quantiles_equal_numpy(spark):
    r = np.random.default_rng(2)
    df = pd.DataFrame({"g": r.choice(["a", "b", None], 3000, p=[0.8, 0.19, 0.01]), "v": np.r_[r.normal(size=2990), [np.nan] * 10]})
    table = spark.createDataFrame([(g, None if np.isnan(v) else float(v)) for g, v in df.itertuples(index=False)], "g string, v double").repartition(7)
    found = {x.g: (x.low, x.mid, x.top) for x in exact_quantiles(table, "v", {"low": 0.1, "mid": 0.5, "top": 1.0}, ["g"]).collect()}
    for g, part in df.groupby("g", dropna=False):
        assert found[None if pd.isna(g) else g] == pytest.approx(np.nanquantile(part.v, [0.1, 0.5, 1.0]))
    assert exact_quantiles(table.filter("false"), "v", {"mid": 0.5}).collect() in ([], [(None,)])
