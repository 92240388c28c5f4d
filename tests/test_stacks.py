"""Frequent skill sets and pay effects against plain versions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payscope.functions.columns import parse_years
from payscope.plans import stacks
from payscope.plans.skills import skill_tables
from tests.oracle import run_sql


def test_frequent_sets_equal_counting_all(spark):
    r = np.random.default_rng(1)
    baskets = [sorted({int(x) for x in r.integers(0, 7, r.integers(1, 7))}) for _ in range(100)]
    found = {tuple(x["items"]): x for x in stacks.frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<long>"), 5, 3).collect()}
    counts = {s: sum(set(s) <= set(b) for b in baskets) for size in range(1, 8) for s in combinations(range(7), size)}
    expected = {s: n for s, n in counts.items() if len(s) >= 3 and n >= 5}
    assert {s: x.n for s, x in found.items()} == expected and 5 in expected.values()
    for s, x in found.items():
        assert x.lift == pytest.approx(expected[s] / 100 / np.prod([counts[i,] / 100 for i in s]))
        assert x.maximal == (not any(set(s) < set(t) for t in expected))


def test_sets_are_counted_over_blocks_of_bits(spark):
    r = np.random.default_rng(2)
    held = r.random((3000, 70)) < 0.5
    rows = spark.createDataFrame([(np.flatnonzero(x).tolist(),) for x in held], "items array<long>").repartition(7)
    blocks = rows.mapInArrow(stacks._bit_columns(list(range(60))), "held binary")
    assert blocks.count() == 7
    sets = np.array(list(combinations(range(60), 2)))
    found = blocks.mapInArrow(stacks._count_sets(sets, 60), "at long, n long").groupBy("at").agg(F.sum("n")).collect()
    assert dict(found) == {i: int((held[:, a] & held[:, b]).sum()) for i, (a, b) in enumerate(sets)}


def test_triples_equal_sql(spark, sf0001):
    out = stacks.skill_bundles(spark, sf0001).toPandas()
    expected = run_sql(sf0001, stacks.TRIPLES_SQL).set_index("skill_keys")
    triples = out[out["size"] == 3].set_index("skill_keys")
    assert triples.n.to_dict() == expected.n.to_dict() and len(triples) > 10
    assert triples.lift.to_dict() == pytest.approx(expected.lift.to_dict())


def test_effects_solve_the_normal_equations(spark, sf0001):
    out = stacks.skill_pay_effects(spark, sf0001).toPandas().set_index("skill_key")
    _, bridge = skill_tables(spark, sf0001)
    people = spark.read.parquet(f"{sf0001}/survey_responses.parquet").filter("ConvertedCompYearly >= 0 and Country is not null")
    people = people.select("ResponseId", "Country", "ConvertedCompYearly", parse_years("YearsCodePro").alias("years")).toPandas().set_index("ResponseId")
    held = bridge.filter(F.col("response_id").isin(people.index.tolist())).toPandas()
    skills = pd.crosstab(held.response_id, held.skill_key).reindex(people.index, fill_value=0)
    years = people.years.astype(float)
    x = np.c_[np.ones(len(people)), years.fillna(years.mean()), pd.get_dummies(people.Country).to_numpy(float), skills.to_numpy(float)]
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    b = np.linalg.solve(x.T @ x + penalty, x.T @ np.log1p(people.ConvertedCompYearly))
    expected = dict(zip(skills.columns, 100 * np.expm1(b[-skills.shape[1] :])))
    assert out.effect_pct.to_dict() == pytest.approx(expected, rel=1e-4, abs=1e-4)
    assert out.n.to_dict() == skills.sum().to_dict()
