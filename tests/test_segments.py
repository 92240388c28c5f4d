"""Posting segments keep the laws of k-means: nearest means, equal rows together, none empty."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payscope.plans import segments
from payscope.sources.storage import stored_path


def test_segments_are_tight_and_stored(spark, sf0001):
    out = segments.segment_postings(spark, sf0001).toPandas()
    assert len(out) == out.job_id.nunique() == spark.read.parquet(f"{sf0001}/job_postings.parquet").count()
    k = out.cluster.nunique()
    assert 3 <= k <= 8 and set(out.cluster) == set(range(k))
    assert (out.groupby([*segments.ATTRIBUTES, "salary_in_usd"]).cluster.nunique() == 1).all()
    pay = (out.salary_in_usd - out.salary_in_usd.mean()) / out.salary_in_usd.std(ddof=0)
    x = np.c_[pd.get_dummies(out[segments.ATTRIBUTES]).to_numpy(float), pay]
    means = np.array([x[out.cluster == c].mean(axis=0) for c in range(k)])
    distances = ((x[:, None] - means) ** 2).sum(axis=2)
    own = distances[np.arange(len(x)), out.cluster]
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    scores = {r.k: r for r in spark.read.parquet(stored_path(spark, "segment_scores")).collect()}
    assert set(scores) == set(range(3, 9)) and [n for n, r in scores.items() if r.best] == [k]
    assert abs(scores[k].inertia - own.sum()) < 0.02 * own.sum()
    profile = spark.read.parquet(stored_path(spark, "segment_profile")).toPandas().set_index("cluster")
    assert profile.postings.to_dict() == out.groupby("cluster").size().to_dict()
    assert np.allclose(profile.median_pay.sort_index(), out.groupby("cluster").salary_in_usd.median())


def test_centres_are_sought_on_few_cells(spark):
    value = F.concat(F.lit("v"), (F.col("id") % 4).cast("string"))
    pay = F.pmod(F.xxhash64("id"), F.lit(100_000)).cast("double")
    points = spark.range(20_000).withColumn("pay", pay).withColumns(dict.fromkeys(segments.ATTRIBUTES, value))
    mean, deviation = points.agg(F.avg("pay"), F.stddev_pop("pay")).first()
    cells = segments.pay_cells(points.withColumn("pay", (F.col("pay") - mean) / deviation)).collect()
    assert len(cells) < 4 * 200 and sum(r.weight for r in cells) == 20_000
    assert sum(r.weight * r.pay for r in cells) == pytest.approx(0, abs=1e-6)
