"""Numbering and running totals keep every row when a table spans many partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payscope.operators import keys, ml

ROWS = 200_000


@pytest.fixture()
def wide_shuffle(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _rows(spark):
    return spark.range(ROWS, numPartitions=12).select(
        F.xxhash64("id").alias("o"), (F.col("id") % 3).alias("g"), F.repeat(F.lit("x"), 40).alias("payload"), F.lit(2).alias("w")
    )


def test_dense_key_numbers_every_row_once(spark, wide_shuffle):
    out = keys.materialize(keys.dense_key(_rows(spark), ["o"], "k"))
    assert out.columns == ["o", "g", "payload", "w", "k"]
    assert out.agg(F.count("*"), F.count_distinct("k"), F.min("k"), F.max("k")).first()[:] == (ROWS, ROWS, 1, ROWS)


def test_dense_key_restarts_within_groups(spark, wide_shuffle):
    out = keys.materialize(keys.dense_key(_rows(spark), ["o"], "k", start=0, within=["g"]))
    found = {r.g: r[1:] for r in out.groupBy("g").agg(F.count("*"), F.count_distinct("k"), F.max("k")).collect()}
    assert found == {g: (n, n, n - 1) for g, n in ((0, 66_667), (1, 66_667), (2, 66_666))}


def test_running_total_reaches_the_sum(spark, wide_shuffle):
    out = keys.materialize(keys.running_total(_rows(spark), "o", "w", "before"))
    assert out.agg(F.count("*"), F.count_distinct("before"), F.max("before")).first()[:] == (ROWS, ROWS, 2 * ROWS - 2)


def test_roc_points_keep_every_score(spark, wide_shuffle):
    scores = spark.range(100_000).select((F.col("id") / 100_000).alias("score"), (F.col("id") % 2).cast("int").alias("hit"))
    points = keys.materialize(ml.roc_points(scores, "score", F.col("hit") == 1, "high"))
    assert points.agg(F.max("tpr"), F.max("fpr")).first()[:] == (1.0, 1.0)
    assert points.count() >= 100_000


def test_permuted_columns_keep_every_row(spark, wide_shuffle):
    rows = spark.range(9_000).select("id", F.col("id").alias("a"), (F.col("id") % 7).alias("b"))
    out = keys.materialize(ml.permuted_columns(rows, "id", ["a", "b"], repeats=3))
    assert out.count() == 9_000 * 2 * 3
    assert out.filter("feature = 'a'").groupBy("rep").agg(F.count_distinct("_new").alias("n")).select("n").distinct().collect() == [(9_000,)]
