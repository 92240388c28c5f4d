"""The SQL views return exactly the rows of the jobs behind them."""

from __future__ import annotations

from payscope.plans import views
from tests.oracle import frames_equal


def test_each_view_equals_its_job(spark, sf001):
    names = views.register_views(spark, sf001)
    assert names == list(views.ANALYTICAL_VIEWS)
    for name in names:
        through_sql = spark.sql(f"SELECT * FROM {name}").toPandas()
        direct = views.ANALYTICAL_VIEWS[name](spark, sf001).toPandas()
        problem = frames_equal(through_sql, direct)
        assert problem is None, f"{name}: {problem}"


def test_view_listing_counts_rows(spark, sf001):
    listed = {r["view_name"]: r["row_count"] for r in views.analytical_views(spark, sf001).collect()}
    assert set(listed) == set(views.ANALYTICAL_VIEWS)
    for name, n in listed.items():
        assert n == spark.table(name).count() > 0
