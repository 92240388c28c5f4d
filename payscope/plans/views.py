"""Named SQL views over the headline analyses, for analysts who work in SQL.

``register_views`` publishes five session views that a dashboard or a SQL
user can query like tables:

- ``salary_benchmarking``: every posting ranked by pay within its category;
- ``category_yearly_trends``: postings, mean and median pay per category and year;
- ``country_benchmarks``: countries with 30+ postings ranked by median pay;
- ``remote_work_trend``: per year and work setting, postings, share and mean pay;
- ``skill_demand``: respondents per skill and their percent of respondents.

A view is a name for a lazy plan, so a query over a view is planned together
with the job behind it: filters and column choices in the SQL reach the
Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payscope.plans import postings, skills

ANALYTICAL_VIEWS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "salary_benchmarking": postings.peer_rank,
    "category_yearly_trends": postings.category_yearly_trends,
    "country_benchmarks": postings.country_benchmarks,
    "remote_work_trend": postings.work_setting_share_by_year,
    "skill_demand": skills.skill_demand,
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Create or replace the session views; returns their names."""
    for name, job in ANALYTICAL_VIEWS.items():
        job(spark, data_dir).createOrReplaceTempView(name)
    return list(ANALYTICAL_VIEWS)


def analytical_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and list each with its row count, counted through SQL."""
    names = register_views(spark, data_dir)
    return spark.sql(
        " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names)
    )
