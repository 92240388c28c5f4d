"""Posting pay by every combination of the dashboard's slicers, and what moves it from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import cube
from payscope.plans.inputs import clean_postings
from payscope.plans.postings import CLEAN_POSTINGS_CTE
from payscope.sources.storage import store

SLICERS = ["job_category", "experience_level", "company_location", "work_year"]


def pay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting measures for all 16 choices of slicers, totals included, stored so that no card scans the postings.

    The stored table ``pay_cube`` is replaced on each run.
    """
    return store(cube.pay_cube(clean_postings(spark, data_dir), SLICERS), "pay_cube")


PAY_CUBE_SQL = CLEAN_POSTINGS_CTE + """
SELECT job_category, experience_level, company_location, work_year, count(*) AS n, avg(salary_in_usd) AS mean_salary,
  quantile_cont(salary_in_usd, 0.5) AS median_salary, quantile_cont(salary_in_usd, 0.25) AS p25_salary,
  quantile_cont(salary_in_usd, 0.75) AS p75_salary, count(DISTINCT country) AS countries, count(DISTINCT job_title) AS titles,
  100.0 * count(*) FILTER (WHERE salary_is_outlier) / count(*) AS outlier_pct,
  100.0 * count(*) FILTER (WHERE work_setting = 'Remote') / count(*) AS remote_pct, count(*) < 30 AS thin
FROM (SELECT *, company_location AS country FROM postings)
GROUP BY CUBE (job_category, experience_level, company_location, work_year)
"""


def explain_pay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each year's change in mean posting pay is a change in pay, and how much a different mix of postings."""
    groups = ["job_category", "experience_level", "company_size", "company_location"]
    return cube.explain_changes(clean_postings(spark, data_dir), "work_year", groups, "salary_in_usd")


EXPLAIN_PAY_CHANGES_SQL = CLEAN_POSTINGS_CTE + """
, years AS (
  SELECT work_year, count(*) AS total, avg(salary_in_usd) AS mean, lag(work_year) OVER (ORDER BY work_year) AS previous_year
  FROM postings GROUP BY work_year
), cells AS (
  SELECT work_year, job_category || '|' || experience_level || '|' || company_size || '|' || company_location AS g,
    count(*) / any_value(total) AS s, avg(salary_in_usd) AS m
  FROM postings JOIN years USING (work_year) GROUP BY ALL
), pairs AS (
  SELECT y.work_year, a.s AS s1, a.m AS m1, b.s AS s0, b.m AS m0
  FROM years y JOIN cells a ON a.work_year = y.work_year LEFT JOIN cells b ON b.work_year = y.previous_year AND b.g = a.g
  UNION ALL
  SELECT y.work_year, NULL, NULL, b.s, b.m
  FROM years y JOIN cells b ON b.work_year = y.previous_year
  WHERE NOT EXISTS (SELECT 1 FROM cells a WHERE a.work_year = y.work_year AND a.g = b.g)
)
SELECT y.work_year, y.previous_year, p.mean AS mean_before, y.mean AS mean_after, y.mean - p.mean AS change,
  sum(CASE WHEN s0 IS NOT NULL AND s1 IS NOT NULL THEN (s0 + s1) / 2 * (m1 - m0) ELSE 0 END) AS pay_effect,
  sum(CASE WHEN s0 IS NOT NULL AND s1 IS NOT NULL THEN (s1 - s0) * (m0 + m1) / 2
           WHEN s1 IS NOT NULL THEN s1 * m1 ELSE -s0 * m0 END) AS mix_effect,
  100 * coalesce(sum(s1) FILTER (WHERE s0 IS NOT NULL), 0) AS matched_pct
FROM years y JOIN years p ON p.work_year = y.previous_year JOIN pairs ON pairs.work_year = y.work_year
GROUP BY ALL
"""
