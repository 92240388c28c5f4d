"""Pay report analytics: cleaning, company profiles, drill-downs, bands, search, samples.

Jobs start from the raw pay reports or from the clean pay reports (parsed
location, outlier flag, snake-case pay columns).  ``*_SQL`` constants state
the same results in SQL over the raw tables for the DuckDB comparison tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import median
from payscope.operators import aggregates, ranking
from payscope.operators.cleaning import MERIDIA_PROVINCES
from payscope.plans.inputs import clean_pay_reports as clean_reports
from payscope.plans.inputs import raw
from payscope.sources.storage import store

_PROVINCE_LIST = ", ".join(f"'{p}'" for p in MERIDIA_PROVINCES)

# Clean pay reports in SQL: parsed location, outlier flag, renamed columns.
CLEAN_PAY_REPORTS_CTE = r"""
WITH report_fence AS (
  SELECT quantile_cont(totalyearlycompensation, 0.25) AS p25, quantile_cont(totalyearlycompensation, 0.75) AS p75
  FROM pay_reports
),
parts AS (
  SELECT *, list_transform(string_split(location, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS pr
  FROM pay_reports
),
reports AS (
  SELECT rowNumber AS record_id, timestamp, company, level, title,
    totalyearlycompensation AS total_yearly_compensation, location,
    yearsofexperience AS years_of_experience, yearsatcompany AS years_at_company, tag,
    basesalary AS base_salary, stockgrantvalue AS stock_grant_value, bonus, gender, otherdetails,
    cityid, dmaid, Race, Education,
    pr[1] AS city,
    CASE WHEN len(pr) = 2 AND pr[2] IN (PROVINCES) THEN pr[2] WHEN len(pr) >= 3 THEN pr[2] END AS region,
    CASE WHEN len(pr) = 2 THEN (CASE WHEN pr[2] IN (PROVINCES) THEN 'Meridia' ELSE pr[2] END)
         WHEN len(pr) >= 3 THEN array_to_string(pr[3:], ', ') END AS country,
    coalesce(totalyearlycompensation < p25 - 1.5 * (p75 - p25) OR totalyearlycompensation > p75 + 1.5 * (p75 - p25), false)
      AS total_comp_is_outlier,
    'pay_reports' AS source_dataset
  FROM parts, report_fence
)
""".replace("PROVINCES", _PROVINCE_LIST)


def clean_pay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pay reports to the clean table, stored as ``clean_pay_reports``; ``clean_pay_reports_report`` counts those without a country."""
    out = store(clean_reports(spark, data_dir), "clean_pay_reports")
    store(unresolved_country_count(out), "clean_pay_reports_report")
    return out


CLEAN_PAY_REPORTS_SQL = CLEAN_PAY_REPORTS_CTE + "SELECT * FROM reports"


def unresolved_country_count(clean: DataFrame) -> DataFrame:
    """Rows whose parsed country stayed null (single-part or missing locations)."""
    return clean.agg(F.count_if(F.col("country").isNull()).alias("rows_without_country"))


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: reports, median and mean total pay, commonest title."""
    return aggregates.group_profile(clean_reports(spark, data_dir), "company", "total_yearly_compensation", "title")


COMPANY_PROFILE_SQL = CLEAN_PAY_REPORTS_CTE + """
, t AS (
  SELECT company, title, count(*) AS c FROM reports WHERE company IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT company, title FROM (
    SELECT *, row_number() OVER (PARTITION BY company ORDER BY c DESC, title ASC) AS r FROM t) WHERE r = 1
)
SELECT r.company, count(*) AS n, quantile_cont(total_yearly_compensation, 0.5) AS median_total,
  avg(total_yearly_compensation) AS mean_total, any_value(top.title) AS top_title
FROM reports r LEFT JOIN top ON top.company = r.company
WHERE r.company IS NOT NULL GROUP BY r.company
"""


def company_drill_down(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """For the busiest company: its overall median, then medians of titles with 5+ reports.

    The busiest company is a scalar subquery (most reports, ties to the
    smaller name); one ``rollup`` over its rows gives both levels.
    """
    reports = clean_reports(spark, data_dir)
    busiest = (
        reports.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("company").asc())
        .limit(1)
        .select("company")
        .scalar()
    )
    mine = reports.filter(F.col("company") == busiest)
    agg = mine.rollup("title").agg(
        F.grouping("title").alias("_g"),
        F.count(F.lit(1)).alias("n"),
        median("total_yearly_compensation").alias("median_total"),
    )
    agg = agg.filter((F.col("_g") == 1) | ((F.col("n") >= min_n) & F.col("title").isNotNull()))
    return agg.select(
        busiest.alias("company"),
        F.when(F.col("_g") == 1, F.lit("overall")).otherwise(F.lit("title")).alias("level"),
        F.when(F.col("_g") == 0, F.col("title")).alias("title"),
        "n",
        "median_total",
    )


COMPANY_DRILL_DOWN_SQL = CLEAN_PAY_REPORTS_CTE + """
, b AS (
  SELECT company FROM reports WHERE company IS NOT NULL GROUP BY company ORDER BY count(*) DESC, company ASC LIMIT 1
), mine AS (SELECT r.* FROM reports r JOIN b ON r.company = b.company)
SELECT (SELECT company FROM b) AS company, 'overall' AS level, NULL AS title, count(*) AS n,
  quantile_cont(total_yearly_compensation, 0.5) AS median_total FROM mine
UNION ALL
SELECT (SELECT company FROM b), 'title', title, count(*), quantile_cont(total_yearly_compensation, 0.5)
FROM mine WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 5
"""

TENURE_EDGES = [-0.1, 1, 3, 6, 10, 100]
TENURE_LABELS = ["0-1", "1-3", "3-6", "6-10", "10+"]


def tenure_bucket_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median total pay per right-closed years-at-company band."""
    return aggregates.band_median(
        clean_reports(spark, data_dir),
        "years_at_company",
        TENURE_EDGES,
        TENURE_LABELS,
        "total_yearly_compensation",
        "tenure_band",
        "median_total",
    )


TENURE_BUCKET_MEDIAN_SQL = CLEAN_PAY_REPORTS_CTE + """
, b AS (
  SELECT CASE WHEN years_at_company > -0.1 AND years_at_company <= 1 THEN '0-1'
              WHEN years_at_company > 1 AND years_at_company <= 3 THEN '1-3'
              WHEN years_at_company > 3 AND years_at_company <= 6 THEN '3-6'
              WHEN years_at_company > 6 AND years_at_company <= 10 THEN '6-10'
              WHEN years_at_company > 10 AND years_at_company <= 100 THEN '10+' END AS tenure_band,
    total_yearly_compensation
  FROM reports
)
SELECT tenure_band, count(*) AS n, quantile_cont(total_yearly_compensation, 0.5) AS median_total
FROM b WHERE tenure_band IS NOT NULL GROUP BY tenure_band
"""


def equity_share_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity share of pay (100 x median stock / median total) for the 8 commonest titles."""
    return aggregates.ratio_of_medians_top(
        clean_reports(spark, data_dir),
        "title",
        "stock_grant_value",
        "total_yearly_compensation",
        8,
        ("median_stock", "median_total", "equity_pct"),
    )


EQUITY_SHARE_TOP_TITLES_SQL = CLEAN_PAY_REPORTS_CTE + """
, a AS (
  SELECT title, count(*) AS n, quantile_cont(stock_grant_value, 0.5) AS median_stock,
    quantile_cont(total_yearly_compensation, 0.5) AS median_total
  FROM reports WHERE title IS NOT NULL GROUP BY title ORDER BY n DESC, title ASC LIMIT 8
)
SELECT title, n, median_stock, median_total,
  CASE WHEN median_total <> 0 THEN 100.0 * median_stock / median_total END AS equity_pct FROM a
"""


def text_search(spark: SparkSession, data_dir: str, pattern: str = "lyn( |$)") -> DataFrame:
    """Pay reports whose company matches the pattern, case-insensitive."""
    df = raw(spark, data_dir, "pay_reports")
    return ranking.text_search(df, "company", pattern).select("rowNumber", "company", "title", "totalyearlycompensation")


TEXT_SEARCH_SQL = """
SELECT rowNumber, company, title, totalyearlycompensation FROM pay_reports
WHERE regexp_matches(company, 'lyn( |$)', 'i')
"""


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable sample of 1000 pay reports (the smallest seeded hashes of rowNumber)."""
    df = raw(spark, data_dir, "pay_reports").select("rowNumber", "company", "totalyearlycompensation")
    return ranking.sample_n(df, "rowNumber", n, seed)


def top_groups_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six best-paid companies by median total pay among those with 100+ reports."""
    out = ranking.top_groups_by_median(
        clean_reports(spark, data_dir), "company", "total_yearly_compensation", 100, 6, "median_total"
    )
    return out.select("company", "n", "median_total", F.col("position").cast("int"))


TOP_GROUPS_BY_MEDIAN_SQL = CLEAN_PAY_REPORTS_CTE + """
, a AS (
  SELECT company, count(*) AS n, quantile_cont(total_yearly_compensation, 0.5) AS median_total
  FROM reports WHERE company IS NOT NULL GROUP BY company HAVING count(*) >= 100
)
SELECT company, n, median_total,
  CAST(row_number() OVER (ORDER BY median_total DESC, company ASC) AS INTEGER) AS position
FROM a ORDER BY median_total DESC, company ASC LIMIT 6
"""
