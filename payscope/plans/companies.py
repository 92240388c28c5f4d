"""Employers and cities in the pay reports: one name per employer, search reports, rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.columns import median, strip_ws
from payscope.plans.inputs import clean_pay_reports, raw
from payscope.plans.pay_reports import CLEAN_PAY_REPORTS_CTE
from payscope.sources.storage import store


def tidy(name: str | Column) -> Column:
    """Without outer white space, and with one space for each inner run of it."""
    return F.regexp_replace(strip_ws(name), r"[ \t\n\r\f\x0B]+", " ")


def conform_names(df: DataFrame, name: str, value: str) -> DataFrame:
    """Each spelling of ``name`` with the employer it stands for, and both their counts and the employer's median.

    Spellings that are equal once tidied and in lower case stand for one
    employer, called by its commonest tidied spelling (ties: the smallest).
    Every step is an aggregate over spellings; null names are left out.
    """
    named = df.filter(F.col(name).isNotNull()).withColumn("_key", F.lower(tidy(name)))
    spellings = named.groupBy("_key", name).agg(F.count(F.lit(1)).alias("reports"))
    tidied = spellings.groupBy("_key", tidy(name).alias("_tidy")).agg(F.sum("reports").alias("_n"))
    chosen = tidied.groupBy("_key").agg(F.min(F.struct((-F.col("_n")).alias("order"), "_tidy"))["_tidy"].alias("employer"))
    totals = named.groupBy("_key").agg(F.count(F.lit(1)).alias("employer_reports"), median(value).alias("employer_median"))
    return spellings.join(chosen.join(totals, "_key"), "_key").select(name, "employer", "reports", "employer_reports", "employer_median")


def conform_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a company with its employer, so that an employer's figures cover all its reports."""
    return conform_names(raw(spark, data_dir, "pay_reports"), "company", "totalyearlycompensation")


CONFORM_COMPANY_NAMES_SQL = r"""
WITH named AS (
  SELECT company, totalyearlycompensation AS pay,
    regexp_replace(regexp_replace(company, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS tidy
  FROM pay_reports WHERE company IS NOT NULL
), tidied AS (
  SELECT lower(tidy) AS k, tidy, row_number() OVER (PARTITION BY lower(tidy) ORDER BY count(*) DESC, tidy) AS r
  FROM named GROUP BY tidy
), totals AS (
  SELECT lower(tidy) AS k, count(*) AS employer_reports, quantile_cont(pay, 0.5) AS employer_median FROM named GROUP BY 1
)
SELECT n.company, t.tidy AS employer, count(*) AS reports, any_value(employer_reports) AS employer_reports,
  any_value(employer_median) AS employer_median
FROM named n JOIN tidied t ON t.k = lower(n.tidy) AND t.r = 1 JOIN totals s ON s.k = t.k
GROUP BY n.company, t.tidy
"""


def _profile(df: DataFrame, by: list[str]) -> DataFrame:
    """Reports, median and mean pay, base pay, experience and commonest title per group."""
    measures = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        median("total_yearly_compensation").alias("median_total"),
        F.avg("total_yearly_compensation").alias("mean_total"),
        median("base_salary").alias("median_base"),
        median("years_of_experience").alias("median_years"),
    )
    titles = df.groupBy(*by, F.col("title").alias("_title")).agg(F.count("title").alias("_n"))
    commonest = titles.groupBy(*by).agg(F.min(F.struct((-F.col("_n")).alias("order"), "_title"))["_title"].alias("top_title"))
    return measures.join(commonest, by)


def company_search_profile(spark: SparkSession, data_dir: str, search: str = "er", min_company: int = 100, min_title: int = 5) -> DataFrame:
    """Companies whose name contains ``search`` in any case, each profiled, and the best-paid one by job title.

    The individual reports of that one are stored as ``company_search_reports``,
    replaced on each run.
    """
    reports = clean_pay_reports(spark, data_dir)
    found = reports.filter(F.lower("company").contains(search.lower()))
    matches = _profile(found, ["company"]).filter(F.col("n") >= min_company)
    best = matches.orderBy(F.desc("median_total"), "company").limit(1).first()
    name = F.lit(best and best["company"]).cast("string")
    own = found.filter(F.col("company") == name)
    store(own, "company_search_reports")
    titles = _profile(own, ["company", "title"]).filter((F.col("n") >= min_title) & F.col("title").isNotNull())
    sections = [
        ("match", matches.withColumn("title", F.lit(None).cast("string"))),
        ("chosen", matches.filter(F.col("company") == name).withColumn("title", F.lit(None).cast("string"))),
        ("title", titles),
    ]
    columns = ["company", "title", "n", "median_total", "mean_total", "median_base", "median_years", "top_title"]
    match, chosen, by_title = (df.select(F.lit(section).alias("section"), *columns) for section, df in sections)
    return match.unionByName(chosen).unionByName(by_title)


COMPANY_SEARCH_PROFILE_SQL = CLEAN_PAY_REPORTS_CTE + """
, found AS (SELECT * FROM reports WHERE contains(lower(company), 'er')),
ranked AS (SELECT company, row_number() OVER (ORDER BY quantile_cont(total_yearly_compensation, 0.5) DESC, company) AS r
  FROM found GROUP BY company HAVING count(*) >= 100),
titles AS (SELECT company, title, count(*) AS c FROM found GROUP BY 1, 2),
sections AS (
  SELECT 'match' AS section, f.*, NULL::VARCHAR AS t FROM found f JOIN ranked USING (company)
  UNION ALL SELECT 'chosen', f.*, NULL FROM found f JOIN ranked USING (company) WHERE r = 1
  UNION ALL SELECT 'title', f.*, f.title FROM found f JOIN ranked USING (company) JOIN titles t ON t.company = f.company AND t.title = f.title
  WHERE r = 1 AND c >= 5
)
SELECT section, s.company, s.t AS title, count(*) AS n, quantile_cont(total_yearly_compensation, 0.5) AS median_total,
  avg(total_yearly_compensation) AS mean_total, quantile_cont(base_salary, 0.5) AS median_base,
  quantile_cont(years_of_experience, 0.5) AS median_years,
  coalesce(s.t, (SELECT title FROM titles x WHERE x.company = s.company ORDER BY c DESC, title LIMIT 1)) AS top_title
FROM sections s GROUP BY section, s.company, s.t
"""


def best_paid_cities(spark: SparkSession, data_dir: str, min_reports: int = 100) -> DataFrame:
    """Cities with enough pay reports, ranked by median pay and by number of reports."""
    reports = clean_pay_reports(spark, data_dir).filter(F.col("city").isNotNull())
    cities = reports.groupBy("city").agg(F.count(F.lit(1)).alias("n"), median("total_yearly_compensation").alias("median_total"))
    # Ranks run over cities, not reports.
    return cities.filter(F.col("n") >= min_reports).select(
        "city",
        "n",
        "median_total",
        F.rank().over(Window.orderBy(F.desc("median_total"))).alias("pay_rank"),
        F.rank().over(Window.orderBy(F.desc("n"))).alias("volume_rank"),
    )


BEST_PAID_CITIES_SQL = CLEAN_PAY_REPORTS_CTE + """
, cities AS (
  SELECT city, count(*) AS n, quantile_cont(total_yearly_compensation, 0.5) AS median_total
  FROM reports WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 100
)
SELECT *, CAST(rank() OVER (ORDER BY median_total DESC) AS INTEGER) AS pay_rank,
  CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS volume_rank
FROM cities
"""
