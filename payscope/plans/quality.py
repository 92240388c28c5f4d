"""Profiling and data-quality jobs over the raw sources and their cleaned forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import quality
from payscope.functions.columns import strip_ws
from payscope.operators.cleaning import PAY_REPORT_RENAMES, split_location
from payscope.plans.inputs import clean_pay_reports, clean_postings, raw
from payscope.plans.pay_reports import CLEAN_PAY_REPORTS_CTE
from payscope.sources.tables import JOB_POSTINGS, PAY_REPORTS, SURVEY_RESPONSES

# The pay column of each raw source.
PAY_COLUMN = {
    "job_postings": "salary_in_usd",
    "pay_reports": "totalyearlycompensation",
    "survey_responses": "ConvertedCompYearly",
}


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent for every column of the raw pay reports."""
    return quality.null_report(raw(spark, data_dir, "pay_reports"))


NULL_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count, "
    f"round(100.0 * count(*) FILTER (WHERE \"{f.name}\" IS NULL) / count(*), 2) AS null_pct FROM pay_reports"
    for f in PAY_REPORTS.fields
)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw postings repeat an earlier identical row."""
    return quality.duplicate_report(raw(spark, data_dir, "job_postings"))


DUPLICATE_REPORT_SQL = """
SELECT count(*) AS total, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_postings)) AS duplicates,
  100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_postings))) / count(*) AS dup_pct
FROM job_postings
"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per raw source."""
    out = None
    for table, value in PAY_COLUMN.items():
        one = quality.profile(raw(spark, data_dir, table), table, value)
        out = one if out is None else out.unionByName(one)
    return out


def _profile_sql() -> str:
    parts = []
    for table, schema in (("job_postings", JOB_POSTINGS), ("pay_reports", PAY_REPORTS), ("survey_responses", SURVEY_RESPONSES)):
        cols = [f.name for f in schema.fields]
        missing = " + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in cols)
        parts.append(
            f"""SELECT '{table}' AS table_name, count(*) AS rows, {len(cols)} AS columns, {missing} AS missing_cells,
  100.0 * ({missing}) / (count(*) * {len(cols)}) AS missing_pct,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicates,
  100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))) / count(*) AS dup_pct,
  quantile_cont({PAY_COLUMN[table]}, 0.5) AS median_pay
FROM {table}"""
        )
    return "\nUNION ALL\n".join(parts)


DATASET_PROFILE_SQL = _profile_sql()


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values per column of the raw survey."""
    return quality.column_cardinality(raw(spark, data_dir, "survey_responses"))


COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(DISTINCT \"{f.name}\") AS distinct_values FROM survey_responses"
    for f in SURVEY_RESPONSES.fields
)


def dedup_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each job category's share would move if exact duplicate rows were dropped."""
    return quality.dedup_share_shift(raw(spark, data_dir, "job_postings"), "job_category")


DEDUP_SHARE_SHIFT_SQL = """
WITH w AS (SELECT job_category, count(*) AS c FROM job_postings GROUP BY 1),
d AS (SELECT job_category, count(*) AS c FROM (SELECT DISTINCT * FROM job_postings) GROUP BY 1),
s AS (
  SELECT w.job_category, w.c / (SELECT sum(c) FROM w) AS share_with, d.c / (SELECT sum(c) FROM d) AS share_without
  FROM w JOIN d ON w.job_category IS NOT DISTINCT FROM d.job_category
)
SELECT *, abs(share_with - share_without) AS abs_shift, max(abs(share_with - share_without)) OVER () AS max_shift FROM s
"""


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier fences at 1.5 IQR for each source's pay column."""
    out = None
    for table, value in PAY_COLUMN.items():
        one = quality.fence_report(raw(spark, data_dir, table), table, value)
        out = one if out is None else out.unionByName(one)
    return out


IQR_FENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, p25, p75, p25 - 1.5 * (p75 - p25) AS lower,
  p75 + 1.5 * (p75 - p25) AS upper,
  (SELECT count(*) FROM {t} WHERE {c} < p25 - 1.5 * (p75 - p25) OR {c} > p75 + 1.5 * (p75 - p25)) AS outliers
FROM (SELECT quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.75) AS p75 FROM {t})"""
    for t, c in PAY_COLUMN.items()
)

SURVEY_YEAR = 2024


def report_year(timestamp: str = "timestamp"):
    """Year of a pay report's 'M/D/YYYY H:MM:SS' timestamp; null when unparsable."""
    return F.year(F.try_to_timestamp(F.col(timestamp), F.lit("M/d/yyyy H:mm:ss")))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year of each candidate pay source, year span and whether it has titles."""
    postings = raw(spark, data_dir, "job_postings")
    reports = raw(spark, data_dir, "pay_reports")
    survey = raw(spark, data_dir, "survey_responses")
    return (
        quality.rows_per_year(postings, "job_postings", F.col("work_year"), "job_title" in postings.columns)
        .unionByName(quality.rows_per_year(reports, "pay_reports", report_year(), "title" in reports.columns))
        .unionByName(quality.rows_per_year(survey, "survey_responses", F.lit(SURVEY_YEAR), "DevType" in survey.columns))
    )


COMPARE_SOURCES_SQL = """
WITH y AS (
  SELECT 'job_postings' AS table_name, work_year AS year FROM job_postings
  UNION ALL
  SELECT 'pay_reports', year(try_strptime(timestamp, '%-m/%-d/%Y %-H:%M:%S')) FROM pay_reports
  UNION ALL
  SELECT 'survey_responses', 2024 FROM survey_responses
), g AS (SELECT table_name, year, count(*) AS rows FROM y GROUP BY 1, 2)
SELECT table_name, CAST(year AS INTEGER) AS year, rows,
  CAST(min(year) OVER (PARTITION BY table_name) AS INTEGER) AS min_year,
  CAST(max(year) OVER (PARTITION BY table_name) AS INTEGER) AS max_year, true AS has_title
FROM g
"""


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of postings and pay reports on (country, title), as pairs and matched rows."""
    postings = raw(spark, data_dir, "job_postings").select(
        strip_ws("company_location").alias("country"), strip_ws("job_title").alias("title")
    )
    reports = split_location(raw(spark, data_dir, "pay_reports")).select("country", "title")
    return quality.key_overlap(postings, reports, ["country", "title"])


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey education labels missing from the education mapping, with coverage percent."""
    survey = raw(spark, data_dir, "survey_responses")
    allowed = raw(spark, data_dir, "education_mapping").filter(F.col("source") == "survey")
    return quality.domain_violations(survey, "EdLevel", allowed, "raw_value")


DOMAIN_VIOLATIONS_SQL = """
WITH v AS (SELECT EdLevel AS value, count(*) AS rows FROM survey_responses WHERE EdLevel IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT raw_value FROM education_mapping WHERE source = 'survey')
SELECT value, rows,
  100.0 * (SELECT coalesce(sum(rows), 0) FROM v WHERE value IN (SELECT raw_value FROM a)) / (SELECT sum(rows) FROM v)
    AS coverage_pct
FROM v WHERE value NOT IN (SELECT raw_value FROM a)
"""


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw pay reports with their cleaned version, aligned by report id.

    Columns are matched through the cleaning's renames; every column the two
    versions share is compared, nulls equal to nulls.
    """
    before = raw(spark, data_dir, "pay_reports")
    after = clean_pay_reports(spark, data_dir)
    mapping = {}
    for c in before.columns:
        target = PAY_REPORT_RENAMES.get(c, c)
        if target in after.columns and c != "rowNumber":
            mapping[c] = target
    return quality.table_diff(before, after, "rowNumber", "record_id", mapping)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, out and flagged by the postings cleaning, and columns added or dropped."""
    before = raw(spark, data_dir, "job_postings")
    after = clean_postings(spark, data_dir)
    return quality.cleaning_summary(before, after, "salary_is_outlier")


SOURCE_OVERLAP_SQL = CLEAN_PAY_REPORTS_CTE + r"""
, p AS (
  SELECT regexp_replace(company_location, '^\s+|\s+$', '', 'g') AS country, regexp_replace(job_title, '^\s+|\s+$', '', 'g') AS title
  FROM job_postings
),
pk AS (SELECT country, title, count(*) AS na FROM p WHERE country IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT country, title, count(*) AS nb FROM reports WHERE country IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2),
m AS (SELECT coalesce(sum(na * nb), 0) AS pairs, coalesce(sum(na), 0) AS matched_rows FROM pk JOIN rk USING (country, title))
SELECT CAST(pairs AS BIGINT) AS pairs, 100.0 * pairs / (SELECT count(*) FROM job_postings) AS pairs_pct,
  CAST(matched_rows AS BIGINT) AS matched_rows, 100.0 * matched_rows / (SELECT count(*) FROM job_postings) AS matched_pct
FROM m
"""
