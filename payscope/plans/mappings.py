"""Raw values that no mapping knows, and the known spellings closest to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators.spellings import closest_spellings
from payscope.plans.inputs import clean_pay_reports, clean_postings, raw
from payscope.plans.pay_reports import CLEAN_PAY_REPORTS_CTE
from payscope.plans.postings import CLEAN_POSTINGS_CTE

#: Source, attribute, the lookup that maps it, and whether a fact row needs it.
CHECKED = [
    ("postings", "company_location", "country", True),
    ("postings", "employee_residence", "country", True),
    ("postings", "job_category", "postings (job_category)", True),
    ("pay_reports", "country", "country", True),
    ("pay_reports", "title", "pay_reports (title)", True),
    ("pay_reports", "Education", "education of pay_reports", False),
    ("survey", "Country", "country", False),
    ("survey", "DevType", "survey (DevType)", False),
    ("survey", "EdLevel", "education of survey", False),
]


def known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(``scope``, ``spelling``, ``maps_to``) of every raw value that a lookup maps."""
    countries = raw(spark, data_dir, "country_resolution").filter("canonical_name is not null")
    roles, education = raw(spark, data_dir, "role_mapping"), raw(spark, data_dir, "education_mapping")
    parts = [
        countries.select(F.lit("country").alias("scope"), F.col("raw_country_string").alias("spelling"), F.col("canonical_name").alias("maps_to")),
        roles.select(F.col("source").alias("scope"), F.col("raw_value").alias("spelling"), F.col("role_family_name").alias("maps_to")),
        education.select(F.concat(F.lit("education of "), "source").alias("scope"), F.col("raw_value").alias("spelling"), F.col("education_name").alias("maps_to")),
    ]
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["scope", "spelling"])


def _gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmapped values with their ``scope``; each source is scanned once for all its attributes."""
    sources = {
        "postings": clean_postings(spark, data_dir),
        "pay_reports": clean_pay_reports(spark, data_dir),
        "survey": raw(spark, data_dir, "survey_responses"),
    }
    parts = []
    for source, df in sources.items():
        checked = [
            F.struct(F.lit(attribute).alias("attribute"), F.lit(scope).alias("scope"), F.lit(required).alias("required"), F.col(attribute).alias("raw_value"))
            for name, attribute, scope, required in CHECKED
            if name == source
        ]
        values = df.select(F.inline(F.array(*checked))).groupBy("attribute", "scope", "required", "raw_value").agg(F.count(F.lit(1)).alias("affected_rows"))
        total = df.select(F.count(F.lit(1))).scalar()
        parts.append(values.select(F.lit(source).alias("source"), "*", (F.lit(100.0) * F.col("affected_rows") / total).alias("pct")))
    found = reduce(DataFrame.unionByName, parts).filter("raw_value is not null")
    known = known_values(spark, data_dir).select("scope", F.col("spelling").alias("raw_value"))
    return found.join(known, ["scope", "raw_value"], "left_anti")


def mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw country, role and education values that no mapping knows, with the rows each affects."""
    return _gaps(spark, data_dir).select("source", "attribute", "raw_value", "affected_rows", "pct", "required")


def _gaps_sql(source: str, attribute: str, table: str, known: str, required: bool) -> str:
    return f"""
SELECT '{source}' AS source, '{attribute}' AS attribute, {attribute} AS raw_value, count(*) AS affected_rows,
  100.0 * count(*) / (SELECT count(*) FROM {table}) AS pct, {required} AS required
FROM {table} WHERE {attribute} IS NOT NULL AND {attribute} NOT IN ({known}) GROUP BY {attribute}"""


_COUNTRIES = "SELECT raw_country_string FROM country_resolution WHERE canonical_name IS NOT NULL"


def _known_sql(scope: str) -> str:
    if scope == "country":
        return _COUNTRIES
    if scope.startswith("education of "):
        return f"SELECT raw_value FROM education_mapping WHERE source = '{scope.removeprefix('education of ')}'"
    return f"SELECT raw_value FROM role_mapping WHERE source = '{scope}'"


MAPPING_GAPS_SQL = (
    CLEAN_POSTINGS_CTE
    + CLEAN_PAY_REPORTS_CTE.replace("WITH", ",", 1)
    + " UNION ALL ".join(
        _gaps_sql(source, attribute, {"postings": "postings", "pay_reports": "reports", "survey": "survey_responses"}[source], _known_sql(scope), required)
        for source, attribute, scope, required in CHECKED
    )
)


def suggest_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest known spelling for each unmapped value, for someone to confirm.

    At most one character in five may differ.  A country whose match is blocked
    (listed without a canonical name) gets no suggestion.
    """
    gaps, known = _gaps(spark, data_dir), known_values(spark, data_dir)
    blocked = raw(spark, data_dir, "country_resolution").filter("canonical_name is null")
    blocked = blocked.select(F.lit("country").alias("scope"), F.col("raw_country_string").alias("raw_value"))
    open_gaps = gaps.join(blocked, ["scope", "raw_value"], "left_anti").select("scope", F.col("raw_value").alias("value"))
    closest = closest_spellings(open_gaps, known).join(known, ["scope", "spelling"])
    closest = closest.select("scope", F.col("value").alias("raw_value"), F.col("spelling").alias("suggestion"), "distance", "maps_to")
    return gaps.join(closest, ["scope", "raw_value"], "left").select(
        "source", "attribute", "raw_value", "affected_rows", "suggestion", "distance", "maps_to"
    )


SUGGEST_MAPPINGS_SQL = (
    MAPPING_GAPS_SQL.replace("\nSELECT 'postings' AS source, 'company_location'", ", gaps AS (SELECT 'postings' AS source, 'company_location'", 1)
    + """), known AS (
  SELECT 'country' AS scope, raw_country_string AS spelling, canonical_name AS maps_to FROM country_resolution
  WHERE canonical_name IS NOT NULL
  UNION SELECT source, raw_value, role_family_name FROM role_mapping
  UNION SELECT 'education of ' || source, raw_value, education_name FROM education_mapping
), scoped AS (
  SELECT *, CASE WHEN attribute IN ('company_location', 'employee_residence', 'country', 'Country') THEN 'country'
    WHEN attribute IN ('Education', 'EdLevel') THEN 'education of ' || source ELSE source || ' (' || attribute || ')' END AS scope
  FROM gaps
), best AS (
  SELECT scope, raw_value, spelling, maps_to, levenshtein(one_byte(raw_value), one_byte(spelling)) AS d,
    row_number() OVER (PARTITION BY scope, raw_value ORDER BY levenshtein(one_byte(raw_value), one_byte(spelling)), spelling) AS r
  FROM (SELECT DISTINCT scope, raw_value FROM scoped) JOIN known USING (scope)
  WHERE NOT (scope = 'country' AND raw_value IN (SELECT raw_country_string FROM country_resolution WHERE canonical_name IS NULL))
)
SELECT source, attribute, raw_value, affected_rows, spelling AS suggestion, CAST(d AS INTEGER) AS distance, maps_to
FROM scoped LEFT JOIN (SELECT * FROM best WHERE r = 1 AND 5 * d <= length(raw_value)) USING (scope, raw_value)
"""
)
# DuckDB's distance counts bytes, so each letter outside ASCII becomes one byte first.
for _call in ("one_byte(raw_value)", "one_byte(spelling)"):
    SUGGEST_MAPPINGS_SQL = SUGGEST_MAPPINGS_SQL.replace(_call, f"regexp_replace(lower({_call[9:-1]}), '[^ -~]', '^', 'g')")
