"""Cleaning of the three raw sources into typed, flagged flat tables.

No cleaning step drops a row: repeated postings and resubmitted pay reports
are legitimate, outliers are flagged, and demographic fields are never
imputed.  Every output row carries its ``source_dataset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from payscope.functions.columns import ordinal, strip_ws
from payscope.operators.outliers import flag_outliers
from payscope.sources.tables import PAY_REPORT_DUMMIES

# Business orders of the ordered categories.
EXPERIENCE_ORDER = ["Entry-level", "Mid-level", "Senior", "Executive"]
COMPANY_SIZE_ORDER = ["S", "M", "L"]

# Two-letter provinces of Meridia: a two-part location ending in one of them
# is in Meridia.
MERIDIA_PROVINCES = [
    "AK", "BV", "CM", "DL", "EH", "FN", "GR", "HT", "JQ", "KW",
    "LM", "MX", "NP", "OV", "PZ", "QR", "RS", "SB", "TU", "WY",
]
MERIDIA = "Meridia"

# The survey columns the analyses use, in output order.
SURVEY_COLUMNS = [
    "ResponseId",
    "Country",
    "EdLevel",
    "YearsCodePro",
    "DevType",
    "Employment",
    "RemoteWork",
    "OrgSize",
    "Industry",
    "Currency",
    "CompTotal",
    "ConvertedCompYearly",
    "LanguageHaveWorkedWith",
    "DatabaseHaveWorkedWith",
    "PlatformHaveWorkedWith",
    "WebframeHaveWorkedWith",
    "ToolsTechHaveWorkedWith",
]

PAY_REPORT_RENAMES = {
    "totalyearlycompensation": "total_yearly_compensation",
    "basesalary": "base_salary",
    "stockgrantvalue": "stock_grant_value",
    "yearsofexperience": "years_of_experience",
    "yearsatcompany": "years_at_company",
}


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip outer white space from every string column; case is unchanged."""
    return df.select(
        *[
            strip_ws(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def clean_postings(raw: DataFrame) -> DataFrame:
    """Typed postings: stripped text, order ranks, pay outlier flag, provenance.

    ``raw`` must already carry ``job_id``.  Outlier fences are computed over
    all non-null pay of the table, repeats counted.
    """
    stripped = strip_strings(raw)
    ranked = stripped.withColumn(
        "experience_level_rank", ordinal("experience_level", EXPERIENCE_ORDER)
    ).withColumn("company_size_rank", ordinal("company_size", COMPANY_SIZE_ORDER))
    flagged = flag_outliers(ranked, "salary_in_usd", "salary_is_outlier")
    return flagged.select(
        "job_id",
        "work_year",
        "job_title",
        "job_category",
        "salary_currency",
        "salary",
        "salary_in_usd",
        "employee_residence",
        "experience_level",
        "experience_level_rank",
        "employment_type",
        "work_setting",
        "company_location",
        "company_size",
        "company_size_rank",
        "salary_is_outlier",
        F.lit("postings").alias("source_dataset"),
    )


def split_location(df: DataFrame, location: str = "location") -> DataFrame:
    """Add city, region and country parsed from a comma-packed location.

    One part: city only.  Two parts: a Meridia province code gives that
    region and Meridia, otherwise the second part is the country.  Three or
    more: the second part is the region and the rest, joined by ``", "``, the
    country (country names may contain a comma).
    """
    parts = F.transform(F.split(F.col(location), ","), lambda p: strip_ws(p))
    n = F.size(parts)
    second = F.get(parts, 1)
    provinces = F.array(*[F.lit(p) for p in MERIDIA_PROVINCES])
    is_province = F.array_contains(provinces, second)
    region = F.when(n == 2, F.when(is_province, second)).when(n >= 3, second)
    country = (
        F.when(n == 2, F.when(is_province, F.lit(MERIDIA)).otherwise(second))
        .when(n >= 3, F.array_join(F.slice(parts, 3, F.greatest(n - 2, F.lit(1))), ", "))
    )
    null_loc = F.col(location).isNull()
    return (
        df.withColumn("city", F.when(~null_loc, F.get(parts, 0)))
        .withColumn("region", F.when(~null_loc, region).cast("string"))
        .withColumn("country", F.when(~null_loc, country).cast("string"))
    )


def clean_pay_reports(raw: DataFrame) -> DataFrame:
    """Clean pay reports: parsed location, total pay outlier flag, renames, provenance."""
    located = split_location(raw.withColumn("record_id", F.col("rowNumber")))
    flagged = flag_outliers(located, "totalyearlycompensation", "total_comp_is_outlier")
    renamed = flagged.withColumnsRenamed(PAY_REPORT_RENAMES)
    return renamed.drop(*PAY_REPORT_DUMMIES).select(
        "record_id",
        "timestamp",
        "company",
        "level",
        "title",
        "total_yearly_compensation",
        "location",
        "years_of_experience",
        "years_at_company",
        "tag",
        "base_salary",
        "stock_grant_value",
        "bonus",
        "gender",
        "otherdetails",
        "cityid",
        "dmaid",
        "Race",
        "Education",
        "city",
        "region",
        "country",
        "total_comp_is_outlier",
        F.lit("pay_reports").alias("source_dataset"),
    )


def clean_survey_respondents(raw: DataFrame) -> DataFrame:
    """Every respondent, the seventeen analysed columns, values unchanged."""
    return raw.select(*SURVEY_COLUMNS, F.lit("survey").alias("source_dataset"))


def clean_survey_pay_subset(raw: DataFrame, floor: float = 1000.0) -> DataFrame:
    """Respondents with both dollar pay and a country, flagged for low pay and outliers.

    Fences are computed over the kept rows, below-floor rows included.
    """
    kept = raw.filter(F.col("ConvertedCompYearly").isNotNull() & F.col("Country").isNotNull()).select(
        *SURVEY_COLUMNS
    )
    kept = kept.withColumn("below_sanity_floor", F.col("ConvertedCompYearly") < F.lit(float(floor)))
    flagged = flag_outliers(kept, "ConvertedCompYearly", "comp_is_outlier")
    return flagged.withColumn("source_dataset", F.lit("survey"))
