"""Survey cleaning jobs: every respondent, and the subset with dollar pay and a country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import strip_ws
from payscope.operators.cleaning import SURVEY_COLUMNS
from payscope.operators.quantiles import exact_quantiles
from payscope.plans.inputs import raw, survey_pay_subset, survey_respondents
from payscope.sources.storage import new_run_folder, read_written, store, write_table

_COLS = ", ".join(SURVEY_COLUMNS)


def clean_survey_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seventeen analysed survey columns for every respondent, written as a table."""
    path = new_run_folder(spark, "survey_respondents")
    write_table(survey_respondents(spark, data_dir), path)
    return read_written(spark, path)


CLEAN_SURVEY_RESPONDENTS_SQL = f"SELECT {_COLS}, 'survey' AS source_dataset FROM survey_responses"


def clean_survey_pay_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents with dollar pay and a country, flagged for low pay and outliers, stored as ``survey_pay_subset``.

    The share of respondents kept and the number flagged for low pay are stored
    as ``survey_pay_subset_report``.
    """
    out = store(survey_pay_subset(spark, data_dir), "survey_pay_subset")
    store(pay_subset_report(out, survey_respondents(spark, data_dir)), "survey_pay_subset_report")
    return out


CLEAN_SURVEY_PAY_SUBSET_SQL = f"""
WITH paid AS (SELECT * FROM survey_responses WHERE ConvertedCompYearly IS NOT NULL AND Country IS NOT NULL),
f AS (SELECT quantile_cont(ConvertedCompYearly, 0.25) AS p25, quantile_cont(ConvertedCompYearly, 0.75) AS p75 FROM paid)
SELECT {_COLS}, ConvertedCompYearly < 1000 AS below_sanity_floor,
  coalesce(ConvertedCompYearly < p25 - 1.5 * (p75 - p25) OR ConvertedCompYearly > p75 + 1.5 * (p75 - p25), false)
    AS comp_is_outlier,
  'survey' AS source_dataset
FROM paid, f
"""


def survey_pay_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar pay of every respondent, converted from local currency where only that was reported.

    A currency's rate is the median of what respondents who gave both imply.
    Reported dollar pay never changes.
    """
    first = F.substring(strip_ws("Currency"), 1, 3)
    rows = raw(spark, data_dir, "survey_responses").select(
        "ResponseId", F.when(first.rlike("^[A-Z]{3}$"), first).alias("currency_code"), "CompTotal", "ConvertedCompYearly"
    )
    both = rows.filter("currency_code is not null and CompTotal > 0 and ConvertedCompYearly > 0")
    rates = exact_quantiles(both, F.col("ConvertedCompYearly") / F.col("CompTotal"), {"rate": 0.5}, ["currency_code"])
    converted = F.col("CompTotal") * F.col("rate")
    source = F.when(F.col("ConvertedCompYearly").isNotNull(), "reported").when(converted.isNotNull(), "converted").otherwise("none")
    return rows.join(rates, "currency_code", "left").select(
        "ResponseId", "currency_code", "rate", F.coalesce("ConvertedCompYearly", converted).alias("pay_usd"), source.alias("pay_source")
    )


SURVEY_PAY_IN_DOLLARS_SQL = r"""
WITH r AS (
  SELECT *, nullif(regexp_extract(Currency, '^\s*([A-Z]{3})', 1), '') AS currency_code FROM survey_responses
), rates AS (
  SELECT currency_code, quantile_cont(ConvertedCompYearly / CompTotal, 0.5) AS rate FROM r
  WHERE currency_code IS NOT NULL AND CompTotal > 0 AND ConvertedCompYearly > 0 GROUP BY 1
)
SELECT ResponseId, currency_code, rate, coalesce(ConvertedCompYearly, CompTotal * rate) AS pay_usd,
  CASE WHEN ConvertedCompYearly IS NOT NULL THEN 'reported' WHEN CompTotal * rate IS NOT NULL THEN 'converted' ELSE 'none' END AS pay_source
FROM r LEFT JOIN rates USING (currency_code)
"""


def pay_subset_report(subset: DataFrame, respondents: DataFrame) -> DataFrame:
    """Kept share of respondents and the below-floor count of a pay subset."""
    total = respondents.select(F.count(F.lit(1))).scalar()
    return subset.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("below_sanity_floor")).alias("below_floor"),
    ).withColumn("kept_pct", F.lit(100.0) * F.col("kept") / total)
