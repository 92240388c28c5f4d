"""The clean inputs most jobs start from, built from the raw tables in a data folder.

These are lazy DataFrames: each job composes them into one plan, so Catalyst
prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import cleaning
from payscope.sources.tables import read_table, with_file_row_id


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def raw_postings_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postings with ``job_id`` = 1..n in file order."""
    return with_file_row_id(read_table(spark, data_dir, "job_postings"), "job_id")


def clean_postings(spark: SparkSession, data_dir: str, with_id: bool = False) -> DataFrame:
    """Clean postings; ``job_id`` (file order, one extra per-file count) only when asked for.

    Without ``with_id`` the id column is null, which Catalyst prunes away, so
    aggregate-only jobs pay for one scan of the columns they read.
    """
    if with_id:
        return cleaning.clean_postings(raw_postings_with_id(spark, data_dir))
    from pyspark.sql import functions as F

    base = read_table(spark, data_dir, "job_postings").withColumn("job_id", F.lit(None).cast("bigint"))
    return cleaning.clean_postings(base)


def clean_pay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_pay_reports(read_table(spark, data_dir, "pay_reports"))


def survey_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_survey_respondents(read_table(spark, data_dir, "survey_responses"))


def survey_pay_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_survey_pay_subset(read_table(spark, data_dir, "survey_responses"))
