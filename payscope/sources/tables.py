"""Declared schemas and readers for the raw source and lookup tables.

Every table is read with a declared schema (never inferred), so a renamed or
retyped column fails at read time instead of deep inside a job.  Parquet binds
columns by name, so the declared schema also acts as a projection: columns a
job does not select are pruned from the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

JOB_POSTINGS = _schema(
    ("work_year", I),
    ("job_title", S),
    ("job_category", S),
    ("salary_currency", S),
    ("salary", L),
    ("salary_in_usd", L),
    ("employee_residence", S),
    ("experience_level", S),
    ("employment_type", S),
    ("work_setting", S),
    ("company_location", S),
    ("company_size", S),
)

# The ten 0/1 columns that repeat Education and Race as dummies.
PAY_REPORT_DUMMIES = [
    "Highschool",
    "Some_College",
    "Bachelors_Degree",
    "Masters_Degree",
    "Doctorate_Degree",
    "Race_Asian",
    "Race_White",
    "Race_Two_Or_More",
    "Race_Black",
    "Race_Hispanic",
]

PAY_REPORTS = _schema(
    ("rowNumber", L),
    ("timestamp", S),
    ("company", S),
    ("level", S),
    ("title", S),
    ("totalyearlycompensation", D),
    ("location", S),
    ("yearsofexperience", D),
    ("yearsatcompany", D),
    ("tag", S),
    ("basesalary", D),
    ("stockgrantvalue", D),
    ("bonus", D),
    ("gender", S),
    ("otherdetails", S),
    ("cityid", L),
    ("dmaid", D),
    *[(name, I) for name in PAY_REPORT_DUMMIES],
    ("Race", S),
    ("Education", S),
)

SURVEY_RESPONSES = _schema(
    ("ResponseId", L),
    ("MainBranch", S),
    ("Age", S),
    ("Employment", S),
    ("RemoteWork", S),
    ("EdLevel", S),
    ("YearsCodePro", S),
    ("DevType", S),
    ("OrgSize", S),
    ("Country", S),
    ("Currency", S),
    ("CompTotal", D),
    ("LanguageHaveWorkedWith", S),
    ("DatabaseHaveWorkedWith", S),
    ("PlatformHaveWorkedWith", S),
    ("WebframeHaveWorkedWith", S),
    ("ToolsTechHaveWorkedWith", S),
    ("Industry", S),
    ("WorkExp", D),
    ("ConvertedCompYearly", D),
)

COUNTRY_RESOLUTION = _schema(
    ("raw_country_string", S),
    ("canonical_name", S),
    ("iso_alpha2", S),
    ("continent", S),
)

ROLE_MAPPING = _schema(
    ("source", S),
    ("raw_value", S),
    ("role_family_name", S),
    ("role_category", S),
)

EDUCATION_MAPPING = _schema(
    ("source", S),
    ("raw_value", S),
    ("education_name", S),
    ("sort_order", I),
)

SKILL_CATALOG = _schema(
    ("skill_key", L),
    ("skill_name", S),
    ("skill_category", S),
)

SCHEMAS: dict[str, StructType] = {
    "job_postings": JOB_POSTINGS,
    "pay_reports": PAY_REPORTS,
    "survey_responses": SURVEY_RESPONSES,
    "country_resolution": COUNTRY_RESOLUTION,
    "role_mapping": ROLE_MAPPING,
    "education_mapping": EDUCATION_MAPPING,
    "skill_catalog": SKILL_CATALOG,
}

# Columns each cleaning job cannot run without.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "job_postings": [f.name for f in JOB_POSTINGS.fields],
    "pay_reports": ["rowNumber", "timestamp", "company", "title", "totalyearlycompensation", "location"],
    "survey_responses": ["ResponseId", "Country", "ConvertedCompYearly"],
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (a Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def require_columns(df: DataFrame, columns: list[str], table: str = "input") -> DataFrame:
    """Fail fast when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {missing}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Unknown tables are read with the schema stored in the files.
    """
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if name in REQUIRED_COLUMNS:
        require_columns(df, REQUIRED_COLUMNS[name], name)
    return df


def with_file_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a dense 1..n id in file order to a freshly read Parquet table.

    The id is (row offset of the file) + (row index inside the file) + 1, where
    file offsets are running row counts over the files in path order.  Only a
    per-file count (one row per file) is aggregated and broadcast back, so no
    data row moves, and the ids do not depend on how Spark splits the files:
    a task lost and re-run reproduces the same ids.
    """
    from pyspark.sql import Window

    tagged = df.withColumn("_fp", F.col("_metadata.file_path")).withColumn(
        "_ri", F.col("_metadata.row_index")
    )
    per_file = tagged.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n"))
    # One row per input file: a global window over it is tiny.
    offsets = per_file.select(
        "_fp",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_fp").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    out = tagged.join(F.broadcast(offsets), "_fp").withColumn(
        id_col, (F.col("_off") + F.col("_ri") + 1).cast("bigint")
    )
    return out.drop("_fp", "_ri", "_off")
