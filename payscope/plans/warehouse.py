"""Warehouse jobs: conformed dimensions, facts, star joins, loads and integrity checks.

``conformed`` builds every dimension lazily from the raw tables; the
``build_*`` jobs return one each.  :func:`load_warehouse` stores them under a
target folder: dimensions are upserted (new members appended, existing keys
kept), facts and the bridge are truncated and reloaded, so running it twice
on the same inputs gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import skills as skill_ops
from payscope.operators import warehouse as wh
from payscope.operators.cleaning import MERIDIA_PROVINCES, split_location
from payscope.functions.columns import median, strip_ws
from payscope.plans.inputs import clean_pay_reports, clean_postings, raw
from payscope.plans.pay_reports import CLEAN_PAY_REPORTS_CTE
from payscope.plans.postings import CLEAN_POSTINGS_CTE
from payscope.operators.concurrent import side_by_side
from payscope.sources.storage import materialize, new_run_folder, read_csv_typed, read_written, store, stored_path, write_csv, write_table
from payscope.sources.tables import read_table, require_columns, REQUIRED_COLUMNS

ORDERED_TABLES = {
    "experience_level": ("dim_experience_level", "experience_level_key", "level_name"),
    "employment_type": ("dim_employment_type", "employment_type_key", "type_name"),
    "company_size": ("dim_company_size", "company_size_key", "size_code"),
    "remote_status": ("dim_remote_status", "remote_status_key", "status_name"),
    "education": ("dim_education_level", "education_key", "education_name"),
}


def source_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every year seen in the three sources (the survey is a fixed year)."""
    postings = raw(spark, data_dir, "job_postings").select(F.col("work_year").alias("year"))
    reports = raw(spark, data_dir, "pay_reports").select(wh.report_year(F.col("timestamp")).alias("year"))
    survey = spark.range(1).select(F.lit(wh.SURVEY_YEAR).alias("year"))
    return postings.unionByName(reports).unionByName(survey)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year dimension over every year of the three sources."""
    return wh.build_dim_date(source_years(spark, data_dir))


BUILD_DIM_DATE_SQL = """
WITH y AS (
  SELECT DISTINCT year FROM (
    SELECT work_year AS year FROM job_postings
    UNION ALL SELECT year(try_strptime(timestamp, '%-m/%-d/%Y %-H:%M:%S')) FROM pay_reports
    UNION ALL SELECT 2024) WHERE year IS NOT NULL
)
SELECT CAST(year AS INTEGER) AS date_key, CAST(year AS INTEGER) AS work_year,
  CAST(floor(year / 10) * 10 AS INTEGER)::VARCHAR || 's' AS decade, year = (SELECT max(year) FROM y) AS is_current_year
FROM y
"""


def raw_country_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw country spelling of the sources (stripped postings values, parsed
    pay report countries, survey countries)."""
    postings = raw(spark, data_dir, "job_postings")
    a = postings.select(strip_ws("company_location").alias("raw_value"))
    b = postings.select(strip_ws("employee_residence").alias("raw_value"))
    c = split_location(raw(spark, data_dir, "pay_reports")).select(F.col("country").alias("raw_value"))
    d = raw(spark, data_dir, "survey_responses").select(F.col("Country").alias("raw_value"))
    return a.unionByName(b).unionByName(c).unionByName(d)


def resolve_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw country spelling mapped to a canonical name, code and continent."""
    return wh.resolve_names(raw_country_values(spark, data_dir), raw(spark, data_dir, "country_resolution"))


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension: one member per canonical name, keyed in name order."""
    return wh.build_dim_country(raw(spark, data_dir, "country_resolution"))


BUILD_DIM_COUNTRY_SQL = """
WITH a AS (
  SELECT canonical_name, min(iso_alpha2) AS iso_alpha2, min(continent) AS continent
  FROM country_resolution WHERE canonical_name IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY canonical_name) AS country_key, canonical_name AS country_name, iso_alpha2,
  NULL::VARCHAR AS region, continent
FROM a
"""


def build_dim_role_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role family dimension: one member per family name, keyed in name order."""
    return wh.build_dim_role_family(raw(spark, data_dir, "role_mapping"))


BUILD_DIM_ROLE_FAMILY_SQL = """
SELECT row_number() OVER (ORDER BY role_family_name) AS role_family_key, role_family_name, min(role_category) AS role_category
FROM role_mapping GROUP BY role_family_name
"""


def build_ordered_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience level, employment type, company size, remote status and education members."""
    return wh.build_ordered_dimensions(raw(spark, data_dir, "job_postings"), raw(spark, data_dir, "education_mapping"))


def build_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company dimension with an Unknown member for reports without a company."""
    return wh.build_dim_company(raw(spark, data_dir, "pay_reports"))


BUILD_DIM_COMPANY_SQL = """
WITH n AS (SELECT DISTINCT coalesce(company, 'Unknown') AS company_name FROM pay_reports UNION SELECT 'Unknown')
SELECT row_number() OVER (ORDER BY company_name COLLATE "C") AS company_key, company_name FROM n
"""


@dataclass
class Conformed:
    """The dimensions and lookups the facts are built against."""

    dim_date: DataFrame
    dim_country: DataFrame
    countries: DataFrame
    dim_role: DataFrame
    roles: DataFrame
    ordered: DataFrame
    dim_company: DataFrame
    education_mapping: DataFrame


def conformed(spark: SparkSession, data_dir: str) -> Conformed:
    resolution = raw(spark, data_dir, "country_resolution")
    role_mapping = raw(spark, data_dir, "role_mapping")
    dim_country = wh.build_dim_country(resolution)
    dim_role = wh.build_dim_role_family(role_mapping)
    return Conformed(
        dim_date=build_dim_date(spark, data_dir),
        dim_country=dim_country,
        countries=wh.country_lookup(resolution, dim_country),
        dim_role=dim_role,
        roles=wh.role_lookup(role_mapping, dim_role),
        ordered=build_ordered_dimensions(spark, data_dir),
        dim_company=build_dim_company(spark, data_dir),
        education_mapping=raw(spark, data_dir, "education_mapping"),
    )


def fact_postings(spark: SparkSession, data_dir: str, dims: Conformed | None = None) -> wh.FactResult:
    d = dims or conformed(spark, data_dir)
    return wh.build_fact_postings(clean_postings(spark, data_dir, with_id=True), d.dim_date, d.countries, d.ordered, d.roles)


def fact_compensation(spark: SparkSession, data_dir: str, dims: Conformed | None = None) -> wh.FactResult:
    d = dims or conformed(spark, data_dir)
    return wh.build_fact_compensation(
        clean_pay_reports(spark, data_dir), d.countries, d.roles, d.dim_company, d.education_mapping, d.ordered
    )


def fact_respondents(spark: SparkSession, data_dir: str, dims: Conformed | None = None) -> DataFrame:
    d = dims or conformed(spark, data_dir)
    return wh.build_fact_respondents(
        raw(spark, data_dir, "survey_responses"), d.countries, d.roles, d.education_mapping, d.ordered
    )


def build_fact_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings fact rows whose eight keys all resolve; how many don't, per key, is stored as ``fact_postings_rejected``."""
    result = fact_postings(spark, data_dir)
    store(result.rejected, "fact_postings_rejected")
    return result.accepted


def build_fact_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compensation fact rows whose country, role and company keys resolve; how many don't, per key, is stored as ``fact_compensation_rejected``."""
    result = fact_compensation(spark, data_dir)
    store(result.rejected, "fact_compensation_rejected")
    return result.accepted


def build_fact_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One respondent fact row per survey respondent."""
    return fact_respondents(spark, data_dir)


def star_join_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings fact joined back to its dimensions, with readable labels."""
    d = conformed(spark, data_dir)
    fact = fact_postings(spark, data_dir, d).accepted
    return wh.star_join_postings(fact, d.dim_date, d.dim_country, d.ordered, d.dim_role)


def cross_source_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean pay per source and role category, one aggregate per fact, stacked."""
    d = conformed(spark, data_dir)
    cats = F.broadcast(d.dim_role.select("role_family_key", "role_category"))
    parts = [
        (fact_postings(spark, data_dir, d).accepted, "salary_usd"),
        (fact_compensation(spark, data_dir, d).accepted, "total_yearly_compensation"),
        (fact_respondents(spark, data_dir, d), "comp_usd"),
    ]
    out = None
    for fact, pay in parts:
        agg = (
            fact.filter(F.col(pay).isNotNull() & F.col("role_family_key").isNotNull())
            .join(cats, "role_family_key")
            .groupBy("source_dataset", "role_category")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(pay).cast("double")).alias("mean_pay"))
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def source_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: median pay, rows with pay and their percent of the source's rows."""
    out = None
    for source, table, column in (
        ("postings", "job_postings", "salary_in_usd"),
        ("pay_reports", "pay_reports", "totalyearlycompensation"),
        ("survey", "survey_responses", "ConvertedCompYearly"),
    ):
        df = raw(spark, data_dir, table)
        one = df.agg(
            median(column).alias("median_pay"),
            F.count(F.col(column)).alias("rows_with_pay"),
            F.count(F.lit(1)).alias("_rows"),
        ).select(
            F.lit(source).alias("source_dataset"),
            "median_pay",
            "rows_with_pay",
            F.try_divide(F.lit(100.0) * F.col("rows_with_pay"), F.col("_rows").cast("double")).alias("pct_with_pay"),
        )
        out = one if out is None else out.unionByName(one)
    return out


SOURCE_MEDIANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS source_dataset, quantile_cont({c}, 0.5) AS median_pay, count({c}) AS rows_with_pay, "
    f"100.0 * count({c}) / count(*) AS pct_with_pay FROM {t}"
    for s, t, c in (
        ("postings", "job_postings", "salary_in_usd"),
        ("pay_reports", "pay_reports", "totalyearlycompensation"),
        ("survey", "survey_responses", "ConvertedCompYearly"),
    )
)


def side_by_side_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pay per canonical country, one column per source (null when absent)."""
    resolution = raw(spark, data_dir, "country_resolution").filter(F.col("canonical_name").isNotNull())
    lookup = F.broadcast(resolution.select(F.col("raw_country_string").alias("_raw"), F.col("canonical_name").alias("country_name")))
    postings = raw(spark, data_dir, "job_postings").select(strip_ws("company_location").alias("_raw"), F.col("salary_in_usd").alias("_pay"))
    reports = split_location(raw(spark, data_dir, "pay_reports")).select(F.col("country").alias("_raw"), F.col("totalyearlycompensation").alias("_pay"))
    survey = raw(spark, data_dir, "survey_responses").select(F.col("Country").alias("_raw"), F.col("ConvertedCompYearly").alias("_pay"))

    def per_country(df: DataFrame, name: str) -> DataFrame:
        return df.join(lookup, "_raw").groupBy("country_name").agg(median("_pay").alias(name))

    return (
        per_country(postings, "postings_median")
        .join(per_country(reports, "pay_reports_median"), "country_name", "full_outer")
        .join(per_country(survey, "survey_median"), "country_name", "full_outer")
        .select("country_name", "postings_median", "pay_reports_median", "survey_median")
    )


# ---------------------------------------------------------------- loading


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


@dataclass
class LoadReport:
    """Row counts, inserted dimension members and rejected fact rows of one load."""

    tables: dict[str, str] = field(default_factory=dict)
    inserted: dict[str, int] = field(default_factory=dict)
    rejected: list[DataFrame] = field(default_factory=list)


def _ordered_table(ordered: DataFrame, dimension: str) -> DataFrame:
    name, key, label = ORDERED_TABLES[dimension]
    rows = ordered.filter(F.col("dimension") == dimension)
    cols = [F.col("member_key").alias(key), F.col("member_name").alias(label)]
    if dimension == "company_size":
        cols.append(F.col("member_label").alias("size_label"))
    if dimension in ("experience_level", "company_size", "education"):
        cols.append(F.col("sort_order"))
    return rows.select(*cols)


def _ordered_long(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for dimension, (name, key, label) in ORDERED_TABLES.items():
        one = tables[name].select(
            F.lit(dimension).alias("dimension"), F.col(key).alias("member_key"), F.col(label).alias("member_name")
        )
        out = one if out is None else out.unionByName(one)
    return out


def load_warehouse(spark: SparkSession, data_dir: str, target: str) -> LoadReport:
    """Check inputs, upsert the ten dimensions, reload the three facts and the bridge."""
    for table, cols in REQUIRED_COLUMNS.items():
        require_columns(read_table(spark, data_dir, table), cols, table)
    report = LoadReport()
    d = conformed(spark, data_dir)
    survey = raw(spark, data_dir, "survey_responses")
    incoming = {
        "dim_date": (d.dim_date, ["date_key"], "date_key"),
        "dim_country": (d.dim_country, ["country_name"], "country_key"),
        "dim_role_family": (d.dim_role, ["role_family_name"], "role_family_key"),
        "dim_company": (d.dim_company, ["company_name"], "company_key"),
        "dim_skill": (skill_ops.build_skill_dimension(survey), ["skill_name", "skill_category"], "skill_key"),
    }
    for dimension, (name, key, label) in ORDERED_TABLES.items():
        incoming[name] = (_ordered_table(d.ordered, dimension), [label], key)

    def upsert(name: str) -> tuple[DataFrame, int]:
        df, natural, key = incoming[name]
        path = f"{target}/{name}"
        existing = _read_if_present(spark, path)
        before = existing.count() if existing is not None else 0
        new, merged = wh.upsert_dimension(existing, df, natural, key)
        if name == "dim_date" and existing is not None:
            # A new year can take the current-year flag from a stored one.
            write_table(materialize(wh.build_dim_date(merged.select(F.col("work_year").alias("year"))), name), path)
        else:
            write_table(new, path, mode="append")
        written = spark.read.parquet(path)
        return written, written.count() - before

    # Each dimension reads and writes only its own folder, so the upserts run
    # side by side; the facts below need all of them.
    stored: dict[str, DataFrame] = {}
    for name, (written, inserted) in zip(incoming, side_by_side(upsert, list(incoming))):
        stored[name] = written
        report.tables[name] = f"{target}/{name}"
        report.inserted[name] = inserted

    resolution = raw(spark, data_dir, "country_resolution")
    role_mapping = raw(spark, data_dir, "role_mapping")
    ordered = _ordered_long(stored)
    dims = Conformed(
        dim_date=stored["dim_date"],
        dim_country=stored["dim_country"],
        countries=wh.country_lookup(resolution, stored["dim_country"]),
        dim_role=stored["dim_role_family"],
        roles=wh.role_lookup(role_mapping, stored["dim_role_family"]),
        ordered=ordered,
        dim_company=stored["dim_company"],
        education_mapping=d.education_mapping,
    )
    fp = fact_postings(spark, data_dir, dims)
    fc = fact_compensation(spark, data_dir, dims)
    fr = fact_respondents(spark, data_dir, dims)
    bridge = skill_ops.build_bridge(survey, stored["dim_skill"])
    loads = [
        ("fact_postings", fp.accepted),
        ("fact_compensation", fc.accepted),
        ("fact_respondents", fr),
        ("bridge_respondent_skill", bridge),
    ]
    side_by_side(lambda load: write_table(load[1], f"{target}/{load[0]}", mode="overwrite"), loads)
    for name, _df in loads:
        report.tables[name] = f"{target}/{name}"
        report.inserted[name] = 0
    write_table(fp.rejected.unionByName(fc.rejected), f"{target}/rejected_rows")
    report.rejected = [spark.read.parquet(f"{target}/rejected_rows").filter(F.col("table_name") == name) for name in ("fact_postings", "fact_compensation")]
    return report


def table_counts(spark: SparkSession, report: LoadReport) -> DataFrame:
    """Rows per stored table of a load, with inserted members and rejected rows."""
    rows = []
    rejected = {}
    for r in report.rejected:
        for t, _c, n in r.filter("column_name = 'any'").collect():
            rejected[t] = n
    for name, path in report.tables.items():
        rows.append((name, spark.read.parquet(path).count(), report.inserted.get(name, 0), rejected.get(name, 0)))
    return spark.createDataFrame(rows, "table_name string, rows bigint, inserted bigint, rejected bigint")


def load_star_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse into a fresh folder and return row counts per table."""
    target = new_run_folder(spark, "warehouse")
    return table_counts(spark, load_warehouse(spark, data_dir, target))


def rerun_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse twice into the same folder; both runs give the same row counts."""
    target = new_run_folder(spark, "warehouse")
    first = table_counts(spark, load_warehouse(spark, data_dir, target)).collect()
    second = table_counts(spark, load_warehouse(spark, data_dir, target)).collect()
    by_name = {r["table_name"]: r for r in second}
    rows = [
        (r["table_name"], r["rows"], by_name[r["table_name"]]["rows"], by_name[r["table_name"]]["inserted"])
        for r in first
    ]
    return spark.createDataFrame(rows, "table_name string, first_rows bigint, second_rows bigint, inserted_second bigint")


# What names a member of each dimension, and its key.
MEMBERS = {
    "dim_date": (["work_year"], "date_key"),
    "dim_country": (["country_name"], "country_key"),
    "dim_role_family": (["role_family_name"], "role_family_key"),
    "dim_company": (["company_name"], "company_key"),
    "dim_skill": (["skill_name", "skill_category"], "skill_key"),
} | {name: ([label], key) for name, key, label in ORDERED_TABLES.values()}


def load_delivery(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Load the tables of ``data_dir`` into the warehouse at ``target`` and tell what that changed, per table.

    ``inserted`` counts new members, ``rekeyed`` former ones that lost their key
    (always 0); both are null for facts and the bridge.  ``orphans`` counts rows
    whose key names no member.
    """
    before, counts = {}, {}
    for name in (*MEMBERS, *FACT_KEYS):
        stored = _read_if_present(spark, f"{target}/{name}")
        counts[name] = stored.count() if stored is not None else 0
        if name in MEMBERS and stored is not None:
            natural, key = MEMBERS[name]
            before[name] = materialize(stored.select(*natural, F.col(key).alias("_before")), f"{name}_before")
    report = load_warehouse(spark, data_dir, target)
    orphans = integrity_checks(spark, report.tables).filter(F.col("check") == "orphan").groupBy("table_name").agg(F.sum("violations").alias("n"))
    orphans = {row["table_name"]: row["n"] for row in orphans.collect()}  # one row per table

    def changes(name: str) -> tuple:
        stored = spark.read.parquet(report.tables[name])
        inserted = rekeyed = None
        if name in MEMBERS:
            natural, key = MEMBERS[name]
            old = before.get(name)
            if old is None:
                inserted, rekeyed = stored.count(), 0
            else:
                met = stored.withColumn("_now", F.lit(True)).join(old.withColumn("_then", F.lit(True)), natural, "full")
                kept = F.coalesce(F.col(key) == F.col("_before"), F.lit(False))
                inserted, rekeyed = met.agg(F.count_if(F.col("_then").isNull()), F.count_if(F.col("_then") & ~kept)).first()
        return name, counts[name], stored.count(), inserted, rekeyed, orphans.get(name, 0)

    rows = side_by_side(changes, list(report.tables))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, inserted bigint, rekeyed bigint, orphans bigint")


# Foreign keys of each fact: (column, dimension table, dimension key, required).
FACT_KEYS = {
    "fact_postings": [
        ("date_key", "dim_date", "date_key", True),
        ("country_key", "dim_country", "country_key", True),
        ("employee_country_key", "dim_country", "country_key", True),
        ("experience_level_key", "dim_experience_level", "experience_level_key", True),
        ("employment_type_key", "dim_employment_type", "employment_type_key", True),
        ("company_size_key", "dim_company_size", "company_size_key", True),
        ("role_family_key", "dim_role_family", "role_family_key", True),
        ("remote_status_key", "dim_remote_status", "remote_status_key", True),
    ],
    "fact_compensation": [
        ("date_key", "dim_date", "date_key", False),
        ("company_key", "dim_company", "company_key", True),
        ("country_key", "dim_country", "country_key", True),
        ("role_family_key", "dim_role_family", "role_family_key", True),
        ("education_key", "dim_education_level", "education_key", False),
    ],
    "fact_respondents": [
        ("date_key", "dim_date", "date_key", True),
        ("country_key", "dim_country", "country_key", False),
        ("role_family_key", "dim_role_family", "role_family_key", False),
        ("employment_type_key", "dim_employment_type", "employment_type_key", False),
        ("education_key", "dim_education_level", "education_key", False),
    ],
    "bridge_respondent_skill": [
        ("response_id", "fact_respondents", "response_id", True),
        ("skill_key", "dim_skill", "skill_key", True),
    ],
}

DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_country": "country_key",
    "dim_experience_level": "experience_level_key",
    "dim_employment_type": "employment_type_key",
    "dim_company_size": "company_size_key",
    "dim_remote_status": "remote_status_key",
    "dim_education_level": "education_key",
    "dim_role_family": "role_family_key",
    "dim_company": "company_key",
    "dim_skill": "skill_key",
}


def _key_violations(fact: DataFrame, name: str, keys: Sequence[tuple[str, str, str, bool]], tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of a fact whose dimension key is unknown, or null though required.

    One scan counts the rows of each (column, key); only these counts meet the dimensions.
    """
    values = F.array(*[F.struct(F.lit(column).alias("column_name"), F.col(column).cast("bigint").alias("key")) for column, *_ in keys])
    counts = fact.select(F.inline(values)).groupBy("column_name", "key").agg(F.count("*").alias("n"))
    known = reduce(DataFrame.unionByName, [tables[dim].select(F.lit(column).alias("column_name"), F.col(key).cast("bigint").alias("key")) for column, dim, key, _ in keys])
    checked = counts.join(known.distinct().withColumn("known", F.lit(True)), ["column_name", "key"], "left")
    check = F.when(F.col("key").isNull(), "null").when(F.col("known").isNull(), "orphan")
    found = checked.groupBy("column_name", check.alias("check")).agg(F.sum("n").alias("violations"))
    checks = [(name, column, kind) for column, _, _, required in keys for kind in (("orphan", "null") if required else ("orphan",))]
    asked = fact.sparkSession.createDataFrame(checks, "table_name string, column_name string, check string")
    return asked.join(found, ["column_name", "check"], "left").select("table_name", "column_name", "check", F.coalesce("violations", F.lit(0)).alias("violations"))


def integrity_checks(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Orphan foreign keys, null required keys and duplicate unique keys of stored tables."""
    read = {name: spark.read.parquet(path) for name, path in tables.items()}
    parts = []
    for fact, keys in FACT_KEYS.items():
        parts.append(_key_violations(read[fact], fact, keys, read))
    for dim, key in DIMENSION_KEYS.items():
        dup = read[dim].groupBy(key).agg(F.count(F.lit(1)).alias("c")).agg(
            F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("violations")
        )
        parts.append(dup.select(F.lit(dim).alias("table_name"), F.lit(key).alias("column_name"), F.lit("duplicate").alias("check"), "violations"))
        parts.append(read[dim].agg(F.count_if(F.col(key).isNull()).alias("violations")).select(
            F.lit(dim).alias("table_name"), F.lit(key).alias("column_name"), F.lit("null").alias("check"), "violations"
        ))
    for fact, key in (("fact_compensation", "record_id"), ("fact_respondents", "response_id")):
        dup = read[fact].groupBy(key).agg(F.count(F.lit(1)).alias("c")).agg(
            F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("violations")
        )
        parts.append(dup.select(F.lit(fact).alias("table_name"), F.lit(key).alias("column_name"), F.lit("duplicate").alias("check"), "violations"))
    pair = read["bridge_respondent_skill"].groupBy("response_id", "skill_key").agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("violations")
    )
    parts.append(pair.select(
        F.lit("bridge_respondent_skill").alias("table_name"), F.lit("response_id,skill_key").alias("column_name"),
        F.lit("duplicate").alias("check"), "violations",
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "check", F.col("violations").cast("bigint"))


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then count integrity violations across it (all 0 when correct)."""
    target = new_run_folder(spark, "warehouse")
    report = load_warehouse(spark, data_dir, target)
    return integrity_checks(spark, report.tables)


# ---------------------------------------------------------------- exports

EXPORT_COLUMNS = [
    "job_id",
    "work_year",
    "job_title",
    "job_category",
    "salary_in_usd",
    "experience_level",
    "company_location",
    "salary_is_outlier",
    "source_dataset",
]


def export_clean_postings_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the clean postings as a header CSV folder (always the same one, overwritten on rerun) and read it back."""
    df = clean_postings(spark, data_dir, with_id=True).select(*EXPORT_COLUMNS)
    out = path or stored_path(spark, "postings_csv")
    write_csv(df, out)
    return read_csv_typed(spark, out, df.schema).select(*EXPORT_COLUMNS)


# ---------------------------------------------------------------- SQL statements

_WS = r"'^\s+|\s+$'"
_PROVINCES = ", ".join(f"'{p}'" for p in MERIDIA_PROVINCES)

# Conformed dimensions and lookups in SQL (binary name order for keys).
CONFORMED_CTE = rf"""
WITH dim_country AS (
  SELECT row_number() OVER (ORDER BY canonical_name) AS country_key, canonical_name AS country_name
  FROM (SELECT DISTINCT canonical_name FROM country_resolution WHERE canonical_name IS NOT NULL)
),
countries AS (
  SELECT r.raw_country_string AS raw, d.country_key FROM country_resolution r JOIN dim_country d ON d.country_name = r.canonical_name
),
dim_role AS (
  SELECT row_number() OVER (ORDER BY role_family_name) AS role_family_key, role_family_name, min_cat AS role_category
  FROM (SELECT role_family_name, min(role_category) AS min_cat FROM role_mapping GROUP BY 1)
),
roles AS (SELECT DISTINCT m.source, m.raw_value, d.role_family_key FROM role_mapping m JOIN dim_role d USING (role_family_name)),
members AS (
  SELECT 'experience_level' AS dimension, v AS member_name, v AS member_label, o AS sort_order
  FROM (VALUES ('Entry-level', 1), ('Mid-level', 2), ('Senior', 3), ('Executive', 4)) t(v, o)
  UNION ALL SELECT 'company_size', v, l, o FROM (VALUES ('S', 'Small', 1), ('M', 'Medium', 2), ('L', 'Large', 3)) t(v, l, o)
  UNION ALL SELECT 'employment_type', v, v, NULL FROM (
    SELECT DISTINCT regexp_replace(employment_type, {_WS}, '', 'g') AS v FROM job_postings UNION SELECT 'Freelance') WHERE v IS NOT NULL
  UNION ALL SELECT 'remote_status', v, v, NULL FROM (
    SELECT DISTINCT regexp_replace(work_setting, {_WS}, '', 'g') AS v FROM job_postings) WHERE v IS NOT NULL
  UNION ALL SELECT 'education', education_name, education_name, min(sort_order) FROM education_mapping GROUP BY education_name
),
ordered AS (
  SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY sort_order NULLS LAST, member_name) AS member_key,
    member_name, member_label, CAST(sort_order AS INTEGER) AS sort_order
  FROM members
),
dim_company AS (
  SELECT row_number() OVER (ORDER BY company_name COLLATE "C") AS company_key, company_name
  FROM (SELECT DISTINCT coalesce(company, 'Unknown') AS company_name FROM pay_reports UNION SELECT 'Unknown')
),
years AS (
  SELECT DISTINCT year FROM (
    SELECT work_year AS year FROM job_postings
    UNION ALL SELECT year(try_strptime(timestamp, '%-m/%-d/%Y %-H:%M:%S')) FROM pay_reports
    UNION ALL SELECT 2024) WHERE year IS NOT NULL
)
"""

BUILD_ORDERED_DIMENSIONS_SQL = CONFORMED_CTE + "SELECT dimension, member_key, member_name, member_label, sort_order FROM ordered"

RESOLVE_COUNTRY_NAMES_SQL = rf"""
WITH raw_values AS (
  SELECT DISTINCT raw_value FROM (
    SELECT regexp_replace(company_location, {_WS}, '', 'g') AS raw_value FROM job_postings
    UNION ALL SELECT regexp_replace(employee_residence, {_WS}, '', 'g') FROM job_postings
    UNION ALL SELECT CASE WHEN len(pr) = 2 THEN (CASE WHEN pr[2] IN ({_PROVINCES}) THEN 'Meridia' ELSE pr[2] END)
                          WHEN len(pr) >= 3 THEN array_to_string(pr[3:], ', ') END
      FROM (SELECT list_transform(string_split(location, ','), lambda x: regexp_replace(x, {_WS}, '', 'g')) AS pr FROM pay_reports)
    UNION ALL SELECT Country FROM survey_responses
  ) WHERE raw_value IS NOT NULL
),
canon AS (
  SELECT canonical_name, min(iso_alpha2) AS iso_alpha2, min(continent) AS continent
  FROM country_resolution WHERE canonical_name IS NOT NULL GROUP BY 1
)
SELECT v.raw_value,
  CASE WHEN e.raw_country_string IS NOT NULL THEN e.canonical_name ELSE v.raw_value END AS canonical_name,
  CASE WHEN e.raw_country_string IS NOT NULL THEN e.iso_alpha2 WHEN c.canonical_name IS NOT NULL THEN c.iso_alpha2 END AS iso_alpha2,
  CASE WHEN e.raw_country_string IS NOT NULL THEN e.continent WHEN c.canonical_name IS NOT NULL THEN c.continent END AS continent,
  CASE WHEN e.raw_country_string IS NOT NULL AND e.canonical_name IS NULL THEN 'blocked'
       WHEN e.raw_country_string IS NOT NULL THEN 'exact'
       WHEN c.canonical_name IS NOT NULL THEN 'canonical' ELSE 'none' END AS match
FROM raw_values v
LEFT JOIN country_resolution e ON e.raw_country_string = v.raw_value
LEFT JOIN canon c ON c.canonical_name = v.raw_value
"""


def _merge_ctes(first: str, second: str) -> str:
    """Join two WITH blocks into one."""
    return first.rstrip() + ",\n" + second.strip()[len("WITH "):]



# The three facts in SQL, over the conformed dimensions.
FACTS_CTE = _merge_ctes(_merge_ctes(CONFORMED_CTE, CLEAN_POSTINGS_CTE), CLEAN_PAY_REPORTS_CTE) + """,
fact_postings AS (
  SELECT p.job_id, CAST(p.work_year AS INTEGER) AS date_key, c1.country_key, c2.country_key AS employee_country_key,
    el.member_key AS experience_level_key, et.member_key AS employment_type_key, cs.member_key AS company_size_key,
    r.role_family_key, rs.member_key AS remote_status_key, p.job_title, p.salary_in_usd AS salary_usd,
    p.salary_is_outlier, 'postings' AS source_dataset
  FROM postings p
  JOIN years y ON y.year = p.work_year
  JOIN countries c1 ON c1.raw = p.company_location
  JOIN countries c2 ON c2.raw = p.employee_residence
  JOIN ordered el ON el.dimension = 'experience_level' AND el.member_name = p.experience_level
  JOIN ordered et ON et.dimension = 'employment_type' AND et.member_name = p.employment_type
  JOIN ordered cs ON cs.dimension = 'company_size' AND cs.member_name = p.company_size
  JOIN roles r ON r.source = 'postings (job_category)' AND r.raw_value = p.job_category
  JOIN ordered rs ON rs.dimension = 'remote_status' AND rs.member_name = p.work_setting
),
edu_reports AS (
  SELECT DISTINCT m.raw_value, o.member_key AS education_key FROM education_mapping m
  JOIN ordered o ON o.dimension = 'education' AND o.member_name = m.education_name WHERE m.source = 'pay_reports'
),
edu_survey AS (
  SELECT DISTINCT m.raw_value, o.member_key AS education_key FROM education_mapping m
  JOIN ordered o ON o.dimension = 'education' AND o.member_name = m.education_name WHERE m.source = 'survey'
),
fact_compensation AS (
  SELECT r.record_id, CAST(year(try_strptime(r.timestamp, '%-m/%-d/%Y %-H:%M:%S')) AS INTEGER) AS date_key,
    dc.company_key, c.country_key, ro.role_family_key, e.education_key, r.city, r.region,
    TRY_CAST(r.total_yearly_compensation AS DECIMAL(12,2)) AS total_yearly_compensation,
    TRY_CAST(r.base_salary AS DECIMAL(12,2)) AS base_salary,
    TRY_CAST(r.stock_grant_value AS DECIMAL(12,2)) AS stock_grant_value,
    TRY_CAST(r.bonus AS DECIMAL(12,2)) AS bonus,
    TRY_CAST(r.years_of_experience AS DECIMAL(4,1)) AS years_of_experience,
    TRY_CAST(r.years_at_company AS DECIMAL(4,1)) AS years_at_company,
    CASE WHEN length(r.gender) <= 20 THEN r.gender END AS gender,
    r.total_comp_is_outlier, r.source_dataset
  FROM reports r
  JOIN countries c ON c.raw = r.country
  JOIN roles ro ON ro.source = 'pay_reports (title)' AND ro.raw_value = r.title
  JOIN dim_company dc ON dc.company_name = coalesce(r.company, 'Unknown')
  LEFT JOIN edu_reports e ON e.raw_value = r.Education
),
survey_fence AS (
  SELECT quantile_cont(ConvertedCompYearly, 0.25) AS p25, quantile_cont(ConvertedCompYearly, 0.75) AS p75
  FROM survey_responses WHERE ConvertedCompYearly IS NOT NULL AND Country IS NOT NULL
),
fact_respondents AS (
  SELECT s.ResponseId AS response_id, 2024 AS date_key, c.country_key, ro.role_family_key, et.member_key AS employment_type_key,
    e.education_key,
    CASE WHEN s.YearsCodePro = 'Less than 1 year' THEN 0.5 WHEN s.YearsCodePro = 'More than 50 years' THEN 50.0
         ELSE TRY_CAST(s.YearsCodePro AS DOUBLE) END AS years_code_pro,
    s.OrgSize AS org_size, s.Industry AS industry, s.ConvertedCompYearly AS comp_usd,
    coalesce(s.ConvertedCompYearly IS NOT NULL AND s.Country IS NOT NULL AND s.ConvertedCompYearly < 1000, false) AS below_sanity_floor,
    coalesce(s.ConvertedCompYearly IS NOT NULL AND s.Country IS NOT NULL
      AND (s.ConvertedCompYearly < f.p25 - 1.5 * (f.p75 - f.p25) OR s.ConvertedCompYearly > f.p75 + 1.5 * (f.p75 - f.p25)), false)
      AS comp_is_outlier,
    'survey' AS source_dataset
  FROM survey_responses s CROSS JOIN survey_fence f
  LEFT JOIN countries c ON c.raw = s.Country
  LEFT JOIN roles ro ON ro.source = 'survey (DevType)' AND ro.raw_value = s.DevType
  LEFT JOIN ordered et ON et.dimension = 'employment_type' AND et.member_name = CASE
    WHEN contains(s.Employment, 'Employed, full-time') THEN 'Full-time'
    WHEN contains(s.Employment, 'Employed, part-time') THEN 'Part-time'
    WHEN contains(s.Employment, 'Independent contractor, freelancer, or self-employed') THEN 'Freelance' END
  LEFT JOIN edu_survey e ON e.raw_value = s.EdLevel
)
"""

BUILD_FACT_POSTINGS_SQL = FACTS_CTE + "SELECT * FROM fact_postings"
BUILD_FACT_COMPENSATION_SQL = FACTS_CTE + "SELECT * FROM fact_compensation"
BUILD_FACT_RESPONDENTS_SQL = FACTS_CTE + "SELECT * FROM fact_respondents"

STAR_JOIN_POSTINGS_SQL = FACTS_CTE + """
SELECT f.job_id, f.date_key AS work_year, f.job_title, dr.role_family_name AS job_category,
  el.member_name AS experience_level, et.member_name AS employment_type, cs.member_name AS company_size,
  rs.member_name AS work_setting, c1.country_name AS company_location, c2.country_name AS employee_residence,
  f.salary_usd, f.salary_is_outlier
FROM fact_postings f
JOIN dim_country c1 ON c1.country_key = f.country_key
JOIN dim_country c2 ON c2.country_key = f.employee_country_key
JOIN ordered el ON el.dimension = 'experience_level' AND el.member_key = f.experience_level_key
JOIN ordered et ON et.dimension = 'employment_type' AND et.member_key = f.employment_type_key
JOIN ordered cs ON cs.dimension = 'company_size' AND cs.member_key = f.company_size_key
JOIN ordered rs ON rs.dimension = 'remote_status' AND rs.member_key = f.remote_status_key
JOIN dim_role dr ON dr.role_family_key = f.role_family_key
"""

CROSS_SOURCE_BY_ROLE_SQL = FACTS_CTE + """
, pay AS (
  SELECT source_dataset, role_family_key, CAST(salary_usd AS DOUBLE) AS pay FROM fact_postings
  UNION ALL SELECT source_dataset, role_family_key, CAST(total_yearly_compensation AS DOUBLE) FROM fact_compensation
  UNION ALL SELECT source_dataset, role_family_key, comp_usd FROM fact_respondents
)
SELECT p.source_dataset, d.role_category, count(*) AS n, avg(p.pay) AS mean_pay
FROM pay p JOIN dim_role d ON d.role_family_key = p.role_family_key
WHERE p.pay IS NOT NULL GROUP BY 1, 2
"""

SIDE_BY_SIDE_MEDIANS_SQL = CLEAN_PAY_REPORTS_CTE + rf"""
, lookup AS (SELECT raw_country_string AS raw, canonical_name AS country_name FROM country_resolution WHERE canonical_name IS NOT NULL),
p AS (
  SELECT l.country_name, quantile_cont(j.salary_in_usd, 0.5) AS m FROM job_postings j
  JOIN lookup l ON l.raw = regexp_replace(j.company_location, {_WS}, '', 'g') GROUP BY 1
),
r AS (SELECT l.country_name, quantile_cont(x.total_yearly_compensation, 0.5) AS m FROM reports x JOIN lookup l ON l.raw = x.country GROUP BY 1),
s AS (SELECT l.country_name, quantile_cont(x.ConvertedCompYearly, 0.5) AS m FROM survey_responses x JOIN lookup l ON l.raw = x.Country GROUP BY 1),
names AS (SELECT country_name FROM p UNION SELECT country_name FROM r UNION SELECT country_name FROM s)
SELECT n.country_name, p.m AS postings_median, r.m AS pay_reports_median, s.m AS survey_median
FROM names n LEFT JOIN p USING (country_name) LEFT JOIN r USING (country_name) LEFT JOIN s USING (country_name)
"""
