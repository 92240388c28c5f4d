"""Dimensional warehouse building: conformed dimensions, key resolution, facts.

Dimensions derived from the fixed mapping tables (countries, role families,
ordered labels) are small by construction and are broadcast into the fact
joins.  The company dimension grows with the data, so its keys are assigned
with the distributed :func:`~payscope.operators.keys.dense_key` and its join
is left to the adaptive planner, which broadcasts it only when the measured
size allows.

Facts swap labels for keys.  A required key that does not resolve rejects
the row; rejected rows are counted per key column, never silently dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import null_if_longer, parse_years, pick_by_priority, strip_ws
from payscope.operators.cleaning import COMPANY_SIZE_ORDER, EXPERIENCE_ORDER
from payscope.operators.keys import dense_key
from payscope.operators.outliers import fences, outside

# Role mapping sources of each population.
ROLE_SOURCE_POSTINGS = "postings (job_category)"
ROLE_SOURCE_PAY_REPORTS = "pay_reports (title)"
ROLE_SOURCE_SURVEY = "survey (DevType)"

# Display labels of the company size codes.
COMPANY_SIZE_LABELS = {"S": "Small", "M": "Medium", "L": "Large"}

# Employment answers of the survey, in priority order, and the type each gives.
EMPLOYMENT_RULES = [
    ("Employed, full-time", "Full-time"),
    ("Employed, part-time", "Part-time"),
    ("Independent contractor, freelancer, or self-employed", "Freelance"),
]

SURVEY_YEAR = 2024
UNKNOWN_COMPANY = "Unknown"


def _ordered_key(df: DataFrame, order: Sequence[Column | str], key: str) -> DataFrame:
    """1..n keys over a dimension bounded by a lookup table (a small window)."""
    return df.withColumn(key, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def report_year(timestamp: Column) -> Column:
    """Year of an 'M/D/YYYY H:MM:SS' timestamp; null when unparsable."""
    return F.year(F.try_to_timestamp(timestamp, F.lit("M/d/yyyy H:mm:ss")))


def build_dim_date(years: DataFrame) -> DataFrame:
    """One row per distinct year: decade label and a flag on the largest year."""
    distinct = years.select(F.col("year").cast("int").alias("year")).filter(F.col("year").isNotNull()).distinct()
    latest = distinct.agg(F.max("year")).scalar()
    return distinct.select(
        F.col("year").alias("date_key"),
        F.col("year").alias("work_year"),
        F.concat((F.floor(F.col("year") / 10) * 10).cast("int").cast("string"), F.lit("s")).alias("decade"),
        (F.col("year") == latest).alias("is_current_year"),
    )


def canonical_attributes(resolution: DataFrame) -> DataFrame:
    """Per canonical name: the smallest non-null code and continent among its rows."""
    return (
        resolution.filter(F.col("canonical_name").isNotNull())
        .groupBy("canonical_name")
        .agg(F.min("iso_alpha2").alias("iso_alpha2"), F.min("continent").alias("continent"))
    )


def resolve_names(raw_values: DataFrame, resolution: DataFrame) -> DataFrame:
    """Raw spelling to canonical name, code and continent, and how it matched.

    An exact raw-string row wins ('exact', or 'blocked' when its canonical
    name is null); else a raw value equal to a canonical name takes that
    name's attributes ('canonical'); else it keeps its own text ('none').
    """
    vals = raw_values.select(F.col("raw_value")).filter(F.col("raw_value").isNotNull()).distinct()
    exact = F.broadcast(
        resolution.select(
            F.col("raw_country_string").alias("raw_value"),
            F.col("canonical_name").alias("_e_name"),
            F.col("iso_alpha2").alias("_e_iso"),
            F.col("continent").alias("_e_cont"),
            F.lit(True).alias("_e_hit"),
        )
    )
    canon = F.broadcast(
        canonical_attributes(resolution).select(
            F.col("canonical_name").alias("raw_value"),
            F.col("iso_alpha2").alias("_c_iso"),
            F.col("continent").alias("_c_cont"),
            F.lit(True).alias("_c_hit"),
        )
    )
    j = vals.join(exact, "raw_value", "left").join(canon, "raw_value", "left")
    hit_e = F.coalesce(F.col("_e_hit"), F.lit(False))
    hit_c = F.coalesce(F.col("_c_hit"), F.lit(False))
    match = (
        F.when(hit_e & F.col("_e_name").isNull(), F.lit("blocked"))
        .when(hit_e, F.lit("exact"))
        .when(hit_c, F.lit("canonical"))
        .otherwise(F.lit("none"))
    )
    return j.select(
        "raw_value",
        F.when(hit_e, F.col("_e_name")).when(hit_c, F.col("raw_value")).otherwise(F.col("raw_value")).alias("canonical_name"),
        F.when(hit_e, F.col("_e_iso")).when(hit_c, F.col("_c_iso")).alias("iso_alpha2"),
        F.when(hit_e, F.col("_e_cont")).when(hit_c, F.col("_c_cont")).alias("continent"),
        match.alias("match"),
    )


def build_dim_country(resolution: DataFrame) -> DataFrame:
    """One member per canonical name, keyed 1..n in name order (region left null)."""
    attrs = canonical_attributes(resolution)
    keyed = _ordered_key(attrs, [F.col("canonical_name")], "country_key")
    return keyed.select(
        "country_key",
        F.col("canonical_name").alias("country_name"),
        "iso_alpha2",
        F.lit(None).cast("string").alias("region"),
        "continent",
    )


def country_lookup(resolution: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Raw spelling to country key; blocked spellings have no key."""
    return resolution.filter(F.col("canonical_name").isNotNull()).join(
        dim_country.select(F.col("country_name").alias("canonical_name"), "country_key"), "canonical_name"
    ).select(F.col("raw_country_string").alias("raw"), "country_key")


def build_dim_role_family(role_mapping: DataFrame) -> DataFrame:
    """One member per role family name, its smallest category, keyed in name order."""
    fam = role_mapping.groupBy("role_family_name").agg(F.min("role_category").alias("role_category"))
    return _ordered_key(fam, [F.col("role_family_name")], "role_family_key").select(
        "role_family_key", "role_family_name", "role_category"
    )


def role_lookup(role_mapping: DataFrame, dim_role: DataFrame) -> DataFrame:
    """(source, raw value) to role family key."""
    return (
        role_mapping.select("source", "raw_value", "role_family_name")
        .distinct()
        .join(dim_role.select("role_family_name", "role_family_key"), "role_family_name")
        .select("source", "raw_value", "role_family_key")
    )


def build_ordered_dimensions(postings: DataFrame, education_mapping: DataFrame) -> DataFrame:
    """Experience level, company size, employment type, remote status and education
    members as one long table (dimension, member_key, member_name, member_label, sort_order)."""
    spark = postings.sparkSession
    fixed_rows = [("experience_level", v, v, i + 1) for i, v in enumerate(EXPERIENCE_ORDER)] + [
        ("company_size", v, COMPANY_SIZE_LABELS[v], i + 1) for i, v in enumerate(COMPANY_SIZE_ORDER)
    ]
    fixed = spark.createDataFrame(fixed_rows, "dimension string, member_name string, member_label string, sort_order int")
    employment = (
        postings.select(strip_ws("employment_type").alias("member_name"))
        .unionByName(spark.createDataFrame([("Freelance",)], "member_name string"))
        .filter(F.col("member_name").isNotNull())
        .distinct()
        .select(F.lit("employment_type").alias("dimension"), "member_name", F.col("member_name").alias("member_label"), F.lit(None).cast("int").alias("sort_order"))
    )
    remote = (
        postings.select(strip_ws("work_setting").alias("member_name"))
        .filter(F.col("member_name").isNotNull())
        .distinct()
        .select(F.lit("remote_status").alias("dimension"), "member_name", F.col("member_name").alias("member_label"), F.lit(None).cast("int").alias("sort_order"))
    )
    education = education_mapping.groupBy("education_name").agg(F.min("sort_order").alias("sort_order")).select(
        F.lit("education").alias("dimension"),
        F.col("education_name").alias("member_name"),
        F.col("education_name").alias("member_label"),
        F.col("sort_order").cast("int"),
    )
    members = fixed.unionByName(employment).unionByName(remote).unionByName(education)
    # A handful of members per dimension.
    w = Window.partitionBy("dimension").orderBy(F.col("sort_order").asc_nulls_last(), F.col("member_name"))
    return members.withColumn("member_key", F.row_number().over(w).cast("bigint")).select(
        "dimension", "member_key", "member_name", "member_label", "sort_order"
    )


def ordered_member_lookup(ordered: DataFrame, dimension: str, key: str) -> DataFrame:
    return ordered.filter(F.col("dimension") == dimension).select(F.col("member_name").alias("_name"), F.col("member_key").alias(key))


def build_dim_company(reports: DataFrame) -> DataFrame:
    """Distinct companies as written, null as 'Unknown' (always present), keyed in name order.

    The company list grows with the data, so keys come from a distributed
    range numbering, not a single-task window.
    """
    spark = reports.sparkSession
    names = reports.select(F.coalesce(F.col("company"), F.lit(UNKNOWN_COMPANY)).alias("company_name")).unionByName(
        spark.createDataFrame([(UNKNOWN_COMPANY,)], "company_name string")
    ).distinct()
    return dense_key(names, [F.col("company_name")], "company_key").select("company_key", "company_name")


@dataclass
class FactResult:
    """Accepted fact rows, and the count of rejected rows per key column and for any of them (``any``)."""

    accepted: DataFrame
    rejected: DataFrame


def resolve_keys(
    df: DataFrame,
    lookups: Sequence[tuple[str, DataFrame, list[tuple[Column, str]], bool, bool]],
    table: str,
) -> FactResult:
    """Swap labels for keys with left joins on lookups.

    Each lookup is (key column, lookup table, [(fact expression, lookup column)],
    required, broadcast).  A required miss rejects the row, counted per key
    column; an optional miss leaves the key null.
    """
    out = df
    for i, (key, table_df, pairs, _required, small) in enumerate(lookups):
        renamed = table_df.select(*[F.col(lc).alias(f"_l{i}_{j}") for j, (_, lc) in enumerate(pairs)], F.col(key).alias(key))
        side = F.broadcast(renamed) if small else renamed
        for j, (expr, _) in enumerate(pairs):
            out = out.withColumn(f"_f{i}_{j}", expr)
        cond = None
        for j in range(len(pairs)):
            c = out[f"_f{i}_{j}"] == side[f"_l{i}_{j}"]
            cond = c if cond is None else cond & c
        out = out.join(side, cond, "left").drop(*[f"_f{i}_{j}" for j in range(len(pairs))], *[f"_l{i}_{j}" for j in range(len(pairs))])
    required = [k for k, _, _, req, _ in lookups if req]
    ok = F.lit(True)
    for k in required:
        ok = ok & F.col(k).isNotNull()
    accepted = out.filter(ok)
    counts = out.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in required], F.count_if(~ok).alias("any")) if required else None
    if counts is None:
        rejected = df.sparkSession.createDataFrame([], "table_name string, column_name string, rejected bigint")
    else:
        entries = [F.struct(F.lit(table).alias("table_name"), F.lit(k).alias("column_name"), F.col(k).alias("rejected")) for k in (*required, "any")]
        rejected = counts.select(F.inline(F.array(*entries)))
    return FactResult(accepted, rejected)


def build_fact_postings(
    clean: DataFrame,
    dim_date: DataFrame,
    countries: DataFrame,
    ordered: DataFrame,
    roles: DataFrame,
) -> FactResult:
    """Postings fact: eight required keys; the country dimension plays two roles."""
    lookups = [
        ("date_key", dim_date.select("date_key", F.col("date_key").alias("_y")), [(F.col("work_year"), "_y")], True, True),
        ("country_key", countries.withColumnRenamed("country_key", "country_key"), [(F.col("company_location"), "raw")], True, True),
        ("employee_country_key", countries.withColumnRenamed("country_key", "employee_country_key"), [(F.col("employee_residence"), "raw")], True, True),
        ("experience_level_key", ordered_member_lookup(ordered, "experience_level", "experience_level_key"), [(F.col("experience_level"), "_name")], True, True),
        ("employment_type_key", ordered_member_lookup(ordered, "employment_type", "employment_type_key"), [(F.col("employment_type"), "_name")], True, True),
        ("company_size_key", ordered_member_lookup(ordered, "company_size", "company_size_key"), [(F.col("company_size"), "_name")], True, True),
        ("role_family_key", roles.filter(F.col("source") == ROLE_SOURCE_POSTINGS), [(F.col("job_category"), "raw_value")], True, True),
        ("remote_status_key", ordered_member_lookup(ordered, "remote_status", "remote_status_key"), [(F.col("work_setting"), "_name")], True, True),
    ]
    res = resolve_keys(clean, lookups, "fact_postings")
    acc = res.accepted.select(
        "job_id",
        F.col("date_key").cast("int"),
        "country_key",
        "employee_country_key",
        "experience_level_key",
        "employment_type_key",
        "company_size_key",
        "role_family_key",
        "remote_status_key",
        "job_title",
        F.col("salary_in_usd").alias("salary_usd"),
        "salary_is_outlier",
        "source_dataset",
    )
    return FactResult(acc, res.rejected)


def _money(c: str) -> Column:
    return F.col(c).try_cast("decimal(12,2)")


def _years(c: str) -> Column:
    return F.col(c).try_cast("decimal(4,1)")


def build_fact_compensation(
    clean: DataFrame,
    countries: DataFrame,
    roles: DataFrame,
    dim_company: DataFrame,
    education_mapping: DataFrame,
    ordered: DataFrame,
    with_outlier_flag: bool = True,
) -> FactResult:
    """Compensation fact: country, role and company keys required, education optional."""
    edu = (
        education_mapping.filter(F.col("source") == "pay_reports")
        .select("raw_value", "education_name")
        .distinct()
        .join(ordered_member_lookup(ordered, "education", "education_key"), F.col("education_name") == F.col("_name"))
        .select("raw_value", "education_key")
    )
    lookups = [
        ("country_key", countries, [(F.col("country"), "raw")], True, True),
        ("role_family_key", roles.filter(F.col("source") == ROLE_SOURCE_PAY_REPORTS), [(F.col("title"), "raw_value")], True, True),
        ("company_key", dim_company, [(F.coalesce(F.col("company"), F.lit(UNKNOWN_COMPANY)), "company_name")], True, False),
        ("education_key", edu, [(F.col("Education"), "raw_value")], False, True),
    ]
    res = resolve_keys(clean, lookups, "fact_compensation")
    cols = [
        "record_id",
        report_year(F.col("timestamp")).cast("int").alias("date_key"),
        "company_key",
        "country_key",
        "role_family_key",
        "education_key",
        "city",
        "region",
        _money("total_yearly_compensation").alias("total_yearly_compensation"),
        _money("base_salary").alias("base_salary"),
        _money("stock_grant_value").alias("stock_grant_value"),
        _money("bonus").alias("bonus"),
        _years("years_of_experience").alias("years_of_experience"),
        _years("years_at_company").alias("years_at_company"),
        null_if_longer("gender", 20).alias("gender"),
    ]
    if with_outlier_flag:
        cols += ["total_comp_is_outlier", "source_dataset"]
    return FactResult(res.accepted.select(*cols), res.rejected)


def build_fact_respondents(
    survey: DataFrame,
    countries: DataFrame,
    roles: DataFrame,
    education_mapping: DataFrame,
    ordered: DataFrame,
    floor: float = 1000.0,
) -> DataFrame:
    """Respondent fact: every respondent, optional keys, parsed years, one employment
    type, and the pay-subset flags (false outside the subset).

    The pay subset is a filter of the same rows, so its flags are computed in
    place (fences as a scalar subquery over the subset) instead of joined back.
    """
    in_subset = F.col("ConvertedCompYearly").isNotNull() & F.col("Country").isNotNull()
    subset = survey.filter(in_subset)
    fence = fences(subset, "ConvertedCompYearly")
    edu = (
        education_mapping.filter(F.col("source") == "survey")
        .select("raw_value", "education_name")
        .distinct()
        .join(ordered_member_lookup(ordered, "education", "education_key"), F.col("education_name") == F.col("_name"))
        .select("raw_value", "education_key")
    )
    prepared = survey.withColumn("_employment", pick_by_priority("Employment", EMPLOYMENT_RULES))
    lookups = [
        ("country_key", countries, [(F.col("Country"), "raw")], False, True),
        ("role_family_key", roles.filter(F.col("source") == ROLE_SOURCE_SURVEY), [(F.col("DevType"), "raw_value")], False, True),
        ("employment_type_key", ordered_member_lookup(ordered, "employment_type", "employment_type_key"), [(F.col("_employment"), "_name")], False, True),
        ("education_key", edu, [(F.col("EdLevel"), "raw_value")], False, True),
    ]
    res = resolve_keys(prepared, lookups, "fact_respondents")
    comp = F.col("ConvertedCompYearly")
    return res.accepted.select(
        F.col("ResponseId").alias("response_id"),
        F.lit(SURVEY_YEAR).cast("int").alias("date_key"),
        "country_key",
        "role_family_key",
        "employment_type_key",
        "education_key",
        parse_years("YearsCodePro").alias("years_code_pro"),
        F.col("OrgSize").alias("org_size"),
        F.col("Industry").alias("industry"),
        comp.alias("comp_usd"),
        (in_subset & (comp < F.lit(float(floor)))).alias("below_sanity_floor"),
        (in_subset & outside(comp, fence)).alias("comp_is_outlier"),
        F.lit("survey").alias("source_dataset"),
    )


def star_join_postings(fact: DataFrame, dim_date: DataFrame, dim_country: DataFrame, ordered: DataFrame, dim_role: DataFrame) -> DataFrame:
    """Postings fact with readable labels from every dimension (inner joins)."""
    def member(dimension: str, key: str, label: str) -> DataFrame:
        return F.broadcast(ordered.filter(F.col("dimension") == dimension).select(F.col("member_key").alias(key), F.col("member_name").alias(label)))

    out = (
        fact.join(F.broadcast(dim_date.select("date_key", "work_year")), "date_key")
        .join(F.broadcast(dim_country.select("country_key", F.col("country_name").alias("company_location"))), "country_key")
        .join(
            F.broadcast(dim_country.select(F.col("country_key").alias("employee_country_key"), F.col("country_name").alias("employee_residence"))),
            "employee_country_key",
        )
        .join(member("experience_level", "experience_level_key", "experience_level"), "experience_level_key")
        .join(member("employment_type", "employment_type_key", "employment_type"), "employment_type_key")
        .join(member("company_size", "company_size_key", "company_size"), "company_size_key")
        .join(member("remote_status", "remote_status_key", "work_setting"), "remote_status_key")
        .join(F.broadcast(dim_role.select("role_family_key", F.col("role_family_name").alias("job_category"))), "role_family_key")
    )
    return out.select(
        "job_id",
        F.col("work_year").cast("int"),
        "job_title",
        "job_category",
        "experience_level",
        "employment_type",
        "company_size",
        "work_setting",
        "company_location",
        "employee_residence",
        "salary_usd",
        "salary_is_outlier",
    )


def upsert_dimension(existing: DataFrame | None, incoming: DataFrame, natural: Sequence[str], key: str) -> tuple[DataFrame, DataFrame]:
    """New members of ``incoming`` (absent from ``existing`` by natural key), keyed
    after the largest existing key in incoming key order; returns (new rows, all rows).

    Where the key is itself the natural key (a year), new members keep theirs.
    """
    if existing is None:
        return incoming, incoming
    new = incoming.join(existing.select(*natural), list(natural), "left_anti").select(*incoming.columns)
    if list(natural) == [key]:
        return new, existing.unionByName(new)
    max_key = existing.select(F.coalesce(F.max(key), F.lit(0)).alias("m")).scalar()
    new = dense_key(new, [F.col(key)], "_rank")
    new = new.withColumn(key, (max_key + F.col("_rank")).cast("bigint")).drop("_rank").select(*incoming.columns)
    return new, existing.unionByName(new)
