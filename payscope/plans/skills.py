"""Skill mining jobs over the developer survey, and title text mining over postings.

The skill dimension and bridge are derived from the survey's five semicolon
lists; demand, baskets, association rules, recommendations and related
skills are built on them.  ``*_SQL`` constants restate the results in SQL
for the DuckDB comparison tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.operators import skills, text
from payscope.plans.inputs import clean_postings, raw, survey_pay_subset
from payscope.operators.keys import materialize
from payscope.sources.storage import new_run_folder, read_written, store, write_table

_LIST_UNION = "\n  UNION ALL\n".join(
    f"  SELECT ResponseId, {i} AS cat_idx, '{cat}' AS skill_category, {col} AS answer FROM survey_responses"
    for i, (col, cat) in enumerate(skills.SKILL_COLUMNS)
)

# Survey list items in SQL, and the skill dimension keyed by first appearance.
SKILL_DIMENSION_CTE = rf"""
WITH lists AS (
{_LIST_UNION}
),
raw_items AS (
  SELECT ResponseId, cat_idx, skill_category, unnest(string_split(answer, ';')) AS item,
    generate_subscripts(string_split(answer, ';'), 1) AS pos
  FROM lists WHERE answer IS NOT NULL
),
items AS (
  SELECT ResponseId, cat_idx, skill_category, regexp_replace(item, '^\s+|\s+$', '', 'g') AS skill_name, pos
  FROM raw_items
),
kept AS (SELECT * FROM items WHERE skill_name <> ''),
first_resp AS (
  SELECT skill_name, skill_category, cat_idx, min(ResponseId) AS r FROM kept GROUP BY 1, 2, 3
),
first_pos AS (
  SELECT f.skill_name, f.skill_category, f.cat_idx, f.r, min(k.pos) AS pos
  FROM first_resp f JOIN kept k
    ON k.skill_name = f.skill_name AND k.skill_category = f.skill_category AND k.ResponseId = f.r
  GROUP BY 1, 2, 3, 4
),
dim AS (
  SELECT row_number() OVER (ORDER BY cat_idx, r, pos) AS skill_key, skill_name, skill_category FROM first_pos
),
bridge AS (
  SELECT DISTINCT k.ResponseId AS response_id, d.skill_key
  FROM kept k JOIN dim d ON d.skill_name = k.skill_name AND d.skill_category = k.skill_category
)
"""


def skill_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.build_skill_dimension(raw(spark, data_dir, "survey_responses"))


def skill_tables(spark: SparkSession, data_dir: str, store: bool = False) -> tuple[DataFrame, DataFrame]:
    """The skill dimension and the bridge built on it.

    With ``store`` both are written to the shared folder and read back, which
    pins the keys and bridge ids on storage for every later reader; the
    analytic jobs use them lazily within one plan instead.
    """
    survey = raw(spark, data_dir, "survey_responses")
    if not store:
        # The dimension is small and read more than once: write it once.
        dim = materialize(skills.build_skill_dimension(survey), "dim_skill")
        return dim, skills.build_bridge(survey, dim)
    dim = skills.build_skill_dimension(survey)
    dim_path = new_run_folder(spark, "dim_skill")
    write_table(dim, dim_path)
    dim = read_written(spark, dim_path)
    bridge = skills.build_bridge(survey, dim)
    bridge_path = new_run_folder(spark, "bridge_respondent_skill")
    write_table(bridge, bridge_path)
    return dim, read_written(spark, bridge_path)


def build_skill_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One skill member per (name, category) of the five survey lists, written as a table."""
    dim, _ = skill_tables(spark, data_dir, store=True)
    return dim


BUILD_SKILL_DIMENSION_SQL = SKILL_DIMENSION_CTE + "SELECT skill_key, skill_name, skill_category FROM dim"


def build_skill_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every respondent linked to each distinct skill they listed, written as a table."""
    _, bridge = skill_tables(spark, data_dir, store=True)
    return bridge


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per skill, as a percent of respondents who listed any skill."""
    dim, bridge = skill_tables(spark, data_dir)
    return skills.skill_demand(bridge, dim)


SKILL_DEMAND_SQL = SKILL_DIMENSION_CTE + """
SELECT d.skill_key, d.skill_name, d.skill_category, count(DISTINCT b.response_id) AS respondents,
  round(100.0 * count(DISTINCT b.response_id) / (SELECT count(DISTINCT response_id) FROM bridge), 2) AS pct
FROM bridge b JOIN dim d ON d.skill_key = b.skill_key
GROUP BY 1, 2, 3
"""


def top_skills_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight most used skills in each skill category."""
    return skills.top_skills_per_category(skill_demand(spark, data_dir), 8)


TOP_SKILLS_PER_CATEGORY_SQL = SKILL_DIMENSION_CTE + """
, demand AS (
  SELECT d.skill_name, d.skill_category, count(DISTINCT b.response_id) AS respondents
  FROM bridge b JOIN dim d ON d.skill_key = b.skill_key GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY skill_category ORDER BY respondents DESC, skill_name ASC) AS rk FROM demand
)
SELECT skill_category, CAST(rk AS INTEGER) AS rank, skill_name, respondents FROM r WHERE rk <= 8
"""


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct skills each respondent listed, with the median size."""
    _, bridge = skill_tables(spark, data_dir)
    return skills.basket_sizes(bridge)


BASKET_SIZE_DISTRIBUTION_SQL = SKILL_DIMENSION_CTE + """
, sizes AS (SELECT response_id, count(*) AS s FROM bridge GROUP BY 1)
SELECT CAST(s AS INTEGER) AS basket_size, count(*) AS respondents,
  (SELECT quantile_cont(s, 0.5) FROM sizes) AS median_size
FROM sizes GROUP BY s
"""


def skill_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills per category and names found in more than one category."""
    return skills.skill_vocabulary(skill_dimension(spark, data_dir))



SKILL_VOCABULARY_SQL = SKILL_DIMENSION_CTE + """
SELECT 'category' AS kind, skill_category AS name, count(*) AS n FROM dim GROUP BY skill_category
UNION ALL
SELECT 'shared', skill_name, count(DISTINCT skill_category) FROM dim GROUP BY skill_name
HAVING count(DISTINCT skill_category) >= 2
"""

# Survey respondents with dollar pay and a country, as SQL.
PAY_SUBSET_CTE = """
WITH paid AS (
  SELECT * FROM survey_responses WHERE ConvertedCompYearly IS NOT NULL AND Country IS NOT NULL
)
"""


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-paid languages by median survey pay, languages with 200+ paid respondents."""
    return skills.list_item_pay(survey_pay_subset(spark, data_dir), "LanguageHaveWorkedWith", "ConvertedCompYearly", 200, 10)


SKILL_PAY_PREMIUM_SQL = PAY_SUBSET_CTE + r"""
, items AS (
  SELECT DISTINCT ResponseId, regexp_replace(item, '^\s+|\s+$', '', 'g') AS skill_name, ConvertedCompYearly
  FROM (SELECT ResponseId, ConvertedCompYearly, unnest(string_split(LanguageHaveWorkedWith, ';')) AS item
        FROM paid WHERE LanguageHaveWorkedWith IS NOT NULL)
), a AS (
  SELECT skill_name, count(*) AS n, quantile_cont(ConvertedCompYearly, 0.5) AS median_pay
  FROM items WHERE skill_name <> '' GROUP BY 1 HAVING count(*) >= 200
)
SELECT skill_name, n, median_pay, CAST(row_number() OVER (ORDER BY median_pay DESC, skill_name ASC) AS INTEGER) AS rank
FROM a ORDER BY median_pay DESC, skill_name ASC LIMIT 10
"""


def breadth_vs_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median survey pay by how many languages a respondent lists."""
    return skills.breadth_bands(survey_pay_subset(spark, data_dir), "LanguageHaveWorkedWith", "ConvertedCompYearly")


BREADTH_VS_PAY_SQL = PAY_SUBSET_CTE + r"""
, lens AS (
  SELECT ResponseId, ConvertedCompYearly,
    coalesce(len(list_distinct(list_filter(
      list_transform(string_split(LanguageHaveWorkedWith, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
      lambda x: x <> ''))), 0) AS l
  FROM paid
)
SELECT CASE WHEN l <= 2 THEN '0-2' WHEN l <= 4 THEN '3-4' WHEN l <= 6 THEN '5-6' WHEN l <= 8 THEN '7-8' ELSE '9+' END AS band,
  count(*) AS n, quantile_cont(ConvertedCompYearly, 0.5) AS median_pay
FROM lens GROUP BY 1
"""


def all_rules(spark: SparkSession, data_dir: str, min_support: int = 500) -> DataFrame:
    # The bridge is read several times here, so it is written once first.
    _, bridge = skill_tables(spark, data_dir, store=True)
    return skills.association_rules(bridge, min_support)


def skill_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association measures for every pair of skills with 500+ respondents each that anyone has together."""
    return all_rules(spark, data_dir)


RULES_CTE = SKILL_DIMENSION_CTE + """
, total AS (SELECT count(DISTINCT response_id) AS n FROM bridge),
counts AS (SELECT skill_key, count(DISTINCT response_id) AS n_s FROM bridge GROUP BY 1),
freq AS (SELECT b.* FROM bridge b JOIN counts c ON c.skill_key = b.skill_key WHERE c.n_s >= 500),
pairs AS (
  SELECT x.skill_key AS skill_a, y.skill_key AS skill_b, count(*) AS c
  FROM freq x JOIN freq y ON x.response_id = y.response_id AND x.skill_key < y.skill_key GROUP BY 1, 2
),
rules AS (
  SELECT p.skill_a, p.skill_b, p.c AS co_occurrence_count,
    round(p.c / t.n, 4) AS support, round(p.c / ca.n_s, 4) AS confidence_a_to_b,
    round(p.c / cb.n_s, 4) AS confidence_b_to_a, round(p.c * t.n / (ca.n_s * cb.n_s), 3) AS lift
  FROM pairs p JOIN counts ca ON ca.skill_key = p.skill_a JOIN counts cb ON cb.skill_key = p.skill_b, total t
),
both_ways AS (
  SELECT skill_a AS skill, skill_b AS partner, lift FROM rules WHERE co_occurrence_count >= 300
  UNION ALL
  SELECT skill_b, skill_a, lift FROM rules WHERE co_occurrence_count >= 300
)
"""

SKILL_ASSOCIATION_RULES_SQL = RULES_CTE + """
SELECT * FROM rules
"""


def related_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-lift partner skills of each skill (rules with 300+ co-occurrences)."""
    return skills.related_skills(all_rules(spark, data_dir), 5, 300)


RELATED_SKILLS_SQL = RULES_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY skill ORDER BY lift DESC, partner ASC) AS rk FROM both_ways)
SELECT skill AS skill_key, CAST(rk AS INTEGER) AS rank, partner AS partner_key, lift FROM r WHERE rk <= 5
"""


def recommend_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every respondent, up to five skills they lack, by highest lift from skills they have."""
    _, bridge = skill_tables(spark, data_dir, store=True)
    rules = skills.association_rules(bridge, 500)
    return skills.recommend_skills(bridge, rules, 5, 300)


RECOMMEND_SKILLS_SQL = RULES_CTE + """
, cand AS (
  SELECT b.response_id, w.partner, max(w.lift) AS lift
  FROM bridge b JOIN both_ways w ON w.skill = b.skill_key GROUP BY 1, 2
), fresh AS (
  SELECT c.* FROM cand c ANTI JOIN bridge b ON b.response_id = c.response_id AND b.skill_key = c.partner
), r AS (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY lift DESC, partner ASC) AS rk FROM fresh
)
SELECT response_id, CAST(rk AS INTEGER) AS rank, partner AS skill_key, lift FROM r WHERE rk <= 5
"""


def role_skill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which skills mark out each developer role, and what the people who have them earn."""
    dim, bridge = skill_tables(spark, data_dir)
    roles = raw(spark, data_dir, "survey_responses").select(F.col("ResponseId").alias("response_id"), F.col("DevType").alias("dev_type"))
    pay = survey_pay_subset(spark, data_dir).select(F.col("ResponseId").alias("response_id"), F.col("ConvertedCompYearly").alias("pay"))
    return skills.role_profile(bridge, dim, roles, pay)


ROLE_SKILL_PROFILE_SQL = SKILL_DIMENSION_CTE + """
, people AS (
  SELECT ResponseId AS response_id, DevType AS dev_type, CASE WHEN Country IS NOT NULL THEN ConvertedCompYearly END AS pay
  FROM survey_responses WHERE DevType IS NOT NULL AND ResponseId IN (SELECT response_id FROM bridge)
), sizes AS (SELECT dev_type, count(*) AS role_n FROM people GROUP BY 1),
overall AS (
  SELECT skill_key, 100.0 * count(*) / (SELECT count(*) FROM people) AS pct_overall FROM bridge JOIN people USING (response_id) GROUP BY 1
)
SELECT dev_type, skill_key, skill_name, skill_category, any_value(role_n) AS role_n, count(*) AS n,
  100.0 * count(*) / any_value(role_n) AS pct_in_role, any_value(pct_overall) AS pct_overall,
  100.0 * count(*) / any_value(role_n) / any_value(pct_overall) AS ratio, count(pay) AS paid_n, quantile_cont(pay, 0.5) AS median_pay
FROM bridge JOIN people USING (response_id) JOIN sizes USING (dev_type) JOIN overall USING (skill_key) JOIN dim USING (skill_key)
GROUP BY dev_type, skill_key, skill_name, skill_category
"""


def recommend_for_lists(spark: SparkSession, data_dir: str, lists: DataFrame) -> DataFrame:
    """Up to five further skills for each list of known skills (``list_id``, ``skills``), from rules with 300+ co-occurrences."""
    dim, bridge = skill_tables(spark, data_dir)
    return skills.recommend_for_lists(lists, skills.association_rules(bridge, 500), dim, 5, 300)


def key_set_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the survey's respondents and the bridge's respondents are the same ids."""
    _, bridge = skill_tables(spark, data_dir)
    a = raw(spark, data_dir, "survey_responses").select(F.col("ResponseId").alias("id")).distinct()
    b = bridge.select(F.col("response_id").alias("id")).distinct()
    return text.set_compare(a, b)


KEY_SET_COMPARE_SQL = SKILL_DIMENSION_CTE + """
, a AS (SELECT DISTINCT ResponseId AS id FROM survey_responses), b AS (SELECT DISTINCT response_id AS id FROM bridge)
SELECT (SELECT count(*) FROM a SEMI JOIN b USING (id)) AS in_both,
  (SELECT count(*) FROM a ANTI JOIN b USING (id)) AS only_a,
  (SELECT count(*) FROM b ANTI JOIN a USING (id)) AS only_b,
  (SELECT count(*) FROM a ANTI JOIN b USING (id)) = 0 AND (SELECT count(*) FROM b ANTI JOIN a USING (id)) = 0 AS same
"""


def upsert_skill_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only new skills into the existing skill catalog, keeping old keys.

    How many were inserted, and how many skipped because the catalog has them, is
    stored as ``skill_upsert_report``.
    """
    existing = raw(spark, data_dir, "skill_catalog")
    incoming = skill_dimension(spark, data_dir)
    incoming = materialize(incoming, "incoming_skills")
    merged = materialize(skills.upsert_members(existing, incoming, ["skill_name", "skill_category"], "skill_key", "skill_key"), "merged_skills")
    store(upsert_report(merged, incoming), "skill_upsert_report")
    return merged


UPSERT_SKILL_DIMENSION_SQL = SKILL_DIMENSION_CTE + """
, new AS (
  SELECT d.* FROM dim d ANTI JOIN skill_catalog s ON s.skill_name = d.skill_name AND s.skill_category = d.skill_category
)
SELECT skill_key, skill_name, skill_category, false AS is_new FROM skill_catalog
UNION ALL
SELECT (SELECT max(skill_key) FROM skill_catalog) + row_number() OVER (ORDER BY skill_key), skill_name, skill_category, true
FROM new
"""


def upsert_report(merged: DataFrame, incoming: DataFrame) -> DataFrame:
    """How many incoming members an upsert inserted, and how many it skipped."""
    inserted, offered = merged.select(F.count_if("is_new")).scalar(), incoming.select(F.count(F.lit(1))).scalar()
    return merged.sparkSession.range(1).select(inserted.alias("inserted"), (offered - inserted).alias("skipped"))


KEYWORDS = ["ai", "ml", "cloud", "analyst", "engineer"]


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of posting titles each year containing each keyword as a substring."""
    return text.keyword_trend(clean_postings(spark, data_dir), "job_title", "work_year", KEYWORDS)


def tfidf_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most characteristic title terms per job category by TF-IDF."""
    return text.tfidf_top_terms(clean_postings(spark, data_dir), "job_category", "job_title", 5)


KEYWORD_TREND_SQL = "WITH k(keyword) AS (VALUES " + ", ".join(f"('{k}')" for k in KEYWORDS) + r"""),
t AS (SELECT work_year, lower(regexp_replace(job_title, '^\s+|\s+$', '', 'g')) AS title FROM job_postings)
SELECT t.work_year, k.keyword,
  round(100.0 * count(*) FILTER (WHERE coalesce(contains(t.title, k.keyword), false)) / count(*), 1) AS pct
FROM t CROSS JOIN k GROUP BY t.work_year, k.keyword
"""
