"""Posting pay analytics: KPIs, benchmarks, trends, ranks, shares, pages and bins.

Every job starts from the clean postings (stripped text, order ranks, outlier
flags, file-order ``job_id``) and returns one DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over the raw tables; the tests
run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import median, pct
from payscope.operators import aggregates, ranking, windows
from payscope.operators.cleaning import EXPERIENCE_ORDER
from payscope.plans.inputs import clean_postings
from payscope.sources.storage import read_written, store, stored_path, write_table

# Clean postings in SQL: ids in file order, stripped text, ranks and outlier flag.
CLEAN_POSTINGS_CTE = r"""
WITH raw AS (SELECT row_number() OVER () AS job_id, * FROM job_postings),
fence AS (
  SELECT quantile_cont(salary_in_usd, 0.25) AS p25, quantile_cont(salary_in_usd, 0.75) AS p75
  FROM job_postings
),
clean AS (
  SELECT
    job_id, work_year,
    regexp_replace(job_title, '^\s+|\s+$', '', 'g') AS job_title,
    regexp_replace(job_category, '^\s+|\s+$', '', 'g') AS job_category,
    regexp_replace(salary_currency, '^\s+|\s+$', '', 'g') AS salary_currency,
    salary, salary_in_usd,
    regexp_replace(employee_residence, '^\s+|\s+$', '', 'g') AS employee_residence,
    regexp_replace(experience_level, '^\s+|\s+$', '', 'g') AS experience_level,
    regexp_replace(employment_type, '^\s+|\s+$', '', 'g') AS employment_type,
    regexp_replace(work_setting, '^\s+|\s+$', '', 'g') AS work_setting,
    regexp_replace(company_location, '^\s+|\s+$', '', 'g') AS company_location,
    regexp_replace(company_size, '^\s+|\s+$', '', 'g') AS company_size,
    coalesce(salary_in_usd < p25 - 1.5 * (p75 - p25) OR salary_in_usd > p75 + 1.5 * (p75 - p25), false)
      AS salary_is_outlier
  FROM raw, fence
),
postings AS (
  SELECT *,
    CAST(CASE experience_level WHEN 'Entry-level' THEN 1 WHEN 'Mid-level' THEN 2
         WHEN 'Senior' THEN 3 WHEN 'Executive' THEN 4 END AS INTEGER) AS experience_level_rank,
    CAST(CASE company_size WHEN 'S' THEN 1 WHEN 'M' THEN 2 WHEN 'L' THEN 3 END AS INTEGER)
      AS company_size_rank
  FROM clean
)
"""


def clean_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postings to the typed postings table, every row kept.

    The result is stored as ``clean_postings`` and read back, so the ids, flags
    and fences that later steps see are fixed on storage.  The rows read and
    flagged are stored as ``clean_postings_report``.
    """
    out = store(clean_postings(spark, data_dir, with_id=True), "clean_postings")
    store(out.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if("salary_is_outlier").alias("rows_flagged")), "clean_postings_report")
    return out


CLEAN_JOB_POSTINGS_SQL = CLEAN_POSTINGS_CTE + """
SELECT job_id, work_year, job_title, job_category, salary_currency, salary, salary_in_usd,
  employee_residence, experience_level, experience_level_rank, employment_type, work_setting,
  company_location, company_size, company_size_rank, salary_is_outlier, 'postings' AS source_dataset
FROM postings
"""


def country_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with 30+ postings ranked by median pay, with percent of the top median."""
    return windows.country_benchmarks(clean_postings(spark, data_dir), "company_location", "salary_in_usd", 30)


COUNTRY_BENCHMARKS_SQL = CLEAN_POSTINGS_CTE + """
, agg AS (
  SELECT company_location, count(*) AS n, round(avg(salary_in_usd), 0) AS avg_salary,
         quantile_cont(salary_in_usd, 0.5) AS median_salary
  FROM postings GROUP BY company_location HAVING count(*) >= 30
)
SELECT company_location, n, avg_salary, median_salary,
  CAST(rank() OVER (ORDER BY median_salary DESC) AS INTEGER) AS salary_rank,
  round(100.0 * median_salary / max(median_salary) OVER (), 1) AS pct_of_top_country
FROM agg
"""


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline measures per experience level."""
    return aggregates.headline_kpis(clean_postings(spark, data_dir), ["experience_level"])


HEADLINE_KPIS_SQL = CLEAN_POSTINGS_CTE + """
SELECT experience_level, count(*) AS n, avg(salary_in_usd) AS mean_salary,
  quantile_cont(salary_in_usd, 0.5) AS median_salary,
  quantile_cont(salary_in_usd, 0.25) AS p25_salary,
  quantile_cont(salary_in_usd, 0.75) AS p75_salary,
  count(DISTINCT company_location) AS countries, count(DISTINCT job_title) AS titles,
  100.0 * count(*) FILTER (WHERE salary_is_outlier) / count(*) AS outlier_pct,
  100.0 * count(*) FILTER (WHERE work_setting = 'Remote') / count(*) AS remote_pct
FROM postings GROUP BY experience_level
"""

DESCRIPTIVE_DIMENSIONS = [
    "experience_level",
    "employment_type",
    "company_size",
    "job_category",
    "work_year",
    "work_setting",
    "company_location",
]


def median_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pay and count per member of each descriptive dimension, one long table."""
    return aggregates.median_by_dimensions(clean_postings(spark, data_dir), DESCRIPTIVE_DIMENSIONS, "salary_in_usd")


MEDIAN_BY_DIMENSION_SQL = CLEAN_POSTINGS_CTE + "\n UNION ALL ".join(
    f"""
SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS member,
  quantile_cont(salary_in_usd, 0.5) AS median_salary, count(*) AS n
FROM postings GROUP BY {d}"""
    for d in DESCRIPTIVE_DIMENSIONS
)


def category_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting count, rounded mean and median pay per category and year."""
    return aggregates.yearly_trends(clean_postings(spark, data_dir), ["job_category", "work_year"], "salary_in_usd")


CATEGORY_YEARLY_TRENDS_SQL = CLEAN_POSTINGS_CTE + """
SELECT job_category, work_year, count(*) AS n, round(avg(salary_in_usd), 0) AS avg_salary,
  quantile_cont(salary_in_usd, 0.5) AS median_salary
FROM postings GROUP BY job_category, work_year
"""


def country_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country pay quartiles for countries with 30+ postings."""
    return aggregates.quartiles_with_min_size(clean_postings(spark, data_dir), "company_location", "salary_in_usd", 30)


def refresh_country_quartiles(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Store the country quartiles as a table, replacing every row on each refresh.

    The stored table is computed from the postings, never from itself, so an
    overwrite is safe; running the refresh twice gives the same table.
    """
    path = table_path or stored_path(spark, "country_quartiles")
    write_table(country_quartiles(spark, data_dir), path, mode="overwrite")
    return read_written(spark, path)


REFRESH_COUNTRY_QUARTILES_SQL = CLEAN_POSTINGS_CTE + """
SELECT company_location, count(*) AS n, round(avg(salary_in_usd), 0) AS avg_salary,
  quantile_cont(salary_in_usd, 0.5) AS median_salary,
  quantile_cont(salary_in_usd, 0.25) AS p25_salary,
  quantile_cont(salary_in_usd, 0.75) AS p75_salary
FROM postings GROUP BY company_location HAVING count(*) >= 30
"""


def salary_benchmark(spark: SparkSession, data_dir: str, offer: float = 100000.0, min_peers: int = 30) -> DataFrame:
    """Rate one offer per (category, level) against its peers.

    Candidates come from the distinct (category, level) pairs; peer figures
    are one aggregate over the postings joined with the candidates, so a
    candidate table of any size costs one pass.  A candidate with no peers
    keeps a row with count 0 and the too-few-peers verdict.
    """
    postings = clean_postings(spark, data_dir)
    keys = ["job_category", "experience_level"]
    candidates = postings.select(*keys).distinct().withColumn("offer", F.lit(float(offer)))
    return benchmark_offers(postings, candidates, keys, "salary_in_usd", min_peers)


def benchmark_offers(peers: DataFrame, candidates: DataFrame, keys: list[str], value: str, min_peers: int = 30) -> DataFrame:
    """Peer median, rounded mean, count, percent at or below the offer, and a verdict."""
    v = F.col(value).cast("double")
    cand = candidates.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("offer"))
    cond = None
    for k in keys:
        c = peers[k].eqNullSafe(cand[f"_c_{k}"])
        cond = c if cond is None else cond & c
    joined = peers.select(*keys, v.alias("_v")).join(cand, cond)
    stats = joined.groupBy(*[f"_c_{k}" for k in keys], "offer").agg(
        F.count(F.lit(1)).alias("peer_n"),
        F.percentile("_v", F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75))).alias("_q"),
        F.avg("_v").alias("_mean"),
        F.count_if(F.col("_v") <= F.col("offer")).alias("_le"),
    )
    full = cand.join(stats, [f"_c_{k}" for k in keys] + ["offer"], "left")
    n = F.coalesce(F.col("peer_n"), F.lit(0)).cast("bigint")
    p25, p75 = F.col("_q")[1], F.col("_q")[2]
    verdict = (
        F.when(n < min_peers, F.lit("too few peers"))
        .when(F.col("offer") < p25, F.lit("below typical"))
        .when(F.col("offer") > p75, F.lit("above typical"))
        .otherwise(F.lit("typical"))
    )
    return full.select(
        *[F.col(f"_c_{k}").alias(k) for k in keys],
        "offer",
        n.alias("peer_n"),
        F.col("_q")[0].alias("peer_median"),
        F.round(F.col("_mean"), 0).cast("double").alias("peer_mean"),
        F.when(n > 0, F.round(F.lit(100.0) * F.col("_le") / n, 1)).cast("double").alias("pct_at_or_below"),
        verdict.alias("verdict"),
    )


SALARY_BENCHMARK_SQL = CLEAN_POSTINGS_CTE + """
, cand AS (SELECT DISTINCT job_category, experience_level, 100000.0 AS offer FROM postings),
stats AS (
  SELECT c.job_category, c.experience_level, c.offer, count(*) AS peer_n,
    quantile_cont(p.salary_in_usd, 0.5) AS peer_median,
    quantile_cont(p.salary_in_usd, 0.25) AS p25, quantile_cont(p.salary_in_usd, 0.75) AS p75,
    avg(p.salary_in_usd) AS mean_pay, count(*) FILTER (WHERE p.salary_in_usd <= c.offer) AS le
  FROM cand c JOIN postings p
    ON p.job_category IS NOT DISTINCT FROM c.job_category
   AND p.experience_level IS NOT DISTINCT FROM c.experience_level
  GROUP BY c.job_category, c.experience_level, c.offer
)
SELECT c.job_category, c.experience_level, c.offer, coalesce(s.peer_n, 0) AS peer_n,
  s.peer_median, round(s.mean_pay, 0) AS peer_mean,
  CASE WHEN coalesce(s.peer_n, 0) > 0 THEN round(100.0 * s.le / s.peer_n, 1) END AS pct_at_or_below,
  CASE WHEN coalesce(s.peer_n, 0) < 30 THEN 'too few peers'
       WHEN c.offer < s.p25 THEN 'below typical'
       WHEN c.offer > s.p75 THEN 'above typical' ELSE 'typical' END AS verdict
FROM cand c LEFT JOIN stats s
  ON s.job_category IS NOT DISTINCT FROM c.job_category
 AND s.experience_level IS NOT DISTINCT FROM c.experience_level
"""


def remote_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of postings each year that are remote."""
    df = clean_postings(spark, data_dir)
    return aggregates.conditional_share(df, ["work_year"], F.col("work_setting") == "Remote", "remote_pct")


REMOTE_SHARE_BY_YEAR_SQL = CLEAN_POSTINGS_CTE + """
SELECT work_year, count(*) AS n, 100.0 * count(*) FILTER (WHERE work_setting = 'Remote') / count(*) AS remote_pct
FROM postings GROUP BY work_year
"""


def remote_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative gap of remote over in-person median pay, overall and per level."""
    out = aggregates.median_gap(clean_postings(spark, data_dir), "experience_level", "work_setting", "Remote", "In-person", "salary_in_usd")
    return out.select(
        "experience_level",
        F.col("a_median").alias("remote_median"),
        F.col("b_median").alias("in_person_median"),
        "gap",
    )


REMOTE_PAY_GAP_SQL = CLEAN_POSTINGS_CTE + """
, g AS (
  SELECT NULL AS experience_level,
    quantile_cont(salary_in_usd, 0.5) FILTER (WHERE work_setting = 'Remote') AS remote_median,
    quantile_cont(salary_in_usd, 0.5) FILTER (WHERE work_setting = 'In-person') AS in_person_median
  FROM postings
  UNION ALL
  SELECT experience_level,
    quantile_cont(salary_in_usd, 0.5) FILTER (WHERE work_setting = 'Remote'),
    quantile_cont(salary_in_usd, 0.5) FILTER (WHERE work_setting = 'In-person')
  FROM postings WHERE experience_level IS NOT NULL GROUP BY experience_level
)
SELECT experience_level, remote_median, in_person_median,
  CASE WHEN in_person_median <> 0 THEN (remote_median - in_person_median) / in_person_median END AS gap
FROM g
"""


def level_step_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rise in median pay from each experience level to the next."""
    return windows.step_growth(clean_postings(spark, data_dir), "experience_level", EXPERIENCE_ORDER, "salary_in_usd")


LEVEL_STEP_GROWTH_SQL = CLEAN_POSTINGS_CTE + """
, m AS (
  SELECT experience_level, experience_level_rank AS o, quantile_cont(salary_in_usd, 0.5) AS median_salary
  FROM postings WHERE experience_level_rank IS NOT NULL GROUP BY experience_level, experience_level_rank
)
SELECT experience_level, median_salary,
  CASE WHEN lag(median_salary) OVER (ORDER BY o) <> 0
       THEN 100.0 * (median_salary / lag(median_salary) OVER (ORDER BY o) - 1) END AS step_pct
FROM m
"""


def peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting ranked by pay within its category, with rounded mean and gap."""
    df = clean_postings(spark, data_dir, with_id=True)
    return windows.peer_rank(df, "job_category", "salary_in_usd", ["job_id", "job_category", "salary_in_usd"])


PEER_RANK_SQL = CLEAN_POSTINGS_CTE + """
, r AS (
  SELECT job_id, job_category, salary_in_usd,
    CAST(rank() OVER (PARTITION BY job_category ORDER BY salary_in_usd DESC) AS INTEGER) AS salary_rank,
    rank() OVER (PARTITION BY job_category ORDER BY salary_in_usd ASC) AS asc_rank,
    count(*) OVER (PARTITION BY job_category) AS n,
    round(avg(salary_in_usd) OVER (PARTITION BY job_category), 0) AS category_avg
  FROM postings
)
SELECT job_id, job_category, salary_in_usd, salary_rank,
  CASE WHEN n <= 1 THEN 0.0 ELSE round(100.0 * (asc_rank - 1) / (n - 1), 1) END AS pct_rank,
  category_avg, salary_in_usd - category_avg AS diff_from_avg
FROM r
"""


def yoy_median_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pay per category and year, with growth over the previous observed year."""
    return windows.yoy_median_growth(clean_postings(spark, data_dir), "job_category", "work_year", "salary_in_usd")


YOY_MEDIAN_GROWTH_SQL = CLEAN_POSTINGS_CTE + """
, m AS (
  SELECT job_category, work_year, quantile_cont(salary_in_usd, 0.5) AS median_salary
  FROM postings GROUP BY job_category, work_year
), l AS (
  SELECT *, lag(median_salary) OVER (PARTITION BY job_category ORDER BY work_year) AS prev_median FROM m
)
SELECT job_category, work_year, median_salary, prev_median,
  CASE WHEN prev_median <> 0 THEN round(100.0 * (median_salary - prev_median) / prev_median, 1) END AS growth_pct
FROM l
"""


def top_titles_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three best-paid titles per category by rounded mean, titles with 10+ postings."""
    out = windows.top_titles_per_group(clean_postings(spark, data_dir), "job_category", "job_title", "salary_in_usd", 3, 10)
    return out.select("job_category", "job_title", "n", "avg_salary", F.col("title_rank").cast("int"))


TOP_TITLES_PER_CATEGORY_SQL = CLEAN_POSTINGS_CTE + """
, a AS (
  SELECT job_category, job_title, count(*) AS n, round(avg(salary_in_usd), 0) AS avg_salary
  FROM postings GROUP BY job_category, job_title HAVING count(*) >= 10
), r AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY job_category ORDER BY avg_salary DESC) AS INTEGER) AS title_rank FROM a
)
SELECT * FROM r WHERE title_rank <= 3
"""


def work_setting_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and work setting: postings, percent of the year, rounded mean pay."""
    return windows.share_within_year(clean_postings(spark, data_dir), "work_year", "work_setting", "salary_in_usd")


WORK_SETTING_SHARE_BY_YEAR_SQL = CLEAN_POSTINGS_CTE + """
, a AS (SELECT work_year, work_setting, count(*) AS n, avg(salary_in_usd) AS m FROM postings GROUP BY 1, 2)
SELECT work_year, work_setting, n, round(100.0 * n / sum(n) OVER (PARTITION BY work_year), 1) AS pct_of_year,
  round(m, 0) AS avg_salary
FROM a
"""


def calendar_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior calendar year median and count per category, with growth fractions."""
    return windows.calendar_yoy(clean_postings(spark, data_dir), "job_category", "work_year", "salary_in_usd")


CALENDAR_YOY_SQL = CLEAN_POSTINGS_CTE + """
, m AS (
  SELECT job_category, work_year, count(*) AS n, quantile_cont(salary_in_usd, 0.5) AS median_salary
  FROM postings GROUP BY job_category, work_year
)
SELECT c.job_category, c.work_year, c.n, c.median_salary, p.n AS prior_n, p.median_salary AS prior_median,
  CASE WHEN p.median_salary <> 0 THEN (c.median_salary - p.median_salary) / p.median_salary END AS median_growth,
  CASE WHEN p.n <> 0 THEN (c.n - p.n) / p.n END AS count_growth
FROM m c LEFT JOIN m p ON p.job_category IS NOT DISTINCT FROM c.job_category AND p.work_year = c.work_year - 1
"""


def rolling_three_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted mean pay over each year and the two before it."""
    return windows.rolling_mean(clean_postings(spark, data_dir), "work_year", "salary_in_usd", 3)


ROLLING_THREE_YEAR_MEAN_SQL = CLEAN_POSTINGS_CTE + """
, y AS (SELECT work_year, count(*) AS n, count(salary_in_usd) AS nv, sum(salary_in_usd) AS s FROM postings GROUP BY 1)
SELECT work_year,
  CAST(sum(n) OVER (ORDER BY work_year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rows,
  sum(s) OVER (ORDER BY work_year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
    / sum(nv) OVER (ORDER BY work_year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM y
"""


def rank_all_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country ranked by median pay over all countries (rank first, filter later)."""
    out = windows.rank_groups(clean_postings(spark, data_dir), "company_location", "salary_in_usd", "country_rank")
    return out.select("company_location", "n", "median_salary", F.col("country_rank").cast("int"))


RANK_ALL_MEMBERS_SQL = CLEAN_POSTINGS_CTE + """
, a AS (SELECT company_location, count(*) AS n, quantile_cont(salary_in_usd, 0.5) AS median_salary FROM postings GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY median_salary DESC) AS INTEGER) AS country_rank FROM a
"""


def series_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category's yearly median series: peak, largest fall, latest against peak."""
    series = windows.yearly_median(clean_postings(spark, data_dir), ["job_category"], "work_year", "salary_in_usd")
    return windows.series_extremes(series, "job_category", "work_year", "median_salary")


SERIES_EXTREMES_SQL = CLEAN_POSTINGS_CTE + """
, m AS (SELECT job_category, work_year, quantile_cont(salary_in_usd, 0.5) AS v FROM postings GROUP BY 1, 2),
d AS (SELECT *, lag(v) OVER (PARTITION BY job_category ORDER BY work_year) - v AS dr FROM m),
a AS (
  SELECT job_category, max(v) AS peak_value, max(dr) FILTER (WHERE dr > 0) AS largest_drop,
    arg_max(v, work_year) AS latest
  FROM d GROUP BY 1
)
SELECT a.job_category, a.peak_value,
  CAST((SELECT min(work_year) FROM d WHERE d.job_category = a.job_category AND d.v = a.peak_value) AS INTEGER) AS peak_year,
  a.largest_drop,
  CAST((SELECT min(work_year) FROM d WHERE d.job_category = a.job_category AND d.dr = a.largest_drop) AS INTEGER) AS drop_year,
  CASE WHEN a.peak_value <> 0 THEN a.latest / a.peak_value END AS latest_vs_peak
FROM a
"""


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty commonest job titles with counts."""
    out = ranking.top_values(clean_postings(spark, data_dir), "job_title", 20)
    return out.select("job_title", "n", F.col("rank").cast("int"))


TOP_VALUES_SQL = CLEAN_POSTINGS_CTE + """
, a AS (SELECT job_title, count(*) AS n FROM postings WHERE job_title IS NOT NULL GROUP BY 1)
SELECT job_title, n, CAST(row_number() OVER (ORDER BY n DESC, job_title ASC) AS INTEGER) AS rank
FROM a ORDER BY n DESC, job_title ASC LIMIT 20
"""


def sample_size_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job titles with their posting counts, thin ones (under 30) marked, none hidden."""
    agg = clean_postings(spark, data_dir).groupBy("job_title").agg(F.count(F.lit(1)).alias("n"))
    return agg.withColumn("thin", F.col("n") < 30)


SAMPLE_SIZE_WARNING_SQL = CLEAN_POSTINGS_CTE + """
SELECT job_title, count(*) AS n, count(*) < 30 AS thin FROM postings GROUP BY job_title
"""


def pay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of posting pay; the maximum counts in the last bin."""
    return aggregates.equal_width_histogram(spark, clean_postings(spark, data_dir), "salary_in_usd", 50)


PAY_HISTOGRAM_SQL = CLEAN_POSTINGS_CTE + """
, r AS (SELECT min(salary_in_usd)::DOUBLE AS lo, max(salary_in_usd)::DOUBLE AS hi FROM postings),
w AS (SELECT lo, hi, (hi - lo) / 50.0 AS width FROM r),
b AS (
  SELECT CAST(CASE WHEN width > 0 THEN least(floor((salary_in_usd - lo) / width) + 1, 50) ELSE 50 END AS INTEGER) AS bin,
    count(*) AS n
  FROM postings, w WHERE salary_in_usd IS NOT NULL GROUP BY 1
)
SELECT CAST(g.i AS INTEGER) AS bin, w.lo + (g.i - 1) * w.width AS lower, w.lo + g.i * w.width AS upper,
  coalesce(b.n, 0) AS n
FROM range(1, 51) g(i) CROSS JOIN w LEFT JOIN b ON b.bin = g.i
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box plot figures of posting pay per experience level."""
    return aggregates.box_stats(clean_postings(spark, data_dir), "experience_level", "salary_in_usd")


BOX_STATS_SQL = CLEAN_POSTINGS_CTE + """
, q AS (
  SELECT experience_level, quantile_cont(salary_in_usd, 0.25) AS q1, quantile_cont(salary_in_usd, 0.5) AS median,
    quantile_cont(salary_in_usd, 0.75) AS q3
  FROM postings GROUP BY 1
)
SELECT q.experience_level, q.q1, q.median, q.q3,
  min(p.salary_in_usd) FILTER (WHERE p.salary_in_usd >= q.q1 - 1.5 * (q.q3 - q.q1))::DOUBLE AS low_whisker,
  max(p.salary_in_usd) FILTER (WHERE p.salary_in_usd <= q.q3 + 1.5 * (q.q3 - q.q1))::DOUBLE AS high_whisker,
  count(*) FILTER (WHERE p.salary_in_usd < q.q1 - 1.5 * (q.q3 - q.q1) OR p.salary_in_usd > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN postings p ON p.experience_level IS NOT DISTINCT FROM q.experience_level
GROUP BY q.experience_level, q.q1, q.median, q.q3
"""


def sorted_page(spark: SparkSession, data_dir: str, page: int = 3, size: int = 20) -> DataFrame:
    """Page 3 of twenty postings sorted by pay (descending, then id), and the page count."""
    df = clean_postings(spark, data_dir, with_id=True).select("job_id", "job_title", "salary_in_usd")
    out = ranking.sorted_page(df, [F.col("salary_in_usd").desc_nulls_last(), F.col("job_id").asc()], page, size)
    return out.select("position", "job_id", "job_title", "salary_in_usd", "pages")


SORTED_PAGE_SQL = CLEAN_POSTINGS_CTE + """
, o AS (
  SELECT row_number() OVER (ORDER BY salary_in_usd DESC NULLS LAST, job_id ASC) AS position, job_id, job_title, salary_in_usd
  FROM postings
)
SELECT position, job_id, job_title, salary_in_usd,
  CAST(greatest(1, ceil((SELECT count(*) FROM postings) / 20.0)) AS BIGINT) AS pages
FROM o WHERE position BETWEEN 41 AND 60
"""


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senior or executive remote postings paying 120,000 to 250,000 inclusive."""
    df = clean_postings(spark, data_dir, with_id=True)
    out = ranking.facet_filter(
        df,
        {"experience_level": ["Senior", "Executive"], "work_setting": ["Remote"]},
        {"salary_in_usd": (120000, 250000)},
    )
    return out.select("job_id", "experience_level", "work_setting", "salary_in_usd", "job_title")


FACET_FILTER_SQL = CLEAN_POSTINGS_CTE + """
SELECT job_id, experience_level, work_setting, salary_in_usd, job_title FROM postings
WHERE experience_level IN ('Senior', 'Executive') AND work_setting IN ('Remote')
  AND salary_in_usd BETWEEN 120000 AND 250000
"""


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per work year, the number and percent of its postings in each job category."""
    return aggregates.matrix_cells(clean_postings(spark, data_dir), "work_year", "job_category")


def company_size_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per work year, the number and percent of its postings from each company size.

    A sudden swing in this mix between years points at a change in how the
    postings were collected rather than in the market.
    """
    return aggregates.matrix_cells(clean_postings(spark, data_dir), "work_year", "company_size")


def experience_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per work year, the number and percent of its postings at each experience level."""
    return aggregates.matrix_cells(clean_postings(spark, data_dir), "work_year", "experience_level")


def _share_by_year_sql(column: str) -> str:
    return CLEAN_POSTINGS_CTE + f"""
, cells AS (
  SELECT work_year, {column} AS label, count(*) AS n,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY work_year) AS share
  FROM postings WHERE {column} IS NOT NULL GROUP BY work_year, {column}
)
SELECT * FROM cells
"""


CATEGORY_SHARE_BY_YEAR_SQL = _share_by_year_sql("job_category")
COMPANY_SIZE_SHARE_BY_YEAR_SQL = _share_by_year_sql("company_size")
EXPERIENCE_SHARE_BY_YEAR_SQL = _share_by_year_sql("experience_level")


def country_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the company country with the most postings: overall figures, then one row per year.

    Each row has the postings, median pay and remote percent of its level.
    The country is a single scalar (most postings, ties to the smaller
    name); one ``rollup`` over its rows gives both levels in one pass.
    """
    df = clean_postings(spark, data_dir)
    busiest = (
        df.filter(F.col("company_location").isNotNull())
        .groupBy("company_location")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("company_location").asc())
        .limit(1)
        .select("company_location")
        .scalar()
    )
    mine = df.filter(F.col("company_location") == busiest)
    agg = mine.rollup("work_year").agg(
        F.grouping("work_year").alias("_g"),
        F.count(F.lit(1)).alias("n"),
        median("salary_in_usd").alias("median_salary"),
        pct(F.count_if(F.col("work_setting") == "Remote"), F.count(F.lit(1))).alias("remote_pct"),
    )
    return agg.filter((F.col("_g") == 1) | F.col("work_year").isNotNull()).select(
        busiest.alias("company_location"),
        F.when(F.col("_g") == 1, F.lit("overall")).otherwise(F.lit("year")).alias("level"),
        F.when(F.col("_g") == 0, F.col("work_year")).alias("work_year"),
        "n",
        "median_salary",
        "remote_pct",
    )


COUNTRY_DRILL_DOWN_SQL = CLEAN_POSTINGS_CTE + """
, b AS (
  SELECT company_location FROM postings WHERE company_location IS NOT NULL
  GROUP BY company_location ORDER BY count(*) DESC, company_location ASC LIMIT 1
), mine AS (SELECT p.* FROM postings p JOIN b USING (company_location))
SELECT (SELECT company_location FROM b) AS company_location, 'overall' AS level, NULL::INTEGER AS work_year,
  count(*) AS n, quantile_cont(salary_in_usd, 0.5) AS median_salary,
  100.0 * count(*) FILTER (WHERE work_setting = 'Remote') / count(*) AS remote_pct
FROM mine
UNION ALL
SELECT (SELECT company_location FROM b), 'year', work_year, count(*), quantile_cont(salary_in_usd, 0.5),
  100.0 * count(*) FILTER (WHERE work_setting = 'Remote') / count(*)
FROM mine WHERE work_year IS NOT NULL GROUP BY work_year
"""
