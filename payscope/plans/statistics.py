"""Statistical analysis jobs: tests, correlations, intervals, regression, distributions.

Each job reduces the table to sufficient statistics with Spark and attaches
p-values or quantiles to the few resulting rows.  SQL constants cover the
results that plain SQL can state (no distribution functions there).
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from payscope.functions.distributions import f_sf
from payscope.operators import statistics as st
from payscope.operators.cleaning import EXPERIENCE_ORDER
from payscope.functions.columns import parse_years
from payscope.plans.inputs import clean_postings, raw, survey_pay_subset

# The pay column of each source, as (source_dataset, table, column).
SOURCE_PAY_COLUMNS = [
    ("postings", "job_postings", "salary_in_usd"),
    ("pay_reports", "pay_reports", "totalyearlycompensation"),
    ("survey", "survey_responses", "ConvertedCompYearly"),
]


def welch_ttest_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of posting pay, remote against in-person."""
    return st.welch_ttest(clean_postings(spark, data_dir), "work_setting", "Remote", "In-person", "salary_in_usd")


def anova_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of posting pay across experience levels (groups of 30+)."""
    return st.one_way_anova(clean_postings(spark, data_dir), "experience_level", "salary_in_usd", 30)


def welch_ttest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of posting pay between the two company countries with the most postings."""
    return st.welch_ttest_largest_pair(clean_postings(spark, data_dir), "company_location", "salary_in_usd")


def anova_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of posting pay across job categories (groups of 30+)."""
    return st.one_way_anova(clean_postings(spark, data_dir), "job_category", "salary_in_usd", 30)


def pearson_survey_years_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of professional coding years and dollar pay among paid survey respondents.

    "Less than 1 year" counts as 0.5 and "More than 50 years" as 51; other
    answers that are not numbers drop out with the pairs that lack pay.
    """
    paid = survey_pay_subset(spark, data_dir).withColumn("years_code_pro", parse_years("YearsCodePro", 51.0))
    return st.pearson_test(paid, "years_code_pro", "ConvertedCompYearly")


def pearson_experience_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of years of experience and total pay in pay reports, with its test."""
    return st.pearson_test(raw(spark, data_dir, "pay_reports"), "yearsofexperience", "totalyearlycompensation")


CORRELATION_COLUMNS = [
    "totalyearlycompensation",
    "basesalary",
    "stockgrantvalue",
    "bonus",
    "yearsofexperience",
    "yearsatcompany",
]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations among pay and tenure columns of pay reports."""
    return st.correlation_matrix(spark, raw(spark, data_dir, "pay_reports"), CORRELATION_COLUMNS)


def _corr_sql() -> str:
    parts = []
    cols = CORRELATION_COLUMNS
    for a in cols:
        for b in cols:
            if a == b:
                parts.append(f"SELECT '{a}' AS col_x, '{a}' AS col_y, 1.0 AS r, count({a}) AS n FROM pay_reports")
            else:
                parts.append(
                    f"SELECT '{a}', '{b}', CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                    f"AND var_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
                    f"THEN covar_samp({a}, {b}) / sqrt(var_samp({a}) FILTER (WHERE {b} IS NOT NULL) * var_samp({b}) FILTER (WHERE {a} IS NOT NULL)) END, "
                    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) FROM pay_reports"
                )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def mean_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean posting pay with a 95 percent t interval per experience level."""
    return st.mean_confidence_interval(clean_postings(spark, data_dir), "experience_level", "salary_in_usd", 0.95)


def interval_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each experience level's pay interval reaches the next level's."""
    intervals = mean_confidence_interval(spark, data_dir)
    return st.interval_overlap(intervals, "experience_level", EXPERIENCE_ORDER)


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, skew, kurtosis and log skew of each source's pay."""
    out = None
    for source, table, column in SOURCE_PAY_COLUMNS:
        one = st.distribution_shape(raw(spark, data_dir, table), column).select(
            F.lit(source).alias("source_dataset"), "*"
        )
        out = one if out is None else out.unionByName(one)
    return out


def _shape_sql() -> str:
    parts = []
    for source, table, column in SOURCE_PAY_COLUMNS:
        parts.append(
            f"""
SELECT '{source}' AS source_dataset, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS std,
  avg(power(x - m, 3)) / power(avg(power(x - m, 2)), 1.5) AS skew,
  avg(power(x - m, 4)) / power(avg(power(x - m, 2)), 2) - 3 AS kurtosis,
  avg(power(lx - lm, 3)) / power(avg(power(lx - lm, 2)), 1.5) AS log_skew
FROM (SELECT x, avg(x) OVER () AS m, ln(1 + x) AS lx, avg(ln(1 + x)) OVER () AS lm
      FROM (SELECT CAST({column} AS DOUBLE) AS x FROM {table} WHERE {column} IS NOT NULL))"""
        )
    body = "\nUNION ALL\n".join(parts)
    return f"""
SELECT *, CASE WHEN skew > 0.5 THEN 'right-skewed' WHEN skew < -0.5 THEN 'left-skewed' ELSE 'symmetric' END AS shape
FROM ({body})
"""


DISTRIBUTION_SHAPE_SQL = _shape_sql()


def anderson_darling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anderson-Darling normality statistic of posting pay and the 5 percent critical value."""
    return st.anderson_darling(raw(spark, data_dir, "job_postings"), "salary_in_usd")


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting pay quantiles against standard normal quantiles on 200 grid points."""
    return st.qq_points(spark, raw(spark, data_dir, "job_postings"), "salary_in_usd", 200)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each source's pay on a clipped 200-point grid."""
    out = None
    for source, table, column in SOURCE_PAY_COLUMNS:
        one = st.kernel_density(raw(spark, data_dir, table), column, 200).select(
            F.lit(source).alias("source_dataset"), F.col("point").cast("int"), "x", "density"
        )
        out = one if out is None else out.unionByName(one)
    return out


def trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of total pay on years of experience over all pay reports."""
    return st.trendline(raw(spark, data_dir, "pay_reports"), "yearsofexperience", "totalyearlycompensation")


TRENDLINE_SQL = """
SELECT regr_count(totalyearlycompensation, yearsofexperience) AS n,
  regr_slope(totalyearlycompensation, yearsofexperience) AS slope,
  regr_intercept(totalyearlycompensation, yearsofexperience) AS intercept,
  regr_r2(totalyearlycompensation, yearsofexperience) AS r_squared
FROM pay_reports
"""


def ols_pay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of posting pay on level order and setting and size dummies.

    Dummies leave out the alphabetically first value of each column.  The fit
    is MLlib's normal-equation solver, which aggregates X'X and X'y over the
    partitions; the overall F and its p-value follow from R squared.
    """
    df = clean_postings(spark, data_dir).filter(F.col("experience_level_rank").isNotNull())
    df = df.withColumn("level", (F.col("experience_level_rank") - 1).cast("double"))
    terms = ["level"]
    for column in ("work_setting", "company_size"):
        # The category domain of a column: a handful of distinct labels.
        values = sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)
        for v in values[1:]:
            name = f"{column}={v}"
            df = df.withColumn(name, (F.col(column) == v).cast("double"))
            terms.append(name)
    assembled = VectorAssembler(inputCols=terms, outputCol="features", handleInvalid="skip").transform(
        df.withColumn("label", F.col("salary_in_usd").cast("double"))
    )
    model = LinearRegression(solver="normal", regParam=0.0, fitIntercept=True, standardization=False).fit(assembled)
    summary = model.summary
    n, k = summary.numInstances, len(terms)
    r2 = float(summary.r2)
    f_stat = (r2 / k) / ((1.0 - r2) / (n - k - 1)) if r2 < 1.0 and n > k + 1 else None
    p = f_sf(f_stat, k, n - k - 1) if f_stat is not None else None
    rows = [("intercept", float(model.intercept), r2, f_stat, p)] + [
        (t, float(c), r2, f_stat, p) for t, c in zip(terms, model.coefficients.toArray())
    ]
    schema = StructType(
        [
            StructField("term", StringType()),
            StructField("coef", DoubleType()),
            StructField("r_squared", DoubleType()),
            StructField("f_stat", DoubleType()),
            StructField("p_value", DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
