"""Ranks, year-over-year growth, running windows and series extremes.

Windows here run over *aggregated* rows (one per group and year, or one per
distinct value), never over raw fact rows partitioned by a few hot keys.
Per-row ranks inside a large category are computed from a histogram of
distinct values and joined back, so a category holding a third of the rows
is not sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import median, round_half_up


def peer_rank(df: DataFrame, by: str, value: str, keep: Sequence[str]) -> DataFrame:
    """Per row: rank by value descending within ``by`` (ties share, gaps follow),
    percent rank ascending x 100 (1 dp), rounded group mean, and the gap to it.

    Ranks come from counts of smaller and larger values, computed on the
    (group, value) histogram and joined back on (group, value).
    """
    v = F.col(value)
    hist = df.filter(v.isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(by)
    w_run = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    stats = hist.select(
        by,
        value,
        F.coalesce(F.sum("_c").over(w_run), F.lit(0)).alias("_below"),
        F.col("_c"),
        F.sum("_c").over(w_all).alias("_n"),
        (F.sum(F.col("_c") * F.col(value).cast("double")).over(w_all)).alias("_sum"),
    ).select(
        F.col(by).alias("_by"),
        F.col(value).alias("_v"),
        (F.col("_n") - F.col("_below") - F.col("_c") + 1).cast("int").alias("salary_rank"),
        F.when(F.col("_n") <= 1, F.lit(0.0))
        .otherwise(round_half_up(F.lit(100.0) * F.col("_below") / (F.col("_n") - 1), 1))
        .alias("pct_rank"),
        round_half_up(F.col("_sum") / F.col("_n"), 0).alias("category_avg"),
    )
    joined = df.join(stats, (df[by].eqNullSafe(stats["_by"])) & (df[value] == stats["_v"]), "left")
    return joined.select(
        *keep,
        "salary_rank",
        "pct_rank",
        "category_avg",
        (F.col(value).cast("double") - F.col("category_avg")).alias("diff_from_avg"),
    )


def yearly_median(df: DataFrame, by: Sequence[str], year: str, value: str, with_count: bool = False) -> DataFrame:
    aggs = [median(value).alias("median_salary")]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("n"))
    return df.groupBy(*by, year).agg(*aggs)


def yoy_median_growth(df: DataFrame, by: str, year: str, value: str) -> DataFrame:
    """Median per group and year against the previous *observed* year (1 dp percent)."""
    med = yearly_median(df, [by], year, value)
    w = Window.partitionBy(by).orderBy(year)
    prev = F.lag("median_salary").over(w)
    out = med.withColumn("prev_median", prev)
    growth = F.when(
        F.col("prev_median") != 0,
        round_half_up(F.lit(100.0) * (F.col("median_salary") - F.col("prev_median")) / F.col("prev_median"), 1),
    )
    return out.select(by, year, "median_salary", "prev_median", growth.alias("growth_pct"))


def calendar_yoy(df: DataFrame, by: str, year: str, value: str) -> DataFrame:
    """Prior *calendar* year (year - 1 exactly) median and count, and growth fractions."""
    cur = yearly_median(df, [by], year, value, with_count=True)
    prior = cur.select(
        F.col(by).alias("_by"),
        (F.col(year) + 1).alias("_year"),
        F.col("n").alias("prior_n"),
        F.col("median_salary").alias("prior_median"),
    )
    joined = cur.join(
        prior, cur[by].eqNullSafe(prior["_by"]) & (cur[year] == prior["_year"]), "left"
    )
    return joined.select(
        by,
        year,
        "n",
        "median_salary",
        "prior_n",
        "prior_median",
        F.when(F.col("prior_median") != 0, (F.col("median_salary") - F.col("prior_median")) / F.col("prior_median")).alias("median_growth"),
        F.when(F.col("prior_n") != 0, (F.col("n") - F.col("prior_n")) / F.col("prior_n")).alias("count_growth"),
    )


def rolling_mean(df: DataFrame, year: str, value: str, years: int = 3) -> DataFrame:
    """Row-weighted mean over years [y - years + 1, y] for each year present."""
    per_year = df.groupBy(year).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.col(value)).alias("_nv"),
        F.sum(F.col(value).cast("double")).alias("_s"),
    )
    # One row per year: an unpartitioned window over it is tiny.
    w = Window.orderBy(year).rangeBetween(-(years - 1), 0)
    return per_year.select(
        year,
        F.sum("_n").over(w).cast("bigint").alias("rows"),
        (F.sum("_s").over(w) / F.sum("_nv").over(w)).alias("rolling_mean"),
    )


def rank_groups(df: DataFrame, by: str, value: str, rank_name: str, min_n: int = 0) -> DataFrame:
    """Per group: n, median, rank by median descending (ties share).

    With ``min_n`` the thin groups are removed *before* ranking; with 0 every
    group is ranked, so a later filter keeps the overall ranks.
    """
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), median(value).alias("median_salary"))
    if min_n:
        agg = agg.filter(F.col("n") >= min_n)
    # One row per group: an unpartitioned window over the aggregate.
    w = Window.orderBy(F.col("median_salary").desc_nulls_last())
    return agg.withColumn(rank_name, F.rank().over(w))


def country_benchmarks(df: DataFrame, by: str, value: str, min_n: int = 30) -> DataFrame:
    """Groups with at least ``min_n`` rows: n, rounded mean, median, rank by median
    (ties share), and percent of the top median (1 dp).  Filter first, rank second."""
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        round_half_up(F.avg(F.col(value).cast("double")), 0).alias("avg_salary"),
        median(value).alias("median_salary"),
    ).filter(F.col("n") >= min_n)
    w_rank = Window.orderBy(F.col("median_salary").desc_nulls_last())
    w_all = Window.partitionBy(F.lit(0))
    return agg.select(
        by,
        "n",
        "avg_salary",
        "median_salary",
        F.rank().over(w_rank).alias("salary_rank"),
        round_half_up(F.lit(100.0) * F.col("median_salary") / F.max("median_salary").over(w_all), 1).alias("pct_of_top_country"),
    )


def share_within_year(df: DataFrame, year: str, col_name: str, value: str) -> DataFrame:
    """Per year and member: n, percent of the year (1 dp), rounded mean."""
    agg = df.groupBy(year, col_name).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(value).cast("double")).alias("_avg")
    )
    w = Window.partitionBy(year)
    return agg.select(
        year,
        col_name,
        "n",
        round_half_up(F.lit(100.0) * F.col("n") / F.sum("n").over(w), 1).alias("pct_of_year"),
        round_half_up(F.col("_avg"), 0).alias("avg_salary"),
    )


def top_titles_per_group(df: DataFrame, by: str, title: str, value: str, n: int = 3, min_n: int = 10) -> DataFrame:
    """Dense rank of titles by rounded mean within each group; ties can exceed ``n`` rows."""
    agg = df.groupBy(by, title).agg(
        F.count(F.lit(1)).alias("n"), round_half_up(F.avg(F.col(value).cast("double")), 0).alias("avg_salary")
    ).filter(F.col("n") >= min_n)
    w = Window.partitionBy(by).orderBy(F.col("avg_salary").desc())
    return agg.withColumn("title_rank", F.dense_rank().over(w)).filter(F.col("title_rank") <= n)


def step_growth(df: DataFrame, col_name: str, order: Sequence[str], value: str) -> DataFrame:
    """Median per ordered level and percent rise from the previous present level."""
    arr = F.array(*[F.lit(v) for v in order])
    agg = df.filter(F.col(col_name).isin(*order)).groupBy(col_name).agg(median(value).alias("median_salary"))
    agg = agg.withColumn("_ord", F.array_position(arr, F.col(col_name)))
    w = Window.orderBy("_ord")
    prev = F.lag("median_salary").over(w)
    return agg.select(
        col_name,
        "median_salary",
        F.when(prev != 0, F.lit(100.0) * (F.col("median_salary") / prev - 1)).alias("step_pct"),
    )


def series_extremes(series: DataFrame, by: str, time: str, value: str) -> DataFrame:
    """Per series: peak and its (earliest) time, largest fall between consecutive
    present times and the later time of it (earliest on ties), latest over peak."""
    w = Window.partitionBy(by).orderBy(time)
    with_drop = series.withColumn("_drop", F.lag(value).over(w) - F.col(value))
    agg = with_drop.groupBy(by).agg(
        F.max(value).alias("peak_value"),
        F.min_by(time, F.struct((-F.col(value)).alias("v"), F.col(time).alias("t"))).alias("peak_year"),
        F.max(F.when(F.col("_drop") > 0, F.col("_drop"))).alias("largest_drop"),
        F.min_by(
            F.when(F.col("_drop") > 0, F.col(time)),
            F.when(F.col("_drop") > 0, F.struct((-F.col("_drop")).alias("d"), F.col(time).alias("t"))),
        ).alias("drop_year"),
        F.max_by(value, time).alias("_latest"),
    )
    return agg.select(
        by,
        "peak_value",
        F.col("peak_year").cast("int"),
        "largest_drop",
        F.col("drop_year").cast("int"),
        F.when(F.col("peak_value") != 0, F.col("_latest") / F.col("peak_value")).alias("latest_vs_peak"),
    )
