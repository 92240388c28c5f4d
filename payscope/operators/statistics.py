"""Statistical tests and distribution summaries.

Spark reduces each table to sufficient statistics (counts, sums, sample
variances, co-moments) in one aggregate; the few resulting rows get their
p-values or quantiles from :mod:`payscope.functions.distributions`.
Nothing per-row runs in Python.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.functions.distributions import (
    f_upper_p_udf,
    log_norm_cdf,
    normal_quantile_udf,
    t_quantile_udf,
    t_two_sided_p_udf,
)
from payscope.operators.keys import running_total


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def welch_ttest(df: DataFrame, group: str, a: str, b: str, value: str) -> DataFrame:
    """Welch two-sample t-test of ``value`` between group values a and b.

    One row: counts, means, t, Welch-Satterthwaite df, two-sided p and the
    percent gap 100 * (mean_a / mean_b - 1); no row when a side has under 2 rows.
    """
    v = _d(value)
    va = F.when(F.col(group) == a, v)
    vb = F.when(F.col(group) == b, v)
    s = df.agg(
        F.count(va).alias("n_a"),
        F.count(vb).alias("n_b"),
        F.avg(va).alias("mean_a"),
        F.avg(vb).alias("mean_b"),
        F.var_samp(va).alias("_va"),
        F.var_samp(vb).alias("_vb"),
    )
    return _welch_from_moments(s, [])


def welch_ttest_largest_pair(df: DataFrame, group: str, value: str) -> DataFrame:
    """Welch t-test of ``value`` between the two groups with the most non-null values.

    Each group is first reduced to its count, mean and sample variance (a
    partial aggregate, so a hot group costs one partial row per task).  The
    largest group is ``a`` and the next ``b``; equal counts go to the smaller
    group name.  Same columns as :func:`welch_ttest`, led by ``group_a`` and
    ``group_b``; no row when there are fewer than two groups of 2+ values.
    """
    v = _d(value)
    per_group = (
        df.filter(F.col(group).isNotNull() & v.isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("m"), F.var_samp(v).alias("vs"))
    )
    # One row per distinct group value: ranking them in one task is bounded by
    # the number of groups, not by the number of rows.
    ranked = per_group.withColumn("_r", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(group))))
    top = ranked.filter(F.col("_r") <= 2)
    first = F.col("_r") == 1
    second = F.col("_r") == 2
    s = top.agg(
        F.max(F.when(first, F.col(group))).alias("group_a"),
        F.max(F.when(second, F.col(group))).alias("group_b"),
        F.coalesce(F.max(F.when(first, F.col("n"))), F.lit(0)).alias("n_a"),
        F.coalesce(F.max(F.when(second, F.col("n"))), F.lit(0)).alias("n_b"),
        F.max(F.when(first, F.col("m"))).alias("mean_a"),
        F.max(F.when(second, F.col("m"))).alias("mean_b"),
        F.max(F.when(first, F.col("vs"))).alias("_va"),
        F.max(F.when(second, F.col("vs"))).alias("_vb"),
    )
    return _welch_from_moments(s, ["group_a", "group_b"])


def _welch_from_moments(s: DataFrame, lead: list[str]) -> DataFrame:
    """t, df, p and gap from counts, means and sample variances of two sides."""
    s = s.filter((F.col("n_a") >= 2) & (F.col("n_b") >= 2))
    se2a = F.col("_va") / F.col("n_a")
    se2b = F.col("_vb") / F.col("n_b")
    s = s.withColumn("_se", F.sqrt(se2a + se2b)).withColumn(
        "t", F.try_divide(F.col("mean_a") - F.col("mean_b"), F.col("_se"))
    ).withColumn(
        "df",
        F.try_divide(
            (se2a + se2b) * (se2a + se2b),
            se2a * se2a / (F.col("n_a") - 1) + se2b * se2b / (F.col("n_b") - 1),
        ),
    )
    return s.select(
        *lead,
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        "mean_a",
        "mean_b",
        "t",
        "df",
        t_two_sided_p_udf(F.col("t"), F.col("df")).alias("p_value"),
        F.try_divide(F.lit(100.0) * F.col("mean_a"), F.col("mean_b")).alias("_g"),
    ).select(*lead, "n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value", (F.col("_g") - 100.0).alias("gap_pct"))


def one_way_anova(df: DataFrame, group: str, value: str, min_n: int = 30) -> DataFrame:
    """One-way ANOVA over groups with at least ``min_n`` rows.

    F and its p-value use the kept groups only; eta squared divides their
    between-group sum of squares, taken about the grand mean of *all* rows,
    by the total sum of squares of all rows.  No row with fewer than 2 groups.
    """
    v = _d(value)
    base = df.filter(v.isNotNull())
    total = base.agg(
        F.count(F.lit(1)).alias("n_all"), F.avg(v).alias("mean_all"), F.var_pop(v).alias("var_all")
    ).select(F.struct("n_all", "mean_all", "var_all")).scalar()
    groups = base.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("m"), F.var_pop(v).alias("vp")
    ).filter(F.col("n") >= min_n)
    stats = groups.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("nk"),
        F.sum(F.col("n") * F.col("m")).alias("sum_k"),
        F.sum(F.col("n") * F.col("vp")).alias("ssw"),
        F.sum(F.col("n") * F.col("m") * F.col("m")).alias("sq_k"),
        F.sum(F.col("n") * F.pow(F.col("m") - total.getField("mean_all"), 2)).alias("ssb_all"),
    ).filter(F.col("k") >= 2)
    ssb = F.col("sq_k") - F.col("sum_k") * F.col("sum_k") / F.col("nk")
    sst = total.getField("var_all") * total.getField("n_all")
    out = stats.select(
        F.col("k").cast("int").alias("groups"),
        F.try_divide(ssb / (F.col("k") - 1), F.col("ssw") / (F.col("nk") - F.col("k"))).alias("f_stat"),
        (F.col("k") - 1).cast("double").alias("_d1"),
        (F.col("nk") - F.col("k")).cast("double").alias("_d2"),
        F.try_divide(F.col("ssb_all"), sst).alias("eta_squared"),
    )
    effect = (
        F.when(F.col("eta_squared") < 0.06, F.lit("small"))
        .when(F.col("eta_squared") < 0.14, F.lit("medium"))
        .otherwise(F.lit("large"))
    )
    return out.select(
        "groups",
        "f_stat",
        f_upper_p_udf(F.col("f_stat"), F.col("_d1"), F.col("_d2")).alias("p_value"),
        "eta_squared",
        effect.alias("effect"),
    )


def pearson_parts(x: str, y: str) -> list[Column]:
    """n, r over rows where both are non-null (r null on zero variance or n < 2)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, _d(x))
    yv = F.when(both, _d(y))
    r = F.try_divide(F.covar_samp(xv, yv), F.sqrt(F.var_samp(xv) * F.var_samp(yv)))
    return [F.count_if(both).alias("n"), F.when(F.count_if(both) >= 2, r).alias("r")]


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """r, r squared, n, two-sided p (t with n - 2 df) and a strength label by |r|."""
    s = df.agg(*pearson_parts(x, y))
    t = F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2, F.lit(1.0) - F.col("r") * F.col("r")))
    strength = (
        F.when(F.abs("r") < 0.3, F.lit("weak")).when(F.abs("r") < 0.5, F.lit("moderate")).when(F.col("r").isNotNull(), F.lit("strong"))
    )
    return s.select(
        "n",
        "r",
        (F.col("r") * F.col("r")).alias("r_squared"),
        F.when(F.abs("r") >= 1.0, F.lit(0.0))
        .otherwise(t_two_sided_p_udf(t, (F.col("n") - 2).cast("double")))
        .alias("p_value"),
        strength.alias("strength"),
    )


def correlation_matrix(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, one aggregate pass."""
    aggs = []
    names = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            n_col, r_col = pearson_parts(a, b)
            aggs += [n_col.alias(f"n__{a}__{b}"), r_col.alias(f"r__{a}__{b}")]
            names.append((a, b))
        aggs.append(F.count(F.col(a)).alias(f"n__{a}__{a}"))
    wide = df.agg(*aggs)
    entries = []
    for a, b in names:
        for x, y in ((a, b), (b, a)):
            entries.append(
                F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), F.col(f"r__{a}__{b}").alias("r"), F.col(f"n__{a}__{b}").alias("n"))
            )
    for a in cols:
        entries.append(
            F.struct(F.lit(a).alias("col_x"), F.lit(a).alias("col_y"), F.lit(1.0).alias("r"), F.col(f"n__{a}__{a}").alias("n"))
        )
    return wide.select(F.inline(F.array(*entries))).select("col_x", "col_y", "r", F.col("n").cast("bigint"))


def mean_confidence_interval(df: DataFrame, group: str, value: str, level: float = 0.95) -> DataFrame:
    """Mean -/+ t(1 - (1 - level)/2, n - 1) * standard error per group with n >= 2."""
    v = _d(value)
    s = df.filter(v.isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("_sd")
    ).filter(F.col("n") >= 2)
    q = F.lit(1.0 - (1.0 - level) / 2.0)
    tq = t_quantile_udf(q, (F.col("n") - 1).cast("double"))
    half = tq * F.col("_sd") / F.sqrt(F.col("n").cast("double"))
    return s.select(group, "n", "mean", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


def interval_overlap(intervals: DataFrame, col_name: str, order: Sequence[str]) -> DataFrame:
    """For consecutive present levels: whether the lower level's upper bound reaches
    the next level's lower bound."""
    arr = F.array(*[F.lit(v) for v in order])
    present = intervals.filter(F.col(col_name).isin(*order)).withColumn("_o", F.array_position(arr, F.col(col_name)))
    # One row per level.
    w = Window.orderBy("_o")
    nxt = present.select(
        F.col(col_name).alias("level"),
        F.lead(col_name).over(w).alias("next_level"),
        F.col("upper"),
        F.lead("lower").over(w).alias("_next_lower"),
    )
    return nxt.filter(F.col("next_level").isNotNull()).select(
        "level", "next_level", (F.col("upper") >= F.col("_next_lower")).alias("overlaps")
    )


def _moments(v: Column) -> list[Column]:
    return [F.skewness(v), F.kurtosis(v)]


def distribution_shape(df: DataFrame, value: str) -> DataFrame:
    """Mean, median, sample std, population skew and excess kurtosis, skew of ln(1 + x)."""
    v = _d(value)
    base = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    s = base.agg(
        F.avg("v").alias("mean"),
        F.percentile("v", F.lit(0.5)).alias("median"),
        F.stddev_samp("v").alias("std"),
        F.skewness("v").alias("skew"),
        F.kurtosis("v").alias("kurtosis"),
        F.skewness(F.log1p("v")).alias("log_skew"),
    )
    shape = (
        F.when(F.col("skew") > 0.5, F.lit("right-skewed"))
        .when(F.col("skew") < -0.5, F.lit("left-skewed"))
        .otherwise(F.lit("symmetric"))
    )
    return s.withColumn("shape", shape)


def anderson_darling(df: DataFrame, value: str) -> DataFrame:
    """Anderson-Darling normality statistic with estimated mean and sample deviation.

    The sorted positions come from a histogram of distinct values with a
    distributed running count, so tied values share one term:
    for a value with count c after s smaller rows, the positions s+1..s+c
    add c(2s + c) ln F(z) + c(2n - 2s - c) ln(1 - F(z)).
    """
    v = _d(value)
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    # Three numbers: the count, mean and sample deviation.
    p = vals.agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"), F.stddev_samp("v").alias("sd")).first()
    n = F.lit(float(p["n"]))
    mean, sd = F.lit(p["m"]), F.lit(p["sd"])
    hist = vals.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("c"))
    ranked = running_total(hist, "v", "c", "s")
    z = (F.col("v") - mean) / sd
    c, s = F.col("c"), F.col("s")
    term = c * (2 * s + c) * log_norm_cdf(z) + c * (2 * n - 2 * s - c) * log_norm_cdf(-z)
    total = ranked.agg(F.sum(term).alias("_sum"), F.sum("c").alias("_n"))
    nn = F.col("_n")
    stat = -nn - F.col("_sum") / nn
    crit = F.round(F.lit(0.752) / (F.lit(1.0) + F.lit(0.75) / nn + F.lit(2.25) / (nn * nn)), 3)
    return total.filter(nn > 0).select(
        nn.cast("bigint").alias("n"),
        stat.alias("statistic"),
        crit.alias("critical_5pct"),
        (stat < crit).alias("normal"),
    )


def qq_points(spark: SparkSession, df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Sample quantiles at p_i = (i - 0.5)/points against standard normal quantiles."""
    probs = [(i - 0.5) / points for i in range(1, points + 1)]
    v = _d(value)
    q = df.select(F.percentile(v, F.array(*[F.lit(p) for p in probs])).alias("q")).select(
        F.posexplode("q").alias("pos", "sample_q")
    )
    grid = spark.range(1, points + 1).select(
        F.col("id").cast("int").alias("i"), ((F.col("id") - 0.5) / F.lit(float(points))).alias("p")
    )
    grid = grid.withColumn("normal_q", normal_quantile_udf(F.col("p")))
    return grid.join(q, grid["i"] == q["pos"] + 1).select("i", "p", "normal_q", "sample_q")


def _density_batches(grid: np.ndarray, h: float):
    """A mapInPandas step: partial kernel sums of (value, count) rows at every grid point."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(len(grid))
        for batch in batches:
            if batch.empty:
                continue
            x = batch["x"].to_numpy(dtype=float)
            c = batch["c"].to_numpy(dtype=float)
            for lo in range(0, len(x), 4096):
                u = (grid[None, :] - x[lo : lo + 4096, None]) / h
                acc += (c[lo : lo + 4096, None] * np.exp(-0.5 * u * u)).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(1, len(grid) + 1, dtype=np.int32), "k": acc})

    return run


def kernel_density(df: DataFrame, value: str, points: int = 200, lo_q: float = 0.01, hi_q: float = 0.99) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid over the clipped values.

    Values are clipped to their lo_q..hi_q quantiles; the bandwidth is the
    sample deviation of the clipped values times n^(-1/5).  Two small
    aggregates fix the clip bounds and the grid (a handful of numbers).  The
    clipped values are reduced to a (value, count) histogram; each task adds
    up the kernel of its values at every grid point with NumPy and emits one
    partial sum per point, which Spark then totals -- no row is ever paired
    with the grid.
    """
    spark = df.sparkSession
    v = _d(value)
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    q = vals.select(F.percentile("v", F.array(F.lit(lo_q), F.lit(hi_q))).alias("q")).first()["q"]
    if q is None:
        return spark.createDataFrame([], "point int, x double, density double")
    clipped = vals.select(F.least(F.greatest(F.col("v"), F.lit(q[0])), F.lit(q[1])).alias("x"))
    p = clipped.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).first()
    n, sd, lo, hi = p["n"], p["sd"] or 0.0, p["lo"], p["hi"]
    h = sd * n ** -0.2
    grid = np.linspace(lo, hi, points) if points > 1 else np.array([lo])
    if h <= 0:
        h = 1e-300
    hist = clipped.groupBy("x").agg(F.count(F.lit(1)).cast("double").alias("c"))
    partial = hist.mapInPandas(_density_batches(grid, h), "point int, k double")
    sums = partial.groupBy("point").agg(F.sum("k").alias("k"))
    grid_df = spark.createDataFrame([(i + 1, float(g)) for i, g in enumerate(grid)], "point int, x double")
    scale = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    return grid_df.join(sums, "point", "left").select(
        "point", "x", (F.coalesce(F.col("k"), F.lit(0.0)) * F.lit(scale)).alias("density")
    )


def trendline(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x over rows with both values."""
    xv, yv = _d(x), _d(y)
    return df.agg(
        F.regr_count(yv, xv).cast("bigint").alias("n"),
        F.regr_slope(yv, xv).alias("slope"),
        F.regr_intercept(yv, xv).alias("intercept"),
        F.regr_r2(yv, xv).alias("r_squared"),
    )
