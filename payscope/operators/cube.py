"""Measures for every combination of some dimensions, and the parts of a change between periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import pct


def pay_cube(
    df: DataFrame,
    slicers: Sequence[str],
    value: str = "salary_in_usd",
    country: str = "company_location",
    title: str = "job_title",
    outlier_flag: str = "salary_is_outlier",
    setting: str = "work_setting",
    thin_below: int = 30,
) -> DataFrame:
    """One row per choice of ``slicers`` and combination of their values that occurs; a null slicer means all values.

    Rows are first counted per combination and pay, so that only those counts,
    and the distinct titles, are repeated for each of the ``2**len(slicers)``
    choices.  A slicer value that is itself null gives a row of its own, next
    to the one for all values.
    """
    by = list(slicers)
    counted = df.groupBy(*by, F.col(value).alias("_pay")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(outlier_flag).alias("_outliers"),
        F.count_if(F.col(setting) == "Remote").alias("_remote"),
    )
    n = F.sum("_n")
    measures = counted.cube(*by).agg(
        F.grouping_id().alias("_choice"),
        n.alias("n"),
        (F.sum(F.col("_pay").cast("double") * F.col("_n")) / F.sum(F.when(F.col("_pay").isNotNull(), F.col("_n")))).alias("mean_salary"),
        F.percentile("_pay", F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)), F.col("_n")).alias("_quantiles"),
        pct(F.sum("_outliers"), n).alias("outlier_pct"),
        pct(F.sum("_remote"), n).alias("remote_pct"),
    )
    names = df.select(*by, F.col(country).alias("_country"), F.col(title).alias("_title")).distinct()
    distinct = names.cube(*by).agg(
        F.grouping_id().alias("_choice"), F.count_distinct("_country").alias("countries"), F.count_distinct("_title").alias("titles")
    )
    same = measures["_choice"] == distinct["_choice"]
    for c in by:
        same = same & measures[c].eqNullSafe(distinct[c])
    joined = measures.join(distinct, same)
    return joined.select(
        *[measures[c] for c in by],
        "n",
        "mean_salary",
        *[F.col("_quantiles")[i].alias(f"{name}_salary") for i, name in enumerate(("median", "p25", "p75"))],
        "countries",
        "titles",
        "outlier_pct",
        "remote_pct",
        (F.col("n") < thin_below).alias("thin"),
    )


def explain_changes(df: DataFrame, period: str, groups: Sequence[str], value: str) -> DataFrame:
    """Each period's change in mean ``value`` since the one before, as an effect of the values and one of the mix of groups.

    A group found in both periods moves the mean by the rise of its own mean at
    its average share, and by the rise of its share at its average mean.  One
    found in only one of them is all mix.  Each group and period is reduced to
    a count and a mean first; a period then meets the next one in the same
    aggregate, without a join of groups.
    """
    by = list(groups)
    cells = df.groupBy(F.col(period).alias("_period"), *by).agg(F.count(value).alias("_n"), F.avg(F.col(value).cast("double")).alias("_mean"))
    in_order = Window.orderBy("_period")  # one row per period
    periods = (
        cells.groupBy("_period")
        .agg(F.sum("_n").alias("_total"), (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("_overall"))
        .select("*", F.lead("_period").over(in_order).alias("_next"), F.lag("_period").over(in_order).alias("_previous"), F.lag("_overall").over(in_order).alias("_before"))
    )
    shares = cells.join(periods.select("_period", "_total", "_next"), "_period").withColumn("_share", F.col("_n") / F.col("_total"))
    roles = F.array(F.struct(F.col("_period").alias("at"), F.lit(True).alias("now")), F.struct(F.col("_next").alias("at"), F.lit(False).alias("now")))
    both = shares.select(*by, "_share", "_mean", F.inline(roles)).filter("at is not null").groupBy("at", *by)

    def of(column: str, now: str):
        return F.max(F.when(F.expr(now), F.col(column)))

    both = both.agg(of("_share", "now").alias("s1"), of("_mean", "now").alias("m1"), of("_share", "not now").alias("s0"), of("_mean", "not now").alias("m0"))
    matched = F.col("s0").isNotNull() & F.col("s1").isNotNull()
    pay = F.when(matched, F.expr("(s0 + s1) / 2 * (m1 - m0)")).otherwise(0.0)
    mix = F.when(matched, F.expr("(s1 - s0) * (m0 + m1) / 2")).otherwise(F.expr("coalesce(s1 * m1, 0) - coalesce(s0 * m0, 0)"))
    effects = both.groupBy("at").agg(
        F.sum(pay).alias("pay_effect"), F.sum(mix).alias("mix_effect"), F.coalesce(F.lit(100) * F.sum(F.when(matched, F.col("s1"))), F.lit(0.0)).alias("matched_pct")
    )
    out = periods.filter("_previous is not null").join(effects, F.col("_period") == F.col("at"))
    return out.select(
        F.col("_period").alias(period),
        F.col("_previous").alias("previous_year"),
        F.col("_before").alias("mean_before"),
        F.col("_overall").alias("mean_after"),
        (F.col("_overall") - F.col("_before")).alias("change"),
        "pay_effect",
        "mix_effect",
        "matched_pct",
    )
