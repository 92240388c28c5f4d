"""Interquartile-range fences and outlier flags.

Outliers are flagged, never dropped.  The fences are one aggregate over the
table (an exact percentile, partially aggregated before its single-row
shuffle) and reach the rows as a scalar subquery: Spark computes it once and
inlines the value, so no join and no data movement is needed to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iqr_bounds(df: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """One row: p25, p75 (linear interpolation over non-null values), lower, upper."""
    v = F.col(value).cast("double")
    q = df.select(F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    return q.select(
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p75"),
    ).select(
        "p25",
        "p75",
        (F.col("p25") - F.lit(k) * (F.col("p75") - F.col("p25"))).alias("lower"),
        (F.col("p75") + F.lit(k) * (F.col("p75") - F.col("p25"))).alias("upper"),
    )


def fences(df: DataFrame, value: str, k: float = 1.5) -> Column:
    """The fences as one struct-valued scalar subquery (fields ``lower``, ``upper``)."""
    return iqr_bounds(df, value, k).select(F.struct("lower", "upper")).scalar()


def outside(value: Column, fence: Column) -> Column:
    """True strictly outside the fences; a null value is not an outlier."""
    return F.coalesce(
        (value < fence.getField("lower")) | (value > fence.getField("upper")), F.lit(False)
    )


def flag_outliers(
    df: DataFrame,
    value: str,
    flag_col: str,
    k: float = 1.5,
    reference: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``: value strictly outside the IQR fences of ``reference`` (default ``df``)."""
    fence = fences(reference if reference is not None else df, value, k)
    return df.withColumn(flag_col, outside(F.col(value).cast("double"), fence))
