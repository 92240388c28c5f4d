"""Top-k lists, pages, repeatable samples, facet filters and text search.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a distributed
take-ordered (each task keeps its own k best, the driver merges k per task),
so only k rows per task ever move.  Every order ends with a key so that
ties are broken the same way on every run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import median


def top_values(df: DataFrame, col_name: str, k: int) -> DataFrame:
    """The k commonest non-null values with counts, ties to the smaller value; rank 1..k."""
    counts = df.filter(F.col(col_name).isNotNull()).groupBy(col_name).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(col_name).asc()).limit(k)
    # At most k rows remain: ranking them in one window is free.
    w = Window.orderBy(F.col("n").desc(), F.col(col_name).asc())
    return top.withColumn("rank", F.row_number().over(w))


def top_groups_by_median(
    df: DataFrame, by: str, value: str, min_n: int, k: int, median_name: str, position: str = "position"
) -> DataFrame:
    """Best-paid groups among those with at least ``min_n`` rows, ties to the smaller name."""
    agg = df.filter(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), median(value).alias(median_name)
    ).filter(F.col("n") >= min_n)
    order = [F.col(median_name).desc_nulls_last(), F.col(by).asc()]
    top = agg.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def sorted_page(df: DataFrame, order: Sequence[Column], page: int, size: int = 20) -> DataFrame:
    """One 1-based page of rows in ``order``, with ``position`` and ``pages``.

    Only the first page*size rows are taken (a distributed top-k); the page
    count comes from a scalar count subquery.
    """
    head = df.orderBy(*order).limit(page * size)
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    total = df.select(F.count(F.lit(1)).alias("c")).scalar()
    pages = F.greatest(F.lit(1), F.ceil(total / F.lit(size))).cast("bigint")
    return ranked.filter(F.col("position") > (page - 1) * size).withColumn("pages", pages)


def sample_n(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, rows) distinct rows: the n smallest seeded hashes of the key."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return df.orderBy(h, F.col(key)).limit(n)


def facet_filter(
    df: DataFrame,
    facets: Mapping[str, Sequence[object]],
    ranges: Mapping[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """AND of IN-lists and inclusive ranges; an empty list means no filter on that column.

    Null never matches a list.  The predicate reaches the Parquet scan.
    """
    cond = F.lit(True)
    for c, values in facets.items():
        if values:
            cond = cond & F.col(c).isin(*values)
    for c, (lo, hi) in (ranges or {}).items():
        cond = cond & F.col(c).between(lo, hi)
    return df.filter(cond)


def text_search(df: DataFrame, col_name: str, pattern: str) -> DataFrame:
    """Rows whose ``col_name`` matches a case-insensitive (Unicode) regular expression.

    Null never matches; an empty pattern keeps every row.
    """
    if not pattern:
        return df
    return df.filter(F.col(col_name).rlike("(?iu)" + pattern))
