"""Profiling and data-quality operators.

Each report is one or two aggregates over the table; per-column figures are
computed as columns of a single aggregate and then turned into rows with
``inline``, so a table is scanned once however many columns it has.
Duplicate counts group by every column, which pre-aggregates repeated rows
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from payscope.functions.columns import median, round_half_up
from payscope.sources.storage import materialize


def _is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_report(df: DataFrame) -> DataFrame:
    """Per column: null count and percent (2 dp), worst first."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("null_count"),
            round_half_up(F.try_divide(F.lit(100.0) * F.col(f"_n{i}"), F.col("_rows")), 2).alias("null_pct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*entries))).orderBy(F.desc("null_count"), "column_name")


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows and rows beyond the first of each identical group (nulls equal).

    Only a hash of each row is shuffled; whole rows are compared where it repeats.
    The repeated hashes are written first: when they are known to be few, the
    rows that have them are found without moving the others.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = materialize(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_c")).filter("_c > 1").select("_hash"), "repeated_hashes")
    groups = hashed.join(repeated, "_hash", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicates")).select(
        df.select(F.count(F.lit(1))).scalar().alias("total"), "duplicates"
    )


def duplicate_report(df: DataFrame) -> DataFrame:
    """Total rows, duplicate rows and their percent."""
    d = duplicate_count(df)
    return d.select(
        "total", "duplicates", F.try_divide(F.lit(100.0) * F.col("duplicates"), F.col("total")).alias("dup_pct")
    )


def missing_cells(df: DataFrame) -> Column:
    total = None
    for c in df.columns:
        term = F.count_if(_is_missing(df, c))
        total = term if total is None else total + term
    return total


def profile(df: DataFrame, table_name: str, value: str) -> DataFrame:
    """Rows, columns, missing cells and percent, duplicates and percent, median of ``value``."""
    ncols = len(df.columns)
    basic = df.agg(
        F.count(F.lit(1)).alias("rows"),
        missing_cells(df).alias("missing_cells"),
        median(value).alias("median_pay"),
    )
    dups = duplicate_count(df).select("duplicates").scalar()
    both = basic.withColumn("duplicates", dups)
    return both.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        F.lit(ncols).cast("int").alias("columns"),
        F.col("missing_cells").cast("bigint"),
        F.try_divide(F.lit(100.0) * F.col("missing_cells"), F.col("rows") * F.lit(ncols)).alias("missing_pct"),
        "duplicates",
        F.try_divide(F.lit(100.0) * F.col("duplicates"), F.col("rows")).alias("dup_pct"),
        "median_pay",
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Distinct non-null values per column, compared exactly.

    Every cell becomes a (column, value-as-text) pair; grouping on the pair
    first de-duplicates values inside each task, so a low-cardinality column
    costs almost nothing to shuffle.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns]
    )
    long = df.select(F.inline(pairs)).filter(F.col("v").isNotNull())
    distinct_pairs = long.groupBy("column_name", "v").agg(F.lit(1).alias("_one"))
    counts = distinct_pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values")
    )


def dedup_share_shift(df: DataFrame, col_name: str) -> DataFrame:
    """Each value's share of rows, with and without exact duplicate rows, and the shift."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per = groups.groupBy(col_name).agg(F.sum("_c").alias("_with"), F.count(F.lit(1)).alias("_without"))
    totals = per.agg(F.sum("_with").alias("tw"), F.sum("_without").alias("two")).select(F.struct("tw", "two")).scalar()
    out = per.select(
        col_name,
        (F.col("_with") / totals.getField("tw")).alias("share_with"),
        (F.col("_without") / totals.getField("two")).alias("share_without"),
    ).withColumn("abs_shift", F.abs(F.col("share_with") - F.col("share_without")))
    mx = out.agg(F.max("abs_shift")).scalar()
    return out.withColumn("max_shift", mx)


def fence_report(df: DataFrame, table_name: str, value: str, k: float = 1.5) -> DataFrame:
    """p25, p75, fences and the number of rows strictly outside them."""
    v = F.col(value).cast("double")
    q = df.select(F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("q")).select(F.struct(F.col("q")[0].alias("p25"), F.col("q")[1].alias("p75"))).scalar()
    p25, p75 = q.getField("p25"), q.getField("p75")
    lower = p25 - F.lit(k) * (p75 - p25)
    upper = p75 + F.lit(k) * (p75 - p25)
    out = df.agg(F.count_if((v < lower) | (v > upper)).alias("outliers"))
    return out.select(
        F.lit(table_name).alias("table_name"),
        F.lit(value).alias("column_name"),
        p25.alias("p25"),
        p75.alias("p75"),
        lower.alias("lower"),
        upper.alias("upper"),
        "outliers",
    )


def domain_violations(df: DataFrame, col_name: str, allowed: DataFrame, allowed_col: str) -> DataFrame:
    """Non-null values missing from an allowed list, with rows, and the coverage percent.

    The allowed list is a lookup table; the check is an anti join on it.
    """
    vals = df.filter(F.col(col_name).isNotNull()).groupBy(col_name).agg(F.count(F.lit(1)).alias("rows"))
    allowed_vals = allowed.select(F.col(allowed_col).alias(col_name)).distinct()
    bad = vals.join(allowed_vals, col_name, "left_anti")
    good = vals.join(allowed_vals, col_name, "left_semi")
    cover = good.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("g")).scalar()
    total = vals.agg(F.sum("rows")).scalar()
    return bad.select(
        F.col(col_name).alias("value"),
        "rows",
        F.try_divide(F.lit(100.0) * cover, total.cast("double")).alias("coverage_pct"),
    )


def table_diff(a: DataFrame, b: DataFrame, key_a: str, key_b: str, columns: Mapping[str, str], tol: float = 0.0) -> DataFrame:
    """Per compared column: rows compared, mismatches, match rate, largest numeric difference.

    Rows are aligned by key with a full outer join; null equals null, and a
    row present on one side only counts as a mismatch in every column.
    Numeric values within ``tol`` match.
    """
    left = a.select(F.col(key_a).alias("_k"), *[F.col(c).alias(f"a__{i}") for i, c in enumerate(columns)])
    right = b.select(F.col(key_b).alias("_k"), *[F.col(c).alias(f"b__{i}") for i, c in enumerate(columns.values())])
    j = left.join(right, "_k", "full_outer")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, (ca, cb) in enumerate(columns.items()):
        x, y = F.col(f"a__{i}"), F.col(f"b__{i}")
        numeric = isinstance(a.schema[ca].dataType, NumericType) and isinstance(b.schema[cb].dataType, NumericType)
        if numeric:
            same = x.eqNullSafe(y) | (F.abs(x.cast("double") - y.cast("double")) <= F.lit(tol))
            aggs.append(F.max(F.abs(x.cast("double") - y.cast("double"))).alias(f"_d{i}"))
        else:
            same = x.eqNullSafe(y)
            aggs.append(F.lit(None).cast("double").alias(f"_d{i}"))
        aggs.append(F.count_if(~F.coalesce(same, F.lit(False))).alias(f"_m{i}"))
        entries.append(
            F.struct(
                F.lit(ca).alias("column_name"),
                F.col("_rows").alias("compared"),
                F.col(f"_m{i}").alias("mismatches"),
                F.try_divide(F.col("_rows") - F.col(f"_m{i}"), F.col("_rows").cast("double")).alias("match_rate"),
                F.col(f"_d{i}").alias("max_abs_diff"),
            )
        )
    return j.agg(*aggs).select(F.inline(F.array(*entries)))


def cleaning_summary(before: DataFrame, after: DataFrame, flag: str) -> DataFrame:
    """Rows in, out, dropped and flagged; columns added and dropped; whether null counts moved."""
    shared = [c for c in before.columns if c in after.columns]
    added = ",".join(sorted(c for c in after.columns if c not in before.columns))
    dropped = ",".join(sorted(c for c in before.columns if c not in after.columns))
    b = before.agg(F.count(F.lit(1)).alias("rows_in"), *[F.count_if(F.col(c).isNull()).alias(f"_b{i}") for i, c in enumerate(shared)])
    a = after.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col(flag)).alias("rows_flagged"),
        *[F.count_if(F.col(c).isNull()).alias(f"_a{i}") for i, c in enumerate(shared)],
    )
    before_counts = b.select(F.struct(*b.columns)).scalar()
    both = a.withColumn("_before", before_counts).select("*", "_before.*").drop("_before")
    changed = F.lit(False)
    for i in range(len(shared)):
        changed = changed | (F.col(f"_b{i}") != F.col(f"_a{i}"))
    return both.select(
        "rows_in",
        "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
        "rows_flagged",
        F.lit(added).alias("columns_added"),
        F.lit(dropped).alias("columns_dropped"),
        changed.alias("null_rates_changed"),
    )


def rows_per_year(df: DataFrame, table_name: str, year: Column, has_title: bool) -> DataFrame:
    """Rows per year (a null year is a group), with the table's year span on every row."""
    per = df.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("rows"))
    span = per.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).select(F.struct("lo", "hi")).scalar()
    return per.select(
        F.lit(table_name).alias("table_name"),
        F.col("year").cast("int"),
        "rows",
        span.getField("lo").cast("int").alias("min_year"),
        span.getField("hi").cast("int").alias("max_year"),
        F.lit(has_title).alias("has_title"),
    )


def key_overlap(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join size on shared keys and rows of ``a`` with a match, as counts and percents.

    Both sides are reduced to per-key counts first; the pair count is the sum
    of count products, so no row-level join (which could explode on a hot
    key) is ever materialised.  Null keys never match.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    ca = a.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("na"))
    cb = b.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("nb"))
    matched = ca.join(cb, list(keys)).agg(
        F.coalesce(F.sum(F.col("na") * F.col("nb")), F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("matched_rows"),
    )
    rows_a = a.select(F.count(F.lit(1))).scalar()
    return matched.select(
        "pairs",
        F.try_divide(F.lit(100.0) * F.col("pairs"), rows_a.cast("double")).alias("pairs_pct"),
        "matched_rows",
        F.try_divide(F.lit(100.0) * F.col("matched_rows"), rows_a.cast("double")).alias("matched_pct"),
    )
