"""Column-expression helpers.

Everything here builds a Spark ``Column`` from built-in functions, so it runs
inside whole-stage code generation on the JVM; no Python runs per row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    ``trim`` with no argument removes spaces only; ``btrim`` with the white
    space set removes all of them without a regular expression.  Case and
    inner text are untouched; null stays null.
    """
    return F.btrim(col(c), F.lit(WHITESPACE))


def ordinal(c: ColumnOrName, order: Sequence[str]) -> Column:
    """1-based position of the value in a business order, null when absent."""
    arr = F.array(*[F.lit(v) for v in order])
    return F.nullif(F.array_position(arr, col(c)), F.lit(0)).cast("int")


def recode(c: ColumnOrName, mapping: dict[str, str]) -> Column:
    """Map codes to labels through a literal map; unmapped values become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(c))


def split_items(c: ColumnOrName, sep: str = ";") -> Column:
    """Split a delimited multi-select answer into stripped, non-empty items.

    White space around each separator and at both ends is removed first (one
    regular expression per answer), so the split yields stripped items; empty
    items are then removed.  Only built-in array functions are used, which
    keeps the expression inside generated code.  Order and repeats are kept;
    a null answer gives null.
    """
    ws = "[ \\t\\n\\r\\f\\x0B]*"
    normalized = F.btrim(F.regexp_replace(col(c), ws + re.escape(sep) + ws, sep), F.lit(WHITESPACE))
    return F.array_remove(F.split(normalized, re.escape(sep)), "")


def currency_code(c: ColumnOrName) -> Column:
    """The three-letter code that leads a currency answer, else null."""
    return F.nullif(F.regexp_extract(strip_ws(c), r"^([A-Z]{3})(\s|$)", 1), F.lit(""))


def parse_years(c: ColumnOrName, top: float = 50.0) -> Column:
    """Years as text to a number: under one year is 0.5, over fifty is ``top``."""
    x = col(c)
    return (
        F.when(x == "Less than 1 year", F.lit(0.5))
        .when(x == "More than 50 years", F.lit(float(top)))
        .otherwise(x.try_cast("double"))
    )


def pick_by_priority(c: ColumnOrName, rules: Sequence[tuple[str, str]]) -> Column:
    """Reduce a multi-select to one label: the first rule whose text it contains."""
    x = col(c)
    out = None
    for needle, label in rules:
        cond = x.contains(needle)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def null_if_longer(c: ColumnOrName, max_len: int = 20) -> Column:
    """Null an over-long value (keeping the row)."""
    x = col(c)
    return F.when(F.length(x) <= max_len, x)


def round_half_up(c: ColumnOrName, digits: int = 0) -> Column:
    """Round halves away from zero (``round`` uses HALF_UP), as a double."""
    return F.round(col(c), digits).cast("double")


def pct(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """100 * numerator / denominator, null on a zero or null base."""
    return F.try_divide(col(numerator).cast("double") * 100.0, col(denominator).cast("double"))


def median(c: ColumnOrName) -> Column:
    """Exact median with linear interpolation between the middle values.

    Spark keeps one count per distinct value per group (partially aggregated
    before the shuffle), so memory grows with the number of distinct values,
    not with rows.
    """
    return F.percentile(col(c).cast("double"), F.lit(0.5))


def quantile(c: ColumnOrName, p: float) -> Column:
    """Exact quantile, linear interpolation (as :func:`median`)."""
    return F.percentile(col(c).cast("double"), F.lit(float(p)))
