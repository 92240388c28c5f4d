"""Distribution functions for test statistics.

Spark SQL has no distribution functions, so p-values and t quantiles come
from the regularised incomplete beta function written here.  They are applied
as vectorised pandas UDFs to *aggregated* rows only (one row per test or per
group), after Spark has reduced the data to sufficient statistics.

:func:`log_norm_cdf` is different: it is a pure column expression (a
Chebyshev fit of ``erfc`` with fractional error below 1.2e-7 everywhere), so a
per-row normal CDF stays on the JVM and is safe in both tails.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_STD_NORMAL = NormalDist()


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    eps = 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    max_iter = 200000
    for m in range(1, max_iter):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_ppf(p: float) -> float:
    return _STD_NORMAL.inv_cdf(p)


def t_sf_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of a Student t statistic."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    if df > 1e7:
        return math.erfc(abs(t) / math.sqrt(2.0))
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    p_two = t_sf_two_sided(t, df)
    return 1.0 - p_two / 2.0 if t >= 0 else p_two / 2.0


def t_ppf(q: float, df: float) -> float:
    """Quantile of Student t by bisection on the CDF."""
    if df is None or math.isnan(df) or df <= 0 or not 0.0 < q < 1.0:
        return float("nan")
    if df > 1e7:
        return normal_ppf(q)
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > q:
        lo *= 2.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper-tail probability of an F statistic."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def _nan_to_none(x: float):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pandas_udf(DoubleType())
def t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([_nan_to_none(t_sf_two_sided(a, b)) if pd.notna(a) and pd.notna(b) else None for a, b in zip(t, df)], dtype="float64")


@pandas_udf(DoubleType())
def f_upper_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series(
        [_nan_to_none(f_sf(a, b, c)) if pd.notna(a) and pd.notna(b) and pd.notna(c) else None for a, b, c in zip(f, d1, d2)],
        dtype="float64",
    )


@pandas_udf(DoubleType())
def t_quantile_udf(q: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([_nan_to_none(t_ppf(a, b)) if pd.notna(a) and pd.notna(b) else None for a, b in zip(q, df)], dtype="float64")


@pandas_udf(DoubleType())
def normal_quantile_udf(p: pd.Series) -> pd.Series:
    return pd.Series([normal_ppf(a) if pd.notna(a) and 0.0 < a < 1.0 else None for a in p], dtype="float64")


# Chebyshev coefficients of the erfc fit t*exp(-x^2 + P(t)), t = 1/(1 + x/2)
# (fractional error below 1.2e-7 for every x >= 0), lowest power first.
_ERFC_COEFFS = [
    -1.26551223,
    1.00002368,
    0.37409196,
    0.09678418,
    -0.18628806,
    0.27886807,
    -1.13520398,
    1.48851587,
    -0.82215223,
    0.17087277,
]


def _log_erfc_nonneg(x: Column) -> Column:
    """ln erfc(x) for x >= 0 as a column expression."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * x)
    poly = F.lit(_ERFC_COEFFS[-1])
    for coef in reversed(_ERFC_COEFFS[:-1]):
        poly = F.lit(coef) + t * poly
    return F.log(t) - x * x + poly


def log_norm_cdf(z: Column) -> Column:
    """ln Phi(z) for the standard normal, accurate in both tails."""
    x = -z / F.lit(math.sqrt(2.0))
    ax = F.abs(x)
    log_erfc = _log_erfc_nonneg(ax)
    # Phi(z) = erfc(x)/2; for x < 0, erfc(x) = 2 - erfc(|x|).
    return F.when(x >= 0, F.lit(math.log(0.5)) + log_erfc).otherwise(
        F.log1p(-F.lit(0.5) * F.exp(log_erfc))
    )


def norm_cdf(z: Column) -> Column:
    """Phi(z) as a column expression."""
    return F.exp(log_norm_cdf(z))
