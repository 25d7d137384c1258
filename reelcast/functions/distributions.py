"""Distribution functions for test statistics.

Normal tails and the Kolmogorov series are native column expressions. The
Student t distribution needs the regularised incomplete beta function; it is
evaluated by a scalar pandas UDF, which only ever runs on aggregated result
rows (one row per test), never on the data itself.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def erfc(x: Column) -> Column:
    """Complementary error function for x >= 0 (Chebyshev fit, relative error < 1.2e-7)."""
    t = 1.0 / (1.0 + 0.5 * x)
    # Coefficients of the Chebyshev approximation of erfc (Numerical Recipes, erfcc).
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-x * x + poly)


def normal_two_sided_p(z: Column) -> Column:
    """2 * (1 - Phi(|z|)) = erfc(|z| / sqrt(2))."""
    return erfc(F.abs(z) / math.sqrt(2.0))


def kolmogorov_p(t: Column, terms: int = 100) -> Column:
    """Asymptotic Kolmogorov tail Q(t) = 2 sum_{j>=1} (-1)^(j-1) exp(-2 j^2 t^2); 1 at t = 0.

    Below t = 1 that series converges slowly, and its equal
    1 - sqrt(2 pi) / t * sum_{j>=1} exp(-(2j - 1)^2 pi^2 / (8 t^2)) is used.
    """
    js = F.sequence(F.lit(1), F.lit(terms))
    series = F.aggregate(
        js, F.lit(0.0),
        lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(F.lit(-2.0) * j * j * t * t))
    q = F.least(F.greatest(2.0 * series, F.lit(0.0)), F.lit(1.0))
    small = F.aggregate(
        F.sequence(F.lit(1), F.lit(5)), F.lit(0.0),
        lambda acc, j: acc + F.exp(-F.pow(2 * j - 1, F.lit(2)) * (math.pi ** 2 / 8) / (t * t)))
    return (F.when(t <= 0, F.lit(1.0))
            .when(t < 1, 1.0 - math.sqrt(2 * math.pi) / t * small).otherwise(q))


# ---------------------------------------------------------------- Student t

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def reg_inc_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p_value(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return reg_inc_beta(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float:
    """Inverse CDF of Student's t (p in (0, 1)) by bisection on the tail."""
    if df is None or df <= 0 or not (0.0 < p < 1.0):
        return float("nan")
    if p == 0.5:
        return 0.0
    upper = p > 0.5
    tail = 2.0 * (1.0 - p if upper else p)  # two-sided tail mass at the quantile
    lo, hi = 0.0, 1.0
    while t_two_sided_p_value(hi, df) > tail:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p_value(mid, df) > tail:
            lo = mid
        else:
            hi = mid
    q = 0.5 * (lo + hi)
    return q if upper else -q


@pandas_udf(DoubleType())
def t_p_value_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [None if (pd.isna(a) or pd.isna(b)) else t_two_sided_p_value(float(a), float(b))
           for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    out = [None if (pd.isna(a) or pd.isna(b)) else t_quantile(float(a), float(b))
           for a, b in zip(p, df)]
    return pd.Series(out, dtype="float64")
