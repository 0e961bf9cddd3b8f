"""Tail probabilities and test statistics for regression summaries."""

from __future__ import annotations

import math
from functools import cache

# Cap the degrees of freedom: beyond this the tails have converged and log-gamma loses precision.
_LIMIT_DF = 1e8


def _regularised_incomplete_beta(
    a: float, b: float, x: float, one_minus_x: float
) -> float:
    """Return the regularised incomplete beta function at ``x``.

    Evaluates the continued fraction in DLMF 8.17.22 with the modified Lentz method.
    """
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - _regularised_incomplete_beta(b, a, one_minus_x, x)
    fraction, c, d = 1.0, 1.0, 0.0
    for n in range(1, 200_000):
        m = n // 2
        term = (
            x
            * (-(a + m) * (a + b + m) if n % 2 else m * (b - m))
            / ((a + n - 1) * (a + n))
        )
        c = 1 + term / c or 1e-300
        d = 1 / (1 + term * d or 1e-300)
        fraction *= c * d
        if n % 2 and abs(c * d - 1) < 1e-14:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )


def f_tail(value: float, df_model: float, df_resid: float) -> float:
    """Return the upper-tail probability of the F distribution at ``value``."""
    if math.isnan(value):
        return math.nan
    df_resid = min(df_resid, _LIMIT_DF)
    total = df_resid + df_model * value
    return _regularised_incomplete_beta(
        df_resid / 2, df_model / 2, df_resid / total, df_model * value / total
    )


def t_two_sided(value: float, df: float) -> float:
    """Return the two-sided p-value of ``value`` under Student's t distribution."""
    return f_tail(value * value, 1, df)


@cache
def t_critical(level: float, df: float) -> float:
    """Return the two-sided critical value of Student's t at the given confidence ``level``."""
    low, high = 0.0, 1.0
    while t_two_sided(high, df) > 1 - level:
        low, high = high, 2 * high
    for _ in range(52):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if t_two_sided(middle, df) > 1 - level else (low, middle)
        )
    return high


def jarque_bera(n: int, skew: float, kurtosis: float) -> float:
    """Return the Jarque-Bera normality statistic; ``kurtosis`` is 3 for a normal distribution."""
    return n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)


def omnibus(n: int, skew: float, kurtosis: float) -> float:
    """Return the K-squared statistic (D'Agostino, Belanger and D'Agostino, 1990); NaN if n < 8."""
    if n < 8:
        return math.nan
    return _skew_score(n, skew) ** 2 + _kurtosis_score(n, kurtosis) ** 2


def _skew_score(n: int, skew: float) -> float:
    standardised = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = math.sqrt(2 * beta2 - 2) - 2
    return math.asinh(standardised * math.sqrt(w2_minus_1 / 2)) / math.sqrt(
        math.log1p(w2_minus_1) / 2
    )


def _kurtosis_score(n: int, kurtosis: float) -> float:
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    denom = 1 + standardised * math.sqrt(2 / (shape - 4))
    if denom == 0:
        return math.nan
    return (1 - 2 / (9 * shape) - math.cbrt((1 - 2 / shape) / denom)) * math.sqrt(
        4.5 * shape
    )
