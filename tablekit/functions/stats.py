"""Statistical Column expressions that stay inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, (str,)) else c


def normal_cdf(c) -> Column:
    """Standard normal distribution function Phi, to double precision.

    Hart's rational approximation as published by G. West (2005), "Better
    approximations to cumulative normal functions"; absolute error near 1e-15.
    """
    x = _col(c).cast("double")
    a = F.abs(x)
    expo = F.exp(-a * a / 2.0)
    # Numerator and denominator coefficients of the central rational fit.
    num = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
           112.079291497871, 221.213596169931, 220.206867912376]
    den = [8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
           296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752]
    p = F.lit(num[0])
    for k in num[1:]:
        p = p * a + F.lit(k)
    q = F.lit(den[0])
    for k in den[1:]:
        q = q * a + F.lit(k)
    central = expo * p / q
    # Continued fraction for the far tail.
    cf = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    tail = expo / cf / F.lit(2.506628274631)
    lower = F.when(a > 37.0, F.lit(0.0)).when(a < 7.07106781186547, central).otherwise(tail)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, F.lit(1.0) - lower).otherwise(lower)


def two_sided_p(z) -> Column:
    """Two-sided normal p-value of a z statistic."""
    return F.lit(2.0) * (F.lit(1.0) - normal_cdf(F.abs(_col(z))))


def safe_corr(x, y) -> Column:
    """Pearson r as an aggregate; null (not an error) when either column is constant."""
    x, y = _col(x), _col(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def normal_cdf_py(z: float) -> float:
    """Phi in plain Python, for one-row results already on the driver."""
    return 0.5 * math.erfc(-z / math.sqrt(2.0))
