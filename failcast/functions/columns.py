"""Column-expression helpers shared by the operators (all JVM-side)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column | str) -> Column:
    """The value, or NULL when it is NULL, NaN or +-Infinity."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def not_nan(c: Column | str) -> Column:
    """The value, or NULL when it is NaN (infinities kept)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num, den)


def zero_div(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def normal_sf(z: Column) -> Column:
    """Upper tail 1 - Phi(z) of the standard normal, as a column expression."""
    return F.lit(0.5) * erfc(z / F.lit(math.sqrt(2.0)))


def erfc(x: Column) -> Column:
    """Complementary error function, relative error about 3e-14.

    A Maclaurin series of erf for |x| < 1.5 and a fixed-depth continued
    fraction of erfc beyond; negative x uses erfc(-x) = 2 - erfc(x).  Both
    loops are ``aggregate`` over a fixed sequence, so the input expression
    is referenced a constant number of times.
    """
    ax = F.abs(x)
    init = F.struct(ax.alias("term"), ax.alias("total"))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(44)), init,
        lambda acc, n: F.struct(
            (acc["term"] * (-(ax * ax)) / n.cast("double")).alias("term"),
            (acc["total"] + acc["term"] * (-(ax * ax)) / n.cast("double") / (2 * n + 1).cast("double")).alias("total")),
        lambda acc: acc["total"])
    erfc_small = F.lit(1.0) - F.lit(2.0 / math.sqrt(math.pi)) * series
    frac = F.aggregate(F.sequence(F.lit(100), F.lit(1), F.lit(-1)), ax,
                       lambda acc, k: ax + F.try_divide(k.cast("double") / 2.0, acc))
    erfc_large = F.try_divide(F.exp(-(ax * ax)) / F.lit(math.sqrt(math.pi)), frac)
    pos = F.when(ax < 1.5, erfc_small).otherwise(erfc_large)
    return F.when(x >= 0, pos).otherwise(F.lit(2.0) - pos)


def digamma(x: Column) -> Column:
    """Digamma function for x > 0 as a column expression.

    Shifts x above 6 with the recurrence psi(x) = psi(x + 1) - 1/x, then uses
    the asymptotic series.
    """
    shifted = F.aggregate(
        F.sequence(F.lit(1), F.lit(6)), F.struct(x.cast("double").alias("y"), F.lit(0.0).alias("shift")),
        lambda acc, _: F.when(acc["y"] < 6, F.struct((acc["y"] + 1).alias("y"),
                                                     (acc["shift"] + F.try_divide(F.lit(1.0), acc["y"])).alias("shift")))
        .otherwise(acc))
    return F.aggregate(F.array(F.lit(0)), shifted, lambda acc, _: acc, lambda acc: _digamma_asymptotic(acc["y"]) - acc["shift"])


def _digamma_asymptotic(y: Column) -> Column:
    inv = F.try_divide(F.lit(1.0), y)
    inv2 = inv * inv
    return (F.log(y) - F.lit(0.5) * inv
            - inv2 * (F.lit(1.0 / 12) - inv2 * (F.lit(1.0 / 120) - inv2 * (F.lit(1.0 / 252)
                                                                      - inv2 * (F.lit(1.0 / 240) - inv2 * F.lit(1.0 / 132))))))
