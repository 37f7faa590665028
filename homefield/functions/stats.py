"""Column expressions for the statistics the analyses report.

Tail probabilities call the Apache Commons Math special functions bundled
with Spark through ``reflect``; they run only on aggregated rows (one row
per group), never per match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Two-sided 95% standard-normal quantile used for every interval.
Z95 = 1.959964


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("reflect", F.lit(cls), F.lit(method), *args).cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function (null-safe)."""
    return F.when(x.isNotNull(),
                  _reflect_double("org.apache.commons.math3.special.Erf", "erfc", x.cast("double")))


def normal_two_sided_p(z: Column) -> Column:
    """2 (1 - Phi(|z|)), computed as erfc(|z| / sqrt 2) for accuracy in the tail."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def normal_cdf(z: Column) -> Column:
    """Phi(z) = erfc(-z / sqrt 2) / 2."""
    return erfc(-z / F.lit(math.sqrt(2.0))) / 2.0


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F > f) for an F(d1, d2) variable: I_{d2/(d2 + d1 f)}(d2/2, d1/2)."""
    x = d2.cast("double") / (d2.cast("double") + d1.cast("double") * f)
    return F.when(f.isNotNull() & d1.isNotNull() & d2.isNotNull(),
                  _reflect_double("org.apache.commons.math3.special.Beta", "regularizedBeta",
                                  x, d2.cast("double") / 2.0, d1.cast("double") / 2.0))


def mean_ci(mean: Column, sd: Column, n: Column, z: float = Z95) -> tuple[Column, Column]:
    """Normal interval mean -/+ z sd / sqrt(n); null when n < 2."""
    half = F.lit(z) * sd / F.sqrt(n.cast("double"))
    ok = n >= 2
    return F.when(ok, mean - half), F.when(ok, mean + half)


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi] keeping nulls null (``greatest`` alone would not)."""
    return F.when(col.isNull(), None).when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col)
