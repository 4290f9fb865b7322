"""Distribution functions and p-values, computed by the Commons Math library that ships with Spark."""

import math
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldspar.functions.numeric import ColumnOrName, all_known, clip, column

# P-values below this threshold are negligible and are reported as zero.
MIN_P_VALUE = 1e-12


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    args = [arg.cast("double") for arg in args]
    result = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"), F.lit(method), *args
    )
    return F.when(all_known(*args), result.cast("double"))


def _zero_small_p_value(p_value: Column) -> Column:
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def normal_cdf(z: ColumnOrName) -> Column:
    """Return the standard normal CDF at ``z``."""
    return _call_special_function("Erf", "erfc", -column(z) / math.sqrt(2)) / 2


def poisson_cdf(x: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return the Poisson CDF at ``x``, or null if the mean is not positive."""
    x, mean = column(x), column(mean)
    cdf = _call_special_function("Gamma", "regularizedGammaQ", F.floor(x) + 1, mean)
    return F.when(mean > 0, F.when(x < 0, 0.0).otherwise(cdf))


def normal_p_value(z: ColumnOrName) -> Column:
    """Return twice the upper-tail probability of the standard normal distribution, capped at 1."""
    z = column(z)
    return F.when(z <= 0, 1.0).otherwise(_zero_small_p_value(2 * normal_cdf(-z)))


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    statistic = column(statistic)
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", column(dof) / 2, statistic / 2
    )
    return F.when(statistic <= 0, 1.0).otherwise(_zero_small_p_value(p_value))


def f_p_value(
    statistic: ColumnOrName, dof_between: ColumnOrName, dof_within: ColumnOrName
) -> Column:
    """Return the upper-tail probability of the F distribution."""
    between = column(dof_between)
    within = column(dof_within)
    x = F.try_divide(within, within + between * column(statistic))
    return _zero_small_p_value(
        _call_special_function("Beta", "regularizedBeta", x, within / 2, between / 2)
    )


def correlation_p_value(r: ColumnOrName, n: ColumnOrName) -> Column:
    """Return the two-sided t-test p-value for zero correlation over ``n`` pairs, or null if ``n < 3``."""
    r, n = column(r), column(n)
    p_value = _call_special_function(
        "Beta", "regularizedBeta", (1 - r) * (1 + r), (n - 2) / 2, F.lit(0.5)
    )
    return F.when(n >= 3, _zero_small_p_value(p_value))


def kolmogorov_p_value(statistic: ColumnOrName) -> Column:
    """Return the asymptotic upper-tail probability of a scaled Kolmogorov-Smirnov statistic."""
    x = column(statistic)
    terms = F.transform(
        F.sequence(F.lit(1), F.lit(50)),
        lambda k: 2 * F.pow(-1.0, k - 1) * F.exp(-2 * (k * x) ** 2),
    )
    # Below 0.15 the series converges slowly, and the tail probability differs from 1 by less than 1e-20.
    return F.when(x < 0.15, 1.0).otherwise(
        _zero_small_p_value(
            clip(F.aggregate(terms, F.lit(0.0), operator.add), 0.0, 1.0)
        )
    )
