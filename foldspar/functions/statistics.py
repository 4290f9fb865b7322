"""Aggregate expressions that return null when undefined, instead of raising or returning floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldspar.functions.numeric import ColumnOrName, all_known, column

# A correlation this close to 1 or -1 differs from it only by rounding error.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14


def varies(value: ColumnOrName) -> Column:
    """Check if a group has multiple distinct values. Merged partial variances can be nonzero for a constant group."""
    return F.min(value) < F.max(value)


def sample_std(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: exactly 0 for a constant group, null for fewer than two values."""
    return F.when(varies(value), F.stddev_samp(value)).when(F.count(value) > 1, 0.0)


def population_std(value: ColumnOrName) -> Column:
    """Return the population standard deviation: exactly 0 for a constant group."""
    return F.when(varies(value), F.stddev_pop(value)).when(F.count(value) > 0, 0.0)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant over those pairs."""
    both_non_null = all_known(x, y)
    is_defined = varies(F.when(both_non_null, column(x))) & varies(
        F.when(both_non_null, column(y))
    )
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(is_defined, snap_correlation(r))


def snap_correlation(r: Column) -> Column:
    """Round a correlation to exactly 1 or -1 if it is within rounding error of that value."""
    return F.when(F.abs(r) > _PERFECT_CORRELATION_THRESHOLD, F.signum(r)).otherwise(r)


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the root mean squared error."""
    error = column(actual) - column(predicted)
    return F.sqrt(F.avg(error * error))


def rmsle(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the root mean squared error of ``ln(1 + value)``."""
    return rmse(F.log1p(actual), F.log1p(predicted))


def mape(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the mean absolute percentage error as a fraction, ignoring rows where ``actual`` is zero."""
    return F.avg(F.abs(F.try_divide(column(predicted) - column(actual), actual)))


def r_squared(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return R-squared over rows with a prediction, or null if ``actual`` has no variance over those rows."""
    actual = F.when(F.isnotnull(predicted), column(actual))
    return F.when(
        varies(actual),
        1 - F.try_divide(rmse(actual, predicted) ** 2, F.var_pop(actual)),
    )


def accuracy(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the fraction of rows whose predicted class matches the actual class."""
    return F.avg((column(actual) == column(predicted)).cast("double"))
