"""Statistical expressions that safely handle constant or empty series."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

# Means of equal values can differ by floating-point error, which must not count as variation.
_EPSILON = 1e-9
# Critical z-value for a two-sided 95% interval.
Z_95 = 1.959964


def varies(col_name: str) -> Column:
    """Aggregate function: return whether the column's range exceeds the floating-point tolerance."""
    return F.max(col_name) - F.min(col_name) > _EPSILON


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    coefficient = try_divide(
        covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col)
    )
    return when(varies(x_col) & varies(y_col), coefficient)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to the range [``lower``, ``upper``], preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))


def median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three values, all of which must be non-null."""
    return greatest(least(first, second), least(greatest(first, second), third))
