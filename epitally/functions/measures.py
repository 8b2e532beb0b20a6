"""Column expressions for temperatures, rates and labels."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, format_number, unix_date, when

DAYS_PER_YEAR = 365.25


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that averages ignore them."""
    return when(F.abs(col_name) <= sys.float_info.max, col(col_name))


def celsius_to_fahrenheit(celsius_col: str) -> Column:
    """Convert degrees Celsius to degrees Fahrenheit."""
    return col(celsius_col) * 9 / 5 + 32


def positive_or_null(col_name: str) -> Column:
    """Replace zero and negative values with null, making the column safe to use as a divisor."""
    return when(col(col_name) > 0, col(col_name))


def per_100k(count: str, population: str = "population") -> Column:
    """Return ``count`` per 100,000 people, or null if the population is missing or not positive."""
    return col(count) * 100_000.0 / positive_or_null(population)


def count_label(count: Column) -> Column:
    """Truncate a count to an integer and format it with comma thousands separators."""
    return format_number(count.cast("bigint"), 0)


def landing_delay(day: str | Column) -> Column:
    """Return the number of days from ``day`` to the ``landed_at`` date, negative if the row landed early."""
    return datediff(col("landed_at").cast("date"), day)


def yearly_angle(day: str) -> Column:
    """Convert ``day`` to an angle in radians with a one-year period, for seasonal sine and cosine terms."""
    return unix_date(day) * (2 * math.pi / DAYS_PER_YEAR)
