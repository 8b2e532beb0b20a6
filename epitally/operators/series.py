"""Time series operators.

Inputs must have one row per series and day. Series length is then bounded by the number of days in the study,
regardless of the number of source reports, so window partitions stay small even for the highest-volume region.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lag,
    max_by,
    sort_array,
    struct,
    unix_date,
)


def trailing_days_window(
    series_col: str, date_col: str, max_lag_days: int, min_lag_days: int
) -> WindowSpec:
    """Return a per-series range window over rows ``min_lag_days`` to ``max_lag_days`` calendar days earlier."""
    return (
        Window.partitionBy(series_col)
        .orderBy(unix_date(date_col))
        .rangeBetween(-max_lag_days, -min_lag_days)
    )


def lag_weeks(
    value: str | Column, weeks: int, series_col: str, date_col: str
) -> Column:
    """Return ``value`` from exactly ``weeks`` weeks earlier in the series, or null if that week has no row."""
    return F.max(value).over(
        trailing_days_window(series_col, date_col, 7 * weeks, 7 * weeks)
    )


def cumulative_to_delta(
    totals: DataFrame,
    series_col: str,
    date_col: str,
    total_col: str,
    delta_col: str,
    carry: dict[str, str] | None = None,
) -> DataFrame:
    """Convert cumulative totals to deltas between consecutive reported days.

    Null totals are dropped first, so growth across a gap is attributed to the next reported day. The first
    row of each series has no previous total and is dropped. Decreases produce negative deltas.
    ``carry`` maps output column names to source columns copied from the previous row.
    """
    window = Window.partitionBy(series_col).orderBy(date_col)
    lagged_cols = {
        name: lag(source).over(window) for name, source in (carry or {}).items()
    }
    return (
        totals.filter(col(total_col).isNotNull())
        .withColumns(
            {delta_col: col(total_col) - lag(total_col).over(window), **lagged_cols}
        )
        .filter(col(delta_col).isNotNull())
    )


def with_streak_id(
    df: DataFrame, series_col: str, date_col: str, step_days: int
) -> DataFrame:
    """Add a ``streak`` id shared by consecutive rows of a series that are ``step_days`` apart (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(series_col).orderBy(date_col))
    return df.withColumn("streak", unix_date(date_col) - row_number * step_days)


def day_of_peak(date_col: str, value_col: str) -> Column:
    """Return an aggregate expression for the date of the maximum value, breaking ties by earliest date."""
    return max_by(date_col, struct(col(value_col), -unix_date(date_col)))


def pack_series(
    df: DataFrame, key_cols: Sequence[str], date_col: str, *value_cols: str
) -> DataFrame:
    """Collect each series into one row with a ``points`` array of date and value structs, sorted by date.

    Use this for recursive calculations and model fits that window functions cannot express.
    """
    return df.groupBy(*key_cols).agg(
        sort_array(collect_list(struct(date_col, *value_cols))).alias("points")
    )


def unpack_series(
    packed: DataFrame, key_cols: Sequence[str], output_col: str, values: Column
) -> DataFrame:
    """Explode ``pack_series`` output into rows, adding the ``values`` array, one per point, as ``output_col``."""
    zipped = arrays_zip(col("points"), values.alias(output_col))
    return packed.select(*key_cols, inline(zipped)).select(
        *key_cols, "points.*", output_col
    )


def filter_by_min_length(df: DataFrame, series_col: str, min_rows: int) -> DataFrame:
    """Keep only series with at least ``min_rows`` rows."""
    with_counts = df.withColumn(
        "series_rows", count("*").over(Window.partitionBy(series_col))
    )
    return with_counts.filter(col("series_rows") >= min_rows).drop("series_rows")
