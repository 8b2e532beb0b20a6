"""Range joins between dates and date intervals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from epitally.functions.weeks import month_number


def join_intervals(
    df: DataFrame,
    date_col: str,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every interval that contains its date, with inclusive bounds.

    Intervals are exploded into monthly bins, turning the range join into an equi-join: a row is compared
    only with intervals that overlap its month. Intervals that end before they start match no rows.
    """
    months = sequence(month_number(start_col), month_number(end_col))
    binned = intervals.filter(col(start_col) <= col(end_col)).withColumn(
        "interval_month", explode(months)
    )
    same_month = month_number(date_col) == col("interval_month")
    in_interval = col(date_col).between(col(start_col), col(end_col))
    return df.join(binned, same_month & in_interval, how).drop("interval_month")
