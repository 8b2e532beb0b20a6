"""Limit table scans to the rows relevant to a small batch, using partition pruning and predicate pushdown."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    lit,
    month,
    struct,
    unix_date,
    when,
    year,
)

from epitally.functions.weeks import month_number
from epitally.study import Study

# Two special partitions that are never pruned. UNFILED holds tiny writes and dates outside the study period,
# which would otherwise produce many small files. CORRECTIONS lets readers locate corrections without a data scan.
UNFILED, CORRECTIONS = "unfiled", "corrections"

# Maps a date in a batch to the inclusive start and end of the date range relevant to it.
Span = Callable[[Column], tuple[Column, Column]]


def same_day(day: Column) -> tuple[Column, Column]:
    """Return a span that covers only ``day``."""
    return day, day


def month_partition(day: str, study: Study) -> Column:
    """Return the month partition value, such as ``202103``, or ``UNFILED`` for dates outside the study period."""
    return when(
        study.covers_day(day), (year(day) * 100 + month(day)).cast("string")
    ).otherwise(UNFILED)


@dataclass(frozen=True)
class ScanFilter:
    """A series predicate, an inclusive date range and a list of month partitions. None disables that filter."""

    series: Column | None = None
    days: tuple[Column, Column] | None = None
    months: list[str] | None = None

    def narrow(self, df: DataFrame, day: str | None) -> DataFrame:
        """Filter ``df``. If ``day`` is given, a ``month`` column is required; otherwise filter by series only."""
        if self.series is not None:
            df = df.filter(self.series)
        if day and self.months is not None:
            df = df.filter(col("month").isin(self.months))
        return df.filter(col(day).between(*self.days)) if day and self.days else df


FULL_SCAN = ScanFilter()


def build_scan_filter(
    batch: DataFrame, series: str, day: str | None = None, span: Span = same_day
) -> ScanFilter:
    """Build a scan filter from the bounds of ``batch`` in a single pass.

    The data collected to the driver is bounded by the number of distinct month ranges.
    """
    series_bounds = [F.min(series), F.max(series)]
    if day is None:
        return ScanFilter(col(series).between(*batch.select(*series_bounds).first()))
    span_start, span_end = span(col(day))
    month_ranges_agg = collect_set(
        struct(month_number(span_start), month_number(span_end))
    )
    min_series, max_series, month_ranges, *day_bounds = batch.select(
        *series_bounds,
        month_ranges_agg,
        unix_date(F.min(span_start)),
        unix_date(F.max(span_end)),
    ).first()
    month_indices = {
        index for start, end in month_ranges for index in range(start - 1, end)
    }
    return ScanFilter(
        col(series).between(min_series, max_series),
        tuple(date_from_unix_date(lit(epoch_day)) for epoch_day in day_bounds),
        [
            UNFILED,
            CORRECTIONS,
            *(f"{index // 12}{index % 12 + 1:02d}" for index in sorted(month_indices)),
        ],
    )
