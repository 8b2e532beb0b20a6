"""Time series analytics on influenza-like illness (ILI). ``ili_weekly`` has one row per region and week."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    size,
    stddev_samp,
    struct,
    unix_date,
    when,
    year,
)

from epitally.functions.measures import positive_or_null
from epitally.functions.statistics import median_of_three
from epitally.operators.series import (
    day_of_peak,
    trailing_days_window,
    pack_series,
    unpack_series,
)

# Each week is scored against the previous eight, provided at least six of them have a non-null count.
BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 6
ALERT_SCORE = 3
ALERT_COLUMNS = ("region_key", "week_date", "num_ili", "baseline_mean", "score")


def filter_valid_counts(ili_weekly: DataFrame) -> DataFrame:
    """Keep rows with a non-negative count. Data providers use null and negative values for "unknown"."""
    return ili_weekly.filter(col("num_ili") >= 0)


def year_over_year(ili_weekly: DataFrame) -> DataFrame:
    """Return each count with the count for the same epiweek of the prior year and the relative change."""
    prior_year_window = (
        Window.partitionBy("region_key").orderBy("epiweek").rangeBetween(-100, -100)
    )
    return (
        ili_weekly.filter(col("num_ili").isNotNull())
        .select(
            "region_key",
            "epiweek",
            "num_ili",
            F.max("num_ili").over(prior_year_window).alias("prior_ili"),
        )
        .withColumn(
            "relative_change",
            (col("num_ili") - col("prior_ili")) / positive_or_null("prior_ili"),
        )
    )


def season_timing(ili_weekly: DataFrame) -> DataFrame:
    """Find the onset, peak and end of the flu season for each region and flu year.

    A flu year runs from July to June and is labelled by its starting year. Counts are smoothed with a centred
    three-point rolling median, so that a single outlier cannot create or split a season. The season is the
    contiguous run around the smoothed maximum that stays at or above half of that maximum. ``onset_week`` and
    ``end_week`` are null unless the flu year has a lower week before or after the season, respectively. ``status``
    is one of ``complete``, ``no_onset_seen``, ``no_end_seen``, ``neither_seen`` or ``no_season``.
    """
    region_window = Window.partitionBy("region_key").orderBy("week_date")
    flu_year_window = Window.partitionBy("region_key", "flu_year")
    prev_ili, next_ili = (
        coalesce(offset_fn("num_ili").over(region_window), "num_ili")
        for offset_fn in (lag, lead)
    )
    is_low = (col("level") < F.max("level").over(flu_year_window) / 2) | (
        col("level") == 0
    )
    peak_run_id = max_by("lows_so_far", struct("level", -unix_date("week_date"))).over(
        flu_year_window
    )
    in_season = ~col("is_low") & (col("lows_so_far") == col("highest_run"))
    has_onset = col("onset_week").isNotNull()
    has_end = col("end_week").isNotNull()
    status = when(col("peak_week").isNull(), "no_season").when(
        has_onset & has_end, "complete"
    )
    return (
        filter_valid_counts(ili_weekly)
        .withColumn("flu_year", year(add_months("week_date", -6)))
        .withColumn("level", median_of_three(prev_ili, col("num_ili"), next_ili))
        .withColumn("is_low", is_low)
        .withColumn(
            "lows_so_far", count_if("is_low").over(flu_year_window.orderBy("week_date"))
        )
        .withColumn("highest_run", peak_run_id)
        .withColumns(
            {
                f"season_{name}": when(in_season, col(name))
                for name in ("week_date", "num_ili")
            }
        )
        .groupBy("region_key", "flu_year")
        .agg(
            count("*").alias("n_weeks"),
            F.sum("num_ili").alias("total_ili"),
            F.max("season_num_ili").alias("peak_ili"),
            when(F.max("highest_run") > 0, F.min("season_week_date")).alias(
                "onset_week"
            ),
            day_of_peak("season_week_date", "season_num_ili").alias("peak_week"),
            when(
                F.max("lows_so_far") > F.max("highest_run"), F.max("season_week_date")
            ).alias("end_week"),
        )
        .withColumn(
            "status",
            status.when(has_end, "no_onset_seen")
            .when(has_onset, "no_end_seen")
            .otherwise("neither_seen"),
        )
    )


def baseline_window() -> WindowSpec:
    """Return the per-region window of preceding weeks that forms a week's baseline."""
    return trailing_days_window("region_key", "week_date", 7 * BASELINE_WEEKS, 7)


def with_outbreak_score(ili_weekly: DataFrame) -> DataFrame:
    """Add ``baseline_mean``, ``score`` (the z-score against the baseline) and ``is_alert``.

    The standard deviation is floored at 1, so one extra visit in a flat series does not trigger an alert.
    """
    window = baseline_window()
    mean = avg("num_ili").over(window)
    stddev = greatest(stddev_samp("num_ili").over(window), lit(1.0))
    z_score = when(
        count("num_ili").over(window) >= MIN_BASELINE_WEEKS,
        (col("num_ili") - mean) / stddev,
    )
    # Round to six decimals so floating-point error cannot trigger an alert for a score exactly at the threshold.
    is_alert = coalesce(F.round("score", 6) > ALERT_SCORE, lit(False))
    return ili_weekly.withColumns({"baseline_mean": mean, "score": z_score}).withColumn(
        "is_alert", is_alert
    )


def outbreak_alerts(ili_weekly: DataFrame) -> DataFrame:
    """Return the weeks whose count is more than three standard deviations above the region's baseline mean."""
    return with_outbreak_score(ili_weekly).filter("is_alert").select(*ALERT_COLUMNS)


def with_smoothed_level(ili_weekly: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Apply exponential smoothing, weighting each count by ``alpha`` and the previous level by ``1 - alpha``."""
    packed = pack_series(
        filter_valid_counts(ili_weekly), ["region_key"], "epiweek", "num_ili"
    )
    counts = col("points.num_ili").cast("array<double>")
    levels = aggregate(
        F.slice(counts, 2, size("points")),
        F.slice(counts, 1, 1),
        lambda acc, x: array_append(acc, alpha * x + (1 - alpha) * element_at(acc, -1)),
    )
    return unpack_series(packed, ["region_key"], "smoothed_ili", levels)
