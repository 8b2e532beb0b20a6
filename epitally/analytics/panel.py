"""Align cases, ILI and temperature on a common calendar and correlate the diseases with the weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    floor,
    greatest,
    lit,
    log1p,
    posexplode,
    row_number,
    sqrt,
    stack,
    tanh,
    when,
)

from epitally.analytics.cases import with_population
from epitally.analytics.report import COVID, FLU
from epitally.functions.measures import per_100k
from epitally.functions.statistics import Z_95, correlation
from epitally.functions.weeks import epiweek_of, sunday_of
from epitally.operators.keyed import full_outer_join
from epitally.operators.series import lag_weeks
from epitally.store import Layout

WEEKLY_PANEL = Layout(
    "weekly_panel",
    "region_key BIGINT, week_start DATE, weekly_cases BIGINT, num_ili BIGINT, tavg_f DOUBLE, "
    "cases_per_100k DOUBLE, ili_per_100k DOUBLE",
    key=("region_key", "week_start"),
    revisable=True,
)


def weekly_panel(
    weekly: DataFrame,
    ili_weekly: DataFrame,
    temperatures: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Build a panel with one row per region and Monday-based week that has case, ILI or temperature data.

    Each epiweek maps to the week that starts one day later, which it overlaps by six days. Missing
    values are null, never zero.
    """
    visits = ili_weekly.filter(col("num_ili").isNotNull()).select(
        "region_key", date_add("week_date", 1).alias("week_start"), "num_ili"
    )
    join_keys = ["region_key", "week_start"]
    joined = full_outer_join(
        [weekly, visits, temperatures.select(*join_keys, "tavg_f")], join_keys
    )
    rates = {
        "cases_per_100k": per_100k("weekly_cases"),
        "ili_per_100k": per_100k("num_ili"),
    }
    return with_population(joined, regions).withColumns(rates).drop("population")


def cases_ili_by_epiweek(daily: DataFrame, ili_weekly: DataFrame) -> DataFrame:
    """Aggregate new cases by epiweek (Sunday to Saturday) and outer join them with ILI visits."""
    cases = daily.groupBy(
        "region_key", sunday_of("report_day").alias("epiweek_start")
    ).agg(F.sum("new_cases").alias("weekly_cases"))
    visits = ili_weekly.select(
        "region_key", col("week_date").alias("epiweek_start"), "num_ili"
    )
    return full_outer_join([cases, visits], ["region_key", "epiweek_start"]).select(
        "region_key",
        epiweek_of("epiweek_start").alias("epiweek"),
        "epiweek_start",
        "weekly_cases",
        "num_ili",
    )


def unpivot_by_disease(covid_col: str, flu_col: str, value_col: str) -> Column:
    """Return a generator column that emits one row per ``disease``, with that disease's value in ``value_col``."""
    return stack(lit(2), lit(COVID), covid_col, lit(FLU), flu_col).alias(
        "disease", value_col
    )


def temperature_lag_correlation(
    panel: DataFrame, max_lag_weeks: int = 4, min_weeks: int = 10
) -> DataFrame:
    """Compute the Pearson correlation between counts and lagged temperature per region, disease and lag."""
    lagged_temps = array(
        *[
            lag_weeks("tavg_f", lag, "region_key", "week_start")
            for lag in range(max_lag_weeks + 1)
        ]
    )
    return (
        panel.withColumn("lagged", lagged_temps)
        .select(
            "region_key",
            "weekly_cases",
            "num_ili",
            posexplode("lagged").alias("lag_weeks", "tavg_f"),
        )
        .filter(col("tavg_f").isNotNull())
        .select(
            "region_key",
            "lag_weeks",
            "tavg_f",
            unpivot_by_disease("weekly_cases", "num_ili", "illness"),
        )
        .filter(col("illness").isNotNull())
        .groupBy("region_key", "disease", "lag_weeks")
        .agg(
            count("*").alias("n_weeks"),
            correlation("illness", "tavg_f").alias("correlation"),
        )
        .filter(col("n_weeks") >= min_weeks)
    )


def covid_flu_lead_lag(epiweeks: DataFrame, max_lag_weeks: int = 8) -> DataFrame:
    """Find each region's best lag by cross-correlating log1p-transformed cases and ILI visits.

    ``epiweeks`` is the output of ``cases_ili_by_epiweek``. A positive ``flu_lead_weeks`` means that ILI leads
    cases. Lags are ranked by ``correlation_low``, the lower bound of the 95% Fisher confidence interval, to penalize
    spurious correlations in small samples. Negative counts are excluded. Ties are broken by most weeks, then by
    lowest lag. For a region with no estimate, ``reason`` is ``no_common_weeks`` or ``no_variation``.
    """
    log_counts = epiweeks.withColumns(
        {
            name: when(col(name) >= 0, log1p(name))
            for name in ("weekly_cases", "num_ili")
        }
    )
    leads = range(-max_lag_weeks, max_lag_weeks + 1)
    shifted_ili = array(
        *[lag_weeks("num_ili", lead, "region_key", "epiweek_start") for lead in leads]
    )
    has_both_counts = col("weekly_cases").isNotNull() & col("num_ili").isNotNull()
    corr = col("correlation")
    n_weeks = col("n_weeks")
    margin = tanh(Z_95 / sqrt(greatest(n_weeks - 3, lit(1))))
    ci_lower = when(n_weeks > 3, (corr - margin) / (1 - corr * margin)).when(
        corr.isNotNull(), -1.0
    )
    rank_window = Window.partitionBy("region_key").orderBy(
        F.round(ci_lower, 9).desc(), n_weeks.desc(), "flu_lead_weeks"
    )
    return (
        log_counts.withColumn("shifted", shifted_ili)
        .select(
            "region_key",
            "weekly_cases",
            posexplode("shifted").alias("place", "num_ili"),
        )
        .withColumns(
            {
                name: when(has_both_counts, col(name))
                for name in ("weekly_cases", "num_ili")
            }
        )
        .groupBy("region_key", (col("place") - max_lag_weeks).alias("flu_lead_weeks"))
        .agg(
            count("num_ili").alias("n_weeks"),
            correlation("weekly_cases", "num_ili").alias("correlation"),
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
        .select(
            "region_key",
            when(corr.isNotNull(), col("flu_lead_weeks")).alias("flu_lead_weeks"),
            "n_weeks",
            "correlation",
            ci_lower.alias("correlation_low"),
            when(n_weeks == 0, "no_common_weeks")
            .when(corr.isNull(), "no_variation")
            .alias("reason"),
        )
    )


def illness_by_temperature_band(panel: DataFrame, band_width_f: int = 10) -> DataFrame:
    """Compute each disease's mean weekly rate per temperature band, weighting all region-weeks equally."""
    # Round to six decimals so floating-point error cannot put a mean that is exactly on a boundary in the lower band.
    band = floor(F.round("tavg_f", 6) / band_width_f) * band_width_f
    return (
        panel.filter(col("tavg_f").isNotNull())
        .select(
            "region_key",
            band.alias("band_f"),
            unpivot_by_disease("cases_per_100k", "ili_per_100k", "rate"),
        )
        .filter(col("rate").isNotNull())
        .groupBy("disease", "band_f")
        .agg(
            count("*").alias("n_weeks"),
            count_distinct("region_key").alias("n_regions"),
            avg("rate").alias("mean_per_100k"),
        )
    )
