"""Revision analysis and point-in-time views of reported counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from epitally.analytics.ili import filter_valid_counts
from epitally.folders import materialize
from epitally.functions.measures import landing_delay
from epitally.functions.statistics import clamp
from epitally.functions.weeks import (
    monday_week,
    month_starts,
    next_month_start,
    parse_day,
)
from epitally.operators.series import pack_series
from epitally.operators.skew import with_sequence_columns
from epitally.sizes import task_count
from epitally.sources.records import dated_case_reports, valid_ili, with_ili_dates
from epitally.sources.responses import accepted_responses, gate_case_responses
from epitally.study import STUDY, Study

# Comparing two histories takes about 500 bytes of memory per entry.
ENTRIES_PER_TASK = 250_000


def downward_corrections(daily: DataFrame) -> DataFrame:
    """Return each day a cumulative total decreased, and the first later day it recovered to its previous value."""
    changes = daily.filter(col("new_cases") != 0).withColumn(
        "previous_cases", col("cases") - col("new_cases")
    )
    packed = pack_series(
        changes, ["region_key"], "report_day", "previous_cases", "cases"
    )

    def to_correction(point: Column, index: Column) -> Column:
        def find_recovery_day(n_points: Column) -> Column:
            later_points = F.slice("points", index + 2, n_points)
            return get(
                F.filter(later_points, lambda x: x["cases"] >= point["previous_cases"]),
                0,
            )["report_day"]

        # Most totals recover within days, so scan the rest of the series only if a short lookahead finds nothing.
        recovered_day = coalesce(
            find_recovery_day(lit(16)), find_recovery_day(size("points"))
        )
        return when(
            point["cases"] < point["previous_cases"],
            point.withField("recovered_day", recovered_day),
        )

    return packed.select(
        "region_key", inline(array_compact(transform("points", to_correction)))
    )


def ignored_revisions(reports: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return the Monday weeks whose new cases would differ if each day's latest total replaced its first."""
    id_if_has_cases = when(col("cases").isNotNull(), col("report_id"))
    daily_totals = (
        dated_case_reports(reports, study)
        .groupBy("region_key", "report_day")
        .agg(
            min_by("cases", "report_id").alias("stored"),
            max_by("cases", id_if_has_cases).alias("revised"),
        )
    )
    prior_days = (
        Window.partitionBy("region_key")
        .orderBy("report_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = {
        name: col(name) - last(name, ignorenulls=True).over(prior_days)
        for name in ("stored", "revised")
    }
    return (
        daily_totals.withColumns(deltas)
        .groupBy("region_key", monday_week("report_day").alias("week_id"))
        .agg(
            F.sum("stored").alias("stored_cases"),
            F.sum("revised").alias("revised_cases"),
        )
        .filter(~col("stored_cases").eqNullSafe(col("revised_cases")))
    )


def totals_known_as_of(reports: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return each region's latest total as of each month start, using only reports that landed before it.

    Reports are first reduced to the latest one per month in which they became known, then forward-filled.
    This avoids joining every report to all later months.
    """
    known_from = next_month_start(greatest("report_day", col("landed_at").cast("date")))
    monthly_latest = (
        dated_case_reports(reports.filter(col("cases").isNotNull()), study)
        .groupBy("region_key", known_from.alias("known_from"))
        .agg(F.max(struct("report_day", "report_id", "cases")).alias("best"))
        .filter(col("known_from") <= lit(study.last_day))
    )
    window = Window.partitionBy("region_key").orderBy("known_from")
    known_until = coalesce(
        date_sub(lead("known_from").over(window), 1), lit(study.last_day)
    )
    return (
        monthly_latest.withColumns(
            {"best": F.max("best").over(window), "known_until": known_until}
        )
        .withColumn("as_of", explode(month_starts("known_from", "known_until")))
        .select("region_key", "as_of", "best.report_day", "best.cases")
        .withColumn("age_days", datediff("as_of", "report_day"))
    )


def ili_reporting_triangle(
    reports: DataFrame, regions: DataFrame, study: Study = STUDY, max_weeks: int = 12
) -> DataFrame:
    """Return cumulative reporting regions and ILI visits by region kind, epiweek and whole weeks since its end.

    ``share_of_final`` is the known visits divided by the sum of the latest counts, which shows how long a
    week's total keeps growing. Region kinds are aggregated separately because a state's visits include its counties'.
    """
    dated_reports = with_ili_dates(filter_valid_counts(reports))
    # Reports that land before the week ends get lag 0. Those beyond max_weeks count only toward the final total.
    weeks_after = clamp(
        floor((landing_delay("week_date") - 7) / 7), 0, max_weeks + 1
    ).cast("int")
    latest = dated_reports.groupBy(
        "region_code", "epiweek", weeks_after.alias("weeks_after")
    ).agg(
        F.max("report_id").alias("report_id"),
        max_by("num_ili", "report_id").alias("num_ili"),
    )
    window = Window.partitionBy("region_key", "epiweek").orderBy("weeks_after")
    deltas = (
        valid_ili(latest, regions, study)
        .withColumn("standing", max_by("num_ili", "report_id").over(window))
        .withColumn("stood_before", lag("standing").over(window))
        .join(regions.select("region_key", "region_kind"), "region_key")
        .groupBy("region_kind", "epiweek", "weeks_after")
        .agg(
            count_if(col("stood_before").isNull()).alias("n_regions"),
            F.sum(col("standing") - coalesce("stood_before", lit(0))).alias(
                "known_ili"
            ),
        )
    )
    return (
        deltas.withColumn(
            "final_ili",
            F.sum("known_ili").over(Window.partitionBy("region_kind", "epiweek")),
        )
        .filter(col("weeks_after") <= max_weeks)
        .withColumn("weeks_after", explode(sequence("weeks_after", lit(max_weeks))))
        .groupBy("region_kind", "epiweek", "weeks_after")
        .agg(
            F.sum("n_regions").alias("n_regions"),
            F.sum("known_ili").alias("known_ili"),
            try_divide(F.sum("known_ili"), F.max("final_ili")).alias("share_of_final"),
        )
    )


def payload_changes(responses: DataFrame) -> DataFrame:
    """Count the days each accepted case response added, dropped and revised versus the region's previous one."""
    validated = materialize(gate_case_responses(responses).drop("body"), "histories")
    # Histories are highly compressible, so size tasks by entry count rather than by bytes.
    n_tasks = task_count(
        responses.sparkSession,
        validated.select(F.sum("n_records")).first()[0] or 0,
        ENTRIES_PER_TASK,
    )
    histories = accepted_responses(
        validated.repartition(n_tasks, "response_id"), "region_key"
    )
    # Sort only the IDs, then join the histories back by ID to avoid skew from hot region keys.
    ids = with_sequence_columns(
        histories.drop("entries"),
        ["region_key"],
        "response_id",
        previous={"previous_id": "response_id"},
    )
    lookup = histories.drop("region_key").toDF("previous_id", "old_entries")
    previous = (
        ids.repartition(n_tasks, "previous_id")
        .join(lookup.hint("merge"), "previous_id")
        .drop("region_key")
    )
    paired = histories.join(
        previous.repartition(n_tasks, "response_id").hint("merge"),
        "response_id",
        "left",
    )
    group_cols = ["response_id", "region_key", "previous_id"]
    all_entries = concat("entries", coalesce("old_entries", array()))
    entries = paired.select(
        *group_cols,
        size("entries").alias("n_new"),
        posexplode(all_entries).alias("place", "entry"),
    )
    new_pos = when(col("place") < col("n_new"), col("place"))
    old_pos = when(col("place") >= col("n_new"), col("place"))
    daily_diff = entries.groupBy(*group_cols, parse_day("entry.date").alias("day")).agg(
        F.min(new_pos).isNotNull().alias("in_new"),
        F.min(old_pos).isNotNull().alias("in_old"),
        min_by("entry.cases", new_pos)
        .eqNullSafe(min_by("entry.cases", old_pos))
        .alias("is_same"),
    )
    # Keep entries with a null date until here so that a response with no valid dates still produces a row.
    has_date = col("day").isNotNull()
    in_new = col("in_new")
    in_old = col("in_old")
    return daily_diff.groupBy(*group_cols).agg(
        count_if(has_date & ~in_old).alias("days_added"),
        count_if(has_date & ~in_new).alias("days_dropped"),
        count_if(has_date & in_new & in_old & ~col("is_same")).alias("days_revised"),
    )
