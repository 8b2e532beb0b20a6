"""Raise, update and retract outbreak alerts from a stream of ILI reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, date_add, date_sub
from pyspark.sql.streaming import DataStreamWriter

from epitally.analytics.ili import (
    ALERT_COLUMNS,
    BASELINE_WEEKS,
    baseline_window,
    with_outbreak_score,
)
from epitally.ingest.feeds import from_ili_reports
from epitally.store import Derivation, Layout, Store
from epitally.store.layouts import ILI_WEEKLY
from epitally.streaming.ingest import load_batch
from epitally.streaming.runner import for_each_batch
from epitally.study import Study

# A retracted alert keeps its row, with ``is_alert`` set to false, so that its recipients can be notified.
ILI_ALERTS = Layout(
    "ili_alerts",
    "region_key BIGINT, week_date DATE, num_ili BIGINT, baseline_mean DOUBLE, score DOUBLE, is_alert BOOLEAN",
    key=("region_key", "week_date"),
    revisable=True,
)


def get_active_alerts(store: Store) -> DataFrame:
    """Return the alerts that have been raised and not retracted."""
    return store.read(ILI_ALERTS).filter("is_alert").select(*ALERT_COLUMNS)


def _scoring_span(week: Column) -> tuple[Column, Column]:
    """Return the date range from the start of a week's baseline to the last week whose baseline includes it."""
    return date_sub(week, 7 * BASELINE_WEEKS), date_add(week, 7 * BASELINE_WEEKS)


def _compute_alert_changes(
    weeks: DataFrame, stored: DataFrame, study: Study
) -> DataFrame:
    """Score new ILI weeks, rescore weeks whose baseline includes one, and return the alert rows to upsert."""
    join_keys = list(ILI_ALERTS.key)
    return (
        with_outbreak_score(weeks)
        .withColumn(
            "affected", col("is_new") | bool_or("is_new").over(baseline_window())
        )
        .filter("affected")
        .join(
            stored.select(*join_keys, col("is_alert").alias("was_alert")),
            join_keys,
            "left",
        )
        .filter(col("is_alert") | col("was_alert"))
    )


def watch_for_outbreaks(
    store: Store, regions: DataFrame, reports: DataFrame
) -> DataStreamWriter:
    """Ingest a stream of ILI reports and update the alert table after each micro-batch."""

    def process_batch(batch: DataFrame, run_id: str) -> None:
        load_batch(
            store, from_ili_reports(batch, regions, store.study), "ili_reports", run_id
        )
        Derivation(
            ILI_WEEKLY, ILI_ALERTS, _compute_alert_changes, _scoring_span
        ).catch_up(store)

    return for_each_batch(reports, store, "ili_reports", process_batch)
