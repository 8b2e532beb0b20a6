"""Write and query the ledger of completed loads, which has one entry per run and series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    localtimestamp,
    max_by,
    row_number,
    sequence,
    when,
)

from epitally.ingest.feeds import CASES, ILI, WEATHER, Feed
from epitally.operators.keyed import first_per_key, union_by_name
from epitally.operators.skew import with_sequence_columns
from epitally.sizes import is_much_larger_than
from epitally.store import Store
from epitally.store.layouts import LOAD_LEDGER
from epitally.store.reach import FULL_SCAN, build_scan_filter


def run_label(feed: Feed, run_id: str) -> str:
    """Return the label that identifies a run's writes."""
    return f"{feed.name}.{run_id}"


def is_run_recorded(store: Store, feed: Feed, run_id: str) -> bool:
    """Return whether the feed has already completed this run. Reads only metadata unless the ledger was compacted."""
    ledger = store.table(LOAD_LEDGER)
    parts = ledger.parts()
    if any(part.label == run_label(feed, run_id) for part in parts):
        return True
    if not any(part.kind == "snapshot" for part in parts):
        return False
    return (
        not ledger.read()
        .filter((col("feed") == feed.name) & (col("run_id") == run_id))
        .isEmpty()
    )


@dataclass(frozen=True)
class LedgerPosition:
    """The ledger's high-water mark: its highest entry id and the last counted version of a feed's table."""

    entry_id: int = 0
    counted_version: int = 0


def position(store: Store, feed: Feed) -> LedgerPosition:
    """Return the position that the feed's next run resumes from, including entries from a legacy installation."""
    ledger = store.table(LOAD_LEDGER)
    if ledger.is_blank():
        return LedgerPosition()
    counted_version = when(col("feed") == feed.name, col("counted_version"))
    max_values = (
        ledger.current(with_hidden=True)
        .select(F.max("entry_id"), F.max(counted_version))
        .first()
    )
    return LedgerPosition(*(value or 0 for value in max_values))


def record_run(
    store: Store,
    feed: Feed,
    participants: DataFrame,
    run_id: str,
    since: LedgerPosition,
) -> None:
    """Append a ledger entry for each series in ``participants``, with the ``response_id`` it consumed, if any.

    Row counts are incremental: the last recorded count plus the rows added after ``since``, so older rows are
    not scanned. Stored rows carry their run id, so counts stay correct across retries. A series whose only new
    rows came from an abandoned run gets a hidden entry that just carries its row count forward.
    """
    table = store.table(feed.table)
    ledger = store.table(LOAD_LEDGER)
    added_rows = table.additions(since.counted_version).select(
        feed.series, (col("run_id") != run_id).alias("is_older")
    )
    series_activity = union_by_name(
        [participants.withColumn("took_part", lit(True)), added_rows]
    )
    scan_filter = (
        build_scan_filter(series_activity, feed.series)
        if since.counted_version and is_much_larger_than(table.folder, added_rows)
        else FULL_SCAN
    )
    previous_entries = ledger.current(scan_filter, with_hidden=True).filter(
        col("feed") == feed.name
    )
    inputs = [
        series_activity,
        previous_entries.select(feed.series, "entry_id", "rows_after"),
    ]
    agg_exprs = {
        "hidden": count("took_part") == 0,
        "rows_before": _last_known_size() + count_if("is_older"),
        "rows_after": _last_known_size() + count("is_older"),
        "entry_id": lit(since.entry_id + 1),
        "run_id": lit(run_id),
        "feed": lit(feed.name),
        "finished_at": localtimestamp(),
        "counted_version": lit(table.version()),
    }
    if feed.rollups:
        inputs.append(
            store.table(feed.rollups[-1].target)
            .read(scan_filter)
            .select(feed.series, lit(1).alias("week"))
        )
        agg_exprs["weekly_rows"] = count("week")
    if "response_id" in participants.columns:
        agg_exprs["response_id"] = F.max("response_id")
    entries = (
        union_by_name(inputs)
        .groupBy(feed.series)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    ledger.append(entries, run_label(feed, run_id))


def _last_known_size() -> Column:
    counted_entry_id = when(col("rows_after").isNotNull(), col("entry_id"))
    return coalesce(max_by("rows_after", counted_entry_id), lit(0))


def series_state(ledger: DataFrame, feed: Feed) -> DataFrame:
    """Return the completed runs (``run_count``) and last known row count (``stored_rows``) per series of the feed.

    Replayed runs are counted once, and runs that added no rows are included.
    """
    return (
        ledger.filter(col("feed") == feed.name)
        .groupBy(feed.series)
        .agg(
            count_distinct("run_id").alias("run_count"),
            _last_known_size().alias("stored_rows"),
        )
    )


def _with_series_id(ledger: DataFrame) -> DataFrame:
    series_id = when(col("feed") == WEATHER.name, col("location_id")).otherwise(
        col("region_key")
    )
    return ledger.withColumn("series_id", series_id).filter(
        col("series_id").isNotNull()
    )


def known_series(regions: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the ``feed`` and ``series_id`` of every series that can be loaded."""
    return union_by_name(
        dimension.select(
            lit(feed.name).alias("feed"), col(feed.series).alias("series_id")
        )
        for feed, dimension in ((CASES, regions), (ILI, regions), (WEATHER, locations))
    )


def with_run_counts(ledger: DataFrame, series: DataFrame) -> DataFrame:
    """Add the number of distinct completed runs for each ``feed`` and ``series_id``, defaulting to 0."""
    key = ["feed", "series_id"]
    counts = (
        _with_series_id(ledger)
        .groupBy(*key)
        .agg(count_distinct("run_id").alias("run_count"))
    )
    return series.join(counts, key, "left").fillna({"run_count": 0})


def load_stats(ledger: DataFrame) -> DataFrame:
    """Return each series' runs, numbered in order, with the number of rows they added.

    ``unlogged_rows`` counts the rows added between two recorded runs. It is 0 when the history has no gaps;
    any other value comes from a run that stopped before writing its ledger entry.
    """
    key = ["feed", "series_id"]
    entries = _with_series_id(ledger).select(
        *key, "run_id", "entry_id", "rows_before", "rows_after"
    )
    runs = with_sequence_columns(
        first_per_key(entries, [*key, "run_id"], "entry_id"),
        key,
        "entry_id",
        position="earlier_runs",
        previous={"left_by_previous": "rows_after"},
    )
    expected_rows_before = when(col("earlier_runs") == 0, 0).otherwise(
        col("left_by_previous")
    )
    return runs.select(
        *key,
        "run_id",
        (col("earlier_runs") + 1).cast("int").alias("run_number"),
        "rows_before",
        "rows_after",
        (col("rows_after") - col("rows_before")).alias("rows_added"),
        (col("rows_before") - expected_rows_before).alias("unlogged_rows"),
    )


def growth_by_run(ledger: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """Return each series' row count before and after each of ``run_ids``, indexed from 1 by ``run_number``.

    A series is identified by ``series_id``, or by ``requested`` for a region list. It appears from the first of
    these runs in which it ``took_part`` and is forward-filled through later runs that skipped it. ``run_count``
    is the cumulative number of these runs that included the series.
    """
    key = ["feed", "series_id", "requested"]
    numbered = ledger.filter(col("run_id").isin(*run_ids)).withColumns(
        {
            "series_id": coalesce("location_id", "region_key"),
            "entered_in": array_position(lit(list(run_ids)), col("run_id")),
        }
    )
    series_window = Window.partitionBy(*key).orderBy("entered_in")
    next_run_number = lead("entered_in", default=len(run_ids) + 1).over(series_window)
    took_part = col("run_number") == col("entered_in")
    rows_before = when(took_part, col("rows_before")).otherwise(col("rows_after"))
    return (
        numbered.withColumn("run_count", row_number().over(series_window))
        .withColumn("stands_for", sequence("entered_in", next_run_number - 1))
        .withColumn("run_number", explode("stands_for"))
        .select(
            col("run_number").cast("int"),
            *key,
            rows_before.alias("rows_before"),
            "rows_after",
            (col("rows_after") - rows_before).alias("rows_added"),
            "weekly_rows",
            "run_count",
            took_part.alias("took_part"),
        )
    )


def run_summary(ledger: DataFrame, run_id: str) -> DataFrame:
    """Summarize a run with one row per feed: the number of series and their row counts before and after."""
    return (
        ledger.filter(col("run_id") == run_id)
        .groupBy("feed")
        .agg(
            count("*").alias("n_series"),
            *[
                F.sum(name).alias(name)
                for name in ("rows_before", "rows_after", "weekly_rows")
            ],
        )
        .withColumn("rows_added", col("rows_after") - col("rows_before"))
    )
