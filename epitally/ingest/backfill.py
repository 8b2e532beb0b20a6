"""Staged backfills: a few small batches that prove a new series, then its whole history, then nothing.

Every series is at its own stage, and one run advances all of them together. Stages, offsets and the responses
used so far are read from the ledger, so each call goes on where the last one stopped. A response that an
earlier call has vetted is parsed again only when its turn may have come.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    expr,
    lit,
    min_by,
    row_number,
    shiftright,
    size,
    unix_date,
    when,
)

from epitally.folders import materialize
from epitally.ingest.feeds import (
    CASES,
    ILI,
    ILI_REQUESTS,
    WEATHER,
    FeedBatch,
    Feed,
    from_case_reports,
)
from epitally.ingest.ledger import is_run_recorded, run_label, series_state
from epitally.ingest.load import LoadResult, load, run_feed_loads, store_rows
from epitally.operators.keyed import first_per_key
from epitally.operators.skew import with_sequence_columns, join_skewed
from epitally.session import run_concurrently
from epitally.sizes import repartition_by_size
from epitally.sources import responses
from epitally.sources.records import TEMPERATURES, dated_readings, rejected_readings
from epitally.store import Store
from epitally.store.layouts import LOAD_LEDGER, QUARANTINE, RESPONSE_VERDICTS
from epitally.study import Study


@dataclass(frozen=True)
class BackfillSchedule:
    """A schedule of ``batch_runs`` runs of up to ``batch_size`` rows each, followed by one full load."""

    batch_size: int = 25
    batch_runs: int = 4

    @property
    def total_runs(self) -> int:
        """The number of runs after which a series is complete."""
        return self.batch_runs + 1

    def next_load(self) -> Column:
        """Return the next load type after ``run_count`` completed runs: ``batch``, ``full`` or ``none``."""
        run_count = col("run_count")
        return (
            when(run_count < self.batch_runs, "batch")
            .when(run_count == self.batch_runs, "full")
            .otherwise("none")
        )

    def offers(self, num_positions: Column | int = 1) -> Column:
        """Return whether ``next_load`` includes any of the ``num_positions`` feed positions starting at ``src_pos``.

        A batch starts at offset ``stored_rows``, so batches overlap if the feed contains duplicate keys.
        """
        position = col("src_pos")
        offset = col("stored_rows")
        in_batch = (position + num_positions > offset) & (
            position - self.batch_size < offset
        )
        return (col("next_load") == "full") | ((col("next_load") == "batch") & in_batch)

    def unfinished(self, with_state: DataFrame) -> DataFrame:
        """Filter rows left-joined to their ``series_state`` to incomplete series, and add ``next_load``."""
        with_defaults = with_state.fillna({"run_count": 0, "stored_rows": 0})
        return with_defaults.filter(col("run_count") < self.total_runs).withColumn(
            "next_load", self.next_load()
        )


STAGES = BackfillSchedule()


def next_batch(
    reports: DataFrame, ledger: DataFrame, stages: BackfillSchedule = STAGES
) -> DataFrame:
    """Return the case reports for each region's next run, with their position ``src_pos`` in that region's feed."""
    incoming = reports.select("report_id", "region_key", "report_date", "cases")
    pending = stages.unfinished(
        join_skewed(
            incoming, series_state(ledger, CASES), ["region_key"], ["report_id"]
        )
    )
    numbered = with_sequence_columns(
        pending.distinct(), ["region_key"], "report_id", position="src_pos"
    )
    return numbered.filter(stages.offers()).select(
        "report_id", "region_key", "src_pos", "report_date", "cases"
    )


def get_pending_series(
    store: Store, feed: Feed, series: DataFrame, stages: BackfillSchedule = STAGES
) -> DataFrame:
    """Return the rows of ``series`` whose backfill is incomplete, with their stage and offset from the ledger.

    The offset advances only when a run is recorded, so a retried run selects the same rows.
    """
    # The ledger has one entry per series and run, so there are no hot keys and one shuffle serves both count stages.
    state = series_state(store.read(LOAD_LEDGER).repartition(feed.series), feed)
    return stages.unfinished(series.join(state, feed.series, "left"))


def backfill_all_feeds(
    store: Store,
    readings: DataFrame,
    case_responses: DataFrame,
    ili_responses: DataFrame,
    regions: DataFrame,
    run_id: str,
    stages: BackfillSchedule = STAGES,
) -> LoadResult:
    """Advance the weather, case and ILI backfills by one stage, given all input received so far.

    Series that are complete or have no unconsumed response are skipped. A failed feed does not stop the others,
    and retrying with the same run id advances only the feeds that have not completed that run.
    """
    loaders = {
        WEATHER.name: partial(backfill_weather, store, readings, [run_id], stages),
        CASES.name: partial(backfill_cases, store, case_responses, [run_id], stages),
        ILI.name: partial(
            backfill_ili, store, ili_responses, regions, [run_id], stages
        ),
    }
    return run_feed_loads(store, loaders, run_id)


def backfill_case_reports(
    store: Store, reports: DataFrame, run_id: str, stages: BackfillSchedule = STAGES
) -> None:
    """Run one backfill stage over case reports, loading the ``next_batch`` for each incomplete region."""
    batch_reports = materialize(
        next_batch(reports, store.read(LOAD_LEDGER), stages).drop("src_pos"), "offered"
    )
    pending_series = get_pending_series(
        store, CASES, reports.select(CASES.series).distinct(), stages
    )
    load(
        store,
        replace(from_case_reports(batch_reports), participants=pending_series),
        run_id,
    )


def backfill_weather(
    store: Store,
    readings: DataFrame,
    run_ids: Sequence[str],
    stages: BackfillSchedule = STAGES,
) -> None:
    """Run one backfill stage per run id over each location's readings, ordered by day and then by reading id."""
    state = materialize(series_state(store.read(LOAD_LEDGER), WEATHER), "state")
    pending = stages.unfinished(
        join_skewed(readings, state, [WEATHER.series], ["reading_id"])
    )
    if len(run_ids) == 1:
        pending = _limit_to_next_batch(pending, store.study, stages)
    # Only the first reading of each day is stored; the others still count toward feed positions.
    days = (
        repartition_by_size(dated_readings(pending, store.study), *WEATHER.table.key)
        .dropDuplicates([*WEATHER.table.key, "reading_id"])
        .groupBy(*WEATHER.table.key)
        .agg(
            *[min_by(name, "reading_id").alias(name) for name in TEMPERATURES],
            F.min("reading_id").alias("source_id"),
            F.count("*").alias("places"),
        )
    )
    cumulative_readings = F.sum("places").over(
        Window.partitionBy("location_id").orderBy("obs_day")
    )
    days = repartition_by_size(days, WEATHER.series).withColumn(
        "src_pos", cumulative_readings - col("places")
    )
    numbered, _ = run_concurrently(
        store.spark,
        lambda: materialize(days, "numbered"),
        lambda: store.table(QUARANTINE).upsert(
            rejected_readings(readings), run_label(WEATHER, run_ids[0])
        ),
    )
    locations = materialize(
        numbered.filter(col("src_pos") == 0).select("location_id"), "locations"
    )
    for run_id in run_ids:
        pending_series = materialize(
            get_pending_series(store, WEATHER, locations, stages), "waiting"
        )
        has_full_load, max_offset = pending_series.select(
            bool_or(col("next_load") == "full"), F.max("stored_rows")
        ).first()
        if max_offset is None:
            return
        # Unless a location needs a full load, most of the feed can be filtered out before the join.
        in_range = lit(has_full_load) | (
            col("src_pos") < max_offset + stages.batch_size
        )
        batch_rows = (
            numbered.filter(in_range)
            .join(pending_series, WEATHER.series)
            .filter(stages.offers(col("places")))
        )
        load(store, FeedBatch(WEATHER, batch_rows, participants=pending_series), run_id)


def _limit_to_next_batch(
    pending: DataFrame, study: Study, stages: BackfillSchedule
) -> DataFrame:
    """Drop readings guaranteed to fall after their location's next batch. A full load keeps all readings.

    Each day occupies at least one feed position, so counting distinct days is enough. They are counted with
    one bitmap per 64-day block.
    """
    blocks = (
        dated_readings(pending.filter(col("next_load") == "batch"), study)
        .groupBy(
            WEATHER.series,
            "stored_rows",
            shiftright(unix_date("obs_day"), 6).alias("block"),
        )
        .agg(
            bit_count(bit_or(expr("shiftleft(1L, unix_date(obs_day) & 63)"))).alias(
                "n_days"
            )
        )
    )
    cumulative_days = F.sum("n_days").over(
        Window.partitionBy(WEATHER.series).orderBy("block")
    )
    cutoffs = (
        blocks.withColumn("so_far", cumulative_days)
        .filter(col("so_far") - stages.batch_size >= col("stored_rows"))
        .groupBy(WEATHER.series)
        .agg(
            date_from_unix_date((F.min("block") + 1) * 64)
            .cast("string")
            .alias("horizon")
        )
    )
    with_cutoff = join_skewed(
        pending, materialize(cutoffs, "horizons"), [WEATHER.series], ["reading_id"]
    )
    return with_cutoff.filter(
        col("horizon").isNull() | (col("obs_time") < col("horizon"))
    )


def backfill_cases(
    store: Store,
    fetched: DataFrame,
    runs: str | Sequence[str],
    stages: BackfillSchedule = STAGES,
) -> DataFrame:
    """Load each region's unconsumed accepted responses, one per run in ascending id order.

    ``runs`` is a sequence of run ids or a single prefix. A prefix generates as many runs as the responses allow,
    continuing the ledger's numbering for that prefix. Pass the same value again to resume after a failure.
    Returns a report covering all accepted responses.
    """
    validator = responses.gate_case_responses
    extract_entries = responses.storable_case_entries
    return _backfill_responses(
        store,
        CASES,
        fetched,
        validator,
        responses.case_rejects,
        extract_entries,
        runs,
        stages,
    )


def backfill_ili(
    store: Store,
    fetched: DataFrame,
    regions: DataFrame,
    runs: str | Sequence[str],
    stages: BackfillSchedule = STAGES,
) -> DataFrame:
    """Backfill ILI like ``backfill_cases``, per requested region list. All regions in a list share one offset.

    Lists overlap, so rows are stored per list, then deduplicated across lists and inserted into the ILI table.
    """
    extract_entries = partial(
        responses.storable_ili_entries, regions=regions, study=store.study
    )
    validator = responses.gate_ili_responses
    extract_rejects = partial(responses.ili_rejects, regions=regions)
    report = _backfill_responses(
        store,
        ILI_REQUESTS,
        fetched,
        validator,
        extract_rejects,
        extract_entries,
        runs,
        stages,
    )
    weeks = first_per_key(
        store.read(ILI_REQUESTS.table).drop("requested", "run_id"),
        ILI.table.key,
        "source_id",
    )
    store_rows(
        store, FeedBatch(ILI, weeks), runs if isinstance(runs, str) else runs[-1]
    )
    return report


def _pending_run_ids(
    store: Store, feed: Feed, runs: str | Sequence[str]
) -> Iterator[str]:
    run_ids = (
        (f"{runs}-{run_number}" for run_number in count(1))
        if isinstance(runs, str)
        else runs
    )
    return (run_id for run_id in run_ids if not is_run_recorded(store, feed, run_id))


def _read_verdicts(store: Store, feed: Feed) -> DataFrame:
    return store.read(RESPONSE_VERDICTS).filter(col("feed") == feed.name)


def _get_accepted_responses(store: Store, feed: Feed, fetched: DataFrame) -> DataFrame:
    """Return the id and series of each fetched response recorded as accepted, without reading response bodies."""
    response_keys = fetched.select("response_id", feed.series)
    return response_keys.join(
        _read_verdicts(store, feed).filter("accepted"), "response_id", "left_semi"
    ).distinct()


def _schedule_responses(
    store: Store,
    feed: Feed,
    accepted: DataFrame,
    num_runs: int,
    stages: BackfillSchedule,
) -> DataFrame:
    """Return the accepted responses for the next ``num_runs`` runs, with run order (``turn``) and series state."""
    unconsumed = accepted.join(
        store.read(LOAD_LEDGER).filter(col("feed") == feed.name),
        "response_id",
        "left_anti",
    )
    # Spark applies the rank limit before the shuffle, so a series with very many responses adds no extra cost.
    run_number = row_number().over(
        Window.partitionBy(feed.series).orderBy("response_id")
    )
    pending = get_pending_series(
        store,
        feed,
        unconsumed.withColumn("turn", run_number).filter(col("turn") <= num_runs),
        stages,
    )
    return pending.filter(col("run_count") + col("turn") <= stages.total_runs)


def _get_new_or_scheduled_responses(
    store: Store,
    feed: Feed,
    fetched: DataFrame,
    num_runs: int,
    stages: BackfillSchedule,
) -> DataFrame:
    """Return the responses that are not yet validated or are scheduled for the next ``num_runs`` runs."""
    if store.table(RESPONSE_VERDICTS).is_blank():
        return fetched
    scheduled = _schedule_responses(
        store, feed, _get_accepted_responses(store, feed, fetched), num_runs, stages
    )
    ids_to_skip = (
        _read_verdicts(store, feed)
        .select("response_id")
        .join(scheduled, "response_id", "left_anti")
    )
    return fetched.join(materialize(ids_to_skip, "settled"), "response_id", "left_anti")


def _write_verdicts(
    store: Store, feed: Feed, validated: DataFrame, rejects: DataFrame
) -> None:
    """Quarantine the rejects and record each response's validation result.

    The quarantine is written first, so after a failure between the writes the same responses are validated again.
    """
    label = run_label(feed, "backfill")
    store.table(QUARANTINE).upsert(rejects, label)
    verdicts = validated.groupBy("response_id").agg(
        bool_or(col("reject_reason").isNull()).alias("accepted")
    )
    store.table(RESPONSE_VERDICTS).insert_if_absent(
        verdicts.withColumn("feed", lit(feed.name)), label
    )


def _backfill_responses(
    store: Store,
    feed: Feed,
    fetched: DataFrame,
    validator: responses.ResponseValidator,
    extract_rejects: Callable[[DataFrame], DataFrame],
    extract_entries: Callable[[DataFrame], DataFrame],
    runs: str | Sequence[str],
    stages: BackfillSchedule,
) -> DataFrame:
    run_ids = list(islice(_pending_run_ids(store, feed, runs), stages.total_runs))
    validated = materialize(
        validator(
            _get_new_or_scheduled_responses(store, feed, fetched, len(run_ids), stages)
        ),
        "gated",
    )
    accepted = (
        validated.filter(col("reject_reason").isNull())
        .select("response_id", feed.series)
        .distinct()
    )
    scheduled = materialize(
        _schedule_responses(store, feed, accepted, len(run_ids), stages), "turns"
    )
    run_assignments = scheduled.select(feed.series, "response_id", "turn")

    responses_to_load = responses.accepted_responses(validated, feed.series).join(
        run_assignments, "response_id", "left_semi"
    )
    position = (
        row_number().over(Window.partitionBy("response_id").orderBy("src_pos")) - 1
    )
    entries = (
        extract_entries(responses_to_load)
        .withColumn("src_pos", position)
        .join(scheduled.drop(feed.series), "response_id")
    )
    # Only the first run's offsets are known up front. Later offsets depend on how many rows it stores.
    entries = entries.filter((col("turn") > 1) | stages.offers()).drop(
        "run_count", "stored_rows", "next_load"
    )
    numbered, num_runs, _ = run_concurrently(
        store.spark,
        lambda: materialize(
            entries.withColumnRenamed("response_id", "source_id"),
            "numbered",
            partition_by="turn",
        ),
        lambda: run_assignments.select(F.max("turn")).first()[0] or 0,
        lambda: _write_verdicts(store, feed, validated, extract_rejects(validated)),
    )
    for run_number, run_id in enumerate(run_ids[:num_runs], start=1):
        is_current_run = col("turn") == run_number
        pending_series = get_pending_series(
            store, feed, run_assignments.filter(is_current_run).drop("turn"), stages
        )
        batch_rows = (
            numbered.filter(is_current_run)
            .join(pending_series, feed.series)
            .filter(stages.offers())
            .select(*numbered.columns)
        )
        deduplicated = first_per_key(batch_rows, feed.table.key, "src_pos")
        load(
            store,
            FeedBatch(
                feed,
                deduplicated,
                participants=pending_series,
                reused=(pending_series,),
            ),
            run_id,
        )
    return _build_run_report(
        store.read(LOAD_LEDGER), feed, _get_accepted_responses(store, feed, fetched)
    )


def _build_run_report(ledger: DataFrame, feed: Feed, accepted: DataFrame) -> DataFrame:
    """Return one row per accepted response: its run's ledger entry, or the latest series state if unconsumed."""
    cumulative_window = Window.partitionBy(feed.series).orderBy("entry_id")
    ledger_entries = (
        ledger.filter(col("feed") == feed.name)
        .withColumn("finished", size(collect_set("run_id").over(cumulative_window)))
        .select("response_id", "finished", "rows_before", "rows_after")
    )
    rows_before, rows_after = (
        coalesce(name, "stored_rows", lit(0)) for name in ("rows_before", "rows_after")
    )
    return (
        join_skewed(
            accepted, series_state(ledger, feed), [feed.series], ["response_id"]
        )
        .join(ledger_entries, "response_id", "left")
        .select(
            "response_id",
            feed.series,
            coalesce("finished", "run_count", lit(0)).cast("int").alias("run_count"),
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            (rows_after - rows_before).alias("rows_added"),
        )
    )
