"""Load feed batches into a store.

A load writes rows, then weekly rollups, then the ledger. Each step is idempotent, so a load interrupted at
any point can be retried with the same run id.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from epitally.ingest import ledger
from epitally.ingest.feeds import FeedBatch
from epitally.session import cached, run_concurrently
from epitally.store import Store
from epitally.store.layouts import QUARANTINE

log = logging.getLogger(__name__)


def quarantine_rejects(store: Store, delivery: FeedBatch, run_id: str) -> None:
    """Upsert the batch's rejects and their reasons into the quarantine. Redelivered records are not duplicated."""
    if delivery.rejects is not None:
        store.table(QUARANTINE).upsert(
            delivery.rejects, ledger.run_label(delivery.feed, run_id)
        )


def precedes_in_stream(stream: str) -> Callable[[Column], Column]:
    """Return a predicate matching rows with a lower ``source_id`` than the stored row, if this stream wrote it."""
    return lambda stored: (col("source_id") < stored["source_id"]) & stored[
        "run_id"
    ].startswith(f"{stream}-")


def store_rows(store: Store, delivery: FeedBatch, run_id: str) -> None:
    """Insert the batch's new daily or weekly rows. Later records never overwrite stored ones."""
    rows = delivery.rows.withColumn("run_id", lit(run_id))
    should_replace = precedes_in_stream(delivery.stream) if delivery.stream else None
    store.table(delivery.feed.table).insert_if_absent(
        rows, ledger.run_label(delivery.feed, run_id), should_replace
    )


def store_and_roll_up(store: Store, delivery: FeedBatch, run_id: str) -> None:
    """Store the batch's rows and refresh the feed's weekly table, without the ledger and quarantine writes of ``load``."""
    store_rows(store, delivery, run_id)
    for rollup in delivery.feed.rollups:
        rollup.catch_up(store)


def load(store: Store, delivery: FeedBatch, run_id: str) -> bool:
    """Load one batch. Return False without writing anything if the run is already in the ledger."""
    feed = delivery.feed
    if ledger.is_run_recorded(store, feed, run_id):
        log.info("Run %s of %s has finished before; skipping it", run_id, feed.name)
        return False
    # An initial load inserts every row, so the series can be read back from the table and the batch needs no caching.
    is_initial_load = store.table(feed.table).is_blank()
    participants = delivery.participants
    with cached(
        *delivery.reused,
        *([delivery.rows] if participants is None and not is_initial_load else []),
    ):
        steps = [
            partial(step, store, delivery, run_id)
            for step in (store_and_roll_up, quarantine_rejects)
        ]
        start_position, *_ = run_concurrently(
            store.spark, partial(ledger.position, store, feed), *steps
        )
        if participants is None:
            participants = (
                store.read(feed.table) if is_initial_load else delivery.rows
            ).select(feed.series)
        ledger.record_run(store, feed, participants, run_id, start_position)
    log.info("Run %s of %s finished", run_id, feed.name)
    return True


class FeedLoadError(RuntimeError):
    """Raised when at least one feed in a run fails to load."""


@dataclass(frozen=True)
class LoadResult:
    """The result of a multi-feed run. ``failures`` maps each failed feed's name to its exception."""

    run_id: str
    failures: dict[str, Exception]

    @property
    def succeeded(self) -> bool:
        """Whether every feed loaded successfully."""
        return not self.failures

    def raise_on_failure(self) -> None:
        """Raise a ``FeedLoadError`` listing the failed feeds, if there are any."""
        if self.failures:
            cause = next(iter(self.failures.values()))
            raise FeedLoadError(
                f"Run {self.run_id} failed for: {', '.join(self.failures)}"
            ) from cause


def load_all_feeds(
    store: Store, batches: Sequence[FeedBatch], run_id: str
) -> LoadResult:
    """Create any missing tables and load one batch per feed concurrently.

    A failed feed does not stop the others. Retrying the run loads only the feeds that have not completed.
    """
    feed_names = [batch.feed.name for batch in batches]
    if len(set(feed_names)) < len(feed_names):
        raise ValueError(f"A run takes one delivery per feed, not {feed_names}")
    return run_feed_loads(
        store,
        {batch.feed.name: partial(load, store, batch, run_id) for batch in batches},
        run_id,
    )


def run_feed_loads(
    store: Store, loaders: Mapping[str, Callable[[], object]], run_id: str
) -> LoadResult:
    """Create any missing tables and run ``loaders``, keyed by feed name, concurrently with failures isolated."""
    store.ensure_tables()

    def try_load(feed_name: str) -> Exception | None:
        try:
            loaders[feed_name]()
        except Exception as error:
            log.exception("Run %s of %s failed", run_id, feed_name)
            return error
        return None

    errors = run_concurrently(
        store.spark, *[partial(try_load, feed_name) for feed_name in loaders]
    )
    return LoadResult(
        run_id,
        {
            feed_name: error
            for feed_name, error in zip(loaders, errors)
            if error is not None
        },
    )
