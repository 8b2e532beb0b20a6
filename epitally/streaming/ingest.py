"""Streaming versions of the ``epitally.ingest`` loads. Each micro-batch is one run, recorded once in the ledger.

Records are deduplicated across batches, keeping the lowest id per series and day or week. Invalid records are
quarantined without stopping the stream. Late-arriving data updates the affected weeks regardless of the delay.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from epitally.ingest import feeds
from epitally.ingest.load import load
from epitally.store import Store
from epitally.streaming.runner import for_each_batch

# Each of a feed's tables is compacted between micro-batches once it has this many parts.
MAX_PARTS = 100


def _build_ingest_writer(
    store: Store,
    stream: DataFrame,
    name: str,
    to_feed_batch: Callable[[DataFrame], feeds.FeedBatch],
) -> DataStreamWriter:
    return for_each_batch(
        stream,
        store,
        name,
        lambda batch, run_id: load_batch(store, to_feed_batch(batch), name, run_id),
    )


def load_batch(
    store: Store, feed_batch: feeds.FeedBatch, stream: str, run_id: str
) -> None:
    """Load one micro-batch of the named stream, then compact the feed's tables that have reached ``MAX_PARTS``."""
    load(store, replace(feed_batch, stream=stream), run_id)
    store.compact(
        [feed_batch.feed.table, *(rollup.target for rollup in feed_batch.feed.rollups)],
        MAX_PARTS,
    )


def ingest_case_reports(store: Store, reports: DataFrame) -> DataStreamWriter:
    """Ingest a stream of case reports into the daily and weekly case tables."""
    return _build_ingest_writer(store, reports, "case_reports", feeds.from_case_reports)


def ingest_case_responses(store: Store, fetched: DataFrame) -> DataStreamWriter:
    """Ingest a stream of API responses into the daily and weekly case tables."""
    return _build_ingest_writer(
        store, fetched, "case_responses", feeds.from_case_responses
    )


def ingest_weather_readings(store: Store, readings: DataFrame) -> DataStreamWriter:
    """Ingest a stream of readings into the daily and weekly weather tables."""
    return _build_ingest_writer(
        store,
        readings,
        "weather_readings",
        partial(feeds.from_weather_readings, study=store.study),
    )


def ingest_ili_responses(
    store: Store, regions: DataFrame, fetched: DataFrame
) -> DataStreamWriter:
    """Ingest a stream of API responses into the ILI table."""
    to_feed_batch = partial(
        feeds.from_ili_responses, regions=regions, study=store.study
    )
    return _build_ingest_writer(store, fetched, "ili_responses", to_feed_batch)
