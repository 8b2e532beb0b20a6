"""Helpers for running streaming queries and replaying archived feeds through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from epitally.folders import create_scratch_folder
from epitally.session import run_concurrently
from epitally.sources.landing import read_stream
from epitally.sources.tables import split_by_arrival
from epitally.store import Store


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    batch_handler: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``batch_handler`` with each micro-batch and its run ID.

    A micro-batch that Spark retries after a failure gets the same run ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, f"{name}-{batch_id}")

    checkpoint_dir = f"{store.folder}/stream_progress/{name}"
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    build_writer: Callable[..., DataStreamWriter],
    n_batches: int = 3,
    **archives: DataFrame,
) -> None:
    """Replay archived feeds, keyed by table name, through the query created by ``build_writer``.

    Each feed is split into batches in arrival order and written to its own landing directory.
    The query stops after each batch and resumes for the next, simulating scheduled runs.
    """
    spark = next(iter(archives.values())).sparkSession
    landing_dirs = {
        table: create_scratch_folder(spark, "landing") for table in archives
    }
    streams = [read_stream(spark, path, table) for table, path in landing_dirs.items()]
    for batch_dfs in zip(
        *[split_by_arrival(feed_df, n_batches) for feed_df in archives.values()]
    ):
        writers = [
            batch_df.write.mode("append").format("parquet") for batch_df in batch_dfs
        ]
        run_concurrently(
            spark,
            *[
                writer.option("path", path).save
                for writer, path in zip(writers, landing_dirs.values())
            ],
        )
        run_available_now(build_writer(*streams))
