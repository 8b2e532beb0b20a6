"""Live dashboard tables: the latest case total per region, and health metrics for the case and ILI APIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    octet_length,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from epitally.sources.records import dated_case_reports
from epitally.sources.responses import (
    ResponseValidator,
    gate_case_responses,
    gate_ili_responses,
)
from epitally.store import Derivation, Layout, Store
from epitally.store.reach import same_day
from epitally.streaming.runner import for_each_batch
from epitally.study import Study

LATEST_TOTALS = Layout(
    "latest_totals",
    "region_key BIGINT, latest_day DATE, cases BIGINT, last_landed_at TIMESTAMP_NTZ",
    key=("region_key",),
    revisable=True,
)
FETCH_LOG = Layout(
    "fetch_log",
    "feed STRING, response_id BIGINT, fetch_day DATE, is_rejected BOOLEAN, body_bytes BIGINT",
    key=("feed", "response_id"),
    day="fetch_day",
)
FEED_HEALTH = Layout(
    "feed_health",
    "feed STRING, fetch_day DATE, n_responses BIGINT, n_rejected BIGINT, body_bytes BIGINT",
    key=("feed", "fetch_day"),
    revisable=True,
)


def track_latest_totals(store: Store, reports: DataFrame) -> DataStreamWriter:
    """Maintain each region's latest report date, the first total reported for it, and the last arrival time.

    This is a streaming aggregation with one row of state per region. Its result does not depend on the
    order in which reports arrive, and each micro-batch writes only the affected regions.
    """
    # Bitwise NOT reverses the id order, so ties on the latest day resolve to the lowest id.
    sort_key = struct("report_day", bitwise_not("report_id"))
    latest_totals = (
        dated_case_reports(reports.filter(col("cases").isNotNull()), store.study)
        .groupBy("region_key")
        .agg(
            F.max("report_day").alias("latest_day"),
            max_by("cases", sort_key).alias("cases"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return for_each_batch(
        latest_totals, store, "latest_totals", store.table(LATEST_TOTALS).upsert
    ).outputMode("update")


def _count_fetches(logged: DataFrame, stored: DataFrame, study: Study) -> DataFrame:
    daily_metrics = logged.groupBy(*FEED_HEALTH.key).agg(
        count("*").alias("n_responses"),
        count_if("is_rejected").alias("n_rejected"),
        F.sum("body_bytes").alias("body_bytes"),
        bool_or("is_new").alias("affected"),
    )
    return daily_metrics.filter("affected")


def track_feed_health(
    store: Store, case_responses: DataFrame, ili_responses: DataFrame
) -> DataStreamWriter:
    """Maintain daily counts of responses, rejections and bytes for both APIs.

    A response may be redelivered at any time, so the set of ids used for deduplication is unbounded.
    It is therefore kept in a table rather than in streaming state.
    """

    def build_fetch_log(
        feed: str, responses: DataFrame, validator: ResponseValidator
    ) -> DataFrame:
        with_body_size = responses.withColumn(
            "body_bytes", coalesce(octet_length("body"), lit(0))
        )
        return validator(with_body_size).select(
            lit(feed).alias("feed"),
            "response_id",
            col("fetched_at").cast("date").alias("fetch_day"),
            col("reject_reason").isNotNull().alias("is_rejected"),
            "body_bytes",
        )

    def process_batch(batch: DataFrame, run_id: str) -> None:
        store.table(FETCH_LOG).insert_if_absent(batch.distinct(), run_id)
        Derivation(FETCH_LOG, FEED_HEALTH, _count_fetches, same_day).catch_up(store)

    fetch_log = build_fetch_log(
        "cases", case_responses, gate_case_responses
    ).unionByName(build_fetch_log("ili", ili_responses, gate_ili_responses))
    return for_each_batch(fetch_log, store, "feed_health", process_batch)
