"""An SCD Type 2 history table that stores every version of each weekly ILI count with its validity interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from epitally.folders import materialize
from epitally.operators.skew import with_sequence_columns, join_skewed
from epitally.sources.records import valid_ili
from epitally.store import Layout, Store

ILI_HISTORY = Layout(
    "ili_history",
    "region_key BIGINT, epiweek INT, version_number INT, num_ili BIGINT, valid_from TIMESTAMP_NTZ, "
    "valid_to TIMESTAMP_NTZ, report_id BIGINT",
    key=("region_key", "epiweek", "version_number"),
    revisable=True,
)

_HISTORY_KEY = ["region_key", "epiweek"]


def _version_struct() -> Column:
    return struct("version_number", "num_ili", "valid_from", "valid_to", "report_id")


def merge_ili_revisions(
    store: Store, reports: DataFrame, regions: DataFrame, run_id: str
) -> None:
    """Merge a batch of ILI reports into the history table. Batches must be merged in arrival order.

    A report whose count differs from the previous one creates a new version and closes the version it
    supersedes. Only those rows are written. The merge is idempotent.
    """
    history = store.table(ILI_HISTORY)
    current = (
        history.read()
        .filter(col("valid_to").isNull())
        .select(*_HISTORY_KEY, _version_struct().alias("current"))
    )
    incoming = valid_ili(reports, regions, store.study, row_id=["report_id"]).select(
        *_HISTORY_KEY, "report_id", "num_ili", col("landed_at").alias("valid_from")
    )
    is_new_key = col("current").isNull()
    new_reports = join_skewed(
        incoming.distinct(), current, _HISTORY_KEY, ["report_id"]
    ).filter(is_new_key | (col("report_id") > col("current.report_id")))

    ordered = with_sequence_columns(
        new_reports,
        _HISTORY_KEY,
        "report_id",
        position="place",
        previous={"sent_before": "num_ili"},
    )
    is_first_for_key = col("place") == 0
    previous_count = when(is_first_for_key, col("current.num_ili")).otherwise(
        col("sent_before")
    )
    changed_reports = ordered.filter(
        (is_first_for_key & is_new_key) | ~col("num_ili").eqNullSafe(previous_count)
    )

    versions = with_sequence_columns(
        materialize(changed_reports.drop("place", "sent_before"), "openings"),
        _HISTORY_KEY,
        "report_id",
        position="place",
        following={"valid_to": "valid_from"},
    )
    version_number = coalesce("current.version_number", lit(0)) + col("place") + 1
    superseded = when(
        is_first_for_key, col("current").withField("valid_to", col("valid_from"))
    )
    changes = (
        versions.withColumn("version_number", version_number.cast("int"))
        .select(*_HISTORY_KEY, inline(array(_version_struct(), superseded)))
        .filter(col("version_number").isNotNull())
    )
    history.upsert(changes, run_id)
