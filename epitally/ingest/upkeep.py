"""Store maintenance between loads: migrating legacy data and reprocessing quarantined records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_json, when

from epitally.folders import materialize
from epitally.ingest.feeds import ILI, FeedBatch
from epitally.ingest.ledger import run_label
from epitally.ingest.load import load
from epitally.operators.keyed import first_per_key
from epitally.operators.skew import join_skewed
from epitally.session import run_concurrently
from epitally.sources.records import (
    build_normalized_code_lookup,
    normalize_region_code,
    with_ili_validation,
)
from epitally.sources.tables import SCHEMAS
from epitally.store import Store
from epitally.store.layouts import CASES_WEEKLY, LOAD_LEDGER, QUARANTINE


def adopt(store: Store, provisional_weeks: DataFrame, ledger: DataFrame) -> None:
    """Initialize a store from a legacy installation's manually entered weekly cases and ledger.

    Rows are imported unchanged. Later loads resume from the ledger's counts, and a derived week replaces only
    the row whose six-digit week code matches exactly. Tables that already have rows are skipped.
    """
    weeks = provisional_weeks.withColumnRenamed("entered_cases", "weekly_cases")
    migrations = [
        (store.table(CASES_WEEKLY), weeks),
        (store.table(LOAD_LEDGER), ledger),
    ]
    writes = [
        partial(table.append, rows, "adopted")
        for table, rows in migrations
        if table.is_blank()
    ]
    run_concurrently(store.spark, *writes)


def replay_ili_quarantine(store: Store, regions: DataFrame, run_id: str) -> DataFrame:
    """Load quarantined ILI reports whose region code now matches, exactly or after normalizing padding and case.

    Missing weeks are inserted and stored weeks are unchanged. Only reports that still fail validation remain
    quarantined. Returns each report's ``region_key`` and ``outcome``: its reject reason, ``out_of_range``,
    ``already_stored`` or ``added``. The last two also include the stored ``week_date`` and ``num_ili``.
    """
    quarantine = store.table(QUARANTINE)
    quarantined = quarantine.read().filter(col("source") == "ili_reports")
    reports = quarantined.withColumn(
        "report", from_json("record", SCHEMAS["ili_reports"])
    ).select(*quarantined.columns, "report.*")
    region_lookup = (
        reports.select("region_code")
        .distinct()
        .join(regions.select("region_code", "region_key"), "region_code", "left")
        .join(
            build_normalized_code_lookup(regions),
            normalize_region_code() == col("tidied"),
            "left",
        )
        .select("region_code", coalesce("region_key", "likely_key").alias("region_key"))
    )
    resolved = join_skewed(
        reports, materialize(region_lookup, "codes"), ["region_code"], ["report_id"]
    )
    validated = materialize(with_ili_validation(resolved), "checked")

    is_valid = col("reject_reason").isNull()
    in_study = store.study.covers_epiweek("epiweek")
    batch_rows = validated.filter(is_valid & in_study).withColumnRenamed(
        "report_id", "source_id"
    )
    load(
        store,
        FeedBatch(ILI, first_per_key(batch_rows, ILI.table.key, "source_id")),
        run_id,
    )
    quarantine.upsert(validated.withColumn("hidden", is_valid), run_label(ILI, run_id))

    stored = store.read(ILI.table).select(*ILI.table.key, "num_ili", "source_id")
    outcome = when(~in_study, "out_of_range").when(
        col("source_id") == col("report_id"), "added"
    )
    return join_skewed(
        validated.drop("num_ili"), stored, ILI.table.key, ["report_id"]
    ).select(
        "report_id",
        "region_key",
        coalesce("reject_reason", outcome.otherwise("already_stored")).alias("outcome"),
        *[
            when(is_valid & in_study, col(name)).alias(name)
            for name in ("week_date", "num_ili")
        ],
    )
