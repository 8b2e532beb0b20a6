"""Command-line interface for maintaining a store, generating reports and running predefined jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from epitally.analytics.charts import render_seasonal_charts
from epitally.analytics.report import (
    publish_report,
    read_region_series,
    build_report_from_store,
)
from epitally.ingest import backfill, feeds, upkeep
from epitally.ingest.history import ILI_HISTORY
from epitally.ingest.ledger import run_summary
from epitally.ingest.load import LoadResult, FeedLoadError, load_all_feeds
from epitally.plans import jobs
from epitally.plans.inputs import Inputs
from epitally.session import build_session
from epitally.sources.landing import read_stream
from epitally.store import MissingTablesError, Store, layouts
from epitally.streaming import alerts, boards, ingest, pairing
from epitally.streaming.runner import run_available_now
from epitally.study import STUDY, Study

log = logging.getLogger("epitally")

Options = argparse.Namespace

ALL_TABLES = (
    *layouts.LOADED_LAYOUTS,
    ILI_HISTORY,
    alerts.ILI_ALERTS,
    boards.LATEST_TOTALS,
    boards.FETCH_LOG,
    boards.FEED_HEALTH,
    pairing.TIMELY_TOTALS,
    pairing.TIMELY_READINGS,
    pairing.CASE_WEATHER_PAIRS,
)

# Stream name -> (writer builder, static lookup tables, source feeds).
STREAMS = {
    "case-reports": (ingest.ingest_case_reports, [], ["case_reports"]),
    "case-responses": (ingest.ingest_case_responses, [], ["case_responses"]),
    "weather": (ingest.ingest_weather_readings, [], ["weather_readings"]),
    "ili-responses": (
        ingest.ingest_ili_responses,
        ["health_regions"],
        ["ili_responses"],
    ),
    "ili-alerts": (alerts.watch_for_outbreaks, ["health_regions"], ["ili_reports"]),
    "latest-totals": (boards.track_latest_totals, [], ["case_reports"]),
    "feed-health": (boards.track_feed_health, [], ["case_responses", "ili_responses"]),
    "pairs": (
        pairing.pair_cases_with_weather,
        ["weather_locations"],
        ["case_reports", "weather_readings"],
    ),
}


def _get_spark(options: Options) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _build_study(options: Options) -> Study:
    return Study(*options.days, *options.epiweeks)


def _build_store(options: Options) -> Store:
    return Store(_get_spark(options), options.store, _build_study(options))


def _build_inputs(options: Options) -> Inputs:
    return Inputs(_get_spark(options), options.data, _build_study(options))


def _report_load_result(store: Store, load_result: LoadResult) -> None:
    run_summary(store.read(layouts.LOAD_LEDGER), load_result.run_id).orderBy(
        "feed"
    ).show()
    load_result.raise_on_failure()


def list_jobs(options: Options) -> None:
    """List the predefined jobs."""
    for name, job in jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def run_job(options: Options) -> None:
    """Run a predefined job, and write its result as Parquet or show its first rows."""
    result = jobs()[options.job](_get_spark(options), options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=40)


def collect(options: Options) -> None:
    """Load weather, case and ILI data into a store, and show a load summary for each feed."""
    inputs = _build_inputs(options)
    store = _build_store(options)
    build_deliveries, tables = {
        "responses": (
            feeds.from_services,
            ("weather_readings", "case_responses", "ili_responses"),
        ),
        "reports": (
            feeds.from_records,
            ("weather_readings", "case_reports", "ili_reports"),
        ),
    }[options.source]
    deliveries = build_deliveries(
        *map(inputs.table, tables), inputs.regions(), inputs.study
    )
    _report_load_result(store, load_all_feeds(store, deliveries, options.run_id))


def run_backfill(options: Options) -> None:
    """Run the next backfill stage for every feed: small batches per series first, then a full load."""
    inputs = _build_inputs(options)
    store = _build_store(options)
    source_dfs = map(
        inputs.table, ("weather_readings", "case_responses", "ili_responses")
    )
    schedule = backfill.BackfillSchedule(options.batch_size, options.batch_runs)
    _report_load_result(
        store,
        backfill.backfill_all_feeds(
            store, *source_dfs, inputs.regions(), options.run_id, schedule
        ),
    )


def adopt(options: Options) -> None:
    """Initialize a store from the manually maintained weeks and the load ledger of a previous installation."""
    inputs = _build_inputs(options)
    store = _build_store(options)
    upkeep.adopt(store, inputs.table("provisional_weeks"), inputs.table("load_ledger"))
    store.ensure_tables()


def replay(options: Options) -> None:
    """Reprocess quarantined ILI reports, ignoring case and surrounding whitespace in region codes."""
    outcomes = upkeep.replay_ili_quarantine(
        _build_store(options), _build_inputs(options).regions(), options.run_id
    )
    outcomes.groupBy("outcome").count().orderBy("outcome").show()


def series(options: Options) -> None:
    """Write the weekly series of both diseases for the given region codes as Parquet."""
    read_region_series(
        _build_store(options), _build_inputs(options).regions(), options.codes
    ).write.parquet(options.out)


def stream(options: Options) -> None:
    """Update a store by streaming the Parquet files that land in <landing>/<feed>."""
    inputs = _build_inputs(options)
    build_writer, lookup_tables, source_feeds = STREAMS[options.name]
    streams = [
        read_stream(inputs.spark, f"{options.landing}/{table}", table)
        for table in source_feeds
    ]
    writer = build_writer(
        _build_store(options), *map(inputs.table, lookup_tables), *streams
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def report(options: Options) -> None:
    """Write a store's seasonal report as Parquet."""
    publish_report(
        _build_store(options),
        _build_inputs(options).table("seasons"),
        options.out,
        options.regions,
    )


def chart(options: Options) -> None:
    """Render seasonal charts for the given regions as SVG files in a new local folder."""
    inputs = _build_inputs(options)
    seasons = inputs.table("seasons")
    report_df = build_report_from_store(_build_store(options), seasons, options.regions)
    charts = render_seasonal_charts(report_df, inputs.regions(), seasons, inputs.study)
    Path(options.out).mkdir(parents=True)
    # Safe to collect: there are at most two charts per requested region.
    for row in charts.collect():
        Path(options.out, f"{row.disease}-{row.region_key}.svg").write_text(
            row.svg, encoding="utf-8"
        )


def audit(options: Options) -> None:
    """Show which required tables exist in a store, with their row counts."""
    _build_store(options).audit(strict=options.strict).show()


def compact(options: Options) -> None:
    """Compact each table by merging its parts. Run only while no load or stream is writing to the store."""
    _build_store(options).compact(ALL_TABLES)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epitally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default whatever Spark is configured with"
    )
    period_kwargs = {
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "the store's study period",
    }
    parser.add_argument(
        "--days",
        type=date.fromisoformat,
        default=(STUDY.first_day, STUDY.last_day),
        **period_kwargs,
    )
    parser.add_argument(
        "--epiweeks",
        type=int,
        default=(STUDY.first_epiweek, STUDY.last_epiweek),
        **period_kwargs,
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    option_help = {
        "data": "folder of the input tables",
        "store": "folder of the store",
        "run-id": "names the run; give it again to resume after a failure",
        "landing": "folder with one subfolder per feed",
        "out": "folder to create",
    }

    def add_command(
        name: str, action: Callable[[Options], None], *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in required_options:
            subparser.add_argument(
                f"--{option}", required=True, help=option_help[option]
            )
        return subparser

    add_command("jobs", list_jobs)
    run_parser = add_command("run", run_job, "data")
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument("--out", help=option_help["out"])
    collect_parser = add_command("collect", collect, "data", "store", "run-id")
    collect_parser.add_argument(
        "--source", choices=["responses", "reports"], default="responses"
    )
    backfill_parser = add_command("backfill", run_backfill, "data", "store", "run-id")
    backfill_parser.add_argument(
        "--batch-size", type=int, default=backfill.STAGES.batch_size
    )
    backfill_parser.add_argument(
        "--batch-runs", type=int, default=backfill.STAGES.batch_runs
    )
    stream_parser = add_command("stream", stream, "data", "store", "landing")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running and look this often, e.g. '5 minutes'"
    )
    add_command("report", report, "data", "store", "out").add_argument(
        "--regions", type=int, nargs="+"
    )
    add_command("chart", chart, "data", "store", "out").add_argument(
        "--regions", type=int, nargs="+", required=True
    )
    add_command("audit", audit, "store").add_argument(
        "--strict", action="store_true", help="fail if a table is missing"
    )
    add_command("series", series, "data", "store", "out").add_argument(
        "--codes", nargs="+", required=True
    )
    add_command("adopt", adopt, "data", "store")
    add_command("replay", replay, "data", "store", "run-id")
    add_command("compact", compact, "store")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(options)
    except (FeedLoadError, MissingTablesError) as error:
        log.error("%s", error)
        return 1
    return 0
