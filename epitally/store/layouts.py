"""Table definitions for a store. Geography is a key column, so one table holds any number of series."""

from epitally.sources.rejects import REJECT_COLUMNS
from epitally.store.table import Layout

# Lineage columns: the source record or response, and the run that wrote the row.
LINEAGE = "source_id BIGINT, run_id STRING"

CASES_DAILY = Layout(
    "cases_daily",
    f"region_key BIGINT, report_day DATE, cases BIGINT, {LINEAGE}",
    key=("region_key", "report_day"),
    day="report_day",
)
# State that an incremental load needs for weeks it does not recompute: the closing total, the opening total if
# the week has several totals, and the new case count, which is null until there are two totals to compare.
CASES_WEEK_ENDS = Layout(
    "cases_week_ends",
    "region_key BIGINT, week_id INT, opening_total BIGINT, closing_total BIGINT, weekly_cases BIGINT, "
    "had_cases BOOLEAN",
    key=("region_key", "week_id"),
    revisable=True,
)
# For derived weeks, ``week_code`` is the six-digit week id. Manually entered weeks keep the code as entered.
CASES_WEEKLY = Layout(
    "cases_weekly",
    "region_key BIGINT, week_code STRING, weekly_cases BIGINT",
    key=("region_key", "week_code"),
    revisable=True,
)
WEATHER_DAILY = Layout(
    "weather_daily",
    f"location_id BIGINT, obs_day DATE, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE, {LINEAGE}",
    key=("location_id", "obs_day"),
    day="obs_day",
)
WEATHER_WEEKLY = Layout(
    "weather_weekly",
    "location_id BIGINT, week_id INT, tavg_f DOUBLE, tmin_f DOUBLE, tmax_f DOUBLE, n_days BIGINT",
    key=("location_id", "week_id"),
    revisable=True,
)
ILI_WEEKLY = Layout(
    "ili_weekly",
    f"region_key BIGINT, week_date DATE, week_id INT, epiweek INT, num_ili BIGINT, {LINEAGE}",
    key=("region_key", "week_date"),
    day="week_date",
)
# A staged ILI backfill tracks each requested list of regions separately.
ILI_BY_REQUEST = Layout(
    "ili_by_request",
    f"requested STRING, {ILI_WEEKLY.columns}",
    key=("requested", "region_key", "week_date"),
)
# One entry per run and series. The feed determines which of the three series columns is populated. Staged runs
# record the id of the response they loaded. Row counts reflect the feed's table as of ``counted_version``.
LOAD_LEDGER = Layout(
    "load_ledger",
    "entry_id BIGINT, run_id STRING, feed STRING, region_key BIGINT, location_id BIGINT, requested STRING, "
    "rows_before BIGINT, rows_after BIGINT, weekly_rows BIGINT, finished_at TIMESTAMP_NTZ, response_id BIGINT, "
    "counted_version INT",
)
QUARANTINE = Layout(
    "quarantine", REJECT_COLUMNS, key=("source", "record_id", "src_pos"), revisable=True
)
# Validation results for responses processed by a staged backfill. Rejected records go to the quarantine table.
RESPONSE_VERDICTS = Layout(
    "response_verdicts",
    "feed STRING, response_id BIGINT, accepted BOOLEAN",
    key=("feed", "response_id"),
)

REQUIRED_LAYOUTS = (
    LOAD_LEDGER,
    WEATHER_DAILY,
    WEATHER_WEEKLY,
    CASES_DAILY,
    CASES_WEEKLY,
    ILI_WEEKLY,
)
# Loads create the additional tables on demand.
LOADED_LAYOUTS = (
    *REQUIRED_LAYOUTS,
    CASES_WEEK_ENDS,
    ILI_BY_REQUEST,
    QUARANTINE,
    RESPONSE_VERDICTS,
)
