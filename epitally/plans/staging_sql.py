"""DuckDB SQL equivalents of the jobs in ``staging``."""

from epitally.plans.reporting_sql import CASES_SERIES
from epitally.plans.shared_sql import (
    CASE_RESPONSES,
    ILI_RESPONSES,
    IN_STUDY,
    KNOWN_SERIES,
    WEATHER,
    parse_day_sql,
    monday_week_sql,
    weekly_new_cases_sql,
)


def _build_stage_cte(run: int) -> str:
    """Build the CTE of items stored after ``run``. Requires ``numbered(series, run, src_pos, item)``."""
    offset = f"(SELECT count(*) FROM stored_{run - 1} AS earlier WHERE earlier.series = numbered.series)"
    batch_filter = "true" if run == 5 else f"src_pos - {offset} BETWEEN 0 AND 24"
    return f"""
stored_{run} AS MATERIALIZED (
    SELECT series, item, min(run) AS run
    FROM (FROM stored_{run - 1} UNION ALL SELECT series, item, run FROM numbered WHERE run = {run} AND {batch_filter})
    GROUP BY ALL)"""


_FIVE_RUNS = ",".join(
    [
        "stored_0 AS (SELECT series, item, run FROM numbered LIMIT 0)",
        *map(_build_stage_cte, range(1, 6)),
    ]
)

_RUN_COUNT_COLUMNS = """least(runs.run, 5)::INT AS run_count, count(*) FILTER (stored_5.run < runs.run) AS rows_before,
    count(stored_5.run) AS rows_after, count(*) FILTER (stored_5.run = runs.run) AS rows_added"""

_PER_RUN = "FROM runs LEFT JOIN stored_5 ON stored_5.series = runs.series AND stored_5.run <= runs.run GROUP BY ALL"


def _build_response_runs_sql(
    responses_table: str, series_col: str, entries_table: str, item_expr: str
) -> str:
    return f"""
runs AS (
    SELECT response_id, {series_col} AS series, row_number() OVER (PARTITION BY {series_col} ORDER BY response_id) AS run
    FROM {responses_table}),
numbered AS MATERIALIZED (
    SELECT series, run, row_number() OVER (PARTITION BY response_id ORDER BY src_pos) - 1 AS src_pos, {item_expr} AS item
    FROM {entries_table} JOIN runs USING (response_id)),
{_FIVE_RUNS}
SELECT response_id, runs.series AS {series_col}, {_RUN_COUNT_COLUMNS} {_PER_RUN}"""


STAGED_BACKFILL_CASES = f"WITH {CASE_RESPONSES}," + _build_response_runs_sql(
    "case_arrays",
    "region_key",
    "(FROM case_entries WHERE report_day IS NOT NULL)",
    "report_day",
)

STAGED_BACKFILL_ILI = f"WITH {ILI_RESPONSES}," + _build_response_runs_sql(
    "ili_arrays", "requested", "valid_entries", "concat(region_key, '/', week_date)"
)

STAGED_BACKFILL_WEATHER = f"""
WITH {WEATHER},
runs AS (SELECT DISTINCT location_id AS series, unnest(range(1, 7)) AS run FROM dated_readings),
feed AS (
    SELECT location_id AS series, obs_day AS item,
           row_number() OVER (PARTITION BY location_id ORDER BY obs_day, reading_id) - 1 AS src_pos
    FROM (SELECT DISTINCT location_id, obs_day, reading_id FROM dated_readings)),
numbered AS MATERIALIZED (FROM feed JOIN runs USING (series)),
{_FIVE_RUNS}
SELECT runs.series AS location_id, runs.run::INT AS run_number, {_RUN_COUNT_COLUMNS},
       count(DISTINCT {monday_week_sql("item")}) AS weekly_rows
{_PER_RUN}"""

_LEDGER_ENTRIES = "entries AS (SELECT *, if(feed = 'weather', location_id, region_key) AS series_id FROM load_ledger)"

RUN_LEDGER = f"""
WITH {KNOWN_SERIES}, {_LEDGER_ENTRIES}
SELECT feed, series_id, count(DISTINCT run_id) AS run_count,
       CASE WHEN run_count < 4 THEN 'batch' WHEN run_count = 4 THEN 'full' ELSE 'none' END AS next_load
FROM known_series LEFT JOIN entries USING (feed, series_id) GROUP BY feed, series_id"""

NEXT_BATCH = """
WITH state AS (
    SELECT region_key, count(DISTINCT run_id) AS runs,
           arg_max(rows_after, entry_id) FILTER (rows_after IS NOT NULL) AS stored_rows
    FROM load_ledger WHERE feed = 'cases' GROUP BY ALL),
feed AS (
    SELECT *, row_number() OVER (PARTITION BY region_key ORDER BY report_id) - 1 AS src_pos
    FROM (SELECT DISTINCT * FROM case_reports))
SELECT report_id, region_key, src_pos, report_date, cases FROM feed LEFT JOIN state USING (region_key)
WHERE runs = 4 OR (coalesce(runs, 0) < 4 AND src_pos - coalesce(stored_rows, 0) BETWEEN 0 AND 24)"""

LOAD_STATS = f"""
WITH {_LEDGER_ENTRIES},
runs AS (
    FROM entries WHERE series_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, series_id, run_id ORDER BY entry_id) = 1)
SELECT feed, series_id, run_id, (row_number() OVER history)::INT AS run_number, rows_before, rows_after,
       rows_after - rows_before AS rows_added, rows_before - lag(rows_after, 1, 0) OVER history AS unlogged_rows
FROM runs WINDOW history AS (PARTITION BY feed, series_id ORDER BY entry_id)"""


def _build_call_ctes(number: int, before: str) -> str:
    """Build the CTEs of runs and stored items after call ``number``. ``before`` is the exclusive arrival cutoff."""
    prev_runs = f"runs_{number - 1}"
    prev_stored = f"stored_{number - 1}"
    return f"""
runs_{number} AS MATERIALIZED (
    FROM {prev_runs} UNION ALL
    SELECT feed, series, {number}, min(response_id), any_value(coalesce(made, 0)) + 1
    FROM (FROM sources WHERE arrived < '{before}') ANTI JOIN {prev_runs} USING (feed, response_id)
    LEFT JOIN (SELECT feed, series, count(*) AS made FROM {prev_runs} GROUP BY ALL) USING (feed, series)
    WHERE coalesce(made, 0) < 5 GROUP BY feed, series),
offered_{number} AS (
    SELECT items.* FROM items JOIN runs_{number} AS runs USING (feed, series)
    LEFT JOIN (SELECT feed, series, count(*) AS size FROM {prev_stored} GROUP BY ALL) USING (feed, series)
    WHERE made_in = {number} AND (arrived < '{before}' OR items.response_id = runs.response_id)
    QUALIFY run = 5
        OR row_number() OVER (PARTITION BY feed, series ORDER BY place) - coalesce(size, 0) BETWEEN 1 AND 25),
stored_{number} AS MATERIALIZED (
    FROM {prev_stored} UNION ALL
    SELECT feed, series, region_key, day, cases, {number}
    FROM offered_{number} ANTI JOIN {prev_stored} USING (feed, series, region_key, day)
    QUALIFY row_number() OVER (PARTITION BY feed, series, region_key, day ORDER BY place) = 1)"""


_CALL_CTES = map(
    _build_call_ctes,
    range(1, 7),
    ["2021-01-01", "2021-07-01", "2022-01-01", "2022-07-01", "2023-01-01", "infinity"],
)

COLLECT_NEXT_STAGE = f"""
WITH {WEATHER}, {CASE_RESPONSES}, {ILI_RESPONSES},
sources(feed, series, response_id, arrived) AS MATERIALIZED (
    SELECT 'weather', location_id::VARCHAR, NULL::BIGINT, min(landed_at) FROM dated_readings GROUP BY location_id
    UNION ALL SELECT 'cases', region_key::VARCHAR, response_id, fetched_at
    FROM case_verdicts WHERE reject_reason IS NULL
    UNION ALL SELECT 'ili', requested, response_id, fetched_at FROM ili_verdicts WHERE reject_reason IS NULL),
items(feed, series, response_id, arrived, place, region_key, day, cases) AS MATERIALIZED (
    SELECT 'weather', location_id::VARCHAR, NULL::BIGINT, landed_at, epoch(obs_day), 0, obs_day, NULL::BIGINT
    FROM (SELECT DISTINCT reading_id, location_id, landed_at, obs_day FROM dated_readings)
    UNION ALL SELECT 'cases', region_key::VARCHAR, response_id, NULL, src_pos, region_key, report_day, cases
    FROM case_entries WHERE report_day IS NOT NULL
    UNION ALL SELECT 'ili', requested, response_id, NULL, src_pos, region_key, week_date, NULL FROM valid_entries),
runs_0 AS (SELECT feed, series, 0 AS made_in, response_id, 0 AS run FROM sources LIMIT 0),
stored_0 AS (SELECT feed, series, region_key, day, cases, 0 AS stored_in FROM items LIMIT 0),
{",".join(_CALL_CTES)},
calls AS (
    SELECT number::INT AS call_number, feed, series, count(*)::INT AS run_count, max(made_in) = number AS loaded
    FROM runs_6 JOIN range(1, 7) AS numbers(number) ON made_in <= number GROUP BY number, feed, series),
days AS (
    SELECT *, cases IS NOT NULL AND day {IN_STUDY} AS has_total,
           has_total AND day > min(day) FILTER (has_total) OVER (PARTITION BY call_number, feed, series) AS has_growth
    FROM calls JOIN stored_6 USING (feed, series) WHERE stored_in <= call_number)
SELECT call_number, feed, if(feed = 'ili', NULL, series)::BIGINT AS series_id,
       if(feed = 'ili', series, NULL) AS requested,
       if(calls.loaded, 'loaded', if(calls.run_count = 5, 'complete', 'waiting')) AS outcome, calls.run_count,
       count(*) FILTER (stored_in < call_number) AS rows_before, count(day) AS rows_after,
       if(feed = 'ili', NULL, count(DISTINCT {monday_week_sql("day")}) FILTER (feed = 'weather' OR has_growth))
           AS weekly_rows
FROM calls LEFT JOIN days USING (call_number, feed, series)
GROUP BY call_number, feed, series, calls.loaded, calls.run_count"""


def _build_takeover_run_ctes(run: int) -> str:
    """Build the CTEs of days stored after ``run`` and of each region's run count and offset."""
    return f"""
days_{run} AS MATERIALIZED (
    FROM days_{run - 1} UNION ALL
    SELECT region_key, report_day, cases, {run}
    FROM feed JOIN state_{run - 1} USING (region_key) ANTI JOIN days_{run - 1} USING (region_key, report_day)
    WHERE report_day IS NOT NULL AND (runs = 4 OR (runs < 4 AND src_pos - size BETWEEN 0 AND 24))
    QUALIFY row_number() OVER (PARTITION BY region_key, report_day ORDER BY report_id) = 1),
state_{run} AS (
    SELECT region_key, runs + (runs < 5 AND region_key IN (SELECT region_key FROM feed))::INT AS runs,
           size + (SELECT count(*) FROM days_{run} WHERE region_key = state.region_key AND run = {run}) AS size
    FROM state_{run - 1} AS state)"""


TAKE_OVER_STORE = f"""
WITH feed AS MATERIALIZED (
    SELECT *, {parse_day_sql("report_date")} AS report_day,
           row_number() OVER (PARTITION BY region_key ORDER BY report_id) - 1 AS src_pos
    FROM (SELECT DISTINCT * FROM case_reports)),
state_0 AS (
    SELECT region_key, count(DISTINCT run_id) AS runs, coalesce(arg_max(rows_after, entry_id), 0) AS size
    FROM (SELECT region_key FROM feed UNION SELECT region_key FROM main.provisional_weeks)
    LEFT JOIN (FROM load_ledger WHERE feed = 'cases') USING (region_key) GROUP BY ALL),
days_0 AS (SELECT region_key, report_day, cases, 0 AS run FROM feed LIMIT 0),
{_build_takeover_run_ctes(1)}, {_build_takeover_run_ctes(2)},
derived AS (SELECT region_key, week_id::VARCHAR AS week_code, weekly_cases FROM ({weekly_new_cases_sql("days_2")})),
provisional_weeks AS (
    SELECT region_key, week_code, coalesce(weekly_cases, entered_cases) AS entered_cases,
           if(weekly_cases IS NULL, 'adopted', 'loaded') AS origin
    FROM main.provisional_weeks FULL JOIN derived USING (region_key, week_code))
SELECT region_key, week_code, week_start, weekly_cases, origin, runs AS run_count, size AS next_offset
FROM ({CASES_SERIES}) JOIN provisional_weeks USING (region_key, week_code) JOIN state_2 USING (region_key)"""
