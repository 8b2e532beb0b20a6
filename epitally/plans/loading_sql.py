"""DuckDB reference queries for the jobs in ``loading``."""

from epitally.plans.reading_sql import QUARANTINE_RECORDS
from epitally.plans.shared_sql import (
    CASE_RESPONSES,
    CASES,
    ILI,
    ILI_RESPONSES,
    WEATHER,
    monday_week_sql,
    weekly_new_cases_sql,
)

_FAHRENHEIT_MEANS = "avg(tavg * 9 / 5 + 32) AS tavg_f, avg(tmin * 9 / 5 + 32) AS tmin_f, avg(tmax * 9 / 5 + 32) AS tmax_f"

_TWO_LOADS = f"""{CASES},
offered AS (SELECT *, if(landed_at < '2022-01-01', 1, 2) AS load_number FROM dated_cases),
stored AS (
    FROM offered QUALIFY row_number() OVER (PARTITION BY region_key, report_day ORDER BY load_number, report_id) = 1)"""

WEEKLY_NEW_CASES = f"WITH {CASES} FROM case_weeks"

WEEKLY_WEATHER = f"""
WITH {WEATHER} SELECT location_id, {monday_week_sql("obs_day")} AS week_id, {_FAHRENHEIT_MEANS} FROM weather_days GROUP BY ALL"""

NORMALIZE_ILI = (
    f"WITH {ILI} SELECT region_key, week_date, week_id, num_ili FROM ili_weeks"
)

LOAD_CASES_FEED = f"WITH {CASE_RESPONSES} {weekly_new_cases_sql('fetched_days')}"

LOAD_ILI_FEED = f"WITH {ILI_RESPONSES} FROM fetched_weeks"

COLLECT_ALL_FEEDS = f"""
WITH {WEATHER}, {CASE_RESPONSES}, {ILI_RESPONSES},
stored_days AS (
    SELECT region_key, report_day, cases, if(fetched_at < '2022-01-01', 1, 2) AS stored_in
    FROM case_entries JOIN case_verdicts USING (response_id, region_key) WHERE report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_key, report_day ORDER BY stored_in, response_id, src_pos) = 1),
stored AS (
    SELECT 'cases' AS feed, region_key AS series_id, report_day AS day, stored_in FROM stored_days
    UNION ALL
    SELECT 'weather', location_id, obs_day, min(if(landed_at < '2022-01-01', 1, 2)) FROM dated_readings GROUP BY ALL
    UNION ALL
    SELECT 'ili', region_key, week_date, min(if(fetched_at < '2022-01-01', 1, 2))
    FROM valid_entries JOIN ili_verdicts USING (response_id) GROUP BY ALL),
case_week_counts AS (
    SELECT 1 AS run_number, region_key AS series_id, count(*) AS case_weeks
    FROM ({weekly_new_cases_sql("(FROM stored_days WHERE stored_in = 1)")}) GROUP BY ALL
    UNION ALL SELECT 2, region_key, count(*) FROM ({weekly_new_cases_sql("stored_days")}) GROUP BY ALL),
sizes AS (
    SELECT run_number, feed, series_id, count(*) FILTER (stored_in < run_number) AS rows_before,
           count(*) AS rows_after, count(DISTINCT {monday_week_sql("day")}) AS touched_weeks
    FROM stored JOIN (VALUES (1), (2)) AS runs(run_number) ON stored_in <= run_number GROUP BY ALL)
SELECT run_number, feed, series_id, rows_before, rows_after, rows_after - rows_before AS rows_added,
       CASE feed WHEN 'weather' THEN touched_weeks WHEN 'cases' THEN coalesce(case_weeks, 0) END AS weekly_rows
FROM sizes LEFT JOIN case_week_counts USING (run_number, series_id)"""

INSERT_IF_ABSENT = f"WITH {_TWO_LOADS} SELECT region_key, report_day, cases, report_id, load_number FROM stored"

UPSERT_WEEKLY_CASES = f"""
WITH {CASES}, fresh AS (SELECT region_key, week_id::VARCHAR AS week_code, weekly_cases FROM case_weeks)
SELECT region_key, week_code, coalesce(fresh.weekly_cases, entered_cases) AS weekly_cases,
       CASE WHEN fresh.week_code IS NULL THEN 'kept' WHEN target.week_code IS NULL THEN 'inserted' ELSE 'replaced'
       END AS outcome
FROM provisional_weeks AS target FULL JOIN fresh USING (region_key, week_code)"""

REFRESH_WEEKLY_CASES = f"""
WITH {CASES},
stored AS (
    SELECT *, landed_at::DATE - report_day > 7 AS is_late FROM dated_cases
    QUALIFY row_number() OVER (PARTITION BY region_key, report_day ORDER BY is_late, report_id) = 1)
SELECT region_key, week_id, earlier.weekly_cases AS cases_before, later.weekly_cases AS cases_after
FROM ({weekly_new_cases_sql("stored")}) AS later
LEFT JOIN ({weekly_new_cases_sql("(FROM stored WHERE NOT is_late)")}) AS earlier USING (region_key, week_id)
WHERE cases_before IS DISTINCT FROM cases_after"""

REFRESH_WEEKLY_WEATHER = f"""
WITH {WEATHER},
stored AS (
    SELECT *, landed_at::DATE - obs_day > 7 AS is_late FROM dated_readings
    QUALIFY row_number() OVER (PARTITION BY location_id, obs_day ORDER BY is_late, reading_id) = 1)
SELECT location_id, {monday_week_sql("obs_day")} AS week_id, count(*) FILTER (NOT is_late) AS days_before,
       count(*) AS days_after, {_FAHRENHEIT_MEANS}
FROM stored GROUP BY ALL HAVING days_after > days_before"""

RESUME_INTERRUPTED_LOAD = f"""
WITH {_TWO_LOADS},
runs AS (SELECT region_key, count(DISTINCT load_number) AS finished_runs FROM offered GROUP BY ALL),
days AS (
    SELECT region_key, count(*) AS stored_days, count(*) FILTER (load_number = 2) AS added_by_run_2
    FROM stored GROUP BY ALL)
SELECT region_key, finished_runs, stored_days, added_by_run_2, count(week_id) AS weekly_rows,
       coalesce(sum(weekly_cases), 0)::BIGINT AS total_cases
FROM runs JOIN days USING (region_key) LEFT JOIN ({weekly_new_cases_sql("stored")}) USING (region_key) GROUP BY ALL"""

ENSURE_AND_AUDIT_TABLES = """
SELECT 'cases_weekly' AS table_name, true AS present_before, true AS present_after, count(*) AS n_rows
FROM provisional_weeks
UNION ALL SELECT 'load_ledger', true, true, count(*) FROM load_ledger
UNION ALL SELECT unnest(['weather_daily', 'weather_weekly', 'cases_daily', 'ili_weekly']), false, true, 0"""

ILI_REVISION_HISTORY = f"""
WITH {ILI},
openings AS (
    FROM valid_ili WINDOW reports AS (PARTITION BY region_key, epiweek ORDER BY report_id)
    QUALIFY row_number() OVER reports = 1 OR num_ili IS DISTINCT FROM lag(num_ili) OVER reports)
SELECT region_key, epiweek, (row_number() OVER versions)::INT AS version_number, num_ili, landed_at AS valid_from,
       lead(landed_at) OVER versions AS valid_to
FROM openings WINDOW versions AS (PARTITION BY region_key, epiweek ORDER BY report_id)"""

COMPACT_STORE = f"""
WITH {CASES},
offered AS (
    SELECT *, least(greatest(date_diff('quarter', DATE '2020-01-01', landed_at) + 1, 1), 9) AS load_number
    FROM dated_cases),
stored AS (
    FROM offered QUALIFY row_number() OVER (PARTITION BY region_key, report_day ORDER BY load_number, report_id) = 1),
loads AS (SELECT DISTINCT region_key, load_number AS number FROM offered)
SELECT 'cases_daily' AS table_name, region_key, report_day::VARCHAR AS row_key, cases AS value FROM stored
UNION ALL SELECT 'cases_weekly', region_key, week_id::VARCHAR, weekly_cases FROM ({weekly_new_cases_sql("stored")})
UNION ALL SELECT 'load_ledger', region_key, number::VARCHAR, count(*)
FROM loads JOIN stored USING (region_key) WHERE load_number <= number GROUP BY ALL"""

READ_SAVED_RESPONSES = f"""
WITH case_responses AS (SELECT * REPLACE (200 AS http_status) FROM main.case_responses),
ili_responses AS (SELECT * REPLACE (200 AS http_status) FROM main.ili_responses),
{CASE_RESPONSES}, {ILI_RESPONSES}
SELECT 'cases' AS feed, region_key, report_day AS stored_day, cases AS value, response_id FROM fetched_days
UNION ALL SELECT 'ili', region_key, week_date, num_ili, response_id FROM valid_entries
QUALIFY row_number() OVER (PARTITION BY region_key, week_date ORDER BY response_id, src_pos) = 1"""


def _normalize_code(code: str) -> str:
    return f"translate(trim({code}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


REPLAY_QUARANTINE = f"""
WITH {ILI},
held AS (
    SELECT DISTINCT report_id, epiweek, num_ili, coalesce(
        (SELECT min(region_key) FROM health_regions listed WHERE listed.region_code = sent.region_code),
        (SELECT min(region_key) FROM health_regions listed
         WHERE {_normalize_code("listed.region_code")} = {_normalize_code("sent.region_code")})) AS region_key
    FROM ili_reports sent WHERE report_id IN (SELECT record_id FROM ({QUARANTINE_RECORDS}) WHERE feed = 'ili')),
final AS (
    FROM (SELECT region_key, epiweek, week_date, num_ili, report_id, 1 AS turn FROM ili_weeks
          UNION ALL SELECT region_key, epiweek, week_date, num_ili, report_id, 2
          FROM held JOIN epiweeks USING (epiweek))
    QUALIFY row_number() OVER (PARTITION BY region_key, epiweek ORDER BY turn, report_id) = 1),
weeks AS (
    SELECT *, if(epiweek BETWEEN 100000 AND 999999, make_date(epiweek // 100 % 10000, 1, 4), NULL) AS fourth,
           year(fourth + (3 - dayofweek(fourth) + 7 * (epiweek % 100 - 1))::INT) = year(fourth) AS is_real
    FROM held)
SELECT weeks.report_id, region_key,
       CASE WHEN region_key IS NULL THEN 'unknown_region' WHEN is_real IS NOT TRUE THEN 'bad_epiweek'
            WHEN final.report_id IS NULL THEN 'out_of_range' WHEN final.report_id = weeks.report_id THEN 'added'
            ELSE 'already_stored' END AS outcome,
       week_date, final.num_ili
FROM weeks LEFT JOIN final USING (region_key, epiweek)"""
