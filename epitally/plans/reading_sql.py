"""DuckDB reference queries for ``reading``."""

from epitally.plans.shared_sql import (
    CASE_RESPONSES,
    ILI_RESPONSES,
    WEATHER,
    parse_day_sql,
    monday_week_sql,
)

GATE_PAYLOADS = f"""
WITH {CASE_RESPONSES}, {ILI_RESPONSES}
SELECT 'cases' AS feed, response_id, reject_reason, NULL::VARCHAR AS api_message, len(entries)::INT AS n_records
FROM case_verdicts LEFT JOIN case_arrays USING (response_id)
UNION ALL
SELECT 'ili', response_id, reject_reason, if(reject_reason = 'api_error', answer ->> '$.message', NULL),
       len(entries)::INT
FROM ili_verdicts LEFT JOIN ili_arrays USING (response_id)"""

READ_CASES_FEED = f"WITH {CASE_RESPONSES} FROM case_entries"

READ_ILI_FEED = f"""
WITH {ILI_RESPONSES}
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY src_pos) - 1)::INT AS src_pos,
       region_code, epiweek::INT AS epiweek, num_ili
FROM ili_entries WHERE list_contains(string_split(requested, ','), region_code) AND epiweek BETWEEN 202010 AND 202310"""

READ_WEATHER_FEED = (
    f"WITH {WEATHER} SELECT DISTINCT * EXCLUDE (landed_at) FROM dated_readings"
)

QUARANTINE_RECORDS = f"""
WITH real_epiweeks AS (
    SELECT year(day) * 100 + row_number() OVER (PARTITION BY year(day) ORDER BY day) AS epiweek
    FROM range(DATE '1000-01-01', DATE '10000-01-01', INTERVAL 7 DAY) AS wednesdays(day))
SELECT 'cases' AS feed, report_id AS record_id, 'bad_date' AS reject_reason, report_date AS bad_value
FROM case_reports WHERE {parse_day_sql("report_date")} IS NULL
UNION SELECT 'weather', reading_id, 'bad_date', obs_time FROM weather_readings WHERE {parse_day_sql("obs_time")} IS NULL
UNION SELECT 'ili', report_id, 'unknown_region', region_code
FROM ili_reports ANTI JOIN health_regions USING (region_code)
UNION SELECT 'ili', report_id, 'bad_epiweek', epiweek::VARCHAR
FROM ili_reports SEMI JOIN health_regions USING (region_code) ANTI JOIN real_epiweeks USING (epiweek)"""

WEEK_CALENDARS = f"""
WITH texts AS (
    SELECT DISTINCT report_date, {parse_day_sql("report_date")} AS report_day,
           report_day - dayofweek(report_day)::INT AS sunday
    FROM case_reports WHERE report_date IS NOT NULL)
SELECT report_date, report_day, {monday_week_sql("report_day")} AS monday_week,
       strftime(report_day, '%Y%U')::INT AS sunday_week,
       (year(sunday + 3) * 100 + ceil(dayofyear(sunday + 3) / 7))::INT AS epiweek,
       date_trunc('week', report_day)::DATE AS week_start, sunday AS epiweek_start
FROM texts"""
