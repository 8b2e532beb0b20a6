"""DuckDB reference queries for the jobs in ``auditing``."""

from epitally.plans.shared_sql import (
    CASE_RESPONSES,
    CASES,
    ILI,
    IN_STUDY,
    KNOWN_SERIES,
    WEATHER,
    weekly_new_cases_sql,
)

SERIES_ROW_COUNTS = f"""
WITH {CASES}, {WEATHER}, {ILI}, {KNOWN_SERIES},
stored AS (
    SELECT 'cases' AS feed, region_key AS series_id, report_day AS day, cases IS NULL AS is_missing FROM case_days
    UNION ALL SELECT 'weather', location_id, obs_day, tavg IS NULL FROM weather_days
    UNION ALL SELECT 'ili', region_key, week_date, num_ili IS NULL FROM ili_weeks)
SELECT feed, series_id, count(day) AS n_rows, count(*) FILTER (is_missing) AS n_missing, min(day) AS first_day,
       max(day) AS last_day
FROM known_series LEFT JOIN stored USING (feed, series_id) GROUP BY ALL"""

_NORMALIZED_CODE = "translate(trim(region_code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LOOKUP_REGION_KEYS = f"""
WITH sent AS (
    SELECT region_code, {_NORMALIZED_CODE} AS tidied, count(DISTINCT report_id) AS n_reports
    FROM ili_reports WHERE region_code IS NOT NULL GROUP BY ALL),
listed AS (SELECT region_key AS listed_key, {_NORMALIZED_CODE} AS tidied FROM health_regions)
SELECT region_code, n_reports, region_key,
       if(region_key IS NULL, (SELECT min(listed_key) FROM listed WHERE listed.tidied = sent.tidied), NULL)
           AS suggested_key
FROM sent LEFT JOIN health_regions USING (region_code)"""

REPORTING_GAPS = f"""
WITH {CASES}
SELECT region_key, previous_day AS last_day, report_day AS resumed_day,
       (report_day - previous_day - 1)::INT AS missing_days, new_cases AS booked_cases
FROM daily_cases WHERE report_day - previous_day > 7"""

DOWNWARD_CORRECTIONS = f"""
WITH {CASES},
falls AS (
    SELECT region_key, report_day, cases - new_cases AS previous_cases, cases FROM daily_cases WHERE new_cases < 0)
SELECT *, (
    SELECT min(later.report_day) FROM daily_cases AS later
    WHERE later.region_key = falls.region_key AND later.report_day > falls.report_day AND later.cases >= previous_cases
) AS recovered_day
FROM falls"""

IGNORED_REVISIONS = f"""
WITH {CASES},
latest AS (
    FROM dated_cases WHERE cases IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_key, report_day ORDER BY report_id DESC) = 1)
SELECT region_key, week_id, case_weeks.weekly_cases AS stored_cases, revised.weekly_cases AS revised_cases
FROM case_weeks FULL JOIN ({weekly_new_cases_sql("latest")}) AS revised USING (region_key, week_id)
WHERE stored_cases IS DISTINCT FROM revised_cases"""

TOTALS_KNOWN_AS_OF = f"""
WITH {CASES}
SELECT region_key, start::DATE AS as_of, report_day, cases, (as_of - report_day)::INT AS age_days
FROM dated_cases JOIN generate_series(DATE '2020-04-01', DATE '2023-03-01', INTERVAL 1 MONTH) AS months(start)
ON report_day < start AND landed_at < start
WHERE cases IS NOT NULL AND report_day {IN_STUDY}
QUALIFY row_number() OVER (PARTITION BY region_key, start ORDER BY report_day DESC, report_id DESC) = 1"""

PAYLOAD_CHANGES = f"""
WITH {CASE_RESPONSES},
pairs AS (
    SELECT response_id, region_key, lag(response_id) OVER (PARTITION BY region_key ORDER BY response_id) AS previous_id
    FROM case_arrays),
newer AS MATERIALIZED (
    SELECT response_id, report_day, cases FROM case_entries WHERE report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, report_day ORDER BY src_pos) = 1),
older AS (SELECT pairs.response_id, report_day, cases FROM pairs JOIN newer ON previous_id = newer.response_id),
changes AS (
    SELECT response_id,
           CASE WHEN older.report_day IS NULL THEN 'added' WHEN newer.report_day IS NULL THEN 'dropped'
                WHEN older.cases IS DISTINCT FROM newer.cases THEN 'revised' END AS change
    FROM newer FULL JOIN older USING (response_id, report_day))
SELECT response_id, region_key, previous_id, count(*) FILTER (change = 'added') AS days_added,
       count(*) FILTER (change = 'dropped') AS days_dropped, count(*) FILTER (change = 'revised') AS days_revised
FROM pairs LEFT JOIN changes USING (response_id) GROUP BY ALL"""

EXACT_REPORTING_REACH = f"""
WITH {CASES}
SELECT coalesce(month, 'all') AS landing_month, count(*) AS true_rows, count(DISTINCT region_key) AS true_regions,
       count(DISTINCT (region_key, report_day)) AS true_days
FROM (SELECT *, strftime(landed_at, '%Y-%m') AS month FROM dated_cases) GROUP BY ROLLUP (month)"""

APPROX_LANDING_DELAY = f"""
WITH {CASES},
delays AS (SELECT region_key, (landed_at::DATE - report_day)::INT AS delay FROM dated_cases WHERE report_day {IN_STUDY})
SELECT region_key, count(*) AS n_rows, max(delay) AS max_delay, quantile_disc(delay, 0.5) AS p50,
       quantile_disc(delay, 0.9) AS p90, quantile_disc(delay, 0.99) AS p99
FROM delays GROUP BY ALL"""

REPORTING_CADENCE = f"""
WITH {CASES},
spaced AS (
    SELECT *, (report_day - previous_day)::INT AS days_apart,
           count(*) OVER (PARTITION BY region_key, days_apart) AS times
    FROM daily_cases)
SELECT region_key, count(*) AS n_reports, first(days_apart ORDER BY times DESC, days_apart) AS usual_days_apart,
       avg((isodow(report_day) > 5)::INT) AS weekend_report_share,
       CASE usual_days_apart WHEN 1 THEN if(weekend_report_share < 0.05, 'weekdays', 'daily') WHEN 7 THEN 'weekly'
            ELSE 'irregular' END AS cadence
FROM spaced GROUP BY region_key"""

ILI_REPORTING_TRIANGLE = f"""
WITH {ILI},
figures AS (FROM valid_ili JOIN health_regions USING (region_key) WHERE num_ili >= 0),
finals AS (
    SELECT region_kind, epiweek, sum(num_ili) AS final_ili
    FROM (SELECT region_kind, region_key, epiweek, arg_max(num_ili, report_id) AS num_ili FROM figures GROUP BY ALL)
    GROUP BY ALL),
known AS (
    SELECT region_kind, region_key, epiweek, weeks_after::INT AS weeks_after, arg_max(num_ili, report_id) AS num_ili
    FROM figures JOIN range(13) AS horizon(weeks_after) ON landed_at::DATE - week_date < 14 + 7 * weeks_after
    GROUP BY ALL)
SELECT region_kind, epiweek, weeks_after, count(*) AS n_regions, sum(num_ili)::BIGINT AS known_ili,
       known_ili / nullif(final_ili, 0) AS share_of_final
FROM known JOIN finals USING (region_kind, epiweek) GROUP BY region_kind, epiweek, weeks_after, final_ili"""
