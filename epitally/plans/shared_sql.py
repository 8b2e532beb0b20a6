"""Common table expressions shared by the jobs' DuckDB reference queries."""

IN_STUDY = "BETWEEN DATE '2020-03-01' AND DATE '2023-03-01'"


def parse_day_sql(string_expr: str) -> str:
    """Return SQL that parses a string's leading ISO date, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_matches({string_expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {string_expr} >= '0001' "
        f"THEN try_strptime(left({string_expr}, 10), '%Y-%m-%d')::DATE END"
    )


def monday_week_sql(date_expr: str) -> str:
    """Return SQL for a date's Monday-based week ID (YYYYWW)."""
    return f"strftime({date_expr}, '%Y%W')::INT"


def json_integer_sql(json_expr: str, field: str) -> str:
    """Return SQL that extracts a JSON field, yielding null if it is not an integer."""
    path = f"'$.{field}'"
    return f"CASE WHEN json_type({json_expr}, {path}) LIKE '%BIGINT' THEN try_cast({json_expr} ->> {path} AS BIGINT) END"


def daily_new_cases_sql(totals_table: str) -> str:
    """Return SQL that derives new cases per report day from a table of daily cumulative totals."""
    return f"""
    SELECT region_key, report_day, cases, cases - lag(cases) OVER days AS new_cases,
           lag(report_day) OVER days AS previous_day
    FROM {totals_table} WHERE cases IS NOT NULL AND report_day {IN_STUDY}
    WINDOW days AS (PARTITION BY region_key ORDER BY report_day)
    QUALIFY new_cases IS NOT NULL"""


def weekly_new_cases_sql(totals_table: str) -> str:
    """Return SQL that derives new cases per Monday-based week from a table of daily cumulative totals."""
    return f"""
    SELECT region_key, {monday_week_sql("report_day")} AS week_id, sum(new_cases)::BIGINT AS weekly_cases
    FROM ({daily_new_cases_sql(totals_table)}) GROUP BY ALL"""


CASES = f"""
dated_cases AS (SELECT *, {parse_day_sql("report_date")} AS report_day FROM case_reports WHERE report_day IS NOT NULL),
case_days AS (FROM dated_cases QUALIFY row_number() OVER (PARTITION BY region_key, report_day ORDER BY report_id) = 1),
daily_cases AS ({daily_new_cases_sql("case_days")}),
case_weeks AS ({weekly_new_cases_sql("case_days")}),
whole_weeks AS (
    SELECT region_key, date_trunc('week', report_day)::DATE AS week_start, sum(new_cases)::BIGINT AS weekly_cases
    FROM daily_cases GROUP BY ALL)"""

WEATHER = f"""
dated_readings AS (
    SELECT reading_id, location_id, {parse_day_sql("obs_time")} AS obs_day, if(isfinite(tavg), tavg, NULL) AS tavg,
           if(isfinite(tmin), tmin, NULL) AS tmin, if(isfinite(tmax), tmax, NULL) AS tmax, landed_at
    FROM weather_readings WHERE obs_day {IN_STUDY}),
weather_days AS (
    FROM dated_readings QUALIFY row_number() OVER (PARTITION BY location_id, obs_day ORDER BY reading_id) = 1),
location_weeks AS (
    SELECT location_id, date_trunc('week', obs_day)::DATE AS week_start, avg(tavg * 9 / 5 + 32) AS tavg_f
    FROM weather_days WHERE tavg IS NOT NULL GROUP BY ALL),
region_temperatures AS (
    SELECT region_key, week_start, avg(tavg_f) AS tavg_f, count(*) AS n_locations
    FROM location_weeks JOIN weather_locations USING (location_id) WHERE region_key IS NOT NULL GROUP BY ALL)"""

# Enumerate the epiweeks in the study period. An epiweek belongs to the year that contains its Wednesday.
EPIWEEKS = """
epiweeks AS (
    SELECT (year(day) * 100 + row_number() OVER (PARTITION BY year(day) ORDER BY day))::INT AS epiweek,
           day::DATE - 3 AS week_date, strftime(day::DATE - 3, '%Y%U')::INT AS week_id
    FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 7 DAY) AS wednesdays(day)
    QUALIFY epiweek BETWEEN 202010 AND 202310)"""

ILI = f"""{EPIWEEKS},
valid_ili AS (
    SELECT DISTINCT region_key, region_code, epiweek, week_date, week_id, num_ili, report_id, landed_at
    FROM ili_reports JOIN health_regions USING (region_code) JOIN epiweeks USING (epiweek)),
ili_weeks AS (FROM valid_ili QUALIFY row_number() OVER (PARTITION BY region_key, epiweek ORDER BY report_id) = 1)"""

PANEL = f"""{CASES}, {WEATHER}, {ILI},
visits AS (SELECT region_key, week_date + 1 AS week_start, num_ili FROM ili_weeks WHERE num_ili IS NOT NULL),
panel AS (
    SELECT region_key, week_start, weekly_cases, num_ili, tavg_f,
           if(population > 0, weekly_cases::DOUBLE * 100000 / population, NULL) AS cases_per_100k,
           if(population > 0, num_ili::DOUBLE * 100000 / population, NULL) AS ili_per_100k
    FROM whole_weeks
    FULL JOIN visits USING (region_key, week_start)
    FULL JOIN region_temperatures USING (region_key, week_start)
    LEFT JOIN health_regions USING (region_key))"""

CASE_RESPONSES = f"""
case_verdicts AS (
    SELECT DISTINCT response_id, region_key, fetched_at, body, if(json_valid(body), body, 'null')::JSON AS answer,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_type(answer) <> 'OBJECT' THEN 'bad_json'
                WHEN coalesce(json_array_length(answer, '$.actualsTimeseries'), 0) = 0 THEN 'no_records'
           END AS reject_reason
    FROM case_responses),
case_arrays AS (
    SELECT response_id, region_key, json_extract(answer, '$.actualsTimeseries[*]') AS entries
    FROM case_verdicts WHERE reject_reason IS NULL),
case_entries AS (
    SELECT response_id, src_pos::INT AS src_pos, region_key, {parse_day_sql("(entry ->> '$.date')")} AS report_day,
           {json_integer_sql("entry", "cases")} AS cases
    FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries))) AS src_pos FROM case_arrays)),
fetched_days AS (
    FROM case_entries WHERE report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_key, report_day ORDER BY response_id, src_pos) = 1)"""

ILI_RESPONSES = f"""{EPIWEEKS},
ili_verdicts AS (
    SELECT DISTINCT response_id, requested, fetched_at, body, if(json_valid(body), body, 'null')::JSON AS answer,
           CASE WHEN coalesce(http_status, 400) >= 400 THEN 'http_error'
                WHEN json_type(answer) <> 'OBJECT' THEN 'bad_json'
                WHEN coalesce((answer -> '$.result')::VARCHAR, '') NOT IN ('1', '1.0') THEN 'api_error'
                WHEN coalesce(json_array_length(answer, '$.epidata'), 0) = 0 THEN 'no_records'
           END AS reject_reason
    FROM ili_responses),
ili_arrays AS (
    SELECT response_id, requested, json_extract(answer, '$.epidata[*]') AS entries
    FROM ili_verdicts WHERE reject_reason IS NULL),
ili_entries AS (
    SELECT response_id, requested, src_pos, entry ->> '$.region' AS region_code,
           {json_integer_sql("entry", "epiweek")} AS epiweek, {json_integer_sql("entry", "num_ili")} AS num_ili
    FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries))) AS src_pos FROM ili_arrays)),
valid_entries AS (
    SELECT response_id, requested, src_pos, region_key, week_date, week_id, num_ili
    FROM ili_entries JOIN health_regions USING (region_code) JOIN epiweeks USING (epiweek)),
fetched_weeks AS (
    SELECT region_key, week_date, week_id, num_ili FROM valid_entries
    QUALIFY row_number() OVER (PARTITION BY region_key, week_date ORDER BY response_id, src_pos) = 1)"""

KNOWN_SERIES = """
known_series AS (
    SELECT unnest(['cases', 'ili']) AS feed, region_key AS series_id FROM health_regions
    UNION ALL SELECT 'weather', location_id FROM weather_locations)"""
