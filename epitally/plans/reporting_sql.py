"""DuckDB reference queries for ``reporting``."""

from epitally.plans.shared_sql import (
    CASE_RESPONSES,
    CASES,
    ILI,
    ILI_RESPONSES,
    IN_STUDY,
    weekly_new_cases_sql,
)


def _week_start_sql(year_expr: str, week_expr: str) -> str:
    return f"date_trunc('week', make_date({year_expr}, 1, 7))::DATE + 7 * ({week_expr} - 1)::INT"


def _build_report_ctes(case_weeks_table: str, ili_weeks_table: str) -> str:
    return f"""
series AS (
    SELECT 'covid' AS disease, region_key, week_id, weekly_cases AS value FROM {case_weeks_table}
    UNION ALL SELECT 'flu', region_key, week_id, sum(num_ili)::BIGINT FROM {ili_weeks_table} GROUP BY ALL),
dated AS (SELECT *, {_week_start_sql("week_id // 100", "week_id % 100")} AS week_start FROM series WHERE value > 0),
report AS (
    SELECT disease, region_key, week_id, week_start, value, format('{{:,}}', value) AS value_label, season_start, season
    FROM dated LEFT JOIN seasons ON week_start BETWEEN season_start AND season_end)"""


_REPORT_CTES = f"{CASES}, {ILI}, {_build_report_ctes('case_weeks', 'ili_weeks')}"

SEASONAL_REPORT = f"WITH {_REPORT_CTES} FROM report"

COLLECT_AND_REPORT = f"""
WITH {CASE_RESPONSES}, {ILI_RESPONSES}, case_weeks AS ({weekly_new_cases_sql("fetched_days")}),
{_build_report_ctes("case_weeks", "fetched_weeks")}
FROM report"""

CASES_SERIES = f"""
WITH split AS (
    SELECT *, try_cast(week_code[:4] AS INT) AS year, try_cast('0' || week_code[5:] AS INT) AS week
    FROM provisional_weeks WHERE regexp_full_match(week_code, '[0-9]{{4,6}}') AND entered_cases > 0)
SELECT region_key, week_code,
       if(week = 0, date_trunc('week', make_date(year, 1, 1))::DATE, {_week_start_sql("year", "week")}) AS week_start,
       entered_cases AS weekly_cases
FROM split WHERE year > 0 AND week <= 53"""

ILI_SERIES = f"""
WITH {ILI}
SELECT region_key, week_id, week_date + 1 AS week_start, num_ili AS total_ili FROM ili_weeks WHERE num_ili > 0"""

MONTH_SPINE = f"""
WITH {CASES},
spans AS (
    SELECT region_key, min(report_day) AS first_day, max(report_day) AS last_day
    FROM dated_cases WHERE report_day {IN_STUDY} GROUP BY ALL)
SELECT region_key, start::DATE AS month_start,
       if(month(start) IN (3, 6, 9, 12), strftime(start, '%b %Y'), '') AS month_label
FROM spans JOIN range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS months(start)
ON start BETWEEN first_day AND last_day"""

SEASON_SUMMARY = f"""
WITH {_REPORT_CTES},
weeks AS (
    SELECT disease, region_key, season_start, season, week_start, sum(value)::BIGINT AS value
    FROM report WHERE season_start IS NOT NULL GROUP BY ALL)
SELECT disease, region_key, season_start, season, count(*) AS n_weeks, sum(value)::BIGINT AS total,
       max(value) AS peak_value, first(week_start ORDER BY value DESC, week_start) AS peak_week
FROM weeks GROUP BY ALL"""

WINTER_SUMMER_RATIO = f"""
WITH {_REPORT_CTES},
means AS (
    SELECT disease, region_key, season, sum(value) / count(DISTINCT week_start) AS mean
    FROM (SELECT DISTINCT * EXCLUDE (season_start) FROM report) WHERE season IN ('winter', 'summer') GROUP BY ALL)
SELECT disease, region_key, max(mean) FILTER (season = 'winter') AS winter_mean,
       max(mean) FILTER (season = 'summer') AS summer_mean, winter_mean / summer_mean AS ratio
FROM means GROUP BY disease, region_key"""

REGION_SERIES = f"""
WITH {_REPORT_CTES},
named AS (
    SELECT region_code, region_key, unnest(['covid', 'flu']) AS disease
    FROM (SELECT unnest(['aa00', 'nat', 'aa00-001', 'zz']) AS region_code) LEFT JOIN health_regions USING (region_code))
SELECT region_code, region_key, disease, week_id, week_start, value,
       CASE WHEN region_key IS NULL THEN 'unknown_region' WHEN n_weeks IS NULL THEN 'no_data'
            WHEN value IS NULL THEN 'nothing_positive' END AS notice
FROM named
LEFT JOIN (SELECT disease, region_key, count(*) AS n_weeks FROM series GROUP BY ALL) USING (disease, region_key)
LEFT JOIN dated USING (disease, region_key)"""
