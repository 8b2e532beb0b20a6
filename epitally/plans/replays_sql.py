"""DuckDB reference queries for ``replays``. Each stream's final result matches a batch run over all rows."""

from epitally.plans import loading_sql, trends_sql
from epitally.plans.shared_sql import (
    CASE_RESPONSES,
    CASES,
    ILI_RESPONSES,
    IN_STUDY,
    WEATHER,
)

STREAM_WEEKLY_CASES = loading_sql.WEEKLY_NEW_CASES

STREAM_CASES_INGEST = loading_sql.LOAD_CASES_FEED

STREAM_WEEKLY_WEATHER = loading_sql.WEEKLY_WEATHER

STREAM_ILI_INGEST = loading_sql.LOAD_ILI_FEED

STREAM_ILI_ALERTS = trends_sql.ILI_OUTBREAK_ALERTS

STREAM_FEED_HEALTH = f"""
WITH {CASE_RESPONSES}, {ILI_RESPONSES}
SELECT feed, fetched_at::DATE AS fetch_day, count(*) AS n_responses, count(reject_reason) AS n_rejected,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT 'cases' AS feed, * FROM case_verdicts UNION ALL BY NAME SELECT 'ili' AS feed, * FROM ili_verdicts)
GROUP BY ALL"""

STREAM_LATEST_TOTALS = f"""
WITH {CASES}
SELECT region_key, max(report_day) AS latest_day, first(cases ORDER BY report_day DESC, report_id) AS cases,
       max(landed_at) AS last_landed_at
FROM dated_cases WHERE dated_cases.cases IS NOT NULL AND report_day {IN_STUDY} GROUP BY ALL"""

STREAM_CASES_WITH_WEATHER = f"""
WITH {CASES}, {WEATHER},
totals AS (
    SELECT region_key, report_day AS obs_day, cases FROM dated_cases WHERE landed_at::DATE - report_day BETWEEN 0 AND 14
    QUALIFY row_number() OVER (PARTITION BY region_key, report_day ORDER BY report_id) = 1),
readings AS (
    FROM dated_readings WHERE landed_at::DATE - obs_day BETWEEN 0 AND 14
    QUALIFY row_number() OVER (PARTITION BY location_id, obs_day ORDER BY reading_id) = 1)
SELECT location_id, obs_day, region_key, cases, tavg
FROM readings JOIN weather_locations USING (location_id) JOIN totals USING (region_key, obs_day)"""
