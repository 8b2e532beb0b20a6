"""DuckDB reference queries for the jobs in ``climate``."""

from epitally.plans.shared_sql import PANEL, WEATHER

REGIONAL_WEEKLY_TEMPERATURE = f"WITH {WEATHER} FROM region_temperatures"

SEASON_TEMPERATURES = f"""
WITH {WEATHER}
SELECT location_id, season_start, season, count(*) AS n_days, avg(tavg) * 9 / 5 + 32 AS tavg_f,
       min(tmin) * 9 / 5 + 32 AS coldest_f, max(tmax) * 9 / 5 + 32 AS hottest_f
FROM weather_days JOIN seasons ON obs_day BETWEEN season_start AND season_end GROUP BY ALL"""

COLD_SPELLS = f"""
WITH {WEATHER},
freezing AS (
    SELECT *, obs_day - 1 IS DISTINCT FROM lag(obs_day) OVER (PARTITION BY location_id ORDER BY obs_day) AS opens
    FROM weather_days WHERE tmax < 0),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY location_id ORDER BY obs_day) AS spell FROM freezing)
SELECT location_id, min(obs_day) AS first_day, max(obs_day) AS last_day, count(*) AS n_days, min(tmin) AS lowest_tmin
FROM numbered GROUP BY location_id, spell HAVING n_days >= 3"""

WEATHER_QUALITY_FLAGS = f"""
WITH {WEATHER}
SELECT location_id, obs_day, 'min_above_max' AS flag FROM weather_days WHERE tmin > tmax
UNION ALL SELECT location_id, obs_day, 'mean_outside_extremes' FROM weather_days WHERE tavg < tmin OR tavg > tmax
UNION ALL SELECT location_id, obs_day, 'implausible' FROM weather_days
WHERE tavg NOT BETWEEN -90 AND 60 OR tmin NOT BETWEEN -90 AND 60 OR tmax NOT BETWEEN -90 AND 60"""

WEEKLY_PANEL = f"WITH {PANEL} FROM panel"

TEMPERATURE_LAG_CORRELATION = f"""
WITH {PANEL},
counts AS (
    SELECT region_key, week_start, unnest(['covid', 'flu']) AS disease, unnest([weekly_cases, num_ili]) AS ill
    FROM panel)
SELECT counts.region_key, disease, ((counts.week_start - panel.week_start) // 7)::INT AS lag_weeks, count(*) AS n_weeks,
       if(min(ill) < max(ill) AND max(tavg_f) - min(tavg_f) > 1e-9, corr(ill, tavg_f), NULL) AS correlation
FROM counts JOIN panel ON counts.region_key = panel.region_key AND counts.week_start - panel.week_start BETWEEN 0 AND 28
WHERE ill IS NOT NULL AND tavg_f IS NOT NULL GROUP BY ALL HAVING n_weeks >= 10"""

ILLNESS_BY_TEMPERATURE_BAND = f"""
WITH {PANEL},
rates AS (SELECT *, unnest(['covid', 'flu']) AS disease, unnest([cases_per_100k, ili_per_100k]) AS rate FROM panel)
SELECT disease, (floor(round(tavg_f, 6) / 10) * 10)::BIGINT AS band_f, count(*) AS n_weeks,
       count(DISTINCT region_key) AS n_regions, avg(rate) AS mean_per_100k
FROM rates WHERE rate IS NOT NULL AND tavg_f IS NOT NULL GROUP BY ALL"""
