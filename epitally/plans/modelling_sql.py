"""DuckDB reference queries for ``modelling``: full results where a closed form exists, otherwise model inputs."""

from epitally.plans.shared_sql import CASES, ILI, IN_STUDY, WEATHER

ILI_TEMPERATURE_REGRESSION = f"""
WITH {ILI}, {WEATHER},
pairs AS (
    SELECT ili_weeks.region_key, ln(1 + num_ili) AS y, tavg_f AS x
    FROM ili_weeks JOIN region_temperatures AS weather
    ON ili_weeks.region_key = weather.region_key AND week_start = week_date - 6 WHERE num_ili >= 0)
SELECT region_key, count(*) AS n_weeks, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM pairs GROUP BY ALL HAVING n_weeks >= 20 AND max(x) - min(x) > 1e-9"""

CASE_WEEKS_TO_FORECAST = f"""
WITH {CASES}
SELECT week.region_key, week.week_start, greatest(week.weekly_cases, 0) AS actual_cases,
       greatest(earlier.weekly_cases, 0) AS previous_cases
FROM whole_weeks AS week JOIN whole_weeks AS earlier
ON week.region_key = earlier.region_key AND week.week_start = earlier.week_start + 7
WHERE week.week_start BETWEEN '2022-03-07' AND '2023-02-20'"""

ILI_WEEKS_TO_FORECAST = f"""
WITH {ILI}
SELECT week.region_key, week.week_date, week.num_ili, earlier.num_ili AS previous_ili
FROM ili_weeks AS week JOIN ili_weeks AS earlier
ON week.region_key = earlier.region_key AND week.week_date = earlier.week_date + 7
WHERE week.week_date >= '2022-03-06' AND week.num_ili >= 0 AND earlier.num_ili >= 0"""

ILI_WEEKS_TO_NOWCAST = f"""
WITH {ILI}
SELECT region_key, epiweek, arg_min(num_ili, report_id) AS first_ili, arg_max(num_ili, report_id) AS final_ili
FROM valid_ili WHERE num_ili >= 0 AND epiweek >= 202210 GROUP BY ALL HAVING count(*) > 1"""

DAYS_TO_IMPUTE = f"""
WITH {WEATHER}
SELECT location_id, obs_day, tavg, tmin, tmax FROM weather_days
WHERE -90 <= tmin AND tmin <= tmax AND tmax <= 60 AND (tavg IS NULL OR obs_day >= '2022-03-01')"""

TOTALS_TO_REPAIR = f"""
WITH {CASES} SELECT region_key, report_day, cases FROM case_days WHERE cases IS NOT NULL AND report_day {IN_STUDY}"""

YEAR_LONG_ILI_SERIES = f"""
WITH {ILI}
SELECT region_key, week_date, num_ili FROM ili_weeks WHERE num_ili >= 0
QUALIFY count(*) OVER (PARTITION BY region_key) >= 52"""

POSITIVE_REGIONAL_ILI = f"""
WITH {ILI} SELECT region_key, epiweek, num_ili FROM ili_weeks WHERE num_ili > 0 AND region_code <> 'nat'"""

POSITIVE_CASE_WEEKS = f"WITH {CASES} FROM whole_weeks WHERE weekly_cases > 0"

POSITIVE_CASE_MONTHS = f"""
WITH {CASES}
SELECT region_key, date_trunc('month', report_day) AS month, sum(new_cases)::DOUBLE AS total
FROM daily_cases GROUP BY ALL HAVING total > 0"""
