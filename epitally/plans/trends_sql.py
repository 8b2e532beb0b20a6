"""DuckDB SQL equivalents of the jobs in ``trends``."""

from epitally.plans.shared_sql import CASES, ILI

DAILY_NEW_CASES = f"WITH {CASES} FROM daily_cases"

ROLLING_WEEK_AVERAGE = f"""
WITH {CASES},
summed AS (
    SELECT today.region_key, today.report_day, sum(recent.new_cases)::BIGINT AS cases_7d
    FROM daily_cases AS today JOIN daily_cases AS recent
    ON today.region_key = recent.region_key AND recent.report_day BETWEEN today.report_day - 6 AND today.report_day
    GROUP BY ALL)
SELECT summed.*, cases_7d / 7 AS mean_7d, if(population > 0, cases_7d::DOUBLE * 100000 / population, NULL) AS per_100k
FROM summed LEFT JOIN health_regions USING (region_key)"""

WEEKLY_GROWTH = f"""
WITH {CASES},
earlier AS (SELECT region_key, week_start + 7 AS week_start, weekly_cases AS previous_cases FROM whole_weeks)
SELECT *, if(weekly_cases > 0 AND previous_cases > 0, weekly_cases / previous_cases, NULL) AS growth_ratio,
       if(growth_ratio > 1, 7 * ln(2) / ln(growth_ratio), NULL) AS doubling_days
FROM whole_weeks LEFT JOIN earlier USING (region_key, week_start)"""

PERIOD_TOTALS = f"""
WITH {CASES},
labelled AS (SELECT *, strftime(report_day, '%Y') AS year, strftime(report_day, '%Y-%m') AS month FROM daily_cases)
SELECT region_key, coalesce(month, year, 'all') AS period_label, sum(new_cases)::BIGINT AS new_cases, count(*) AS n_days
FROM labelled GROUP BY region_key, ROLLUP (year, month)"""

SPREAD_GAP_GROWTH = f"""
WITH {CASES},
days AS (SELECT *, unnest(generate_series(previous_day + 1, report_day, INTERVAL 1 DAY))::DATE AS day FROM daily_cases)
SELECT region_key, day AS calendar_day, new_cases / (report_day - previous_day) AS new_cases,
       day = report_day AS reported
FROM days"""

EPIDEMIC_WAVES = f"""
WITH {CASES},
high AS (
    SELECT region_key, week_start, weekly_cases,
           week_start - 7 IS DISTINCT FROM lag(week_start) OVER (PARTITION BY region_key ORDER BY week_start) AS opens
    FROM whole_weeks JOIN health_regions USING (region_key)
    WHERE population > 0 AND weekly_cases::HUGEINT * 1000 >= population),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY region_key ORDER BY week_start) AS wave FROM high)
SELECT region_key, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS n_weeks,
       sum(weekly_cases)::BIGINT AS total_cases, max(weekly_cases) AS peak_cases,
       first(week_start ORDER BY weekly_cases DESC, week_start) AS peak_week
FROM numbered GROUP BY region_key, wave"""

ILI_YEAR_OVER_YEAR = f"""
WITH {ILI}, earlier AS (SELECT region_key, epiweek + 100 AS epiweek, num_ili AS prior_ili FROM ili_weeks)
SELECT region_key, epiweek, num_ili, prior_ili,
       if(prior_ili > 0, (num_ili - prior_ili) / prior_ili, NULL) AS relative_change
FROM ili_weeks LEFT JOIN earlier USING (region_key, epiweek) WHERE num_ili IS NOT NULL"""

ILI_OUTBREAK_ALERTS = f"""
WITH {ILI}
SELECT week.region_key, week.week_date, week.num_ili, avg(earlier.num_ili) AS baseline_mean,
       (week.num_ili - baseline_mean) / greatest(1, stddev_samp(earlier.num_ili)) AS score
FROM ili_weeks AS week JOIN ili_weeks AS earlier
ON week.region_key = earlier.region_key AND week.week_date - earlier.week_date BETWEEN 7 AND 56
GROUP BY week.region_key, week.week_date, week.num_ili HAVING count(earlier.num_ili) >= 6 AND round(score, 6) > 3"""

SMOOTHED_ILI_LEVEL = f"""
WITH {ILI},
histories AS (
    SELECT *, list(num_ili::DOUBLE) OVER (PARTITION BY region_key ORDER BY epiweek) AS figures
    FROM ili_weeks WHERE num_ili >= 0)
SELECT region_key, epiweek, num_ili,
       list_reduce(figures, lambda level, figure: 0.3 * figure + 0.7 * level) AS smoothed_ili
FROM histories"""

CASES_ILI_BY_EPIWEEK = f"""
WITH {CASES}, {ILI},
summed AS (
    SELECT region_key, epiweek, week_date, sum(new_cases)::BIGINT AS weekly_cases
    FROM daily_cases JOIN epiweeks ON report_day BETWEEN week_date AND week_date + 6 GROUP BY ALL)
SELECT region_key, epiweek, week_date AS epiweek_start, weekly_cases, num_ili
FROM summed FULL JOIN ili_weeks USING (region_key, epiweek, week_date)"""

ILI_SEASON_TIMING = f"""
WITH {ILI},
smoothed AS (
    SELECT *, (year(week_date) - if(month(week_date) < 7, 1, 0))::INT AS flu_year,
           list_sort([lag(num_ili, 1, num_ili) OVER weeks, num_ili, lead(num_ili, 1, num_ili) OVER weeks])[2] AS level
    FROM ili_weeks WHERE num_ili >= 0 WINDOW weeks AS (PARTITION BY region_key ORDER BY week_date)),
tops AS (
    SELECT region_key, flu_year, max(level) AS top, first(week_date ORDER BY level DESC, week_date) AS top_week
    FROM smoothed GROUP BY ALL),
weeks AS (
    SELECT *, max(week_date) FILTER (2 * level < top AND week_date < top_week) OVER years AS low_before,
           min(week_date) FILTER (2 * level < top AND week_date > top_week) OVER years AS low_after,
           top > 0 AND (week_date <= low_before OR week_date >= low_after) IS NOT TRUE AS in_season
    FROM smoothed JOIN tops USING (region_key, flu_year) WINDOW years AS (PARTITION BY region_key, flu_year))
SELECT region_key, flu_year, count(*) AS n_weeks, sum(num_ili)::BIGINT AS total_ili,
       max(num_ili) FILTER (in_season) AS peak_ili, min(week_date) FILTER (week_date > low_before) AS onset_week,
       first(week_date ORDER BY num_ili DESC, week_date) FILTER (in_season) AS peak_week,
       max(week_date) FILTER (week_date < low_after) AS end_week,
       CASE WHEN max(top) = 0 THEN 'no_season'
            WHEN onset_week IS NULL THEN if(end_week IS NULL, 'neither_seen', 'no_onset_seen')
            ELSE if(end_week IS NULL, 'no_end_seen', 'complete') END AS status
FROM weeks GROUP BY region_key, flu_year"""

COVID_FLU_LEAD_LAG = f"""
WITH weeks AS ({CASES_ILI_BY_EPIWEEK}),
shifts AS (
    SELECT region_key, ((covid.epiweek_start - flu.epiweek_start) // 7)::INT AS shift, count(*) AS n,
           if(count(DISTINCT covid.weekly_cases) > 1 AND count(DISTINCT flu.num_ili) > 1,
              corr(ln(1 + covid.weekly_cases), ln(1 + flu.num_ili)), NULL) AS correlation
    FROM (FROM weeks WHERE weekly_cases >= 0) AS covid JOIN (FROM weeks WHERE num_ili >= 0) AS flu USING (region_key)
    WHERE abs(shift) <= 8 GROUP BY ALL),
best AS (
    SELECT *, CASE WHEN n > 3 THEN tanh(atanh(correlation * (1 - 1e-14)) - 1.959964 / sqrt(n - 3))
                   WHEN correlation IS NOT NULL THEN -1 END AS correlation_low
    FROM shifts
    QUALIFY row_number() OVER (PARTITION BY region_key ORDER BY round(correlation_low, 9) DESC, n DESC, shift) = 1)
SELECT region_key, if(correlation IS NULL, NULL, shift) AS flu_lead_weeks, coalesce(n, 0) AS n_weeks, correlation,
       correlation_low,
       CASE WHEN n IS NULL THEN 'no_common_weeks' WHEN correlation IS NULL THEN 'no_variation' END AS reason
FROM (SELECT DISTINCT region_key FROM weeks) LEFT JOIN best USING (region_key)"""
