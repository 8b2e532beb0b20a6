"""DuckDB reference queries for ``places``. They use brute-force comparisons and are only suitable for small data."""

from epitally.plans.shared_sql import CASES, WEATHER

_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

_HAVERSINE = """2 * 6371 * asin(sqrt(least(1, sin(radians(a.latitude - b.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2)))"""

NATIONAL_SHARE = f"""
WITH {CASES},
listed AS (FROM whole_weeks LEFT JOIN health_regions USING (region_key)),
nation AS (
    SELECT week_start, weekly_cases AS national_cases, population AS national_population
    FROM listed WHERE region_code = 'nat')
SELECT region_key, week_start, weekly_cases, national_cases,
       if(national_cases > 0, weekly_cases / national_cases, NULL) AS national_share,
       if(population > 0 AND national_population > 0, national_share * national_population / population, NULL)
           AS relative_rate
FROM listed LEFT JOIN nation USING (week_start) WHERE region_code IS DISTINCT FROM 'nat'"""

TOP_INCIDENCE_REGIONS = f"""
WITH {CASES},
rates AS (
    SELECT *, weekly_cases::DOUBLE * 100000 / population AS per_100k
    FROM whole_weeks JOIN health_regions USING (region_key) WHERE weekly_cases > 0 AND population > 0)
SELECT week_start, region_kind,
       (row_number() OVER (PARTITION BY week_start, region_kind ORDER BY per_100k DESC, region_key))::INT AS place,
       region_key, weekly_cases, per_100k
FROM rates QUALIFY place <= 10"""

SORTED_WEEKLY_RATES = f"""
WITH {CASES}
SELECT week_start, list_sort(list(weekly_cases::DOUBLE * 100000 / population)) AS rates
FROM whole_weeks JOIN health_regions USING (region_key) WHERE population > 0 GROUP BY ALL"""

PARENT_CHILD_RECONCILIATION = f"""
WITH {CASES},
children AS (
    SELECT parent_key AS region_key, week_start, sum(weekly_cases)::BIGINT AS children_cases, count(*) AS n_children
    FROM whole_weeks JOIN health_regions USING (region_key) GROUP BY parent_key, week_start)
SELECT region_key, week_start, weekly_cases AS own_cases, children_cases, n_children,
       own_cases - children_cases AS unassigned_cases
FROM whole_weeks JOIN children USING (region_key, week_start)"""

REGION_HIERARCHY_ROLLUP = f"""
WITH RECURSIVE {CASES},
above(leaf, ancestor) AS (
    SELECT region_key, parent_key FROM health_regions AS region
    WHERE NOT EXISTS (FROM health_regions AS child WHERE child.parent_key = region.region_key)
    UNION SELECT leaf, parent_key FROM above JOIN health_regions ON region_key = ancestor)
SELECT ancestor AS region_key, week_start, sum(weekly_cases)::BIGINT AS leaf_cases, count(*) AS n_leaves
FROM above JOIN whole_weeks ON leaf = whole_weeks.region_key
WHERE ancestor IN (SELECT region_key FROM health_regions) GROUP BY ancestor, week_start"""

NEAREST_WEATHER_LOCATIONS = f"""
WITH distances AS (
    SELECT a.region_key, location_id, {_HAVERSINE} AS distance_km
    FROM (FROM health_regions WHERE {_VALID_COORDINATES}) AS a
    JOIN (FROM weather_locations WHERE {_VALID_COORDINATES}) AS b ON abs(a.latitude - b.latitude) < 1)
SELECT region_key,
       (row_number() OVER (PARTITION BY region_key ORDER BY round(distance_km, 9), location_id))::INT AS place,
       location_id, distance_km
FROM distances WHERE distance_km <= 35 QUALIFY place <= 4"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE {CASES},
hot AS MATERIALIZED (
    FROM whole_weeks JOIN health_regions USING (region_key)
    WHERE region_kind IN ('county', 'town') AND population > 0 AND weekly_cases::HUGEINT * 250 >= population),
placed AS MATERIALIZED (FROM hot WHERE {_VALID_COORDINATES}),
links AS MATERIALIZED (
    SELECT week_start, a.region_key AS member, b.region_key AS neighbour
    FROM placed AS a JOIN placed AS b USING (week_start) WHERE {_HAVERSINE} <= 20),
connected(region_key, week_start, member) AS (
    SELECT region_key, week_start, region_key FROM hot
    UNION SELECT region_key, week_start, neighbour FROM connected JOIN links USING (week_start, member))
SELECT region_key, week_start, min(member) AS cluster_key, count(*) AS cluster_size FROM connected GROUP BY ALL"""

NEARBY_WEEKLY_TEMPERATURE = f"""
WITH {WEATHER},
sound_weeks AS (
    SELECT location_id, date_trunc('week', obs_day)::DATE AS week_start, avg(tavg) * 9 / 5 + 32 AS tavg_f
    FROM weather_days WHERE tavg BETWEEN -90 AND 60 GROUP BY ALL)
SELECT region_key, week_start, weighted_avg(tavg_f, 1 / greatest(distance_km, 1)) AS tavg_f, count(*) AS n_locations,
       min(distance_km) AS nearest_km
FROM ({NEAREST_WEATHER_LOCATIONS}) JOIN sound_weeks USING (location_id) GROUP BY ALL"""
