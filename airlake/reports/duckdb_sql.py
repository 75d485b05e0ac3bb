"""DuckDB reference queries that define the expected report results for tests."""

from itertools import combinations

from airlake.duckdb_sql import (
    LATEST_FIRST_ORDER,
    STAR_CTE,
    correlation,
    expand_template,
    rounded_mean,
)
from airlake.schemas import AQI_LEVELS, MEASURES

CITY_OVERVIEW = f"""
WITH {STAR_CTE}
SELECT city, country, count(*) AS n_readings, min(date) AS first_date, max(date) AS last_date
FROM star GROUP BY ALL ORDER BY n_readings DESC"""

AVG_AQI_BY_CITY = f"""
WITH {STAR_CTE}
SELECT city, {rounded_mean("aqi")} AS avg_aqi FROM star GROUP BY city ORDER BY avg_aqi DESC NULLS FIRST"""

DAILY_AQI_TREND = f"""
WITH {STAR_CTE}
SELECT date, avg(aqi) AS avg_aqi FROM star WHERE city = 'Vessary Quay' GROUP BY date ORDER BY date"""

POLLUTANT_MEANS = f"""
WITH {STAR_CTE}
SELECT city, {expand_template(rounded_mean("@") + " AS @", ("pm2_5", "pm10", "no2"))} FROM star GROUP BY city"""

RAW_TO_CITY_RANKING = f"""
WITH hours AS (
    SELECT * FROM raw_readings JOIN city_registry USING (city_slug)
    QUALIFY row_number() OVER (PARTITION BY city, country, date_trunc('hour', observed_at)
                               ORDER BY observed_at DESC, {LATEST_FIRST_ORDER}) = 1),
means AS (SELECT city, count(*) AS n_hours, {rounded_mean("aqi")} AS avg_aqi FROM hours GROUP BY city)
SELECT *, IF(avg_aqi IS NULL, NULL, rank() OVER (ORDER BY avg_aqi DESC NULLS LAST)) AS worst_rank FROM means"""

MONTHLY_CITY_RANKING = f"""
WITH {STAR_CTE},
means AS (
    SELECT city, country, date_trunc('month', date)::DATE AS month_start, {rounded_mean("aqi")} AS avg_aqi
    FROM star WHERE aqi IS NOT NULL GROUP BY 1, 2, 3),
ranks AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY avg_aqi DESC) AS worst_rank,
           count(*) OVER (PARTITION BY month_start) AS n_cities
    FROM means)
SELECT r.*, p.worst_rank AS previous_rank
FROM ranks r LEFT JOIN ranks p
  ON p.city = r.city AND p.country = r.country AND p.month_start + INTERVAL 1 MONTH = r.month_start"""

WORST_DAYS_PER_CITY = f"""
WITH {STAR_CTE},
days AS (
    SELECT city, country, date, count(*)::INT AS n_hours, {rounded_mean("pm2_5")} AS avg_pm2_5,
           max(pm2_5)::DOUBLE AS max_pm2_5
    FROM star WHERE pm2_5 >= 0 GROUP BY 1, 2, 3 HAVING count(*) >= 18)
SELECT city, country, row_number() OVER (PARTITION BY city, country ORDER BY avg_pm2_5 DESC, date)::INT
       AS day_rank, date, n_hours, avg_pm2_5, max_pm2_5
FROM days QUALIFY day_rank <= 5"""

COUNTRY_MONTH_ROLLUP = f"""
WITH {STAR_CTE},
facts AS (SELECT *, strftime(date, '%Y-%m') AS m, IF(pm2_5 >= 0, pm2_5, NULL) AS fine FROM star)
SELECT IF(grouping(country) = 1, 'all', IF(grouping(city) = 1, 'country', 'city')) AS area_level,
       coalesce(country, '*') AS country, coalesce(city, '*') AS city, coalesce(m, 'all') AS period,
       count(*) AS n_facts, count(DISTINCT id_city) AS n_cities,
       {rounded_mean("aqi")} AS avg_aqi, {rounded_mean("fine")} AS avg_pm2_5
FROM facts GROUP BY ROLLUP (country, city), ROLLUP (m) HAVING count(*) > 0"""

WEEKLY_HOUR_PROFILE = f"""
WITH {STAR_CTE}
SELECT city, country, hour::INT AS hour,
       count(*) FILTER (NOT is_weekend) AS weekday_n, count(*) FILTER (is_weekend) AS weekend_n,
       avg(aqi) FILTER (NOT is_weekend) AS weekday_aqi, avg(aqi) FILTER (is_weekend) AS weekend_aqi,
       avg(no2) FILTER (NOT is_weekend AND no2 >= 0) AS weekday_no2,
       avg(no2) FILTER (is_weekend AND no2 >= 0) AS weekend_no2,
       weekend_no2 / nullif(weekday_no2, 0) AS no2_ratio
FROM star GROUP BY 1, 2, 3"""

AQI_LEVEL_SHARES = f"""
WITH {STAR_CTE},
rated AS (
    SELECT city, country, IF(aqi BETWEEN 1 AND 5, aqi, NULL) AS level,
           count(*) OVER (PARTITION BY id_city, aqi) AS n_alike
    FROM star)
SELECT city, country, count(level) AS n_rated, count(*) - n_rated AS n_unrated,
       {expand_template("avg((level = @)::INT) AS share_@", AQI_LEVELS)},
       arg_max(level, n_alike * 10 + level)::INT AS usual_level
FROM rated GROUP BY 1, 2"""

_MEASURE_PAIRS = " UNION ALL ".join(
    f"SELECT id_city, '{a}' AS measure_a, '{b}' AS measure_b, {a}::DOUBLE AS a, {b}::DOUBLE AS b FROM fact_aqi"
    for a, b in combinations(MEASURES, 2)
)
POLLUTANT_CORRELATIONS = f"""
WITH pairs AS (
    SELECT *, IF(a >= 0 AND b >= 0, a, NULL) AS x, IF(a >= 0 AND b >= 0, b, NULL) AS y FROM ({_MEASURE_PAIRS}))
SELECT id_city, measure_a, measure_b, count(x) AS n_pairs, {correlation("x", "y")} AS correlation
FROM pairs GROUP BY 1, 2, 3"""

POLLUTANT_PERCENTILES = f"""
WITH {STAR_CTE},
sorted AS (
    SELECT country, pollutant, count(*) AS n_values, list(value::DOUBLE ORDER BY value) AS v
    FROM (UNPIVOT star ON {expand_template("@")} INTO NAME pollutant VALUE value) WHERE value >= 0 GROUP BY 1, 2)
SELECT country, pollutant, n_values, {expand_template("v[ceil(n_values * @ / 100)::BIGINT] AS p@", (50, 90, 98))},
       v[-1] AS max_value
FROM sorted"""
