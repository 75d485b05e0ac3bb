"""DuckDB reference queries that define the expected time-series results for tests."""

from airlake.duckdb_sql import MEASURE_LIST, STAR_CTE

COVERAGE_GAPS = f"""
WITH {STAR_CTE}
SELECT city, country, lag(hour_start) OVER (PARTITION BY id_city ORDER BY hour_start) + INTERVAL 1 HOUR
       AS first_missing, hour_start - INTERVAL 1 HOUR AS last_missing,
       date_diff('hour', first_missing, hour_start) AS n_hours
FROM star QUALIFY n_hours > 0"""

_MONITORED = """monitored AS (
    SELECT city, country, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM star GROUP BY 1, 2)"""

NETWORK_OUTAGES = f"""
WITH {STAR_CTE}, {_MONITORED},
down AS (
    SELECT hour_start, count(*) AS expected, count(id_fact) AS present,
           epoch(hour_start) / 3600 - row_number() OVER (ORDER BY hour_start) AS outage
    FROM monitored LEFT JOIN star USING (city, country, hour_start) GROUP BY 1 HAVING 2 * present < expected)
SELECT min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS n_hours,
       max(expected) AS n_cities, sum(expected - present)::BIGINT AS n_missing
FROM down GROUP BY outage"""

MONTHLY_COVERAGE = f"""
WITH {STAR_CTE}, {_MONITORED}
SELECT city, country, date_trunc('month', hour_start)::DATE AS month_start, count(*) AS expected_hours,
       count(id_fact) AS n_facts, count(*) FILTER (list_count([{MEASURE_LIST}]) = 9) AS n_complete,
       n_facts / expected_hours AS coverage
FROM monitored LEFT JOIN star USING (city, country, hour_start) GROUP BY 1, 2, 3"""

CITY_FRESHNESS = f"""
WITH {STAR_CTE},
places AS (
    SELECT city, country, bool_or(registered) AS registered
    FROM (SELECT city, country, true AS registered FROM city_registry
          UNION ALL SELECT name, country, false FROM dim_city) GROUP BY 1, 2),
latest AS (FROM star QUALIFY hour_start = max(hour_start) OVER (PARTITION BY id_city))
SELECT city, country, registered, hour_start AS last_hour, aqi::INT AS aqi, pm2_5::DOUBLE AS pm2_5,
       date_diff('hour', hour_start, max(hour_start) OVER ()) AS hours_behind,
       CASE WHEN hours_behind <= 1 THEN 'fresh' WHEN hours_behind > 1 THEN 'stale' ELSE 'no_data' END AS state
FROM places LEFT JOIN latest USING (city, country)"""

HOURLY_GAP_FILL = f"""
WITH {STAR_CTE},
known AS (SELECT id_city, hour_start, epoch(hour_start) / 3600 AS h, pm2_5::DOUBLE AS v FROM star WHERE pm2_5 >= 0),
grid AS (
    SELECT id_city, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM known GROUP BY 1)
SELECT g.id_city, g.hour_start,
       CASE WHEN a.h = b.h THEN a.v
            WHEN b.h - a.h <= 7 THEN a.v + (b.v - a.v) * (epoch(g.hour_start) / 3600 - a.h) / (b.h - a.h)
       END AS pm2_5,
       CASE WHEN a.h = b.h THEN 'observed' WHEN b.h - a.h <= 7 THEN 'interpolated' ELSE 'missing' END AS origin
FROM grid g ASOF JOIN known a ON g.id_city = a.id_city AND g.hour_start >= a.hour_start
            ASOF JOIN known b ON g.id_city = b.id_city AND g.hour_start <= b.hour_start"""

ROLLING_POLLUTANT_MEANS = f"""
WITH {STAR_CTE},
usable AS (
    SELECT id_city, hour_start, IF(pm2_5 >= 0, pm2_5, NULL) AS fine, IF(pm10 >= 0, pm10, NULL) AS coarse,
           IF(o3 >= 0, o3, NULL) AS ozone
    FROM star)
SELECT id_city, hour_start, IF(count(fine) OVER d >= 18, avg(fine) OVER d, NULL) AS pm2_5_24h,
       IF(count(coarse) OVER d >= 18, avg(coarse) OVER d, NULL) AS pm10_24h,
       IF(count(ozone) OVER e >= 6, avg(ozone) OVER e, NULL) AS o3_8h
FROM usable
WINDOW d AS (PARTITION BY id_city ORDER BY epoch(hour_start) / 3600 RANGE 23 PRECEDING),
       e AS (PARTITION BY id_city ORDER BY epoch(hour_start) / 3600 RANGE 7 PRECEDING)"""

GUIDELINE_EXCEEDANCES = f"""
WITH {STAR_CTE},
days AS (
    SELECT city, country, date, pollutant, sum(value) AS total, count(*) AS n,
           MAP {{'pm2_5': 15, 'pm10': 45, 'no2': 25, 'so2': 40, 'co': 4000}}[pollutant] AS daily_limit
    FROM (UNPIVOT star ON pm2_5, pm10, no2, so2, co INTO NAME pollutant VALUE value)
    WHERE value >= 0 GROUP BY 1, 2, 3, 4 HAVING n >= 18)
SELECT city, country, year(date)::INT AS year, pollutant, daily_limit, count(*) AS n_days,
       count(*) FILTER (total > n * daily_limit) AS n_days_over, max(total / n) AS worst_daily_mean
FROM days GROUP BY ALL"""

SMOOTHED_PM_LEVEL = f"""
WITH {STAR_CTE},
histories AS (
    SELECT id_city, hour_start, pm2_5::DOUBLE AS pm2_5,
           list([epoch(hour_start) / 3600, pm2_5::DOUBLE]) OVER (PARTITION BY id_city ORDER BY hour_start) AS so_far
    FROM star WHERE pm2_5 >= 0)
SELECT id_city, hour_start, pm2_5,
       list_reduce(so_far, lambda s, x: [x[1], x[2] + (s[2] - x[2]) * 0.5 ** ((x[1] - s[1]) / 6)])[2] AS smoothed
FROM histories"""

POLLUTION_EPISODES = f"""
WITH {STAR_CTE},
bad AS (
    SELECT *, epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY id_city ORDER BY hour_start) AS run
    FROM star WHERE aqi IN (4, 5))
SELECT id_city, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS n_hours,
       max(aqi)::INT AS max_aqi, (max(pm2_5) FILTER (pm2_5 >= 0))::DOUBLE AS peak_pm2_5,
       first(hour_start ORDER BY pm2_5 DESC, hour_start) FILTER (pm2_5 >= 0) AS peak_hour
FROM bad GROUP BY id_city, run"""

FROZEN_FEED_RUNS = f"""
WITH {STAR_CTE},
runs AS (
    SELECT *, epoch(hour_start) / 3600
              - row_number() OVER (PARTITION BY id_city, pm2_5, pm10, no2 ORDER BY hour_start) AS run
    FROM star WHERE pm2_5 + pm10 + no2 IS NOT NULL)
SELECT id_city, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS n_hours,
       pm2_5::DOUBLE AS pm2_5, pm10::DOUBLE AS pm10, no2::DOUBLE AS no2
FROM runs GROUP BY id_city, pm2_5, pm10, no2, run HAVING n_hours >= 4"""

PM_SPIKES = f"""
WITH {STAR_CTE},
around AS (
    SELECT id_city, hour_start, pm2_5, median(pm2_5::DECIMAL(18,6)) OVER w AS middle, count(*) OVER w AS n
    FROM star WHERE pm2_5 >= 0
    WINDOW w AS (PARTITION BY id_city ORDER BY epoch(hour_start) / 3600
                 RANGE BETWEEN 12 PRECEDING AND 12 FOLLOWING EXCLUDE CURRENT ROW))
SELECT id_city, hour_start, pm2_5::DOUBLE AS pm2_5, middle::DOUBLE AS local_median, n::INT AS n_neighbours
FROM around WHERE n >= 12 AND around.pm2_5 > 3 * middle"""

AQI_TREND_STRENGTH = f"""
WITH {STAR_CTE},
days AS (
    SELECT city, country, date - DATE '2024-01-01' AS x, avg(aqi) AS y FROM star WHERE aqi IS NOT NULL GROUP BY ALL)
SELECT d.city, d.country, count(*) AS n_days, regr_slope(d.y, d.x) AS slope_per_day,
       IF(min(d.y) < max(d.y), regr_r2(d.y, d.x), NULL) AS r_squared, avg(abs(d.y - p.y)) AS mean_daily_change
FROM days d LEFT JOIN days p ON p.city = d.city AND p.country = d.country AND p.x = d.x - 1
GROUP BY 1, 2 HAVING n_days >= 3"""
