"""DuckDB reference queries used to test the final output of the streaming jobs."""

from airlake.duckdb_sql import (
    CALLS_CTE,
    ENDPOINT,
    IS_FAILED,
    FILES_CTE,
    LATEST_FIRST_ORDER,
    MEASURE_LIST,
    MEASURES_AS_DOUBLE,
    expand_template,
)
from airlake.plans.duckdb_sql import clean_rows, hourly_facts_sql

_DEDUPLICATED_READINGS = f"""counted AS (
    FROM raw_readings QUALIFY row_number() OVER (PARTITION BY city_slug, observed_at ORDER BY {LATEST_FIRST_ORDER}) = 1)"""

INCREMENTAL_REFRESH = f"""
WITH {FILES_CTE}, clean AS ({clean_rows("file_entries")})
SELECT city, country, date, hour, {MEASURES_AS_DOUBLE} FROM ({hourly_facts_sql("clean")})"""

STREAM_RAW_LANDING = f"""
WITH {CALLS_CTE}
SELECT call_id, IF(doc IS NULL, 'failures', 'raw') AS sink, city_slug, fetched_at, status,
       sha256(body) AS body_sha256
FROM calls"""

STREAM_CLEAN_UPSERT = f"""
SELECT city, country, latitude, longitude, observed_at, {MEASURE_LIST}, fetched_at, source_file, pos
FROM raw_readings JOIN city_registry USING (city_slug)
QUALIFY row_number() OVER (PARTITION BY city, country, observed_at ORDER BY {LATEST_FIRST_ORDER}) = 1"""

STREAM_DAILY_AQI = f"""
WITH hours AS (
    FROM raw_readings JOIN city_registry USING (city_slug)
    QUALIFY row_number() OVER (PARTITION BY city, country, date_trunc('hour', observed_at)
                               ORDER BY observed_at DESC, {LATEST_FIRST_ORDER}) = 1)
SELECT city, country, observed_at::DATE AS date, count(*)::INT AS n_hours, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
FROM hours GROUP BY 1, 2, 3"""

STREAM_CITY_STATUS = f"""
WITH {_DEDUPLICATED_READINGS},
recent AS (FROM counted QUALIFY observed_at > max(observed_at) OVER (PARTITION BY city_slug) - INTERVAL 24 HOUR)
SELECT city_slug, observed_at, aqi, pm2_5, count(*) OVER feed AS n_24h, max(aqi) OVER feed AS max_aqi_24h
FROM recent WINDOW feed AS (PARTITION BY city_slug) QUALIFY observed_at = max(observed_at) OVER feed"""

STREAM_LIVE_HISTORY_MATCH = f"""
WITH sides AS (
    SELECT *, date_trunc('hour', observed_at) AS hour_start, epoch(fetched_at - observed_at) < 3600 AS is_live
    FROM raw_readings WHERE fetched_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_slug, hour_start, is_live
                               ORDER BY observed_at DESC, {LATEST_FIRST_ORDER}) = 1)
SELECT city_slug, hour_start, {expand_template("l.@ AS live_@", ("observed_at", "aqi", "pm2_5"))},
       {expand_template("h.@ AS history_@", ("observed_at", "aqi", "pm2_5"))}, l.aqi = h.aqi AS same_aqi
FROM sides l JOIN sides h USING (city_slug, hour_start) WHERE l.is_live AND NOT h.is_live"""

STREAM_FETCH_HEALTH = f"""
SELECT date_trunc('hour', fetched_at) - to_hours(back) AS window_start, {ENDPOINT} AS endpoint,
       count(*) AS n_calls, count(*) FILTER {IS_FAILED} AS n_failed, count(*) FILTER (status = 429) AS n_throttled,
       count(*) - count(status) AS n_no_answer, n_failed / n_calls AS failure_rate
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM api_responses) GROUP BY 1, 2"""

STREAM_FEED_SESSIONS = """
WITH fetches AS (
    SELECT *, epoch(fetched_at - lag(fetched_at) OVER (PARTITION BY city_slug ORDER BY fetched_at)) AS pause
    FROM (SELECT DISTINCT city_slug, fetched_at FROM raw_readings WHERE fetched_at IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 5400) OVER (PARTITION BY city_slug ORDER BY fetched_at) AS session
    FROM fetches)
SELECT city_slug, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, count(*) AS n_fetches
FROM numbered GROUP BY city_slug, session"""

STREAM_BAD_AIR_ALERTS = f"""
WITH {_DEDUPLICATED_READINGS}
SELECT b.city_slug, min(b.observed_at) AS raised_at, g.observed_at AS cleared_at, count(*) AS n_bad,
       max(b.aqi) AS max_aqi
FROM (FROM counted SEMI JOIN city_registry USING (city_slug) WHERE aqi IN (4, 5)) b
ASOF LEFT JOIN (FROM counted WHERE aqi IN (1, 2)) g ON b.city_slug = g.city_slug AND b.observed_at < g.observed_at
GROUP BY 1, 3"""
