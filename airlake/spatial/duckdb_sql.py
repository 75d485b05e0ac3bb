"""DuckDB reference queries used to test the spatial analyses."""

from airlake.duckdb_sql import (
    FILES_CTE,
    STAR_CTE,
    correlation,
    great_circle_km,
    is_valid_coordinate,
)

_NEIGHBOURS = f"""neighbours AS (
    SELECT a.id_city AS a, b.id_city AS b,
           {great_circle_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_km
    FROM (FROM dim_city WHERE {is_valid_coordinate()}) a JOIN (FROM dim_city WHERE {is_valid_coordinate()}) b
      ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE distance_km <= 30)"""

NEIGHBOUR_CITY_CORRELATION = f"""
WITH {_NEIGHBOURS},
shared AS (
    SELECT n.a, n.b, p.pm2_5::DOUBLE AS x, q.pm2_5::DOUBLE AS y
    FROM neighbours n JOIN fact_aqi p ON p.id_city = n.a JOIN fact_aqi q ON q.id_city = n.b AND q.id_time = p.id_time
    WHERE x >= 0 AND y >= 0)
SELECT a AS id_city_a, b AS id_city_b, distance_km, count(x) AS n_hours, avg(abs(x - y)) AS mean_abs_difference,
       {correlation("x", "y")} AS correlation
FROM neighbours LEFT JOIN shared USING (a, b) WHERE a < b GROUP BY 1, 2, 3"""

STRAY_FILE_NEAREST_CITY = f"""
WITH {FILES_CTE},
strays AS (
    SELECT file_path, (doc ->> '$.coord.lat')::DOUBLE AS lat, (doc ->> '$.coord.lon')::DOUBLE AS lon
    FROM files ANTI JOIN city_registry USING (city_slug) WHERE city_slug IS NOT NULL),
in_reach AS (
    SELECT file_path, city_slug AS nearest_slug, {great_circle_km("lat", "lon", "latitude", "longitude")} AS distance_km
    FROM strays JOIN (FROM city_registry WHERE {is_valid_coordinate()}) ON latitude BETWEEN lat - 1 AND lat + 1
    WHERE {is_valid_coordinate("lat", "lon")} AND distance_km <= 30)
SELECT file_path, nearest_slug, distance_km FROM strays LEFT JOIN in_reach USING (file_path)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY distance_km, nearest_slug) = 1"""

AIRSHED_GROUPS = f"""
WITH RECURSIVE {_NEIGHBOURS},
reach AS (
    SELECT id_city, id_city AS member FROM dim_city
    UNION SELECT id_city, b FROM reach JOIN neighbours ON a = member)
SELECT r.id_city, min(member) AS group_id, count(DISTINCT member) AS n_cities, count(id_fact) AS n_facts,
       avg(aqi) AS avg_aqi
FROM reach r LEFT JOIN fact_aqi f ON f.id_city = member GROUP BY 1"""

REGIONAL_EPISODES = f"""
WITH RECURSIVE {STAR_CTE}, {_NEIGHBOURS},
bad AS (SELECT min(id_fact) AS node, id_city, date, avg(aqi) AS mean FROM star GROUP BY 2, 3 HAVING mean >= 3),
links AS MATERIALIZED (
    SELECT p.node AS here, q.node AS there FROM bad p JOIN bad q USING (id_city) WHERE abs(p.date - q.date) = 1
    UNION SELECT p.node, q.node
    FROM bad p JOIN neighbours ON a = p.id_city JOIN bad q ON q.id_city = b AND q.date = p.date),
reach AS (
    SELECT node, node AS origin FROM bad
    UNION SELECT there, origin FROM reach JOIN links ON here = node WHERE origin < there),
episodes AS (SELECT node, min(origin) AS episode FROM reach GROUP BY node)
SELECT min(date) AS first_date, first(id_city ORDER BY date, id_city) AS first_city, max(date) AS last_date,
       count(DISTINCT id_city) AS n_cities, count(*) AS n_city_days, max(mean) AS peak_aqi
FROM bad JOIN episodes USING (node) GROUP BY episode"""
