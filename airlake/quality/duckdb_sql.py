"""DuckDB reference queries that produce the expected audit results for the tests."""

from airlake.duckdb_sql import (
    ENDPOINT,
    IS_FAILED,
    FILES_CTE,
    MEASURE_LIST,
    MEASURES_IN_RANGE,
    STAR_CTE,
    MEASURES_AS_DECIMAL,
    explode_components,
    expand_template,
    fits_decimal,
    great_circle_km,
    is_valid_coordinate,
)
from airlake.plans.duckdb_sql import WELL_FORMED
from airlake.schemas import MEASURES, POLLUTANTS

REGISTRY_CHECK = f"""
WITH derived AS (SELECT *, replace(lower(city), ' ', '_') AS derived_slug FROM city_registry),
flags AS (
    SELECT city_slug, derived_slug, city_slug <> derived_slug AS slug_mismatch,
           count(*) OVER (PARTITION BY derived_slug) > 1 AS slug_clash,
           count(*) OVER (PARTITION BY city, country) > 1 AS place_repeated,
           NOT {is_valid_coordinate()} AS off_map, length(city) > 100 OR length(country) > 100 AS too_long
    FROM derived)
SELECT city_slug, problem, derived_slug
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (city_slug, derived_slug)) INTO NAME problem VALUE found) WHERE found"""

FETCH_FAILURE_REPORT = f"""
WITH failures AS (
    SELECT *, EXISTS (
        FROM api_responses s
        WHERE s.status = 200 AND s.city_slug = f.city_slug AND s.start_epoch IS NOT DISTINCT FROM f.start_epoch
          AND s.end_epoch IS NOT DISTINCT FROM f.end_epoch
          AND s.fetched_at > f.fetched_at AND s.fetched_at <= f.fetched_at + INTERVAL 600 SECOND) AS recovered
    FROM api_responses f WHERE {IS_FAILED})
SELECT fetched_at::DATE AS fetch_date, {ENDPOINT} AS endpoint, coalesce(status::VARCHAR, 'no_answer') AS cause,
       count(*) AS n_failed, count(DISTINCT city_slug) AS n_cities, count(*) FILTER (recovered) AS n_recovered
FROM failures GROUP BY 1, 2, 3"""

LAST_KNOWN_AT_FAILURE = f"""
SELECT call_id, c.city_slug, c.fetched_at AS failed_at, observed_at, aqi, pm2_5,
       (floor(epoch(c.fetched_at)) - floor(epoch(observed_at)))::BIGINT AS age_seconds
FROM api_responses c LEFT JOIN raw_readings r ON r.city_slug = c.city_slug AND r.fetched_at <= c.fetched_at
WHERE {IS_FAILED}
QUALIFY row_number() OVER (PARTITION BY call_id
                           ORDER BY observed_at DESC, r.fetched_at DESC, source_file DESC, pos DESC) = 1"""

UNKNOWN_CITY_REPORT = f"""
WITH {FILES_CTE}
SELECT city_slug AS folder, count(*) AS n_files, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM files ANTI JOIN city_registry USING (city_slug) WHERE city_slug IS NOT NULL GROUP BY 1"""

RAW_FILE_AUDIT = f"""
WITH {FILES_CTE},
contents AS (
    SELECT file_path, count(*)::INT AS n_entries, (count(*) FILTER (NOT complete))::INT AS n_incomplete,
           min(observed_at) FILTER (complete) AS first_observed_at,
           max(observed_at) FILTER (complete) AS last_observed_at
    FROM file_entries JOIN city_registry USING (city_slug) GROUP BY 1)
SELECT file_path,
       CASE WHEN city_slug IS NULL THEN 'ignored' WHEN city IS NULL THEN 'unknown_city'
            WHEN doc IS NULL THEN 'unreadable' WHEN n_entries IS NULL THEN 'no_entries' ELSE 'ok' END AS verdict,
       city_slug AS folder, fetched_at, n_entries, n_incomplete, first_observed_at, last_observed_at
FROM files LEFT JOIN city_registry USING (city_slug) LEFT JOIN contents USING (file_path)"""

COMPONENT_CENSUS = f"""
WITH {FILES_CTE},
sent AS ({explode_components("file_entries WHERE observed_at IS NOT NULL")})
SELECT component, component IN {POLLUTANTS} AS is_stored, count(*) AS n_entries,
       count(*) - count(value) AS n_null, count(DISTINCT city_slug) AS n_folders, min(value) AS min_value,
       max(value) AS max_value, min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM sent GROUP BY 1"""

COORDINATE_DRIFT = f"""
WITH {FILES_CTE},
drifts AS (
    SELECT *, (doc ->> '$.coord.lat')::DOUBLE AS lat, (doc ->> '$.coord.lon')::DOUBLE AS lon,
           {great_circle_km("lat", "lon", "latitude", "longitude")} AS km
    FROM files JOIN city_registry USING (city_slug) WHERE {is_valid_coordinate()} AND {is_valid_coordinate("lat", "lon")})
SELECT city_slug, count(*) AS n_files, count(*) FILTER (lat <> latitude OR lon <> longitude) AS n_moved,
       count(*) FILTER (km > 5) AS n_far, avg(km) AS mean_km, max(km) AS max_km
FROM drifts GROUP BY 1"""

RUN_STAGE_COUNTS = f"""
WITH {FILES_CTE},
found AS (FROM files LEFT JOIN city_registry USING (city_slug) WHERE city_slug IS NOT NULL),
readings AS (
    SELECT *, date_trunc('hour', observed_at) AS hour
    FROM file_entries JOIN city_registry USING (city_slug) WHERE complete)
SELECT 'planned_calls' AS stage, 12 * count(*) AS n FROM city_registry
UNION ALL SELECT 'files_found', count(*) FROM found
UNION ALL SELECT 'files_skipped', count(*) FROM found WHERE city IS NULL
UNION ALL SELECT 'files_unreadable', count(*) FROM found WHERE city IS NOT NULL AND doc IS NULL
UNION ALL SELECT 'readings', count(*) FROM readings
UNION ALL SELECT 'clean_rows', count(DISTINCT (city, country, observed_at)) FROM readings
UNION ALL SELECT 'cities_staged', count(DISTINCT (city, country)) FROM readings
UNION ALL SELECT 'hours_staged', count(DISTINCT hour) FROM readings
UNION ALL SELECT 'facts_staged', count(DISTINCT (city, country, hour)) FROM readings"""

ROWS_PER_CITY = """
SELECT city, count(*) AS n_raw, count(DISTINCT (country, observed_at)) AS n_clean,
       count(DISTINCT (country, date_trunc('hour', observed_at))) AS n_hourly
FROM raw_readings JOIN city_registry USING (city_slug) GROUP BY city"""

READING_PLAUSIBILITY = f"""
WITH readings AS (
    SELECT city_slug, aqi, {expand_template("IF(isnan(@), NULL, @) AS @")} FROM (SELECT DISTINCT * FROM raw_readings)),
flags AS (
    SELECT city_slug, aqi NOT BETWEEN 1 AND 5 AS off_scale, {expand_template("@ < 0", joint=" OR ")} AS negative,
           pm10 >= 0 AND pm2_5 > pm10 AS fine_over_coarse, list_count([{MEASURE_LIST}]) < 9 AS incomplete,
           list_count([{MEASURE_LIST}]) = 0 AS empty,
           (off_scale OR negative OR fine_over_coarse OR incomplete) IS NOT TRUE AS sound
    FROM readings)
SELECT city_slug, count(*) AS n_readings,
       {expand_template("count(*) FILTER (@) AS n_@", ("off_scale", "negative", "fine_over_coarse"))},
       {expand_template("count(*) FILTER (@) AS n_@", ("incomplete", "empty", "sound"))}
FROM flags GROUP BY 1"""

REVISED_READINGS = f"""
WITH deliveries AS (
    SELECT city_slug, observed_at, count(*) AS n_deliveries, count(DISTINCT ({MEASURE_LIST})) AS n_versions,
           list(struct_pack(file := source_file, aqi, pm2_5) ORDER BY fetched_at NULLS FIRST, source_file, pos) AS d
    FROM (SELECT DISTINCT * FROM raw_readings) GROUP BY 1, 2)
SELECT * EXCLUDE (d), {expand_template("d[1].@ AS first_@", ("file", "aqi", "pm2_5"))},
       {expand_template("d[-1].@ AS last_@", ("file", "aqi", "pm2_5"))}
FROM deliveries WHERE n_versions > 1"""

ARRIVAL_LAG_PROFILE = """
WITH lags AS (
    SELECT observed_at, (floor(epoch(min(fetched_at))) - floor(epoch(observed_at)))::BIGINT AS lag
    FROM raw_readings GROUP BY city_slug, observed_at),
classes AS (
    SELECT observed_at::DATE AS observed_date,
           CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'early' WHEN lag < 3600 THEN 'within_hour'
                WHEN lag < 86400 THEN 'within_day' WHEN lag < 2592000 THEN 'within_30_days' ELSE 'older'
           END AS lag_class,
           count(*) AS n_readings, max(lag) AS max_lag_seconds
    FROM lags GROUP BY 1, 2)
SELECT *, n_readings / sum(n_readings) OVER (PARTITION BY observed_date) AS share FROM classes"""

_REQUIRED_COLUMNS = {
    "staging_city": ("name", "country", "latitude", "longitude"),
    "staging_time": ("date", "hour", "day_of_week", "is_weekend", "month", "year"),
    "staging_fact": ("id_time", "id_city"),
}
CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER (missing) AS n_missing, min(row_no) FILTER (missing) AS first_row_no,
               n_missing = 0 AS passed
        FROM (SELECT row_no, {column} IS NULL OR (typeof({column}) = 'DOUBLE'
                             AND {column}::VARCHAR LIKE '%nan') AS missing FROM {table})"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

CHECK_RANGES = """
SELECT row_no, 'hour' AS column_name, hour AS bad_value, 0 AS lower_bound, 23 AS upper_bound
FROM staging_time WHERE hour < 0 OR hour > 23
UNION ALL SELECT row_no, 'month', month, 1, 12 FROM staging_time WHERE month < 1 OR month > 12"""

CHECK_UNIQUE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {first_key}::VARCHAR AS key_1, {second_key}::VARCHAR AS key_2,
               count(*) AS n_rows, count(DISTINCT row(*COLUMNS(* EXCLUDE (row_no)))) AS n_versions,
               min(row_no) AS first_row_no, max(row_no) AS last_row_no
        FROM {table} WHERE {first_key} IS NOT NULL AND {second_key} IS NOT NULL GROUP BY 2, 3 HAVING n_rows > 1"""
    for table, (first_key, second_key, *_) in _REQUIRED_COLUMNS.items()
)

CHECK_FOREIGN_KEYS = expand_template(
    """SELECT row_no, 'id_@' AS column_name, id_@ AS missing_id, count(*) OVER (PARTITION BY id_@) AS n_sharing
       FROM staging_fact ANTI JOIN dim_@ USING (id_@) WHERE id_@ IS NOT NULL""",
    ("city", "time"),
    " UNION ALL ",
)

_TYPE_BOUND_CHECKS = (
    ("staging_city", ("name", "country"), "too_long", "length(@) > 100"),
    (
        "staging_city",
        ("latitude", "longitude"),
        "overflow",
        f"NOT {fits_decimal('@', '9,6')}",
    ),
    ("staging_time", ("day_of_week",), "too_long", "length(@) > 10"),
    (
        "staging_time",
        ("hour", "month", "year"),
        "overflow",
        "@ NOT BETWEEN -32768 AND 32767",
    ),
    ("staging_fact", ("aqi",), "overflow", "@ NOT BETWEEN -32768 AND 32767"),
    ("staging_fact", POLLUTANTS, "overflow", f"NOT {fits_decimal('@')}"),
)
CHECK_TYPE_BOUNDS = " UNION ALL ".join(
    expand_template(
        f"""SELECT '{table}' AS table_name, row_no, '@' AS column_name, '{problem}' AS problem
            FROM {table} WHERE {condition}""",
        columns,
        " UNION ALL ",
    )
    for table, columns, problem, condition in _TYPE_BOUND_CHECKS
)

VOLUME_RECONCILIATION = """
SELECT count(*) AS n_facts, count(DISTINCT id_time) AS n_hours, count(DISTINCT id_city) AS n_cities,
       n_hours * n_cities AS expected, expected - n_facts AS missing, n_facts / nullif(expected, 0) AS coverage
FROM fact_aqi"""

CLEAN_REJECTION_REPORT = f"""
WITH reasons AS (
    SELECT *, unnest([
        IF(length(ville) > 100, 'name too_long', NULL), IF(length(pays) > 100, 'country too_long', NULL),
        IF(aqi NOT BETWEEN -32768 AND 32767, 'aqi overflow', NULL),
        {expand_template("IF(isnan(@), '@ missing', NULL)", ("latitude", "longitude"))},
        {expand_template(f"IF({fits_decimal('@', '9,6')}, NULL, '@ overflow')", ("latitude", "longitude"))},
        {expand_template(f"IF({fits_decimal('@')}, NULL, '@ overflow')")}]) AS reason
    FROM clean_readings)
SELECT ville AS city, pays AS country, reason, count(*) AS n_rows, min(date_heure) AS first_observed_at,
       max(date_heure) AS last_observed_at
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""

CLEAN_WAREHOUSE_DIFF = f"""
WITH {STAR_CTE},
clean AS (
    SELECT ville AS city, pays AS country, date_trunc('hour', date_heure) AS hour_start,
           {MEASURES_IN_RANGE} AS storable, {MEASURES_AS_DECIMAL}
    FROM clean_readings
    QUALIFY row_number() OVER (PARTITION BY ville, pays, hour_start ORDER BY date_heure DESC) = 1),
pairs AS (
    SELECT city, country, hour_start::DATE AS date, storable IS NOT NULL AS in_clean, id_fact IS NOT NULL AS kept,
           storable AND {expand_template("c.@ IS NOT DISTINCT FROM s.@", MEASURES, " AND ")} AS same
    FROM clean c FULL JOIN star s USING (city, country, hour_start))
SELECT city, country, date, count(*) FILTER (in_clean AND kept AND same) AS n_same,
       count(*) FILTER (in_clean AND kept AND NOT same) AS n_different,
       count(*) FILTER (NOT kept) AS n_clean_only, count(*) FILTER (NOT in_clean) AS n_stored_only
FROM pairs GROUP BY 1, 2, 3"""

CLEAN_CONTRACT_CHECK = f"""
WITH {WELL_FORMED},
compared AS (
    SELECT line_no, ville, pays, observed_at, aqi, lag(line_no) OVER in_order AS previous,
           ville < lag(ville) OVER in_order
               OR ville = lag(ville) OVER in_order AND observed_at < lag(observed_at) OVER in_order AS goes_back,
           min(line_no) OVER (PARTITION BY ville, pays, observed_at) AS first_of_key,
           min(line_no) OVER (PARTITION BY ville, pays, date_heure[:13]) AS first_of_hour
    FROM well_formed WINDOW in_order AS (ORDER BY line_no))
SELECT line_no, problem, ville, pays, observed_at AS date_heure, other_line_no FROM (
    SELECT *, 'out_of_order' AS problem, previous AS other_line_no FROM compared WHERE goes_back
    UNION ALL SELECT *, 'repeated_key', first_of_key FROM compared WHERE line_no > first_of_key
    UNION ALL SELECT *, 'repeated_hour', first_of_hour FROM compared
              WHERE line_no = first_of_key AND line_no > first_of_hour
    UNION ALL SELECT *, 'off_scale', NULL FROM compared WHERE aqi NOT BETWEEN 1 AND 5)"""
