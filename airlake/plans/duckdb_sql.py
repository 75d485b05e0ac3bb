"""Reference SQL for the expected output of each batch job, used by the tests.

Surrogate keys of new rows are arbitrary, so the three merge queries return them as null.
"""

from airlake.duckdb_sql import (
    CALLS_CTE,
    FILES_CTE,
    IS_HISTORY,
    LATEST_FIRST_ORDER,
    MEASURE_LIST,
    MEASURES_IN_RANGE,
    MEASURES_AS_DOUBLE,
    STAR_CTE,
    MEASURES_AS_DECIMAL,
    explode_components,
    try_cast_decimal,
    expand_template,
)
from airlake.schemas import MEASURES, POLLUTANTS
from airlake.sources.clean_csv import COLUMNS, HEADER, LEADING_COLUMNS

_FILE_PATH = (
    "format('raw/{0}/{0}_{1}.json', city_slug, strftime(fetched_at, '%Y%m%dT%H%M%S'))"
)
_N_ENTRIES = "coalesce(json_array_length(doc, '$.list'), 0)::INT"
_WINDOWS = """windows AS (
    SELECT *, 1709510400 - (13 - window_no) * 2592000::BIGINT AS start_epoch, start_epoch + 2592000 AS end_epoch
    FROM (SELECT *, unnest(range(1, 13))::INT AS window_no FROM city_registry))"""


def _valid_city_predicate(name_column: str) -> str:
    valid_coordinates = expand_template(
        try_cast_decimal("@", "9,6") + " IS NOT NULL",
        ("latitude", "longitude"),
        " AND ",
    )
    return f"length({name_column}) <= 100 AND length(country) <= 100 AND {valid_coordinates}"


def hourly_facts_sql(clean_table: str, tie_break: str = "") -> str:
    """Return SQL that builds facts from the latest valid clean row for each city and hour."""
    return f"""
    SELECT city, country, observed_at::DATE AS date, hour(observed_at)::INT AS hour, {MEASURES_AS_DECIMAL}
    FROM (FROM {clean_table} WHERE {_valid_city_predicate("city")} AND {MEASURES_IN_RANGE})
    QUALIFY row_number() OVER (PARTITION BY city, country, date, hour ORDER BY observed_at DESC{tie_break}) = 1"""


def clean_rows(entries_table: str, tie_break: str = "") -> str:
    """Return SQL that filters and deduplicates raw list entries into clean rows."""
    return f"""
    FROM {entries_table} JOIN city_registry USING (city_slug) WHERE complete
    QUALIFY row_number() OVER (PARTITION BY city, country, observed_at
                               ORDER BY fetched_at DESC NULLS LAST{tie_break}, file_path DESC, pos DESC) = 1"""


_AFTER_LOAD = f"""after_load AS (
    FROM loaded UNION ALL
    SELECT city, country, date, hour, {MEASURE_LIST} FROM star ANTI JOIN loaded USING (city, country, date, hour))"""

COLLECT_CURRENT_READINGS = f"""
WITH {CALLS_CTE}
SELECT call_id, city_slug, fetched_at,
       CASE WHEN doc IS NOT NULL THEN 'landed' WHEN status = 200 THEN 'unreadable' ELSE 'failed' END AS outcome,
       IF(doc IS NULL, NULL, {_FILE_PATH}) AS file_path, IF(doc IS NULL, NULL, {_N_ENTRIES}) AS n_entries
FROM calls SEMI JOIN city_registry USING (city_slug) WHERE NOT {IS_HISTORY}"""

BACKFILL_PLAN = f"""
WITH {_WINDOWS}
SELECT city_slug, window_no, start_epoch, end_epoch,
       concat('/air_pollution/history?lat=', {try_cast_decimal("latitude", "18,6")},
              '&lon=', {try_cast_decimal("longitude", "18,6")}, '&start=', start_epoch, '&end=', end_epoch) AS request
FROM windows"""

BACKFILL_HISTORY = f"""
WITH {CALLS_CTE}, {_WINDOWS},
tried AS (SELECT city_slug, start_epoch, end_epoch, count(*) AS n FROM calls GROUP BY ALL),
landed AS (
    SELECT city_slug, start_epoch, end_epoch, call_id, {_FILE_PATH} AS file_path, {_N_ENTRIES} AS n_entries
    FROM calls WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_slug, start_epoch, end_epoch
                               ORDER BY fetched_at DESC, call_id DESC) = 1)
SELECT city_slug, window_no, start_epoch, end_epoch, coalesce(n, 0) AS n_calls,
       CASE WHEN n IS NULL THEN 'unanswered' WHEN call_id IS NULL THEN 'failed' ELSE 'landed' END AS outcome,
       call_id, file_path, n_entries
FROM windows LEFT JOIN tried USING (city_slug, start_epoch, end_epoch)
             LEFT JOIN landed USING (city_slug, start_epoch, end_epoch)"""

BACKFILL_GAP_PLAN = f"""
WITH {STAR_CTE}, {_WINDOWS},
hours AS (SELECT *, to_timestamp(unnest(range(start_epoch, end_epoch, 3600))) AS hour_start FROM windows)
SELECT city_slug, window_no, latitude, longitude, epoch(min(hour_start))::BIGINT AS start_epoch,
       epoch(max(hour_start))::BIGINT AS end_epoch, count(*)::INT AS n_missing
FROM hours ANTI JOIN star USING (city, country, hour_start) GROUP BY 1, 2, 3, 4"""

GAP_REPAIR_RUN = f"""
WITH {STAR_CTE}, {CALLS_CTE},
offered AS (FROM call_entries WHERE {IS_HISTORY} AND 1709716643 - epoch(observed_at) BETWEEN 0 AND 31104000),
clean AS ({clean_rows("(SELECT *, '' AS file_path FROM offered)", ", call_id DESC")}),
inserted AS (FROM ({hourly_facts_sql("clean")}) ANTI JOIN star USING (city, country, date, hour))
SELECT city, country, date, hour::INT AS hour, id_fact AS stored_id, {MEASURES_AS_DOUBLE}
FROM (FROM star UNION ALL BY NAME FROM inserted)"""

RAW_TREE_RESTORE = f"""
WITH {FILES_CTE},
judged AS (
    SELECT *, NOT list_bool_or([p IN ('', '.', '..') OR strlen(p) > 255 OR contains(p, chr(0))
                                FOR p IN string_split(file_path, '/')])
              AND NOT EXISTS (FROM raw_files other WHERE starts_with(other.file_path, r.file_path || '/')) AS restored
    FROM raw_files r),
counted AS (SELECT file_path, count(*) AS n FROM file_entries WHERE complete GROUP BY 1)
SELECT file_path, restored, IF(restored, strlen(content), NULL) AS n_bytes,
       IF(restored, sha256(content), NULL) AS sha256,
       IF(restored AND city_slug IS NOT NULL, coalesce(n, 0)::INT, NULL) AS n_readings
FROM judged JOIN files USING (file_path) LEFT JOIN counted USING (file_path)"""

RAW_COMPACTION = f"""
WITH {FILES_CTE}
SELECT file_path, coalesce(strftime(fetched_at, '%Y-%m'), 'unknown') AS fetch_month, strlen(content) AS n_bytes,
       sha256(content) AS sha256
FROM raw_files JOIN files USING (file_path)"""

_READING = f"city_slug, fetched_at, pos, observed_at, {MEASURE_LIST}"
UNION_RAW_BATCHES = f"""
WITH {FILES_CTE}, {CALLS_CTE}
SELECT 'file' AS origin, {_READING} FROM file_entries WHERE complete
UNION ALL SELECT 'call', {_READING} FROM call_entries WHERE complete
UNION ALL SELECT 'archive', {_READING} FROM raw_readings"""

CLEAN_REBUILD = f"""
WITH {FILES_CTE}
SELECT city AS ville, country AS pays, latitude, longitude, observed_at AS date_heure, {MEASURE_LIST}
FROM ({clean_rows("file_entries")})"""

CLEAN_OPEN_COMPONENTS = f"""
WITH {FILES_CTE}
SELECT city AS ville, country AS pays, observed_at AS date_heure, component, value
FROM ({explode_components(f"({clean_rows('file_entries')})")})
WHERE value IS NOT NULL AND component NOT IN {LEADING_COLUMNS}"""

CLEAN_CSV_EXPORT = f"""
SELECT row_number() OVER (ORDER BY ville, c.date_heure, pays) AS row_no, ville, pays,
       {expand_template("IF(isnan(@), NULL, @) AS @", ("latitude", "longitude"))},
       strftime(date_heure, '%Y-%m-%d %H:%M:%S+00:00') AS date_heure, aqi, {expand_template("IF(isnan(@), NULL, @) AS @")}
FROM clean_readings c"""

_IS_NUMBER = "regexp_full_match(coalesce(@, '0'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
WELL_FORMED = f"""split AS (
    SELECT line_no, line_text, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS parts,
           [nullif(IF(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN parts] AS f
    FROM clean_csv_lines),
fields AS (
    SELECT line_no, {", ".join(f"f[{i}] AS {name}" for i, name in enumerate(COLUMNS, 1))},
           try_strptime(date_heure, '%Y-%m-%d %H:%M:%S+00:00')::TIMESTAMPTZ AS observed_at
    FROM split WHERE len(parts) = 14 AND array_to_string(parts, ',') = line_text AND list_count(f[:5]) = 5),
well_formed AS MATERIALIZED (
    SELECT * REPLACE (TRY_CAST(aqi AS INT) AS aqi) FROM fields
    WHERE strftime(observed_at, '%Y-%m-%d %H:%M:%S+00:00') = date_heure
      AND {expand_template(_IS_NUMBER, ("latitude", "longitude", *MEASURES), " AND ")}
      AND TRY_CAST(fields.aqi AS INT) IS NOT DISTINCT FROM TRY_CAST(fields.aqi AS DOUBLE))"""

CLEAN_CSV_IMPORT = f"""
WITH {WELL_FORMED}
SELECT line_no,
       CASE WHEN line_text = '' THEN 'blank' WHEN line_text = '{HEADER}' THEN 'header'
            WHEN ville IS NULL THEN 'malformed' ELSE 'ok' END AS verdict,
       ville, pays, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, observed_at AS date_heure,
       {MEASURES_AS_DOUBLE}
FROM clean_csv_lines LEFT JOIN well_formed USING (line_no)"""

LATE_DATA_REPLAY = f"""
WITH merged AS (
    SELECT *, 'late' AS origin FROM raw_readings JOIN city_registry USING (city_slug)
    UNION ALL BY NAME
    SELECT * RENAME (ville AS city, pays AS country, date_heure AS observed_at), 'stored' AS origin
    FROM clean_readings)
SELECT city, country, date_trunc('hour', observed_at) AS hour_start, observed_at, origin, {MEASURE_LIST}
FROM merged
QUALIFY bool_or(origin = 'late') OVER (PARTITION BY city, country, hour_start)
    AND row_number() OVER (PARTITION BY city, country, hour_start
                           ORDER BY observed_at DESC, origin, {LATEST_FIRST_ORDER}) = 1"""

_TABLE_SCHEMAS = {
    "dim_city": "id_city bigint; name string; country string; latitude decimal(9,6); longitude decimal(9,6)",
    "dim_time": "id_time bigint; date date; hour smallint; day_of_week string; is_weekend boolean; "
    "month smallint; year smallint",
    "fact_aqi": f"id_fact bigint; id_time bigint; id_city bigint; aqi smallint; {expand_template('@ decimal(10,4)', joint='; ')}",
}
WAREHOUSE_CREATE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, split_part(declared, ' ', 1) AS column_name, n::INT AS column_no,
               split_part(declared, ' ', 2) AS data_type, column_name NOT IN {MEASURES} AS required,
               MAP {{'name': 100, 'country': 100, 'day_of_week': 10}}[column_name] AS max_length,
               (SELECT count(*) FROM {table}) AS rows_before, 0::BIGINT AS rows_after
        FROM unnest(string_split('{columns}', '; ')) WITH ORDINALITY AS columns(declared, n)"""
    for table, columns in _TABLE_SCHEMAS.items()
)

WAREHOUSE_FIRST_LOAD = f"""
WITH {WELL_FORMED},
clean AS (SELECT * RENAME (ville AS city, pays AS country) FROM well_formed),
cities AS (
    SELECT city, country,
           {expand_template(try_cast_decimal("arg_min(@, line_no)", "9,6") + "::DOUBLE AS @", ("latitude", "longitude"))}
    FROM clean WHERE {_valid_city_predicate("city")} AND {MEASURES_IN_RANGE} GROUP BY 1, 2)
SELECT city, country, latitude, longitude, date, hour, dayname(date) AS day_of_week,
       isodow(date) > 5 AS is_weekend, month(date)::INT AS month, year(date)::INT AS year, {MEASURES_AS_DOUBLE}
FROM ({hourly_facts_sql("clean", ", line_no DESC")}) JOIN cities USING (city, country)"""

WAREHOUSE_LOAD = f"""
WITH {STAR_CTE},
clean AS (SELECT * RENAME (ville AS city, pays AS country, date_heure AS observed_at) FROM clean_readings),
loaded AS ({hourly_facts_sql("clean")}), {_AFTER_LOAD}
SELECT city, country, date, hour, stored_id, {MEASURES_AS_DOUBLE}
FROM after_load
LEFT JOIN (SELECT city, country, date, hour, id_fact AS stored_id FROM star) USING (city, country, date, hour)"""

HOURLY_RUN = f"""
WITH {STAR_CTE}, {FILES_CTE}, {CALLS_CTE},
entries AS (FROM file_entries UNION ALL BY NAME FROM call_entries WHERE NOT {IS_HISTORY}),
clean AS ({clean_rows("entries", ", call_id DESC NULLS LAST")}),
loaded AS ({hourly_facts_sql("clean")}), {_AFTER_LOAD}
SELECT city, country, date, hour, {MEASURES_AS_DOUBLE} FROM after_load"""

_ACCEPTED = f"""accepted_city AS (FROM staging_city WHERE {_valid_city_predicate("name")}),
accepted_time AS (
    FROM staging_time
    WHERE date IS NOT NULL AND is_weekend IS NOT NULL AND hour BETWEEN 0 AND 23 AND month BETWEEN 1 AND 12
      AND year BETWEEN -32768 AND 32767 AND length(day_of_week) <= 10),
accepted_fact AS (
    FROM staging_fact SEMI JOIN dim_city USING (id_city) SEMI JOIN dim_time USING (id_time) WHERE {MEASURES_IN_RANGE})"""

MERGE_DIM_CITY = f"""
WITH {_ACCEPTED}
SELECT * REPLACE (latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude), false AS is_new FROM dim_city
UNION ALL
SELECT NULL, name, country, {expand_template(try_cast_decimal("@", "9,6"), ("latitude", "longitude"))}, true
FROM accepted_city ANTI JOIN dim_city USING (name, country)
QUALIFY row_no = min(row_no) OVER (PARTITION BY name, country)"""

MERGE_DIM_TIME = f"""
WITH {_ACCEPTED}
SELECT *, false AS is_new FROM dim_time
UNION ALL
SELECT * REPLACE (NULL AS row_no), true
FROM (FROM accepted_time ANTI JOIN dim_time USING (date, hour)
      QUALIFY row_no = min(row_no) OVER (PARTITION BY date, hour))"""

UPSERT_FACTS = f"""
WITH {_ACCEPTED},
batch AS (
    SELECT row_no, id_time, id_city, {MEASURES_AS_DECIMAL} FROM accepted_fact
    QUALIFY row_no = max(row_no) OVER (PARTITION BY id_time, id_city))
SELECT id_fact, id_time, id_city,
       CASE WHEN row_no IS NULL THEN 'untouched' WHEN id_fact IS NULL THEN 'inserted'
            WHEN {expand_template("b.@ IS NOT DISTINCT FROM f.@", MEASURES, " AND ")} THEN 'unchanged' ELSE 'updated'
       END AS action,
       IF(row_no IS NULL, f.aqi, b.aqi) AS aqi, {expand_template("IF(row_no IS NULL, f.@, b.@)::DOUBLE AS @", POLLUTANTS)}
FROM fact_aqi f FULL JOIN batch b USING (id_time, id_city)"""

WAREHOUSE_LOAD_RESUME = f"WITH {_ACCEPTED} " + " UNION ALL ".join(
    f"""SELECT *, rows_before + keys_inserted AS rows_after FROM (
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before, count(*) AS rows_staged,
               count(*) - (SELECT count(*) FROM accepted_{suffix}) AS rows_rejected,
               (SELECT count(DISTINCT {key}) FROM accepted_{suffix} ANTI JOIN {table} USING {key}) AS keys_inserted,
               (SELECT count(DISTINCT {key}) FROM accepted_{suffix} SEMI JOIN {table} USING {key}) AS keys_matched
        FROM staging_{suffix})"""
    for table, suffix, key in (
        ("dim_city", "city", "(name, country)"),
        ("dim_time", "time", "(date, hour)"),
        ("fact_aqi", "fact", "(id_time, id_city)"),
    )
)

DATABASE_PUBLISH = f"""
WITH {STAR_CTE}
SELECT country, year::INT AS year, month::INT AS month, count(*) AS n_facts, count(DISTINCT id_city) AS n_cities,
       sum(aqi)::BIGINT AS sum_aqi, sum(pm2_5)::DOUBLE AS sum_pm2_5, count(*) - count(pm10) AS n_null_pm10
FROM star GROUP BY 1, 2, 3"""

DATABASE_LOAD = f"""
SELECT city, country, date, count(*) AS n_facts, count(*) - count(stored_id) AS n_inserted,
       count(stored_id) FILTER ({expand_template("l.@ IS DISTINCT FROM f.@::DOUBLE", MEASURES, " OR ")}) AS n_changed,
       sum(l.aqi)::BIGINT AS sum_aqi, sum({try_cast_decimal("l.pm2_5")})::DOUBLE AS sum_pm2_5
FROM ({WAREHOUSE_LOAD}) l LEFT JOIN fact_aqi f ON id_fact = stored_id GROUP BY 1, 2, 3"""

STAR_EXPORT = f"""
WITH {STAR_CTE}
SELECT id_fact, city, country, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, date,
       hour::INT AS hour, day_of_week, is_weekend, month::INT AS month, year::INT AS year, hour_start,
       {MEASURES_AS_DOUBLE}
FROM star"""

DAILY_SUMMARY_REFRESH = f"""
WITH {STAR_CTE}
SELECT id_city, date, count(*) AS n_facts, avg(aqi) AS avg_aqi, max(aqi)::INT AS max_aqi,
       (first(hour ORDER BY aqi DESC, hour) FILTER (aqi IS NOT NULL))::INT AS peak_hour,
       {expand_template("avg(@) FILTER (@ >= 0) AS avg_@", ("pm2_5", "pm10", "no2"))}
FROM star GROUP BY 1, 2"""
