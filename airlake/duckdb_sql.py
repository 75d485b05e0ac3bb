"""Shared SQL fragments for each package's `duckdb_sql` module.

Those modules hold reference implementations of the queries in plain single-node SQL, not designed to scale. The
tests run them in DuckDB, in UTC, over views named after the snapshots, and compare the results with the Spark jobs.
"""

from collections.abc import Iterable

from airlake.schemas import MEASURES, POLLUTANTS


def expand_template(
    template: str, names: Iterable[str] = POLLUTANTS, joint: str = ", "
) -> str:
    """Substitute each name for `@` in the template and join the results with the separator `joint`."""
    return joint.join(template.replace("@", str(name)) for name in names)


def rounded_mean(expr: str) -> str:
    """Return SQL for the exact mean, rounded half away from zero to 2 decimal places."""
    total = f"sum((({expr})::DECIMAL(20,4) * 10000)::HUGEINT)"
    count = f"count({expr})::HUGEINT"
    return f"sign({total}) * ((2 * abs({total}) + 100 * {count}) // nullif(200 * {count}, 0)) / 100.0"


def try_cast_decimal(expr: str, precision_scale: str = "10,4") -> str:
    """Return SQL that casts a number to the warehouse's decimal type, or to null on NaN or overflow."""
    return f"TRY_CAST(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38,24)) AS DECIMAL({precision_scale}))"


def fits_decimal(expr: str, precision_scale: str = "10,4") -> str:
    """Return a SQL predicate that checks whether a number is null, NaN or within the decimal type's range."""
    return f"({expr} IS NULL OR isnan({expr}::DOUBLE) OR {try_cast_decimal(expr, precision_scale)} IS NOT NULL)"


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Return a SQL predicate that checks whether latitude and longitude are in range."""
    return f"({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180)"


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the great-circle distance in kilometres."""
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({lat_b} - {lat_a}) / 2) ** 2
        + cos(radians({lat_a})) * cos(radians({lat_b})) * sin(radians({lon_b} - {lon_a}) / 2) ** 2)))"""


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation of two columns, which must be null in the same rows.

    The result is null if there are fewer than 3 pairs or either column is constant.
    """
    return f"CASE WHEN count({x}) >= 3 AND min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"


def _has_json_type(json_expr: str, path: str, *types: str) -> str:
    return f"coalesce(json_type({json_expr}, '$.{path}'), 'NULL') IN ('NULL', {expand_template(repr('@'), types)})"


def payload(text_expr: str) -> str:
    """Return SQL that parses text as JSON, giving null unless it is one object matching the payload schema."""
    integer_types = ("BIGINT", "UBIGINT")
    numeric_types = (*integer_types, "DOUBLE")
    json_expr = f"TRY_CAST({text_expr} AS JSON)"
    return f"""CASE WHEN json_type({json_expr}) = 'OBJECT' AND {_has_json_type(json_expr, "coord", "OBJECT")}
        AND {_has_json_type(json_expr, "coord.lat", *numeric_types)} AND {_has_json_type(json_expr, "coord.lon", *numeric_types)}
        AND {_has_json_type(json_expr, "list", "ARRAY")}
        AND len(list_filter(json_extract({json_expr}, '$.list[*]'), lambda e: NOT (
            coalesce(json_type(e), 'NULL') IN ('NULL', 'OBJECT')
            AND {_has_json_type("e", "main", "OBJECT")} AND {_has_json_type("e", "main.aqi", *integer_types)}
            AND {_has_json_type("e", "dt", *integer_types)} AND {_has_json_type("e", "components", "OBJECT")}
            AND coalesce(TRY_CAST(e ->> 'dt' AS HUGEINT), 0) BETWEEN 0 AND 253402300799
            AND list_has_all(['NULL', {expand_template(repr("@"), numeric_types)}], json_type(e, '$.components.*'))))) = 0
        THEN {json_expr} END"""


def explode_entries(documents: str) -> str:
    """Return SQL that explodes a table's `doc` column into one row per list entry, with its values and a `complete` flag."""
    return f"""
    SELECT * EXCLUDE (doc), to_timestamp((e ->> 'dt')::BIGINT) AS observed_at, (e ->> '$.main.aqi')::INT AS aqi,
           {expand_template("(e ->> '$.components.@')::DOUBLE AS @")},
           {expand_template("(e ->> '@') IS NOT NULL", ("dt", "main", "components"), " AND ")} AS complete
    FROM (SELECT *, unnest(json_extract(doc, '$.list[*]')) AS e,
                 generate_subscripts(json_extract(doc, '$.list[*]'), 1) - 1 AS pos
          FROM {documents})"""


def explode_components(entries: str) -> str:
    """Return SQL for one row per file, list entry and `component`, keeping the last `value` of a duplicate key."""
    return f"""
    FROM (SELECT *, unnest(json_keys(e, '$.components')) AS component,
                 unnest(json_extract_string(e, '$.components.*'))::DOUBLE AS value,
                 generate_subscripts(json_keys(e, '$.components'), 1) AS member
          FROM {entries})
    QUALIFY member = max(member) OVER (PARTITION BY file_path, pos, component)"""


MEASURE_LIST = ", ".join(MEASURES)
MEASURES_AS_DOUBLE = f"aqi::INT AS aqi, {expand_template('@::DOUBLE AS @')}"
MEASURES_AS_DECIMAL = f"aqi, {expand_template(try_cast_decimal('@') + ' AS @')}"
MEASURES_IN_RANGE = f"coalesce(aqi, 0) BETWEEN -32768 AND 32767 AND {expand_template(fits_decimal('@'), joint=' AND ')}"
IS_HISTORY = "(coalesce(start_epoch, 0) <> 0 AND coalesce(end_epoch, 0) <> 0)"
ENDPOINT = f"IF({IS_HISTORY}, 'history', 'current')"
IS_FAILED = "(status IS DISTINCT FROM 200)"
LATEST_FIRST_ORDER = "fetched_at DESC NULLS LAST, source_file DESC, pos DESC"

STAR_CTE = """star AS (
    SELECT * RENAME (name AS city), (date + to_hours(hour))::TIMESTAMPTZ AS hour_start
    FROM fact_aqi JOIN dim_city USING (id_city) JOIN dim_time USING (id_time))"""

FILES_CTE = f"""files AS MATERIALIZED (
    SELECT file_path, nullif(regexp_extract(file_path, '^raw/([^/]+)/[^/]+[.]json$', 1), '') AS city_slug,
           try_strptime(regexp_extract(file_path, '_([0-9]{{8}}T[0-9]{{6}})[.]json$', 1),
                        '%Y%m%dT%H%M%S')::TIMESTAMPTZ AS fetched_at,
           {payload("content")} AS doc
    FROM raw_files),
file_entries AS ({explode_entries("files WHERE city_slug IS NOT NULL")})"""

CALLS_CTE = f"""calls AS MATERIALIZED (
    SELECT *, IF(status = 200, {payload("body")}, NULL) AS doc FROM api_responses),
call_entries AS ({explode_entries("(SELECT * EXCLUDE (body) FROM calls)")})"""
