"""Column names and explicit schemas for data upstream of the warehouse. Schemas are never inferred."""

# The provider's component names. All concentrations are in micrograms per cubic metre.
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
MEASURES = ("aqi", *POLLUTANTS)

# The provider's AQI ranges from 1 (good) to 5 (very bad).
AQI_LEVELS = (1, 2, 3, 4, 5)
GOOD_LEVELS = (1, 2)
BAD_LEVELS = (4, 5)

# City names are not unique across countries, so the key needs both columns.
CITY_KEY = ("city", "country")

# Sort order for deduplicating deliveries of the same reading: the last is kept, and nulls sort first.
DELIVERY_ORDER = ("fetched_at", "source_file", "pos")
DELIVERY = "fetched_at TIMESTAMP, source_file STRING, pos BIGINT"

_MEASURES = "aqi INT, " + ", ".join(f"{name} DOUBLE" for name in POLLUTANTS)
_COORDINATES = "latitude DOUBLE, longitude DOUBLE"

REGISTRY = f"city_slug STRING, city STRING, country STRING, {_COORDINATES}"
CALLS = (
    "call_id BIGINT, city_slug STRING, start_epoch BIGINT, end_epoch BIGINT, fetched_at TIMESTAMP, "
    "status INT, body STRING, error STRING"
)
PAYLOAD = (
    "STRUCT<coord: STRUCT<lon: DOUBLE, lat: DOUBLE>, "
    "list: ARRAY<STRUCT<main: STRUCT<aqi: INT>, components: MAP<STRING, DOUBLE>, dt: BIGINT>>>"
)
RAW_FILES = "file_path STRING, content STRING"
RAW_READINGS = f"city_slug STRING, observed_at TIMESTAMP, {_MEASURES}, {DELIVERY}"

CLEAN = (
    f"city STRING, country STRING, {_COORDINATES}, observed_at TIMESTAMP, {_MEASURES}"
)
CLEAN_COLUMNS = (*CITY_KEY, "latitude", "longitude", "observed_at", *MEASURES)
CLEAN_KEY = (*CITY_KEY, "observed_at")

# The exchange format for clean data uses French names for three columns.
EXCHANGE_COLUMN_MAP = {"city": "ville", "country": "pays", "observed_at": "date_heure"}
EXCHANGE = (
    f"ville STRING, pays STRING, {_COORDINATES}, date_heure TIMESTAMP, {_MEASURES}"
)
CSV_LINES = "line_no BIGINT, line_text STRING"

STAGED_CITIES = f"row_no BIGINT, name STRING, country STRING, {_COORDINATES}"
STAGED_HOURS = "row_no BIGINT, date DATE, hour INT, day_of_week STRING, is_weekend BOOLEAN, month INT, year INT"
STAGED_FACTS = f"row_no BIGINT, id_time BIGINT, id_city BIGINT, {_MEASURES}"
