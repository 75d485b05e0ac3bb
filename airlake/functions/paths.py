"""Build and parse raw-zone paths of the form `raw/<slug>/<slug>_<UTC fetch time>.json`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the fetch timestamp in file names.
FILE_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss"

_FOLDER_PATTERN = r"\Araw/([^/]+)/[^/]+\.json\z"
_TIMESTAMP_PATTERN = r"_(?!0000)(\d{8}T\d{6})\.json\z"


def slugify(city_col: str) -> Column:
    """Convert a city name to its folder name by lowercasing it and replacing spaces with `_`."""
    return F.translate(F.lower(city_col), " ", "_")


def raw_file_path(slug_col: str, fetched_at_col: str) -> Column:
    """Build the raw-zone path that identifies an API response payload."""
    return F.format_string(
        "raw/%s/%s_%s.json",
        slug_col,
        slug_col,
        F.date_format(fetched_at_col, FILE_TIMESTAMP_FORMAT),
    )


def extract_folder(path_col: str) -> Column:
    """Extract the folder from a path matching exactly `raw/<folder>/<name>.json`; return null for any other path."""
    return _regexp_extract_or_null(path_col, _FOLDER_PATTERN)


def extract_fetch_time(path_col: str) -> Column:
    """Parse the fetch timestamp at the end of a file name; return null if it is missing or invalid."""
    return F.try_to_timestamp(
        F.concat(_regexp_extract_or_null(path_col, _TIMESTAMP_PATTERN), F.lit("Z")),
        F.lit(FILE_TIMESTAMP_FORMAT + "X"),
    )


def _regexp_extract_or_null(col_name: str, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(col_name, F.lit(pattern), 1), 0)
