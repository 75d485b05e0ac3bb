"""The exchange format for clean data: sorted UTF-8 CSV with a header, and nulls as empty fields."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions.evaluation import evaluate_once
from airlake.functions.numbers import nan_as_null
from airlake.schemas import CLEAN_COLUMNS, EXCHANGE, EXCHANGE_COLUMN_MAP, POLLUTANTS
from airlake.session import configure_session
from airlake.sources.folders import MARKED, Folder

# The columns and timestamp format (e.g. 2024-03-05 07:00:41+00:00) required by the exchange format.
COLUMNS = tuple(EXCHANGE_COLUMN_MAP.get(name, name) for name in CLEAN_COLUMNS)
HEADER = ",".join(COLUMNS)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"

LEADING_COLUMNS = COLUMNS[: -len(POLLUTANTS)]
# Spark's CSV reader is limited to 20,480 columns.
MAX_COMPONENTS = 20_480 - len(LEADING_COLUMNS)

DECIMAL_COLUMNS = ("latitude", "longitude", *POLLUTANTS)

_SORT_COLUMNS = ("ville", "date_heure", "pays")
# Quoted fields may span lines, so each file is read by a single task. This caps a file at about 100 MB.
_RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
    "timeZone": "UTC",
}


def _maybe_quoted(pattern: str) -> str:
    return f'(?:{pattern}|"{pattern}")'


_TEXT_PATTERN = r'(?:[^,"][^,]*+|"(?:[^"]++|"")++")'
_NUMBER_PATTERN = r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\+00:00"
_LINE_PATTERN = (
    rf"\A{_TEXT_PATTERN},{_TEXT_PATTERN}(?:,{_maybe_quoted(_NUMBER_PATTERN)}){{2}},{_maybe_quoted(_TIMESTAMP_PATTERN)}"
    rf"(?:,{_maybe_quoted(_NUMBER_PATTERN + '?')}){{9}}\z"
)


def to_exchange(clean_df: DataFrame) -> DataFrame:
    """Rename airlake columns to their exchange format names."""
    return clean_df.withColumnsRenamed(EXCHANGE_COLUMN_MAP)


def from_exchange(df: DataFrame) -> DataFrame:
    """Rename exchange format columns to their airlake names."""
    return df.withColumnsRenamed(
        {external: internal for internal, external in EXCHANGE_COLUMN_MAP.items()}
    )


def write_export(clean_df: DataFrame, path: str) -> None:
    """Overwrite the export at `path`. Read in file name order, its rows are sorted by city, time and country.

    The output is range-partitioned on the full sort key, so a large city is spread across many files.
    """
    _write_csv(
        to_exchange(clean_df)
        .select(*COLUMNS)
        .withColumns(nan_as_null(DECIMAL_COLUMNS))
        .orderBy(*_SORT_COLUMNS),
        path,
    )


def write_export_with_components(
    clean_df: DataFrame, component_names: list[str], path: str
) -> None:
    """Like `write_export`, but expand the `components` array into columns named by `component_names`."""
    sorted_df = to_exchange(clean_df).orderBy(*_SORT_COLUMNS)
    conf = clean_df.sparkSession.conf
    wide_df = sorted_df.selectExpr(
        *LEADING_COLUMNS, *(f"components[{i}]" for i in range(len(component_names)))
    )
    # Without case sensitivity, Spark rejects columns whose names differ only in case as duplicates.
    previous_case_sensitive = conf.get("spark.sql.caseSensitive")
    conf.set("spark.sql.caseSensitive", "true")
    try:
        _write_csv(wide_df.toDF(*LEADING_COLUMNS, *component_names), path)
    finally:
        conf.set("spark.sql.caseSensitive", previous_case_sensitive)


def read_components(spark: SparkSession, path: str) -> DataFrame:
    """Read any export and unpivot it to one row per non-null component value, with the column name as `component`."""
    header_df = (
        configure_session(spark).read.options(**_CSV_OPTIONS).csv(path, multiLine=True)
    )
    component_names = [name or "" for name in header_df.first()[len(LEADING_COLUMNS) :]]
    fields = [f"component_{i}" for i in range(len(component_names))]
    leading_ddl = EXCHANGE.split(", ")[: len(LEADING_COLUMNS)]
    wide_df = _read(
        spark, path, ", ".join([*leading_ddl, *(f"{field} DOUBLE" for field in fields)])
    )
    exploded_df = wide_df.select(
        "*",
        F.posexplode(F.array(*fields).cast("array<double>")).alias("place", "value"),
    )
    component = (
        F.lit(component_names).cast("array<string>")[F.col("place")].alias("component")
    )
    return exploded_df.filter("value IS NOT NULL").select(
        "ville", "pays", "date_heure", component, "value"
    )


def _write_csv(sorted_df: DataFrame, path: str) -> None:
    Folder(sorted_df.sparkSession, path).require_replaceable()
    writer = sorted_df.write.options(
        **_CSV_OPTIONS, **MARKED, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.csv(path, "overwrite", header=True)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by `write_export`. Fails on malformed records; use `parse_lines` to handle them."""
    return from_exchange(_read(spark, path, EXCHANGE))


def read_export_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with a 1-based `row_no` across its files, leaving `date_heure` as an unparsed string."""
    records_df = _read(spark, path, EXCHANGE.replace("TIMESTAMP", "STRING"))
    records_df = records_df.withColumn("file", F.col("_metadata.file_name"))
    row_offset = F.sum("count").over(Window.orderBy("file")) - F.col("count")
    offsets_df = (
        records_df.groupBy("file").count().select("file", row_offset.alias("before"))
    )
    file_row_no = F.row_number().over(Window.partitionBy("file").orderBy("read_no"))
    numbered_df = records_df.withColumn(
        "read_no", F.monotonically_increasing_id()
    ).join(offsets_df, "file")
    return numbered_df.select((F.col("before") + file_row_no).alias("row_no"), *COLUMNS)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = configure_session(spark).read.options(**_CSV_OPTIONS)
    records_df = reader.csv(path, schema, header=True, multiLine=True, mode="FAILFAST")
    # City and country are never null, so an empty field represents an empty string.
    return records_df.fillna("", ["ville", "pays"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw `line_text`, with a `line_no` that sorts by file name and position in the file."""
    lines_df = spark.read.text(path)
    line_no = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_no"),
    )
    return lines_df.select(line_no.alias("line_no"), F.col("value").alias("line_text"))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line and set its `verdict`: 'blank', 'header', 'ok' (with 14 fields) or 'malformed' (with its text).

    Spark's CSV reader accepts missing fields and literals such as `NaN` or `1d`, so each line is validated
    against a regex first. The `DECIMAL_COLUMNS` remain strings so that a load can round the exact source values.
    """
    text = F.col("line_text")
    schema = ", ".join(f"{name} STRING" for name in COLUMNS)
    fields = F.from_csv(F.when(text.rlike(_LINE_PATTERN), text), schema, _CSV_OPTIONS)
    typed_fields = (
        F.col("fields")
        .withField(
            "date_heure", F.try_to_timestamp("fields.date_heure", F.lit(TIME_FORMAT))
        )
        .withField("aqi", F.expr("try_cast(CAST(fields.aqi AS DOUBLE) AS INT)"))
    )
    is_valid = F.expr(
        "typed.date_heure IS NOT NULL AND typed.aqi <=> CAST(fields.aqi AS DOUBLE)"
    )
    status = (
        F.when(text == "", "blank")
        .when(text == HEADER, "header")
        .when(is_valid, "ok")
        .otherwise("malformed")
    )
    return (
        lines_df.withColumn("fields", evaluate_once(fields))
        .withColumn("typed", evaluate_once(typed_fields))
        .select(
            "line_no",
            status.alias("verdict"),
            F.when(status == "malformed", text).alias("line_text"),
            F.inline_outer(F.when(is_valid, F.array("typed"))),
        )
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines as quarantine records."""
    record = F.to_json(F.struct("line_no", "line_text")).alias("record")
    return parsed_df.filter("verdict = 'malformed'").select(
        F.col("verdict").alias("reason"), record
    )
