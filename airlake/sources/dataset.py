"""A folder of Parquet snapshots of the pipeline stages, used as input to the named queries.

Each snapshot is named `<table>.parquet` or just `<table>`, so a warehouse can also be read as a dataset.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlake import schemas
from airlake.session import configure_session
from airlake.sources.clean_csv import from_exchange
from airlake.sources.folders import Folder
from airlake.sources.tables import PARTITION_COLUMN, Layout
from airlake.warehouse.rules import DIM_CITY, DIM_TIME, FACT_AQI, TABLES, TableRules
from airlake.warehouse.star import Star
from airlake.warehouse.store import Warehouse

_STAGED_SCHEMAS = {
    DIM_CITY.name: schemas.STAGED_CITIES,
    DIM_TIME.name: schemas.STAGED_HOURS,
    FACT_AQI.name: schemas.STAGED_FACTS,
}


class Dataset:
    """Read-only access to the snapshots under `path`, using their declared schemas.

    `layout` is the session's configured layout for any tables that a query creates elsewhere.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, path)
        self.layout = Layout.of_session(spark)

    def _entry(self, table: str) -> str:
        return table if self.folder.exists(table) else f"{table}.parquet"

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder.path}/{self._entry(table)}"
        )

    def registry(self) -> DataFrame:
        """Read the monitored cities, one row per `city_slug`."""
        return self._read("city_registry", schemas.REGISTRY)

    def calls(self) -> DataFrame:
        """Read the recorded provider API calls."""
        return self._read("api_responses", schemas.CALLS)

    def raw_files(self) -> DataFrame:
        """Read the raw zone, one row per file."""
        return self._read("raw_files", schemas.RAW_FILES)

    def raw_readings(self) -> DataFrame:
        """Read the readings extracted from a raw archive, before deduplication."""
        return self._read("raw_readings", schemas.RAW_READINGS)

    def clean(self) -> DataFrame:
        """Read the clean dataset, one row per city and second."""
        return from_exchange(self._read("clean_readings", schemas.EXCHANGE))

    def csv_lines(self) -> DataFrame:
        """Read the CSV lines of previous clean exports."""
        return self._read("clean_csv_lines", schemas.CSV_LINES)

    def staged(self, rules: TableRules) -> DataFrame:
        """Read the unvalidated staging rows for a warehouse table, numbered by `row_no`."""
        return self._read(rules.staged_as, _STAGED_SCHEMAS[rules.name])

    def stored(self, rules: TableRules) -> DataFrame:
        """Read a warehouse table."""
        return (
            self.facts()
            if rules is FACT_AQI
            else self._read(rules.name, rules.schema())
        )

    def facts(self, date_range: tuple[date, date] | None = None) -> DataFrame:
        """Read the fact table. For a warehouse, the optional `date_range` is used for partition pruning."""
        if not self.folder.exists(FACT_AQI.name):
            return self._read(FACT_AQI.name, FACT_AQI.schema())
        table = Warehouse(self.spark, self.folder.path).facts
        return (table.read_dates(*date_range) if date_range else table.read()).drop(
            PARTITION_COLUMN
        )

    def star(self) -> Star:
        """Read the warehouse tables as a star schema."""
        return Star(*map(self.stored, TABLES))

    def star_between(self, start_date: date, end_date: date) -> Star:
        """Read the star schema with the time dimension filtered to a date range. Facts may extend beyond the range."""
        dim_time_df = self.stored(DIM_TIME).filter(
            F.col("date").between(str(start_date), str(end_date))
        )
        return Star(
            self.stored(DIM_CITY), dim_time_df, self.facts((start_date, end_date))
        )
