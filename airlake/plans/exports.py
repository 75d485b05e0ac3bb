"""Derived tables for downstream use: the raw archive, the denormalized export and the daily summary."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.clock import hour_start
from airlake.functions.numbers import null_if_negative
from airlake.functions.paths import extract_fetch_time
from airlake.schemas import MEASURES, CITY_KEY, RAW_FILES
from airlake.sources.folders import Staging
from airlake.sources.tables import (
    MONTHLY_LAYOUT,
    PARTITION_COLUMN,
    Layout,
    PartitionedTable,
)
from airlake.warehouse.rules import DIM_TIME
from airlake.warehouse.star import Star


def archive_raw_files(raw_files: DataFrame, path: str) -> DataFrame:
    """Compact raw files into Parquet partitioned by fetch month, and return the archive with `fetch_month`.

    File contents are preserved byte for byte, even if malformed. Paths already in the archive are skipped.
    """
    archive = PartitionedTable(
        raw_files.sparkSession, path, RAW_FILES, time=None, city="file_path"
    )
    fetch_month = F.coalesce(
        F.date_format(extract_fetch_time("file_path"), "yyyy-MM"), F.lit("unknown")
    )
    archive.append_unseen(
        raw_files.withColumn(PARTITION_COLUMN, fetch_month), ["file_path"]
    )
    return archive.read().withColumnRenamed(PARTITION_COLUMN, "fetch_month")


def export_denormalized(star: Star, path: str) -> DataFrame:
    """Overwrite the month-partitioned export with all facts joined to their dimensions, and read it back."""
    denormalized = star.flat().select(
        "id_fact",
        *CITY_KEY,
        "latitude",
        "longitude",
        *(field.name for field in DIM_TIME.fields),
        hour_start(F.col("epoch_hour")).alias("hour_start"),
        *MEASURES,
    )
    export_table = PartitionedTable(
        denormalized.sparkSession, path, denormalized.schema, "hour_start", "city"
    )
    export_table.overwrite(denormalized)
    return export_table.read().drop(PARTITION_COLUMN)


class DailySummary(PartitionedTable):
    """Aggregate table with one row per city and date, so dashboards can avoid scanning hourly facts."""

    _KEY = ["id_city", "date"]
    _SCHEMA = (
        "id_city BIGINT, date DATE, n_facts BIGINT, avg_aqi DOUBLE, max_aqi INT, peak_hour INT, "
        "avg_pm2_5 DOUBLE, avg_pm10 DOUBLE, avg_no2 DOUBLE"
    )

    def __init__(self, spark: SparkSession, path: str, layout: Layout = MONTHLY_LAYOUT):
        super().__init__(spark, path, self._SCHEMA, "date", "id_city", layout)

    def rebuild(self, timed_facts: DataFrame) -> None:
        """Overwrite the table with the daily aggregates of `timed_facts`."""
        self.overwrite(self._summarise(timed_facts))

    def refresh(
        self, read_star_between: Callable[[date, date], Star], loaded: DataFrame
    ) -> None:
        """Recompute and upsert only the (city, date) aggregates affected by the `loaded` facts.

        `read_star_between` must return at least the facts in the given date range; `Warehouse.star` does so without
        a full scan. Each affected day is recomputed from all its facts, so updated facts and reruns are safe.
        """
        with Staging(self.spark) as staging:
            loaded_keys = loaded.select(self._KEY).distinct()
            affected_keys, date_range = staging.keep_with(
                loaded_keys, first=F.min("date"), last=F.max("date")
            )
            if date_range["first"]:
                facts = read_star_between(
                    date_range["first"], date_range["last"]
                ).timed_facts()
                self.upsert(
                    self._summarise(facts.join(affected_keys, self._KEY, "left_semi")),
                    self._KEY,
                )

    def _summarise(self, timed_facts: DataFrame) -> DataFrame:
        return timed_facts.groupBy(self._KEY).agg(
            F.count("*").alias("n_facts"),
            F.avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
            F.expr("max_by(hour, aqi * 24 - hour) AS peak_hour"),
            *(
                F.avg(null_if_negative(name).cast("double")).alias(f"avg_{name}")
                for name in ("pm2_5", "pm10", "no2")
            ),
        )
