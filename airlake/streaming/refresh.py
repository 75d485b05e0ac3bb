"""Streaming pipeline stages: API calls to the raw zone, readings to the clean table, raw files to the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.plans.clean import CleanTable, extract_readings, flatten_and_classify
from airlake.plans.load import load_clean
from airlake.schemas import MEASURES, CITY_KEY
from airlake.session import run_concurrently
from airlake.sources.folders import Staging
from airlake.sources.raw_zone import LandingZone, classify_calls
from airlake.sources.tables import MONTHLY_LAYOUT, PARTITION_COLUMN, Batch, Layout
from airlake.streaming.job import Registry, StreamJob, current
from airlake.warehouse.store import Warehouse


class RawLanding(StreamJob):
    """Writes a stream of provider API calls to a `LandingZone` with exactly-once semantics."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout = MONTHLY_LAYOUT):
        super().__init__(spark, path)
        self.zone = LandingZone(spark, path, layout)

    def absorb(self, batch: DataFrame) -> None:
        with Staging(self.spark) as staging:
            self.zone.land(staging.keep(classify_calls(batch)))

    def result(self) -> DataFrame:
        """Return every stored call with its `sink`: 'raw' or 'failures'."""
        payloads = self.zone.payloads.read().selectExpr("*", "'raw' AS sink")
        return payloads.union(
            self.zone.failures.read().selectExpr("*", "'failures' AS sink")
        ).drop(PARTITION_COLUMN)


class CleanUpsert(StreamJob):
    """Upserts a stream of flattened readings into a `CleanTable`, dropping those with unregistered slugs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registry: Registry,
        layout: Layout = MONTHLY_LAYOUT,
    ):
        super().__init__(spark, path)
        self.registry = registry
        self.clean = CleanTable(spark, f"{path}/clean", layout)

    def absorb(self, batch: DataFrame) -> None:
        self.clean.absorb(batch.join(current(self.registry), "city_slug"))

    def result(self) -> DataFrame:
        return self.clean.read().drop(PARTITION_COLUMN, "call_id")


class WarehouseRefresh(StreamJob):
    """Incrementally refreshes a clean table and a warehouse from a stream of raw documents.

    The facts match a full rebuild and load regardless of batch boundaries or order. So if a correction
    invalidates the last valid reading of an hour, that hour's fact is deleted.
    """

    def __init__(self, path: str, registry: Registry, warehouse: Warehouse):
        super().__init__(warehouse.spark, path)
        self.registry = registry
        self.warehouse = warehouse
        self.clean = CleanTable(self.spark, f"{path}/clean", warehouse.facts.layout)

    def absorb(self, batch: DataFrame) -> None:
        with Staging(self.spark) as staging:
            is_reading = F.col("state") == "ok"
            classified, metrics = staging.keep_with(
                self.clean.locate(flatten_and_classify(batch, current(self.registry))),
                n_rows=F.count_if(is_reading),
                partitions=F.collect_set(F.when(is_reading, F.col(PARTITION_COLUMN))),
            )
            readings = Batch(extract_readings(classified, PARTITION_COLUMN), **metrics)
            partitions, _ = run_concurrently(
                self.spark,
                lambda: self.clean.absorb(readings),
                lambda: self.warehouse.quarantine.add("raw", classified),
            )
            if partitions:
                load_clean(
                    self.clean.hours_touched_by(readings), self.warehouse, withdraw=True
                )

    def result(self) -> DataFrame:
        return self.warehouse.star().flat().select(*CITY_KEY, "date", "hour", *MEASURES)
