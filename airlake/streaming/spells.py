"""Incremental sessionization of feeds into collection sessions and alerts, which late data can shift, merge or split.

Each batch recomputes interval *segments* for only the feeds and partitions it affects. Most segments are complete
intervals; only those on a partition boundary, at most two per slug, may continue in another partition. Only these
boundary segments are merged, from days to months and from months to the whole feed. As a result, no batch rescans
a feed's full history and no single task has to hold it.
"""

import re
from abc import abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions.clock import MICROS_PER_SECOND, utc_date
from airlake.operators.timeline import merge_intervals
from airlake.schemas import BAD_LEVELS, DELIVERY, DELIVERY_ORDER, GOOD_LEVELS
from airlake.sources.folders import Staging
from airlake.sources.tables import (
    PARTITION_DAY_PATTERN,
    MONTHLY_LAYOUT,
    PARTITION_COLUMN,
    Layout,
    PartitionedTable,
    Table,
)
from airlake.streaming.job import Registry, StreamJob, current


class _SessionizationJob(StreamJob):
    """Stores deduplicated `events`, their segments at each of the `levels`, and the final boundary merge in `stitched`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        event_schema: str,
        time: str,
        spell: str,
    ):
        super().__init__(spark, path)
        self.events = PartitionedTable(
            spark, f"{path}/events", event_schema, time, "city_slug", layout
        )
        segment_schema = f"{spell}, on_edge BOOLEAN"
        self.levels = [
            PartitionedTable(
                spark,
                f"{path}/{level.period}_pieces",
                segment_schema,
                None,
                "city_slug",
                level,
                ["on_edge"],
            )
            for level in dict.fromkeys(
                [self.events.layout, Layout("month", self.events.layout.buckets)]
            )
        ]
        self.stitched = Table(spark, f"{path}/stitched", spell)
        self._event_key = ["city_slug", time]

    @abstractmethod
    def _cut(self, events: DataFrame) -> DataFrame:
        """Aggregate events into segments within each partition, grouping at most one day of events at a time."""

    @abstractmethod
    def _stitch(self, segments: DataFrame, layout: Layout) -> DataFrame:
        """Merge adjacent segments per slug and partition, and flag boundary segments with `on_edge`."""

    def _update(self, events: DataFrame, order_by: tuple[str, ...] = ()) -> None:
        partitions = self.events.merge_latest(events, self._event_key, order_by)
        if not partitions:
            return
        finest, monthly = self.levels[0], self.levels[-1]
        with Staging(self.spark) as staging:
            affected_keys = staging.keep(
                self.events.locate(events)
                .select("city_slug", PARTITION_COLUMN)
                .distinct()
            )
            segments = self._cut(
                self.events.read(partitions).join(
                    affected_keys, affected_keys.columns, "left_semi"
                )
            )
            unaffected = finest.read(partitions).join(
                affected_keys, affected_keys.columns, "left_anti"
            )
            finest.replace(
                self._stitch(segments, finest.layout)
                .to(finest.schema)
                .unionByName(unaffected),
                partitions,
            )
        if monthly is not finest:
            months = sorted(
                {re.sub(PARTITION_DAY_PATTERN, "", name) for name in partitions}
            )
            month = F.regexp_replace(PARTITION_COLUMN, PARTITION_DAY_PATTERN, "")
            boundary_segments = (
                finest.read()
                .filter(F.col("on_edge") & month.isin(months))
                .withColumn(PARTITION_COLUMN, month)
            )
            monthly.replace(self._stitch(boundary_segments, monthly.layout), months)
        boundary_segments = (
            monthly.read().filter("on_edge").withColumn(PARTITION_COLUMN, F.lit("all"))
        )
        self.stitched.overwrite(self._stitch(boundary_segments, monthly.layout))

    def _spells(self) -> DataFrame:
        complete_intervals = (
            level.read().filter("NOT on_edge").drop("on_edge", PARTITION_COLUMN)
            for level in self.levels
        )
        return reduce(DataFrame.unionByName, complete_intervals, self.stitched.read())


class FeedSessions(_SessionizationJob):
    """Sessionizes a stream of readings by slug and fetch time. A gap over `max_gap_minutes` starts a new session."""

    _FETCH = "city_slug STRING, fetched_at TIMESTAMP"
    _SESSION = "city_slug STRING, first BIGINT, last BIGINT, n_rows BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = MONTHLY_LAYOUT,
        max_gap_minutes: int = 90,
    ):
        super().__init__(spark, path, layout, self._FETCH, "fetched_at", self._SESSION)
        self._max_gap = max_gap_minutes * 60 * MICROS_PER_SECOND

    def absorb(self, batch: DataFrame) -> None:
        self._update(batch.filter("fetched_at IS NOT NULL"))

    def _cut(self, events: DataFrame) -> DataFrame:
        fetches = events.withColumns(
            {"date": utc_date("fetched_at"), "n_rows": F.lit(1)}
            | dict.fromkeys(("first", "last"), F.unix_micros("fetched_at"))
        )
        return merge_intervals(
            fetches, ["city_slug", PARTITION_COLUMN, "date"], self._max_gap
        )

    def _stitch(self, segments: DataFrame, layout: Layout) -> DataFrame:
        padded_bounds = (F.col("first") - self._max_gap, F.col("last") + self._max_gap)
        start_partition, end_partition = (
            layout.partition(F.timestamp_micros(bound), "city_slug")
            for bound in padded_bounds
        )
        return merge_intervals(
            segments, ["city_slug", PARTITION_COLUMN], self._max_gap
        ).withColumn("on_edge", start_partition != end_partition)

    def result(self) -> DataFrame:
        return self._spells().selectExpr(
            "city_slug",
            "timestamp_micros(first) AS first_fetch",
            "timestamp_micros(last) AS last_fetch",
            "n_rows AS n_fetches",
        )


class BadAirAlerts(_SessionizationJob):
    """Derives air quality alerts for each registered slug from a stream of readings.

    A bad AQI raises an alert and only a good AQI clears it, so intermediate values cause no flapping. An interval
    consists of zero or more bad readings and the good reading, if any, that ends them. Each good or bad reading
    starts as its own interval, and adjacent intervals are then merged.
    """

    _READING = f"city_slug STRING, observed_at TIMESTAMP, aqi INT, {DELIVERY}"
    _STRETCH = "city_slug STRING, raised_at TIMESTAMP, cleared_at TIMESTAMP, n_bad BIGINT, max_aqi INT"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registry: Registry,
        layout: Layout = MONTHLY_LAYOUT,
    ):
        super().__init__(
            spark, path, layout, self._READING, "observed_at", self._STRETCH
        )
        self.registry = registry

    def absorb(self, batch: DataFrame) -> None:
        self._update(
            batch.join(current(self.registry), "city_slug", "left_semi"), DELIVERY_ORDER
        )

    def _cut(self, events: DataFrame) -> DataFrame:
        is_bad = F.col("aqi").isin(*BAD_LEVELS)
        readings = events.filter(
            F.col("aqi").isin(*GOOD_LEVELS, *BAD_LEVELS)
        ).withColumns(
            {
                "date": utc_date("observed_at"),
                "raised_at": F.when(is_bad, F.col("observed_at")),
                "cleared_at": F.when(~is_bad, F.col("observed_at")),
                "n_bad": is_bad.cast("bigint"),
                "max_aqi": F.when(is_bad, F.col("aqi")),
            }
        )
        return self._fold(readings, [PARTITION_COLUMN, "date"])

    def _stitch(self, segments: DataFrame, layout: Layout) -> DataFrame:
        return self._fold(segments, [PARTITION_COLUMN])

    @staticmethod
    def _fold(intervals: DataFrame, group_cols: list[str]) -> DataFrame:
        """Merge intervals that are cleared by the same good reading, per slug and `group_cols`.

        An interval without bad readings is kept only if it is first in its group, as it may clear an earlier alert.
        """
        desc_window = Window.partitionBy("city_slug", *group_cols).orderBy(
            F.coalesce("raised_at", "cleared_at").desc()
        )
        with_end_time = intervals.select(
            "*",
            F.min("cleared_at").over(desc_window).alias("ends_at"),
            F.lead("n_bad").over(desc_window).isNull().alias("comes_first"),
        )
        merged = with_end_time.groupBy(
            "city_slug", *group_cols, F.col("ends_at").alias("cleared_at")
        ).agg(
            F.min("raised_at").alias("raised_at"),
            F.sum("n_bad").alias("n_bad"),
            F.max("max_aqi").alias("max_aqi"),
            F.expr("bool_or(comes_first OR ends_at IS NULL) AS on_edge"),
        )
        return merged.filter("n_bad > 0 OR on_edge")

    def result(self) -> DataFrame:
        return self._spells().filter("n_bad > 0")
