"""Streaming jobs that maintain dashboard tables: daily trends, feed status and provider health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.clock import epoch_hour, hour_start, utc_date
from airlake.operators.groups import with_group_aggregates
from airlake.operators.latest import keep_last
from airlake.schemas import DELIVERY, DELIVERY_ORDER, CITY_KEY
from airlake.sources.folders import Staging
from airlake.sources.provider import endpoint, succeeded
from airlake.sources.tables import (
    MONTHLY_LAYOUT,
    PARTITION_COLUMN,
    Layout,
    PartitionedTable,
)
from airlake.streaming.job import Registry, StreamJob, current

_HOURLY_DEDUP_ORDER = ("observed_at", *DELIVERY_ORDER)
_FEED_READING_SCHEMA = (
    f"city_slug STRING, observed_at TIMESTAMP, aqi INT, pm2_5 DOUBLE, {DELIVERY}"
)


class DailyAqi(StreamJob):
    """Aggregates streamed AQI per registered city and UTC date, using the latest reading in each hour."""

    _HOURS = f"city STRING, country STRING, hour BIGINT, observed_at TIMESTAMP, aqi INT, {DELIVERY}"
    _DAYS = "city STRING, country STRING, date DATE, n_hours INT, avg_aqi DOUBLE, max_aqi INT"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registry: Registry,
        layout: Layout = MONTHLY_LAYOUT,
    ):
        super().__init__(spark, path)
        self.registry = registry
        self.hours = PartitionedTable(
            spark, f"{path}/hours", self._HOURS, "observed_at", "city", layout
        )
        self.days = PartitionedTable(
            spark, f"{path}/days", self._DAYS, "date", "city", self.hours.layout
        )

    def absorb(self, batch_df: DataFrame) -> None:
        readings_df = batch_df.join(current(self.registry), "city_slug").withColumn(
            "hour", epoch_hour("observed_at")
        )
        partitions = self.hours.merge_latest(
            readings_df, [*CITY_KEY, "hour"], _HOURLY_DEDUP_ORDER
        )
        with Staging(self.spark) as staging:
            affected_keys_df = staging.keep(
                readings_df.select(
                    *CITY_KEY, utc_date("observed_at").alias("date")
                ).distinct()
            )
            daily_df = (
                self.hours.read(partitions)
                .withColumn("date", utc_date("observed_at"))
                .join(affected_keys_df, affected_keys_df.columns, "left_semi")
                .groupBy(affected_keys_df.columns)
                .agg(
                    F.count("*").alias("n_hours"),
                    F.avg("aqi").alias("avg_aqi"),
                    F.max("aqi").alias("max_aqi"),
                )
            )
            self.days.upsert(daily_df, affected_keys_df.columns)

    def result(self) -> DataFrame:
        return self.days.read().drop(PARTITION_COLUMN)


class FeedStatus(StreamJob):
    """Tracks each city slug's latest streamed reading and statistics for the 24 hours leading up to it.

    A slug's latest timestamp never decreases, so older readings cannot re-enter the window and are dropped.
    """

    _BOARD = "city_slug STRING, observed_at TIMESTAMP, aqi INT, pm2_5 DOUBLE, n_24h BIGINT, max_aqi_24h INT"

    def __init__(self, spark: SparkSession, path: str, layout: Layout = MONTHLY_LAYOUT):
        super().__init__(spark, path)
        self.recent = PartitionedTable(
            spark, f"{path}/recent", _FEED_READING_SCHEMA, None, "city_slug", layout
        )
        self.board = PartitionedTable(
            spark, f"{path}/board", self._BOARD, None, "city_slug", self.recent.layout
        )

    def absorb(self, batch_df: DataFrame) -> None:
        partitions = self.recent.merge(batch_df, self._last_day)
        status_df = (
            self.recent.read(partitions)
            .groupBy("city_slug")
            .agg(
                F.max("observed_at").alias("observed_at"),
                F.max_by("aqi", "observed_at").alias("aqi"),
                F.max_by("pm2_5", "observed_at").alias("pm2_5"),
                F.count("*").alias("n_24h"),
                F.max("aqi").alias("max_aqi_24h"),
            )
        )
        self.board.overwrite_partitions(status_df, partitions)

    @staticmethod
    def _last_day(readings_df: DataFrame) -> DataFrame:
        with_latest_df = with_group_aggregates(
            readings_df,
            ["city_slug"],
            {"newest": (F.max, "observed_at")},
            DELIVERY_ORDER,
        )
        recent_df = with_latest_df.filter(
            "observed_at > newest - INTERVAL 24 HOURS"
        ).drop("newest")
        return keep_last(recent_df, ["city_slug", "observed_at"], DELIVERY_ORDER)

    def result(self) -> DataFrame:
        return self.board.read().drop(PARTITION_COLUMN)


class LiveHistoryMatch(StreamJob):
    """Matches streamed live and historical readings by city and hour, however late the historical one arrives.

    A reading is live if it was fetched less than an hour after it was observed.
    """

    _SIDES = f"{_FEED_READING_SCHEMA}, hour_start TIMESTAMP, is_live BOOLEAN"
    _MATCHES = (
        "city_slug STRING, hour_start TIMESTAMP, live_observed_at TIMESTAMP, live_aqi INT, live_pm2_5 DOUBLE, "
        "history_observed_at TIMESTAMP, history_aqi INT, history_pm2_5 DOUBLE, same_aqi BOOLEAN"
    )

    def __init__(self, spark: SparkSession, path: str, layout: Layout = MONTHLY_LAYOUT):
        super().__init__(spark, path)
        self.sides = PartitionedTable(
            spark, f"{path}/sides", self._SIDES, "hour_start", "city_slug", layout
        )
        self.matches = PartitionedTable(
            spark,
            f"{path}/matches",
            self._MATCHES,
            "hour_start",
            "city_slug",
            self.sides.layout,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("fetched_at IS NOT NULL").withColumns(
            {
                "hour_start": hour_start(epoch_hour("observed_at")),
                "is_live": F.expr("fetched_at < observed_at + INTERVAL 1 HOUR"),
            }
        )

    def absorb(self, batch_df: DataFrame) -> None:
        city_hour_keys = ["city_slug", "hour_start"]
        partitions = self.sides.merge_latest(
            batch_df, [*city_hour_keys, "is_live"], _HOURLY_DEDUP_ORDER
        )
        pivot_exprs = (
            F.expr(f"max(IF({condition}, {name}, NULL)) AS {prefix}_{name}")
            for prefix, condition in (("live", "is_live"), ("history", "NOT is_live"))
            for name in ("observed_at", "aqi", "pm2_5")
        )
        with Staging(self.spark) as staging:
            affected_keys_df = staging.keep(batch_df.select(city_hour_keys).distinct())
            readings_df = self.sides.read(partitions).join(
                affected_keys_df, city_hour_keys, "left_semi"
            )
            pivoted_df = readings_df.groupBy(city_hour_keys).agg(*pivot_exprs)
            matched_df = pivoted_df.dropna(
                subset=["live_observed_at", "history_observed_at"]
            )
            self.matches.upsert(
                matched_df.withColumn("same_aqi", F.expr("live_aqi = history_aqi")),
                city_hour_keys,
            )

    def result(self) -> DataFrame:
        return self.matches.read().drop(PARTITION_COLUMN)


class FetchHealth(StreamJob):
    """Computes the provider's API call failure rate per endpoint over three-hour windows that slide hourly.

    Counts are kept in the state store. No watermark is needed because the state grows by only two rows an hour.
    """

    _KEY = ["window_start", "endpoint"]
    _WINDOWS = (
        "window_start TIMESTAMP, endpoint STRING, n_calls BIGINT, n_failed BIGINT, n_throttled BIGINT, "
        "n_no_answer BIGINT, failure_rate DOUBLE"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.windows = PartitionedTable(
            spark, f"{path}/windows", self._WINDOWS, "window_start", "endpoint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        counts_df = stream_df.groupBy(
            F.window("fetched_at", "3 hours", "1 hour"), endpoint()
        ).agg(
            F.count("*").alias("n_calls"),
            F.count_if(~succeeded()).alias("n_failed"),
            F.count_if(F.col("status") == 429).alias("n_throttled"),
            F.count_if(F.col("status").isNull()).alias("n_no_answer"),
        )
        return counts_df.selectExpr(
            "*", "window.start AS window_start", "n_failed / n_calls AS failure_rate"
        )

    def absorb(self, batch_df: DataFrame) -> None:
        # Stage the stateful batch, as it must be evaluated only once. Counts only grow, so the highest is the latest.
        with Staging(self.spark) as staging:
            self.windows.merge_latest(staging.keep(batch_df), self._KEY, ["n_calls"])

    def result(self) -> DataFrame:
        return self.windows.read().drop(PARTITION_COLUMN)
