"""Streaming queries. Each replays a full snapshot in several micro-batches, restarting between them."""

from pyspark.sql import DataFrame, SparkSession

from airlake.schemas import DELIVERY_ORDER
from airlake.sources.dataset import Dataset
from airlake.sources.folders import new_folder_path
from airlake.sources.raw_zone import files_to_documents
from airlake.streaming.boards import DailyAqi, FeedStatus, FetchHealth, LiveHistoryMatch
from airlake.streaming.refresh import CleanUpsert, RawLanding, WarehouseRefresh
from airlake.streaming.spells import BadAirAlerts, FeedSessions
from airlake.warehouse.store import Warehouse


def _read_raw_readings(dataset: Dataset, *measures: str) -> DataFrame:
    """Read all raw readings, selecting only the key, delivery order and requested measure columns."""
    return dataset.raw_readings().select(
        "city_slug", "observed_at", *DELIVERY_ORDER, *measures
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw files into an empty warehouse and return all resulting facts."""
    dataset = Dataset(spark, data_dir)
    job_path = new_folder_path(spark, "refresh")
    warehouse = Warehouse(spark, f"{job_path}/warehouse", dataset.layout)
    return WarehouseRefresh(job_path, dataset.registry(), warehouse).replay(
        files_to_documents(dataset.raw_files())
    )


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API calls into a landing zone and return each call's sink and the SHA-256 of its stored body."""
    dataset = Dataset(spark, data_dir)
    job = RawLanding(spark, new_folder_path(spark, "raw"), dataset.layout)
    return job.replay(dataset.calls()).selectExpr(
        "call_id",
        "sink",
        "city_slug",
        "fetched_at",
        "status",
        "sha2(body, 256) AS body_sha256",
    )


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed readings into a clean table and return the latest delivery per city and second."""
    dataset = Dataset(spark, data_dir)
    job = CleanUpsert(
        spark, new_folder_path(spark, "clean"), dataset.registry(), dataset.layout
    )
    return job.replay(dataset.raw_readings())


def stream_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily AQI incrementally, correcting it when late readings arrive."""
    dataset = Dataset(spark, data_dir)
    job = DailyAqi(
        spark, new_folder_path(spark, "daily"), dataset.registry(), dataset.layout
    )
    return job.replay(_read_raw_readings(dataset, "aqi"))


def stream_city_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's latest reading and a summary of the day leading up to it."""
    dataset = Dataset(spark, data_dir)
    job = FeedStatus(spark, new_folder_path(spark, "status"), dataset.layout)
    return job.replay(_read_raw_readings(dataset, "aqi", "pm2_5"))


def stream_live_history_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live readings to the historical readings that arrive later for the same city and hour."""
    dataset = Dataset(spark, data_dir)
    job = LiveHistoryMatch(spark, new_folder_path(spark, "matches"), dataset.layout)
    return job.replay(_read_raw_readings(dataset, "aqi", "pm2_5"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider's failure rate over sliding three-hour windows."""
    return FetchHealth(spark, new_folder_path(spark, "health")).replay(
        Dataset(spark, data_dir).calls().drop("body")
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's fetches into sessions of uninterrupted collection."""
    dataset = Dataset(spark, data_dir)
    job = FeedSessions(spark, new_folder_path(spark, "sessions"), dataset.layout)
    return job.replay(_read_raw_readings(dataset))


def stream_bad_air_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's air quality alerts with the times they were raised and cleared."""
    dataset = Dataset(spark, data_dir)
    job = BadAirAlerts(
        spark, new_folder_path(spark, "alerts"), dataset.registry(), dataset.layout
    )
    return job.replay(_read_raw_readings(dataset, "aqi"))
