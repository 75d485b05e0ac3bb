"""Entry points that run the time-series analyses against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from airlake.series import coverage, events, exposure, trends
from airlake.sources.dataset import Dataset


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each city's hourly series."""
    return coverage.find_coverage_gaps(Dataset(spark, data_dir).star())


def network_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which most monitored cities had no data at the same time."""
    return coverage.network_outages(Dataset(spark, data_dir).star())


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's data coverage for every month it was monitored."""
    return coverage.compute_monthly_coverage(Dataset(spark, data_dir).star())


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest fact, freshness state (fresh, stale or no data) and registration status."""
    dataset = Dataset(spark, data_dir)
    return coverage.compute_freshness(dataset.star(), dataset.registry())


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's PM2.5 hourly, interpolating short gaps and flagging long ones as missing."""
    return coverage.resample_hourly(Dataset(spark, data_dir).star())


def rolling_pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 24-hour PM2.5 and PM10 means and 8-hour ozone mean at every fact."""
    return exposure.compute_rolling_means(Dataset(spark, data_dir).star())


def guideline_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per year on which each city exceeded the WHO air quality guidelines."""
    return exposure.count_exceedance_days(Dataset(spark, data_dir).star())


def smoothed_pm_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's exponentially weighted moving average of PM2.5, with a six-hour half-life."""
    return exposure.compute_pollutant_ewma(Dataset(spark, data_dir).star())


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's runs of consecutive high-AQI hours, with their duration and peak."""
    return events.find_pollution_episodes(Dataset(spark, data_dir).star())


def frozen_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive hours in which the provider reported identical values for a city."""
    return events.find_flatline_runs(Dataset(spark, data_dir).star())


def pm_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 values above three times the median of the surrounding hours."""
    return events.detect_spikes(Dataset(spark, data_dir).star())


def aqi_trend_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope and strength of the linear trend in each city's daily AQI."""
    return trends.compute_trend_strength(Dataset(spark, data_dir).star())


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each city's daily AQI into stable segments whose boundaries mark change points."""
    return trends.segment_daily_aqi(Dataset(spark, data_dir).star())
