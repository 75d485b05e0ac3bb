"""Entry points that run the reports against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from airlake.reports import cities, rankings
from airlake.sources.dataset import Dataset


def city_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly fact count and date range."""
    return cities.overview(Dataset(spark, data_dir).star())


def avg_aqi_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean air quality index (AQI) per city name, worst first."""
    return cities.mean_aqi_by_city(Dataset(spark, data_dir).star())


def daily_aqi_trend(
    spark: SparkSession, data_dir: str, city: str = "Vessary Quay"
) -> DataFrame:
    """Return the daily mean AQI for the given city name."""
    return cities.daily_index(Dataset(spark, data_dir).star(), city)


def pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean PM2.5, PM10 and NO2 concentrations per city name."""
    return cities.mean_concentrations_by_city(Dataset(spark, data_dir).star())


def raw_to_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean AQI, using raw readings deduplicated by city and hour."""
    dataset = Dataset(spark, data_dir)
    return rankings.rank_cities_from_readings(
        dataset.raw_readings(), dataset.registry()
    )


def monthly_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean AQI within each month and include the previous month's rank."""
    return rankings.rank_cities_by_month(Dataset(spark, data_dir).star())


def worst_days_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five days by mean PM2.5."""
    return rankings.find_worst_days(Dataset(spark, data_dir).star())
