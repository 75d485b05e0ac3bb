"""Entry points that run the spatial analyses on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from airlake.sources.dataset import Dataset
from airlake.spatial import neighbours, regions


def neighbour_city_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly PM2.5 readings between cities within 30 km of each other."""
    return neighbours.correlate_neighbours(Dataset(spark, data_dir).star())


def stray_file_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest registered city as the likely match for each file in an unregistered folder."""
    dataset = Dataset(spark, data_dir)
    return neighbours.match_unregistered_files(dataset.raw_files(), dataset.registry())


def airshed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively neighbouring cities into airsheds and compute each airshed's mean AQI."""
    return regions.group_airsheds(Dataset(spark, data_dir).star())


def regional_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pollution episode, merged across neighbouring cities and consecutive days."""
    return regions.find_regional_episodes(Dataset(spark, data_dir).star())
