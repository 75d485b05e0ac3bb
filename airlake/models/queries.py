"""Entry points that fit each model to a directory of snapshots."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airlake.models import apportionment, clusters, covariance, effects, prediction
from airlake.sources.dataset import Dataset
from airlake.sources.folders import new_folder_path
from airlake.sources.tables import store

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2024, 3, 1)


def aqi_level_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the AQI predicted from the eight concentrations alongside the recorded AQI."""
    return prediction.classify_aqi(Dataset(spark, data_dir).star(), cutoff)


def pm25_next_day_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each city's PM2.5 24 hours ahead, using the data available at each hour."""
    return prediction.forecast_pm25(Dataset(spark, data_dir).star(), cutoff)


def pm10_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate missing and held-out PM10 values. Error metrics are logged and stored alongside the estimates."""
    star = Dataset(spark, data_dir).star()
    output_dir = new_folder_path(spark, "imputation")
    estimates_df = store(
        prediction.impute_pm10(star, cutoff), f"{output_dir}/estimates"
    )
    metrics_df = store(
        prediction.evaluate_imputation(star, cutoff, estimates_df),
        f"{output_dir}/quality",
    )
    log.info("pm10 imputation in %s: %s", output_dir, metrics_df.first().asDict())
    return estimates_df


def aqi_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each of four pollutants on AQI, per city."""
    return covariance.fit_aqi_regressions(Dataset(spark, data_dir).facts())


def pollutant_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the pollutants."""
    return covariance.compute_principal_components(Dataset(spark, data_dir).facts())


def unusual_pollutant_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose pollutant values are multivariate outliers for their city."""
    return covariance.find_mahalanobis_outliers(Dataset(spark, data_dir).facts())


def city_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by their mean pollutant concentrations."""
    return clusters.cluster_cities(Dataset(spark, data_dir).facts())


def coverage_adjusted_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean AQI, adjusted for the days on which it was monitored."""
    return effects.compute_day_adjusted_aqi(Dataset(spark, data_dir).star())


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the contribution of each of four learned sources to the hourly pollutant concentrations."""
    star = Dataset(spark, data_dir).star()
    return apportionment.apportion(star, apportionment.learn_sources(star.facts))
