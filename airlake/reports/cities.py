"""Core city reports: data volume and air quality comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.numbers import rounded_mean
from airlake.schemas import CITY_KEY
from airlake.warehouse.star import Star


def overview(star: Star) -> DataFrame:
    """Return each city's fact count and date range, ordered by count descending."""
    city_stats_df = (
        star.timed_facts()
        .groupBy("id_city")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    report_df = star.named(city_stats_df).select(
        *CITY_KEY, "n_readings", "first_date", "last_date"
    )
    return report_df.orderBy(F.desc("n_readings"), *CITY_KEY)


def mean_aqi_by_city(star: Star) -> DataFrame:
    """Return the mean AQI per city name, in descending order with nulls first."""
    return _means_by_city_name(star, {"avg_aqi": "aqi"}).orderBy(
        F.desc_nulls_first("avg_aqi"), "city"
    )


def mean_concentrations_by_city(
    star: Star, pollutants: Sequence[str] = ("pm2_5", "pm10", "no2")
) -> DataFrame:
    """Return the mean of each pollutant per city name, without filtering the stored values."""
    return _means_by_city_name(star, {name: name for name in pollutants})


def daily_index(star: Star, city: str) -> DataFrame:
    """Return the unrounded daily mean AQI across all cities with the given name, ordered by date."""
    cities_df = star.cities.filter(F.col("name") == city)
    facts_df = Star(
        cities_df, star.hours, star.facts.join(cities_df, "id_city", "left_semi")
    ).timed_facts()
    return facts_df.groupBy("date").agg(F.avg("aqi").alias("avg_aqi")).orderBy("date")


def _means_by_city_name(star: Star, measures: Mapping[str, str]) -> DataFrame:
    """Compute exact means to 2 decimal places, combining the sums and counts of cities that share a name."""
    totals_df = star.facts.groupBy("id_city").agg(
        *(F.sum(measure).alias(f"sum_{measure}") for measure in measures.values()),
        *(F.count(measure).alias(f"n_{measure}") for measure in measures.values()),
    )
    mean_exprs = (
        rounded_mean(F.sum(f"sum_{measure}"), F.sum(f"n_{measure}")).alias(name)
        for name, measure in measures.items()
    )
    return star.named(totals_df).groupBy("city").agg(*mean_exprs)
