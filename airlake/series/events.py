"""Event detection in each city's hourly series: pollution episodes, flatlines and spikes."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airlake.functions.clock import hour_start
from airlake.functions.numbers import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    cast_to_portable_types,
)
from airlake.operators.timeline import find_runs, run_hour_columns, with_window_columns
from airlake.schemas import BAD_LEVELS
from airlake.warehouse.star import Star

_FLATLINE_POLLUTANTS = ["pm2_5", "pm10", "no2"]


def find_pollution_episodes(star: Star) -> DataFrame:
    """Return each city's runs of consecutive hours at AQI 4 or 5, with their PM2.5 peak (the earliest if tied)."""
    high_aqi_df = star.timed_facts().filter(F.col("aqi").isin(*BAD_LEVELS))
    high_aqi_df = high_aqi_df.withColumn(
        "peak", F.expr("IF(pm2_5 >= 0, struct(pm2_5, -epoch_hour AS earliness), NULL)")
    )
    episodes_df = find_runs(
        high_aqi_df, ["id_city"], "epoch_hour", {"aqi": F.max, "peak": F.max}
    )
    return episodes_df.select(
        "id_city",
        *run_hour_columns(),
        F.col("aqi").cast("int").alias("max_aqi"),
        F.col("peak.pm2_5").cast("double").alias("peak_pm2_5"),
        hour_start(-F.col("peak.earliness")).alias("peak_hour"),
    )


def find_flatline_runs(star: Star, min_hours: int = 4) -> DataFrame:
    """Return runs of at least `min_hours` consecutive hours in which a city's PM2.5, PM10 and NO2 are all constant."""
    facts_df = star.timed_facts().dropna(subset=_FLATLINE_POLLUTANTS)
    runs_df = find_runs(
        facts_df, ["id_city", *_FLATLINE_POLLUTANTS], "epoch_hour", min_rows=min_hours
    )
    return cast_to_portable_types(
        runs_df.select("id_city", *run_hour_columns(), *_FLATLINE_POLLUTANTS)
    )


def detect_spikes(
    star: Star, radius_hours: int = 12, min_neighbours: int = 12, factor: int = 3
) -> DataFrame:
    """Return PM2.5 values above `factor` times the median of the city's other values within `radius_hours`."""

    def collect_neighbours(window: WindowSpec) -> dict[str, Column]:
        preceding = F.collect_list("parts").over(window.rangeBetween(-radius_hours, -1))
        following = F.collect_list("parts").over(window.rangeBetween(1, radius_hours))
        return {"around": F.concat(preceding, following)}

    values_df = star.timed_facts().filter("pm2_5 >= 0")
    values_df = values_df.select(
        "id_city", "epoch_hour", to_fixed_point(F.col("pm2_5")).alias("parts")
    )
    windowed_df = with_window_columns(
        values_df,
        ["id_city"],
        "epoch_hour",
        collect_neighbours,
        before=radius_hours,
        after=radius_hours,
    )

    # Prefilter to avoid sorting: most values do not exceed even `factor` times their smallest neighbour.
    n_neighbours = F.array_size("around")
    scaled_value = F.col("parts")
    candidates_df = windowed_df.filter(
        (n_neighbours >= min_neighbours)
        & (scaled_value > factor * F.array_min("around"))
    )
    twice_median_sql = (
        "get(sorted, (size(sorted) - 1) >> 1) + get(sorted, size(sorted) >> 1)"
    )
    return (
        candidates_df.withColumn("sorted", F.sort_array("around"))
        .withColumn("twice_median", F.expr(twice_median_sql))
        .filter(2 * scaled_value > factor * F.col("twice_median"))
        .select(
            "id_city",
            hour_start(F.col("epoch_hour")).alias("hour_start"),
            (scaled_value / FIXED_POINT_SCALE).alias("pm2_5"),
            (F.col("twice_median") / (2 * FIXED_POINT_SCALE)).alias("local_median"),
            n_neighbours.alias("n_neighbours"),
        )
    )
