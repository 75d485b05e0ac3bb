"""A two-way effects model for comparing cities that were monitored on different days."""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.schemas import CITY_KEY
from airlake.sources.folders import materialize
from airlake.warehouse.star import Star

_MAX_ITERATIONS = 500


def compute_day_adjusted_aqi(star: Star, tolerance: float = 1e-4) -> DataFrame:
    """Return each city's AQI adjusted for network-wide day effects, accurate to within `tolerance`.

    A city's daily mean is modelled as the global mean plus a city effect plus a day effect, fitted by least
    squares with an L2 penalty of 1. Given the day effects, a city's effect is its summed residual divided by
    `n_days + 1`. Substituting this leaves one linear equation per date, solved by conjugate gradient with one
    pass over the cities per iteration. Only vectors with one entry per distinct date are collected to the
    driver, and each city's row stores only the dates on which it was monitored.
    """
    daily_df = materialize(
        star.daily_index().select(
            "id_city", F.unix_date("date").alias("day"), "avg_aqi"
        )
    )
    day_totals = (
        daily_df.groupBy("day")
        .agg(F.count("*"), F.sum("avg_aqi"))
        .toArrow()
        .sort_by("day")
    )
    distinct_days, counts, sums = (column.to_numpy() for column in day_totals.columns)
    global_mean = float(sums.sum() / max(counts.sum(), 1))

    day_indices = pa.table(
        {"day": distinct_days, "place": np.arange(len(distinct_days), dtype=np.int32)}
    )
    indexed_df = daily_df.join(
        daily_df.sparkSession.createDataFrame(day_indices), "day"
    )
    cities_df = materialize(
        indexed_df.groupBy("id_city").agg(
            F.collect_list("place").alias("days"),
            F.count("*").alias("n_days"),
            F.avg("avg_aqi").alias("raw_aqi"),
        )
    )
    centred_sum = (F.col("raw_aqi") - global_mean) * F.col("n_days")
    rhs = (
        sums
        - global_mean * counts
        - _weighted_sum_by_day(cities_df, centred_sum, len(counts))
    )
    day_effects = _solve_conjugate_gradient(cities_df, counts, rhs, tolerance)

    adjusted_aqi = global_mean + (
        centred_sum - _sum_over_monitored_days(day_effects)
    ) / (F.col("n_days") + 1)
    return star.named(cities_df.withColumn("adjusted_aqi", adjusted_aqi)).select(
        *CITY_KEY, "n_days", "raw_aqi", "adjusted_aqi"
    )


def _solve_conjugate_gradient(
    cities_df: DataFrame, counts: np.ndarray, rhs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve by preconditioned conjugate gradient. No eigenvalue is below 1, so the residual bounds the error."""
    effects, residual = np.zeros_like(rhs), rhs
    direction, rho = np.zeros_like(rhs), 1.0
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= tolerance:
            return effects
        preconditioned = residual / (counts + 1)
        direction = preconditioned + direction * (residual @ preconditioned) / rho
        rho = residual @ preconditioned
        matvec = (counts + 1) * direction - _weighted_sum_by_day(
            cities_df, _sum_over_monitored_days(direction), len(counts)
        )
        step_size = rho / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
    raise RuntimeError(
        f"the day effects did not settle within {_MAX_ITERATIONS} passes"
    )


def _sum_over_monitored_days(values_by_day: np.ndarray) -> Column:
    values = F.from_json(F.lit(json.dumps(values_by_day.tolist())), "array<double>")
    return F.aggregate(
        "days", F.lit(0.0), lambda acc, day_index: acc + F.get(values, day_index)
    )


def _weighted_sum_by_day(
    cities_df: DataFrame, value: Column, n_distinct_days: int
) -> np.ndarray:
    """For each day, sum `value / (n_days + 1)` over the cities monitored on that day."""
    weighted_df = cities_df.withColumn("share", value / (F.col("n_days") + 1))
    totals = np.zeros(n_distinct_days)
    for day_index, total in (
        weighted_df.withColumn("day", F.explode("days"))
        .groupBy("day")
        .sum("share")
        .collect()
    ):
        totals[day_index] = total
    return totals
