"""Pollution exposure metrics. Windows are time-based rather than row-based, so data gaps never widen them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airlake.functions.clock import hour_start
from airlake.functions.numbers import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    null_if_negative,
)
from airlake.operators.timeline import with_ewma, with_window_columns, rolling_total
from airlake.schemas import CITY_KEY
from airlake.warehouse.star import Star

# The standard averaging period, in hours, for assessing exposure to each pollutant.
AVERAGING_HOURS = {"pm2_5": 24, "pm10": 24, "o3": 8}
MIN_COVERAGE_RATIO = 0.75

# The World Health Organization's 2021 guideline levels for 24-hour means, in micrograms per cubic metre.
DAILY_GUIDELINES = {"pm2_5": 15, "pm10": 45, "no2": 25, "so2": 40, "co": 4000}


def compute_rolling_means(star: Star) -> DataFrame:
    """Compute each pollutant's rolling mean at every fact, or null if too few hours in the window have a value."""

    def build_mean_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for name, hours in AVERAGING_HOURS.items():
            total, count = (
                rolling_total(agg_func(name), window, hours)
                for agg_func in (F.sum, F.count)
            )
            columns[f"{name}_{hours}h"] = F.when(
                count >= MIN_COVERAGE_RATIO * hours, total / (count * FIXED_POINT_SCALE)
            )
        return columns

    scaled_cols = (
        to_fixed_point(null_if_negative(name)).alias(name) for name in AVERAGING_HOURS
    )
    facts_df = star.timed_facts().select("id_city", "epoch_hour", *scaled_cols)
    means_df = with_window_columns(
        facts_df,
        ["id_city"],
        "epoch_hour",
        build_mean_columns,
        before=max(AVERAGING_HOURS.values()) - 1,
    )
    return means_df.select(
        "id_city",
        hour_start(F.col("epoch_hour")).alias("hour_start"),
        *(name for name in means_df.columns if name not in facts_df.columns),
    )


def count_exceedance_days(
    star: Star, limits: Mapping[str, int] = DAILY_GUIDELINES
) -> DataFrame:
    """Count days with enough coverage, and how many have a mean above the limit, per city, year and pollutant."""
    agg_exprs = (
        F.struct(
            F.sum(to_fixed_point(null_if_negative(name))).alias("total"),
            F.count(null_if_negative(name)).alias("n"),
        ).alias(name)
        for name in limits
    )
    stack_args = ", ".join(
        f"'{name}', {limit}, {name}" for name, limit in limits.items()
    )
    yearly_df = (
        star.timed_facts()
        .groupBy("id_city", "date")
        .agg(*agg_exprs)
        .selectExpr(
            "id_city",
            "date",
            f"stack({len(limits)}, {stack_args}) AS (pollutant, daily_limit, day)",
        )
        .filter(F.col("day.n") >= MIN_COVERAGE_RATIO * 24)
        .groupBy("id_city", F.year("date").alias("year"), "pollutant", "daily_limit")
        .agg(
            F.count("*").alias("n_days"),
            F.expr(
                f"count_if(day.total > day.n * daily_limit * {FIXED_POINT_SCALE}) AS n_days_over"
            ),
            F.expr(
                f"max(day.total / (day.n * {FIXED_POINT_SCALE})) AS worst_daily_mean"
            ),
        )
    )
    return star.named(yearly_df).select(*CITY_KEY, *yearly_df.columns[1:])


def compute_pollutant_ewma(
    star: Star, pollutant: str = "pm2_5", half_life_hours: int = 6
) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) at every valid value, using the given half-life."""
    ewma_df = with_ewma(
        star.series(pollutant), ["id_city"], "epoch_hour", pollutant, half_life_hours
    )
    return ewma_df.select(
        "id_city",
        hour_start(F.col("epoch_hour")).alias("hour_start"),
        pollutant,
        F.col("level").alias("smoothed"),
    )
