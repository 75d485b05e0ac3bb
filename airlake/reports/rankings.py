"""Pollution rankings of cities and days. Means are compared as displayed, rounded to 2 decimal places."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.clock import epoch_hour
from airlake.functions.numbers import rounded_mean
from airlake.operators.groups import with_rank
from airlake.operators.latest import keep_last
from airlake.schemas import DELIVERY_ORDER, CITY_KEY
from airlake.sources.folders import materialize
from airlake.warehouse.star import Star


def rank_cities_from_readings(
    readings_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Rank city names by mean AQI directly from raw readings.

    Deduplicate to the latest reading per city and hour so that polling frequency does not bias the mean.
    """
    order_cols = ("observed_at", *DELIVERY_ORDER)
    joined_df = readings_df.join(registry_df, "city_slug")
    hourly_df = keep_last(
        joined_df.select(
            *CITY_KEY, epoch_hour("observed_at").alias("hour"), *order_cols, "aqi"
        ),
        [*CITY_KEY, "hour"],
        order_cols,
    )
    means_df = hourly_df.groupBy("city").agg(
        F.count("*").alias("n_hours"),
        rounded_mean(F.sum("aqi"), F.count("aqi")).alias("avg_aqi"),
    )
    ranked_df = with_rank(materialize(means_df), [], "avg_aqi")
    return ranked_df.selectExpr("city", "n_hours", "avg_aqi", "rank AS worst_rank")


def rank_cities_by_month(star: Star) -> DataFrame:
    """Rank cities by mean AQI within each month and include the previous calendar month's rank."""
    facts_df = star.timed_facts().filter(F.col("aqi").isNotNull())
    means_df = facts_df.groupBy(
        "id_city", F.trunc("date", "month").alias("month_start")
    ).agg(rounded_mean(F.sum("aqi"), F.count("aqi")).alias("avg_aqi"))
    ranked_df = with_rank(materialize(means_df), ["month_start"], "avg_aqi")
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("id_city").orderBy(month_index).rangeBetween(-1, -1)
    )
    return star.named(
        ranked_df.withColumn("previous_rank", F.max("rank").over(prev_month_window))
    ).selectExpr(
        *CITY_KEY,
        "month_start",
        "avg_aqi",
        "rank AS worst_rank",
        "n_ranked AS n_cities",
        "previous_rank"
    )


def find_worst_days(star: Star, n_days: int = 5, min_hours: int = 18) -> DataFrame:
    """Return each city's top `n_days` days by mean PM2.5, among days with at least `min_hours` valid values."""
    daily_df = (
        star.timed_facts()
        .filter("pm2_5 >= 0")
        .groupBy("id_city", "date")
        .agg(
            F.count("*").cast("int").alias("n_hours"),
            rounded_mean(F.sum("pm2_5"), F.count("*")).alias("avg_pm2_5"),
            F.max("pm2_5").cast("double").alias("max_pm2_5"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("id_city").orderBy(F.desc("avg_pm2_5"), "date")
    )
    ranked_df = daily_df.filter(F.col("n_hours") >= min_hours).withColumn(
        "day_rank", rank
    )
    return star.named(ranked_df.filter(F.col("day_rank") <= n_days)).select(
        *CITY_KEY, "day_rank", "date", "n_hours", "avg_pm2_5", "max_pm2_5"
    )
