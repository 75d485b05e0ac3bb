"""Completeness and freshness of each city's hourly time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.clock import hour_start
from airlake.operators.groups import repartition_for_fanout
from airlake.operators.timeline import (
    DEFAULT_BLOCK_SIZE,
    merge_intervals,
    run_hour_columns,
    running_sum,
    with_next_row,
)
from airlake.schemas import MEASURES, CITY_KEY
from airlake.sources.folders import materialize
from airlake.warehouse.star import Star


def find_coverage_gaps(star: Star) -> DataFrame:
    """Return each interval of missing hours between two consecutive facts for a city."""
    hourly_df = with_next_row(
        star.timed_facts().select("id_city", "epoch_hour"), ["id_city"], "epoch_hour"
    )
    gap_start = F.col("epoch_hour") + 1
    gap_end = F.col("next.epoch_hour") - 1
    return star.named(hourly_df.filter(gap_start <= gap_end)).select(
        *CITY_KEY,
        hour_start(gap_start).alias("first_missing"),
        hour_start(gap_end).alias("last_missing"),
        (gap_end - gap_start + 1).alias("n_hours"),
    )


def network_outages(star: Star, min_coverage: float = 0.5) -> DataFrame:
    """Return the intervals in which the fraction of monitored cities with a fact is below `min_coverage`.

    A city is monitored from its first fact to its last. These outages suggest a provider or scheduler failure
    rather than a problem with one feed. `n_cities` is the peak number of cities monitored during the outage,
    and `n_missing` is the number of missing facts.
    """
    facts_df = star.timed_facts()
    intervals_df = facts_df.groupBy("id_city").agg(
        F.min("epoch_hour").alias("since"), F.max("epoch_hour").alias("until")
    )
    events = intervals_df.selectExpr(
        "stack(2, since, 1, until + 1, -1) AS (hour, n_cities)", "0 AS n_facts"
    )
    events = events.union(facts_df.selectExpr("epoch_hour", "0", "1")).groupBy("hour")
    deltas_df = materialize(
        events.agg(
            F.sum("n_cities").alias("n_cities"), F.sum("n_facts").alias("n_facts")
        )
    )

    # Hours without facts have no row, so each row yields two intervals: its own hour and the gap until the next row.
    monitored_df = with_next_row(
        running_sum(deltas_df, [], "hour", "n_cities"), [], "hour"
    ).filter("n_cities > 0")
    intervals_df = monitored_df.selectExpr(
        "n_cities",
        "stack(2, hour, hour, n_facts, hour + 1, next.hour - 1, 0L) AS (first, last, n_facts)",
    )
    n_missing_cities = F.col("n_cities") - F.col("n_facts")
    outages_df = intervals_df.filter(
        (F.col("first") <= F.col("last"))
        & (n_missing_cities > (1 - min_coverage) * F.col("n_cities"))
    )
    outages_df = outages_df.withColumn("n_rows", F.expr("last - first + 1")).withColumn(
        "n_missing", n_missing_cities * F.col("n_rows")
    )
    aggregations = {"n_cities": F.max, "n_missing": F.sum}
    block_outages_df = merge_intervals(
        outages_df.withColumn("block", F.floor(F.col("first") / DEFAULT_BLOCK_SIZE)),
        ["block"],
        1,
        aggregations,
    )
    return merge_intervals(block_outages_df, [], 1, aggregations).select(
        *run_hour_columns(), "n_cities", "n_missing"
    )


def compute_monthly_coverage(star: Star) -> DataFrame:
    """Compute each city's ratio of facts to expected hours for every month from its first fact to its last."""
    monthly_df = (
        star.timed_facts()
        .groupBy("id_city", F.trunc("date", "month").alias("filled_month"))
        .agg(
            F.count("*").alias("n_facts"),
            F.count_if(
                F.expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASURES))
            ).alias("n_complete"),
            F.min("epoch_hour").alias("first_hour"),
            F.max("epoch_hour").alias("last_hour"),
        )
    )
    # There is one row per city and month with data. Explode each row to cover any empty months before the next.
    city_window = Window.partitionBy("id_city")
    end_month = F.add_months(
        F.lead("filled_month").over(city_window.orderBy("filled_month")), -1
    )
    month_spine_df = monthly_df.withColumns(
        {
            "first_hour": F.min("first_hour").over(city_window),
            "last_hour": F.max("last_hour").over(city_window),
            "until": F.coalesce(end_month, "filled_month"),
        }
    ).withColumn(
        "month_start",
        F.expr("explode(sequence(filled_month, until, INTERVAL 1 MONTH))"),
    )
    counts_df = star.named(month_spine_df).selectExpr(
        *CITY_KEY,
        "month_start",
        "least(last_hour + 1, unix_date(add_months(month_start, 1)) * 24L)"
        " - greatest(first_hour, unix_date(month_start) * 24L) AS expected_hours",
        "IF(month_start = filled_month, n_facts, 0) AS n_facts",
        "IF(month_start = filled_month, n_complete, 0) AS n_complete",
    )
    return counts_df.withColumn("coverage", F.col("n_facts") / F.col("expected_hours"))


def compute_freshness(
    star: Star, registry_df: DataFrame, max_lag_hours: int = 1
) -> DataFrame:
    """Return every registered or stored city with its latest fact and its lag behind the latest fact overall."""
    latest_df = (
        star.timed_facts()
        .groupBy("id_city")
        .agg(
            F.max("epoch_hour").alias("epoch_hour"),
            F.max_by("aqi", "epoch_hour").cast("int").alias("aqi"),
            F.max_by("pm2_5", "epoch_hour").cast("double").alias("pm2_5"),
        )
    )
    latest_df = materialize(latest_df)
    lag_hours = latest_df.select(F.max("epoch_hour")).scalar() - F.col("epoch_hour")
    stored_df = star.cities.withColumnRenamed("name", "city")
    stored_df = stored_df.join(
        latest_df.withColumn("hours_behind", lag_hours), "id_city", "left"
    )
    registered_df = registry_df.select(
        *CITY_KEY, F.lit(True).alias("registered")
    ).distinct()
    state = (
        F.when(F.col("hours_behind").isNull(), "no_data")
        .when(F.col("hours_behind") <= max_lag_hours, "fresh")
        .otherwise("stale")
    )
    return registered_df.join(stored_df, list(CITY_KEY), "full").select(
        *CITY_KEY,
        F.col("registered").isNotNull().alias("registered"),
        hour_start(F.col("epoch_hour")).alias("last_hour"),
        "aqi",
        "pm2_5",
        "hours_behind",
        state.alias("state"),
    )


def resample_hourly(
    star: Star, pollutant: str = "pm2_5", max_gap_hours: int = 6
) -> DataFrame:
    """Resample each city's series to one row per hour, from its first valid value to its last.

    `origin` is 'observed' for measured values, 'interpolated' for linearly interpolated gaps of at most
    `max_gap_hours`, and 'missing' for longer gaps.
    """
    observed_df = with_next_row(
        star.series(pollutant), ["id_city"], "epoch_hour", [pollutant]
    )
    observed_df = observed_df.withColumn(
        "span", F.coalesce(F.col("next.epoch_hour") - F.col("epoch_hour"), F.lit(1))
    )
    # Split long gaps into chunks and repartition all but the first to spread the work across tasks.
    chunk_offsets = F.expr(
        f"explode(sequence({DEFAULT_BLOCK_SIZE}, span - 1, {DEFAULT_BLOCK_SIZE}))"
    )
    extra_chunks_df = repartition_for_fanout(
        observed_df.filter(F.col("span") > DEFAULT_BLOCK_SIZE).withColumn(
            "chunk", chunk_offsets
        ),
        "id_city",
        "chunk",
    )
    chunks_df = observed_df.withColumn("chunk", F.lit(0)).union(extra_chunks_df)
    hourly_df = chunks_df.withColumn(
        "step",
        F.expr(
            f"explode(sequence(chunk, least(chunk + {DEFAULT_BLOCK_SIZE}, span) - 1))"
        ),
    )
    value = F.col(pollutant)
    step = F.col("step")
    span = F.col("span")
    is_observed = step == 0
    is_short_gap = span - 1 <= max_gap_hours
    interpolated = value + (F.col(f"next.{pollutant}") - value) * step / span
    return hourly_df.select(
        "id_city",
        hour_start(F.col("epoch_hour") + step).alias("hour_start"),
        F.when(is_observed, value).when(is_short_gap, interpolated).alias(pollutant),
        F.when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )
