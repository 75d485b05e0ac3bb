"""Audits of flattened raw readings: plausibility, revisions and arrival lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_hour,
    utc_date,
)
from airlake.functions.numbers import nan_as_null
from airlake.operators.groups import split_skewed_groups
from airlake.schemas import AQI_LEVELS, DELIVERY_ORDER, MEASURES, CITY_KEY, POLLUTANTS

_READING = ("city_slug", "observed_at")
_CITY_DAY = ("city_slug", "day")

_PLAUSIBILITY_CHECKS = {
    "off_scale": f"aqi NOT IN {AQI_LEVELS}",
    "negative": f"least({', '.join(POLLUTANTS)}) < 0",
    "fine_over_coarse": "pm10 >= 0 AND pm2_5 > pm10",
    "incomplete": " OR ".join(f"{name} IS NULL" for name in MEASURES),
    "empty": " AND ".join(f"{name} IS NULL" for name in MEASURES),
}

# Exclusive upper bound of each lag class, in seconds. The first matching class applies.
_LAG_THRESHOLDS = {
    "early": 0,
    "within_hour": SECONDS_PER_HOUR,
    "within_day": SECONDS_PER_DAY,
    "within_30_days": 30 * SECONDS_PER_DAY,
}


def count_rows_by_grain(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Count raw rows, clean rows (one per second) and facts (one per hour) for each city name."""
    with_city = readings.join(registry, "city_slug")
    hourly_counts = with_city.groupBy(*CITY_KEY, epoch_hour("observed_at")).agg(
        F.count("*").alias("n_raw"), F.count_distinct("observed_at").alias("n_clean")
    )
    return hourly_counts.groupBy("city").agg(
        F.sum("n_raw").alias("n_raw"),
        F.sum("n_clean").alias("n_clean"),
        F.count("*").alias("n_hourly"),
    )


def check_plausibility(readings: DataFrame) -> DataFrame:
    """Count the readings that fail each plausibility check and those that pass all of them, per city slug.

    The warehouse does not enforce these checks. Source file and position identify a row, so deduplication uses
    those and the flags instead of the full row.
    """
    flags = (
        f"coalesce({condition}, false) AS {check}"
        for check, condition in _PLAUSIBILITY_CHECKS.items()
    )
    flagged = readings.withColumns(nan_as_null(POLLUTANTS)).selectExpr(
        "city_slug", "source_file", "pos", *flags
    )
    return (
        flagged.distinct()
        .groupBy("city_slug")
        .agg(
            F.count("*").alias("n_readings"),
            *(F.count_if(check).alias(f"n_{check}") for check in _PLAUSIBILITY_CHECKS),
            F.count_if(~F.expr(" OR ".join(_PLAUSIBILITY_CHECKS))).alias("n_sound"),
        )
    )


def find_revised_readings(readings: DataFrame) -> DataFrame:
    """Return readings that were delivered with different values, along with their first and last delivery.

    Rows are shuffled once, by city and day, which co-locates similar rows from the same file and compresses well.
    A dense rank then counts distinct deliveries and versions. Skewed city-days that are too large for one task use
    aggregations instead, which distribute the work. Rows with a null city or observation time are dropped.
    """
    with_day = readings.dropna(subset=list(_READING)).withColumn(
        "day", utc_date("observed_at")
    )
    non_skewed, skewed = split_skewed_groups(with_day, _CITY_DAY)
    reading_window = Window.partitionBy(*_CITY_DAY, "observed_at")
    revised = (
        non_skewed.repartition(*_CITY_DAY)
        .withColumn(
            "version_no", F.dense_rank().over(reading_window.orderBy(*MEASURES))
        )
        .withColumn("revised", F.max("version_no").over(reading_window) > 1)
        .filter("revised")
        .withColumn(
            "delivery_no",
            F.dense_rank().over(reading_window.orderBy(*DELIVERY_ORDER, *MEASURES)),
        )
    )
    return _summarize_revisions(
        revised, F.max("delivery_no"), F.max("version_no")
    ).unionByName(
        _summarize_revisions(
            skewed.distinct(), F.count("*"), F.count_distinct(F.struct(*MEASURES))
        )
    )


def _summarize_revisions(
    deliveries: DataFrame, n_deliveries: Column, n_versions: Column
) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, as `distinct` does, so the skewed and non-skewed paths give the same result.
    delivery = F.struct(*DELIVERY_ORDER, "aqi", (F.col("pm2_5") + 0.0).alias("pm2_5"))
    summary = deliveries.groupBy(*_CITY_DAY, "observed_at").agg(
        n_deliveries.cast("bigint").alias("n_deliveries"),
        n_versions.cast("bigint").alias("n_versions"),
        F.min(delivery).alias("first"),
        F.max(delivery).alias("last"),
    )
    first_last_exprs = (
        f"{prefix}.{column} AS {prefix}_{name}"
        for prefix in ("first", "last")
        for name, column in (
            ("file", "source_file"),
            ("aqi", "aqi"),
            ("pm2_5", "pm2_5"),
        )
    )
    return summary.filter("n_versions > 1").selectExpr(
        *_READING, "n_deliveries", "n_versions", *first_last_exprs
    )


def profile_arrival_lag(readings: DataFrame) -> DataFrame:
    """Return the distribution of readings by lag from observation to first fetch, per observation date."""
    first_fetch_lag = F.unix_seconds(F.min("fetched_at")) - F.unix_seconds(
        "observed_at"
    )
    lags = readings.groupBy(*_READING).agg(first_fetch_lag.alias("lag"))
    lag_class = F.when(F.col("lag").isNull(), "unknown")
    for name, threshold in _LAG_THRESHOLDS.items():
        lag_class = lag_class.when(F.col("lag") < threshold, name)
    class_counts = lags.groupBy(
        utc_date("observed_at").alias("observed_date"),
        lag_class.otherwise("older").alias("lag_class"),
    ).agg(F.count("*").alias("n_readings"), F.max("lag").alias("max_lag_seconds"))
    daily_total = F.sum("n_readings").over(Window.partitionBy("observed_date"))
    return class_counts.withColumn("share", F.col("n_readings") / daily_total)
