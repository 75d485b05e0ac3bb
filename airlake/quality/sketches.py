"""Low-cost approximate profiling of the raw archive. Only small sketches are shuffled, never the readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.clock import epoch_hour, utc_date
from airlake.schemas import POLLUTANTS

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_ESTIMATES = ("est_cities", "est_clean_rows", "est_facts")

# 2^14 registers give a standard error of 0.8% in 16 KB.
_HLL_PRECISION = 14


def estimate_monthly_quantiles(readings: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate monthly quantiles of each pollutant's finite, non-negative values, with rank error 1/`accuracy`."""

    def build_profile_expr(name: str):
        valid_value = f"IF({name} >= 0 AND {name} < double('inf'), {name}, NULL)"
        quantiles = f"percentile_approx({valid_value}, array{tuple(_QUANTILES.values())}, {accuracy})"
        return F.expr(
            f"struct(count({valid_value}) AS n_values, {quantiles} AS quantiles) AS {name}"
        )

    month = F.trunc(utc_date("observed_at"), "month").alias("month_start")
    profiles = readings.groupBy(month).agg(*map(build_profile_expr, POLLUTANTS))
    quantiles = (
        f"profile.quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES)
    )
    return (
        profiles.unpivot("month_start", None, "pollutant", "profile")
        .filter("profile.n_values > 0")
        .selectExpr("month_start", "pollutant", "profile.n_values", *quantiles)
    )


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Return each date's row count and HyperLogLog sketches of its cities, clean rows and facts."""
    grains = ([], ["observed_at"], [epoch_hour("observed_at")])
    sketches = (
        F.hll_sketch_agg(F.xxhash64("city_slug", *grain), _HLL_PRECISION).alias(name)
        for name, grain in zip(_ESTIMATES, grains)
    )
    return readings.groupBy(utc_date("observed_at").alias("date")).agg(
        F.count("*").alias("n_rows"), *sketches
    )


def estimate_volumes(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly and overall ('all') estimates. The input may have several rows per date."""
    period = F.explode(F.array(F.date_format("date", "yyyy-MM"), F.lit("all")))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in _ESTIMATES
    )
    return (
        sketches.withColumn("period", period)
        .groupBy("period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def find_heavy_hitters(readings: DataFrame, min_share: float = 0.045) -> DataFrame:
    """Find the city slugs that account for at least `min_share` of all rows.

    A frequent-items sketch with `2 / min_share` counters has no false negatives. A second pass counts only
    its candidates to remove false positives.
    """
    candidates = readings.freqItems(["city_slug"], min_share / 2).first()[0]
    grouped = readings.filter(F.col("city_slug").isin(candidates)).groupBy("city_slug")
    counts = grouped.agg(
        F.count("*").alias("est_rows"),
        F.lit(readings.count()).cast("bigint").alias("n_total"),
    )
    return counts.filter(F.col("est_rows") >= min_share * F.col("n_total"))
