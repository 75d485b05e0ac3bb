"""Trend analysis and change point detection for each city's daily mean AQI."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.numbers import has_multiple_values
from airlake.operators.timeline import with_window_columns
from airlake.schemas import CITY_KEY
from airlake.warehouse.star import Star

# Treat gains within this tolerance as equal so that floating-point error never determines a split point.
_GAIN_TOLERANCE = 1e-9


def compute_trend_strength(star: Star, min_days: int = 3) -> DataFrame:
    """Compute the least-squares slope, R-squared and mean absolute day-over-day change of each city's daily AQI."""
    daily_df = star.daily_index().withColumn("day", F.unix_date("date"))
    daily_df = with_window_columns(
        daily_df,
        ["id_city"],
        "day",
        lambda window: {
            "day_before": F.max("avg_aqi").over(window.rangeBetween(-1, -1))
        },
        before=1,
    )
    covariance = F.covar_pop("avg_aqi", "day")
    r_squared = F.try_divide(
        covariance * covariance, F.var_pop("day") * F.var_pop("avg_aqi")
    )
    trends_df = daily_df.groupBy("id_city").agg(
        F.count("*").alias("n_days"),
        F.try_divide(covariance, F.var_pop("day")).alias("slope_per_day"),
        F.when(has_multiple_values("avg_aqi"), r_squared).alias("r_squared"),
        F.avg(F.abs(F.col("avg_aqi") - F.col("day_before"))).alias("mean_daily_change"),
    )
    return star.named(trends_df.filter(F.col("n_days") >= min_days)).select(
        *CITY_KEY, *trends_df.columns[1:]
    )


def segment_daily_aqi(
    star: Star, min_gain: float = 1.5, min_days: int = 3
) -> DataFrame:
    """Split each city's daily AQI into segments with a stable mean, using binary segmentation.

    The UDF receives a city's daily means rather than its facts, so its input is bounded at about 3 KB per city
    per year regardless of data skew.
    """

    @F.arrow_udf("array<struct<start: bigint, stop: bigint, mean: double>>")
    def find_segments(series: pa.Array) -> pa.Array:
        values = series.flatten().to_numpy()
        offsets = np.cumsum([0, *series.value_lengths().to_numpy()])
        boundaries = _binary_segmentation(values, offsets, min_gain, min_days)
        segment_offsets = np.searchsorted(boundaries, offsets)
        series_starts = np.repeat(offsets[:-1], np.diff(segment_offsets))
        fields = [
            boundaries[:-1] - series_starts,
            boundaries[1:] - series_starts,
            np.add.reduceat(values, boundaries[:-1]) / np.diff(boundaries),
        ]
        return pa.ListArray.from_arrays(
            segment_offsets,
            pa.StructArray.from_arrays(fields, ["start", "stop", "mean"]),
        )

    sorted_days = F.sort_array(F.collect_list(F.struct("date", "avg_aqi")))
    city_series_df = (
        star.daily_index().groupBy("id_city").agg(sorted_days.alias("days"))
    )
    return city_series_df.select(
        "id_city", "days.date", F.inline(find_segments("days.avg_aqi"))
    ).selectExpr(
        "id_city",
        "date[start] AS first_date",
        "date[stop - 1] AS last_date",
        "stop - start AS n_days",
        "mean AS avg_aqi",
    )


def _binary_segmentation(
    values: np.ndarray, boundaries: np.ndarray, min_gain: float, min_length: int
) -> np.ndarray:
    """Add boundaries until no split reduces a segment's sum of squared errors by more than `min_gain`.

    Each iteration is vectorized across all segments.
    """
    while True:
        lengths = np.diff(boundaries)
        segment_ids = np.repeat(np.arange(len(lengths)), lengths)
        cusum = np.cumsum(
            values - (np.add.reduceat(values, boundaries[:-1]) / lengths)[segment_ids]
        )
        cusum -= np.append(0, cusum)[boundaries[segment_ids]]
        n_left = np.arange(1, len(values) + 1) - boundaries[segment_ids]
        n_right = lengths[segment_ids] - n_left
        gains = (
            (np.minimum(n_left, n_right) >= min_length)
            * cusum**2
            * lengths[segment_ids]
            / np.maximum(n_left * n_right, 1)
        )
        best_gains = np.maximum.reduceat(gains, boundaries[:-1])[segment_ids]
        candidates = np.flatnonzero(
            (best_gains > min_gain + _GAIN_TOLERANCE)
            & (gains >= best_gains - _GAIN_TOLERANCE)
        )
        if not len(candidates):
            return boundaries
        boundaries = np.union1d(
            boundaries,
            candidates[np.unique(segment_ids[candidates], return_index=True)[1]] + 1,
        )
