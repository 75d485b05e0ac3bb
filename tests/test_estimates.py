"""Tests that compare sketch- and sample-based estimates with exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.quality import sketches
from airlake.schemas import POLLUTANTS
from tests.builders import rows_of


@pytest.fixture(scope="module")
def readings(spark):
    """Return skewed readings: cities with a third, 5% and 3.9% of the rows, plus a long tail. Each row appears twice."""
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 2250 THEN '' WHEN id < 4005 THEN 'near'"
        " ELSE concat('small', id % 5000) END AS city_slug",
        "timestamp_seconds(1706000000 + id * 97) AS observed_at",
        "CASE id % 50 WHEN 0 THEN double('nan') WHEN 1 THEN double('inf') WHEN 2 THEN -9999 WHEN 3 THEN NULL"
        " ELSE exp(id % 1009 / 99) - 1 END AS co",
        *(f"CAST(NULL AS DOUBLE) AS {name}" for name in POLLUTANTS[1:]),
    )
    return df.union(df)


def test_quantile_estimates_are_within_rank_error_tolerance(readings):
    result = sketches.estimate_monthly_quantiles(readings).collect()
    assert sorted((row.month_start.month, row.pollutant) for row in result) == [
        (1, "co"),
        (2, "co"),
    ]
    for row in result:
        month_rows = rows_of(
            readings.filter(F.month("observed_at") == row.month_start.month), "co"
        )
        values = np.array(
            [
                value
                for (value,) in month_rows
                if value is not None and 0 <= value < math.inf
            ]
        )
        assert row.n_values == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = np.flatnonzero(np.sort(values) == estimate) + 1
            assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values)


def test_daily_sketches_merge_without_double_counting_cities(readings):
    for row in sketches.estimate_volumes(
        sketches.build_daily_sketches(readings)
    ).collect():
        exact_counts_df = readings.filter(
            f"'{row.period}' IN ('all', date_format(observed_at, 'yyyy-MM'))"
        ).selectExpr(
            "count(*)",
            "count(DISTINCT city_slug)",
            "count(DISTINCT city_slug, observed_at)",
            "count(DISTINCT city_slug, date_trunc('hour', observed_at))",
        )
        n_rows, *distinct_counts = exact_counts_df.first()
        assert row.n_rows == n_rows and row[2:] == pytest.approx(
            distinct_counts, rel=0.03
        )


def test_heavy_hitters_are_found_regardless_of_row_order(readings):
    for df in (
        readings,
        readings.repartition(3).sortWithinPartitions(F.desc("city_slug")),
    ):
        assert rows_of(sketches.find_heavy_hitters(df)) == [
            ("", 3000, 60_000),
            ("hot", 20_000, 60_000),
        ]
