"""Boundary tests for ranking, time series and spatial analyses, using hand-computed examples."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from airlake.spatial.neighbours import correlate_neighbours
from airlake.warehouse.rules import DIM_CITY
from tests.builders import (
    HOUR,
    REGISTRY,
    at,
    make_dataframe,
    rows_shuffled,
    make_star_schema,
    make_star_tables,
    stored,
)

T0 = at("2024-03-01")
LAST_HOUR = at("9999-12-31 23:00")
# At the equator, 30 km spans 0.269796 degrees.
JUST_NEAR, JUST_FAR = 0.2697, 0.2699


def series(
    measure: str, values: list, id_city: int = 1, first_hour: int = 0, **extra_columns
) -> list[dict]:
    """Build one hourly fact row per value, skipping hours whose value is `...`."""
    hourly_values = enumerate(values, first_hour)
    return [
        {"id_city": id_city, "start": T0 + n * HOUR, measure: v, **extra_columns}
        for n, v in hourly_values
        if v is not ...
    ]


def make_equator_cities(*longitudes: float) -> list[tuple]:
    return [
        (n, f"City {n}", "Norland", stored(0), stored(lon, 6))
        for n, lon in enumerate(longitudes, 1)
    ]


def test_equal_rounded_means_tie_and_previous_rank_is_null_after_missing_month(answer):
    facts = (
        series("aqi", [2, 2, 3])
        + series("aqi", [3] * 33 + [2] * 67, 2)
        + series("aqi", [1, None], 3)
    )
    facts += series("aqi", [5], 3, first_hour=-1) + series(
        "aqi", [5], 1, first_hour=-30 * 24
    )
    columns = (
        "month(month_start)",
        "city",
        "avg_aqi",
        "worst_rank",
        "n_cities",
        "previous_rank",
    )
    assert answer("monthly_city_ranking", *columns, **make_star_tables(facts))[2:] == [
        (3, "City 1", 2.33, 1, 3, None),
        (3, "City 2", 2.33, 1, 3, None),
        (3, "City 3", 1.0, 3, 3, 1),
    ]


def test_uses_latest_reading_per_hour_even_if_aqi_is_null(answer):
    values = [
        ("alder", 0, 5),
        ("alder", 59, None),
        ("new_birch", 0, 1),
        ("new_birch", 60, 2),
        ("unknown", 0, 5),
    ]
    readings = [
        (slug, T0 + timedelta(minutes=minute), aqi) for slug, minute, aqi in values
    ]
    assert answer(
        "raw_to_city_ranking", raw_readings=readings, city_registry=REGISTRY
    ) == [
        ("Alder", 1, None, None),
        ("New Birch", 2, 1.5, 1),
    ]


def test_daily_mean_requires_18_valid_hours_and_ties_rank_earlier_day_first(answer):
    days = [[15] * 18, [99] * 17 + [-9999], [15.004] * 24]
    tables = make_star_tables(
        [
            fact
            for n, day in enumerate(days)
            for fact in series("pm2_5", day, first_hour=24 * n)
        ]
    )
    worst_days = answer(
        "worst_days_per_city", "day_rank", "day(date)", "n_hours", "avg_pm2_5", **tables
    )
    assert worst_days == [(1, 1, 18, 15.0), (2, 3, 24, 15.0)]
    assert answer(
        "guideline_exceedances", "pollutant", "n_days", "n_days_over", **tables
    ) == [("pm2_5", 2, 1)]


def test_gaps_and_coverage_count_clock_hours(answer):
    tables = make_star_tables(
        series("aqi", [None], first_hour=-29 * 24 - 1)
        + series("aqi", [1, ..., 1, 1], first_hour=1)
    )
    gaps = answer("coverage_gaps", "first_missing", "n_hours", **tables)
    assert gaps == [(at("2024-02-01"), 697), (T0 + 2 * HOUR, 1)]
    monthly_coverage = answer(
        "monthly_coverage",
        "month(month_start)",
        "expected_hours",
        "n_facts",
        "coverage",
        **tables,
    )
    assert monthly_coverage == [(1, 1, 1, 1.0), (2, 696, 0, 0.0), (3, 5, 3, 0.6)]


def test_city_is_fresh_with_at_most_one_hour_of_lag(answer):
    tables = make_star_tables(
        [fact for n in (1, 2, 3) for fact in series("aqi", [5, None], n, first_hour=n)]
    )
    assert answer(
        "city_freshness",
        "city",
        "aqi",
        "hours_behind",
        "state",
        city_registry=REGISTRY[:1],
        **tables,
    ) == [
        ("Alder", None, None, "no_data"),
        ("City 1", None, 2, "stale"),
        ("City 2", None, 1, "fresh"),
        ("City 3", None, 0, "fresh"),
    ]


def test_interpolates_gaps_of_at_most_six_hours(answer):
    values = [None, 0, *[...] * 5, -1, 7, *[...] * 7, 1, *[...] * 5000, 2]
    actual = answer(
        "hourly_gap_fill",
        "hour_start",
        "pm2_5",
        **make_star_tables(series("pm2_5", values)),
    )
    expected = [*range(8), *[None] * 7, 1, *[None] * 5000, 2]
    assert actual == [(T0 + n * HOUR, value) for n, value in enumerate(expected, 1)]


def test_rolling_mean_requires_18_valid_hours_in_24_hour_window(answer):
    facts = series("pm2_5", [19] + [1] * 17 + [...] * 5 + [None, -9999])
    means = answer(
        "rolling_pollutant_means", "hour_start", "pm2_5_24h", **make_star_tables(facts)
    )
    assert [mean for _, mean in means] == [None] * 17 + [2.0, 2.0, None]


def test_smoothing_has_six_hour_half_life_and_stays_within_observed_range(answer):
    facts = series("pm2_5", [8, *[...] * 5, 0, -1]) + series(
        "pm2_5", [12.3457] * 2000, 2
    )
    actual = answer(
        "smoothed_pm_level",
        "id_city",
        "hour_start",
        "smoothed",
        **make_star_tables(facts),
    )
    assert [row[2] for row in actual] == [8, pytest.approx(4), *[12.3457] * 2000]


def test_episode_spans_midnight_but_ends_at_missing_hour(answer):
    facts = series("aqi", [4, 5, ..., 4, 6, 5], first_hour=23, pm2_5=3)
    columns = ("hour(first_hour)", "n_hours", "max_aqi", "hour(peak_hour)")
    assert answer("pollution_episodes", *columns, **make_star_tables(facts)) == [
        (2, 1, 4, 2),
        (4, 1, 5, 4),
        (23, 2, 5, 23),
    ]


def test_feed_is_frozen_after_four_consecutive_identical_readings(answer):
    facts = series(
        "pm2_5", [1, 1, 1, -1, -1, -1, -1, ..., -1, *[None] * 4], pm10=0, no2=2
    )
    assert answer(
        "frozen_feed_runs", "hour(first_hour)", "n_hours", **make_star_tables(facts)
    ) == [(3, 4)]


def test_spike_must_exceed_three_times_median_of_twelve_nearby_readings(answer):
    baseline = [0.1] * 6 + [0.3] * 6
    facts = (
        series("pm2_5", [*baseline, 0.6001])
        + series("pm2_5", [*baseline, 0.6], 2)
        + series("pm2_5", [*baseline, ..., 9], 3)
    )
    assert answer("pm_spikes", **make_star_tables(facts)) == [
        (1, T0 + 12 * HOUR, 0.6001, 0.2, 12)
    ]


def test_far_future_fact_is_retained_without_row_explosion(answer):
    facts = series("aqi", [1, 1, 1, ..., 1]) + series("aqi", [2, 2, ..., ..., 2], 2)
    facts += series("aqi", [3], 3) + [{"id_city": 3, "start": LAST_HOUR, "aqi": 3}]
    outage_hours = (LAST_HOUR - T0) // HOUR - 5
    assert answer("network_outages", **make_star_tables(facts)) == [
        (T0 + 2 * HOUR, T0 + 3 * HOUR, 2, 3, 5),
        (T0 + 5 * HOUR, LAST_HOUR - HOUR, outage_hours, 1, outage_hours),
    ]
    assert answer("coverage_adjusted_aqi", "city", "n_days", **make_star_tables(facts))[
        2
    ] == ("City 3", 2)


def test_finds_neighbours_within_30_km_across_antimeridian(answer):
    facts = series("pm2_5", [1, 2, 3, 4], aqi=3) + series(
        "pm2_5", [6, 4, 2, -1], 2, aqi=4
    )
    facts += (
        series("aqi", [3, 2], 3)
        + series("aqi", [5], 4)
        + series("aqi", [3], 2, first_hour=24)
    )
    longitudes = (179.9, -180.1 + JUST_NEAR, -180.1 + 2 * JUST_NEAR, 179.9 - JUST_FAR)
    tables = make_star_tables(facts) | {"dim_city": make_equator_cities(*longitudes)}
    columns = (
        "id_city_a",
        "id_city_b",
        "n_hours",
        "mean_abs_difference",
        "round(correlation, 9)",
    )
    assert answer("neighbour_city_correlation", *columns, **tables) == [
        (1, 2, 3, 8 / 3, -1),
        (2, 3, 0, None, None),
    ]
    assert answer(
        "airshed_groups", "id_city", "group_id", "n_cities", "n_facts", **tables
    ) == [
        *((n, 1, 3, 11) for n in (1, 2, 3)),
        (4, 4, 1, 1),
    ]
    assert answer("regional_episodes", **tables) == [
        (date(2024, 3, 1), 1, date(2024, 3, 2), 2, 3, 4.0),
        (date(2024, 3, 1), 4, date(2024, 3, 1), 1, 1, 5.0),
    ]


def test_unmatched_file_maps_to_city_within_radius_with_ties_broken_by_slug(answer):
    cities = [(slug, slug, "N", 0.0, 0.0) for slug in ("b", "a")]
    files = [
        (f"raw/x/{lon}.json", '{"coord": {"lat": 0, "lon": %s}}' % lon)
        for lon in (JUST_NEAR, JUST_FAR, 181)
    ]
    actual = answer(
        "stray_file_nearest_city",
        "file_path",
        "nearest_slug",
        raw_files=files,
        city_registry=cities,
    )
    assert [slug for _, slug in actual] == ["a", None, None]


def test_dense_area_correlation_matches_brute_force_without_shuffling_hourly_pairs(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    n_cities, n_hours = 150, 200
    values = np.random.default_rng(0).integers(0, 500, (n_cities, n_hours)) / 4
    star_schema = make_star_schema(
        spark,
        [
            fact
            for n, row in enumerate(values, 1)
            for fact in series("pm2_5", list(row), n)
        ],
    )
    star_schema = replace(
        star_schema,
        cities=make_dataframe(
            spark,
            DIM_CITY.schema(),
            make_equator_cities(*np.linspace(1, 1.1, n_cities)),
        ),
    )

    result_df = correlate_neighbours(star_schema, cities_per_block=50)
    actual = sorted(result_df.collect())
    assert (
        rows_shuffled(result_df._jdf.queryExecution().executedPlan())
        < len(actual) * n_hours / 10
    )
    correlations = np.corrcoef(values)
    expected = [
        (
            a + 1,
            b + 1,
            n_hours,
            np.abs(values[a] - values[b]).mean(),
            correlations[a, b],
        )
        for a, b in combinations(range(n_cities), 2)
    ]
    assert np.allclose(np.delete(actual, 2, axis=1), expected, rtol=0, atol=1e-9)
