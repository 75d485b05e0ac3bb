"""Tests for the data quality audits, using hand-written boundary cases. All invalid data is synthetic."""

import json
import math
import random
from datetime import date, timedelta

import pytest

from airlake.plans.collect import build_gap_requests
from airlake.sources.clean_csv import HEADER
from tests.builders import (
    HOUR,
    REGISTRY,
    at,
    entry,
    payload,
    make_raw_file,
    registry,
    rows_of,
    make_star_schema,
    make_star_tables,
)

T0, DAY = at("2024-03-01"), date(2024, 3, 1)


def timestamp_after(seconds: float):
    return T0 + timedelta(seconds=seconds)


def make_reading(
    observed_offset: float,
    fetched_offset: float | None,
    slug: str = "alder",
    file: str = "f",
    pos: int = 0,
    **measures,
):
    timestamps = {
        "observed_at": timestamp_after(observed_offset),
        "fetched_at": (
            None if fetched_offset is None else timestamp_after(fetched_offset)
        ),
    }
    return {"city_slug": slug, "source_file": file, "pos": pos} | timestamps | measures


def test_not_null_check_flags_null_and_nan_but_not_blank_strings(answer):
    cities = [(7, "", None, math.nan, 1.0), (3, " ", "N", None, 1.0)]
    result = {row[:2]: row[2:] for row in answer("check_not_null", staging_city=cities)}
    assert len(result) == 12 and result["staging_fact", "id_time"] == (0, 0, None, True)
    assert [
        result["staging_city", column] for column in ("name", "country", "latitude")
    ] == [
        (2, 0, None, True),
        (2, 1, 7, False),
        (2, 2, 3, False),
    ]


def test_range_check_is_inclusive_and_allows_nulls(answer):
    values = [(0, 1), (23, 12), (None, None), (24, 0), (-1, 12), (0, 13)]
    hours = [
        {"row_no": n, "hour": hour, "month": month}
        for n, (hour, month) in enumerate(values)
    ]
    assert answer("check_ranges", staging_time=hours) == [
        (3, "hour", 24, 0, 23),
        (3, "month", 0, 1, 12),
        (4, "hour", -1, 0, 23),
        (5, "month", 13, 1, 12),
    ]


def test_unique_check_matches_keys_exactly_and_distinguishes_null_from_nan(answer):
    cities = [
        ("A", "N", math.nan),
        ("A", "N", math.nan),
        ("A", "N", None),
        ("A ", "N"),
        ("a", "N"),
    ]
    cities += [("B", None), ("B", None)]
    staged = [(n, *city) for n, city in enumerate(cities)]
    assert answer(
        "check_unique", staging_city=staged, staging_time=[(8, DAY, 5), (9, DAY, 5)]
    ) == [
        ("staging_city", "A", "N", 3, 2, 0, 2),
        ("staging_time", "2024-03-01", "5", 2, 1, 8, 9),
    ]


def test_foreign_key_check_reports_each_violation_and_allows_nulls(answer):
    facts = [(0, 1, 1), (1, None, 9), (2, 9, 9)]
    assert answer(
        "check_foreign_keys",
        staging_fact=facts,
        **make_star_tables([{"id_city": 1, "start": T0}]),
    ) == [
        (1, "id_city", 9, 2),
        (2, "id_city", 9, 2),
        (2, "id_time", 9, 1),
    ]


def test_type_bounds_check_detects_overflow_after_rounding(answer):
    cities = [(0, "🌫" * 100, "x" * 100 + " ", 999.9999994, -999.9999995)]
    facts = [
        (0, 1, 1, 32767, 999999.9999, 999999.99996, math.nan, -math.inf),
        (1, 1, 1, -32769),
    ]
    assert answer("check_type_bounds", staging_city=cities, staging_fact=facts) == [
        ("staging_city", 0, "country", "too_long"),
        ("staging_city", 0, "longitude", "overflow"),
        ("staging_fact", 0, "no", "overflow"),
        ("staging_fact", 0, "o3", "overflow"),
        ("staging_fact", 1, "aqi", "overflow"),
    ]


def test_registry_check_reports_duplicate_and_invalid_entries(answer):
    cities = [
        ("éa_b", "Éa B", "N", 90.0, -180.0),
        ("x", "X", "N", 0.0, 0.0),
        ("x2", "X", "N", math.nan, 0.0),
    ]
    assert answer("registry_check", "city_slug", "problem", city_registry=cities) == [
        *(("x", problem) for problem in ("place_repeated", "slug_clash")),
        *(
            ("x2", problem)
            for problem in ("off_map", "place_repeated", "slug_clash", "slug_mismatch")
        ),
    ]


def test_recovery_requires_strictly_later_retry_within_600_seconds(answer):
    retry_delays = {"a": 600, "b": 600.001, "c": 0}
    calls = [(slug, None, None, T0, 503) for slug in retry_delays] + [
        ("d", 1, 2, timestamp_after(-1), None),
        ("d", 1, 3, T0, 200),
    ]
    calls += [
        (slug, None, None, timestamp_after(delay), 200)
        for slug, delay in retry_delays.items()
    ]
    assert answer(
        "fetch_failure_report",
        api_responses=[(n, *call) for n, call in enumerate(calls)],
    ) == [
        (date(2024, 2, 29), "history", "no_answer", 1, 1, 0),
        (DAY, "current", "503", 3, 3, 1),
    ]


def test_last_known_reading_ignores_later_fetches_and_backfilled_history(answer):
    readings = [
        make_reading(10, 100, aqi=1),
        make_reading(-500, 99, pos=1, aqi=2),
        make_reading(50, 101, pos=2, aqi=3),
    ]
    calls = [
        (1, "alder", None, None, timestamp_after(100), 500),
        (2, "alder", None, None, timestamp_after(98), None),
    ]
    result = answer(
        "last_known_at_failure",
        "call_id",
        "aqi",
        "age_seconds",
        api_responses=calls,
        raw_readings=readings,
    )
    assert result == [(1, 1, 90), (2, None, None)]


def test_last_known_reading_matches_brute_force_on_day_boundaries_and_ties(answer):
    rng = random.Random(1)
    slugs = [f"town_{n}" for n in range(60)]
    offsets = [
        86400 * day + second
        for day in (-20_000, 0, 1, 2, 40)
        for second in (-0.000001, 0, 0.000001, 60, 7200)
    ]
    readings = [
        make_reading(
            n // 4 * 60,
            offsets[n],
            rng.choice(slugs),
            f"f{rng.random()}",
            rng.randrange(3),
            aqi=aqi,
        )
        for aqi, n in enumerate(rng.choices(range(len(offsets)), k=1500))
    ]
    calls = [
        (n, rng.choice(slugs), None, None, timestamp_after(rng.choice(offsets)), 500)
        for n in range(400)
    ]

    def get_last_known_aqi(slug, failed_at):
        candidates = [
            row
            for row in readings
            if row["city_slug"] == slug and row["fetched_at"] <= failed_at
        ]
        sort_columns = ("observed_at", "fetched_at", "source_file", "pos", "aqi")
        return max(
            ([row[column] for column in sort_columns] for row in candidates),
            default=[None],
        )[-1]

    result = answer(
        "last_known_at_failure",
        "call_id",
        "aqi",
        api_responses=calls,
        raw_readings=readings,
    )
    assert result == [
        (n, get_last_known_aqi(slug, failed_at))
        for n, slug, _, _, failed_at, _ in calls
    ]


def test_last_known_reading_handles_null_keys_and_duplicates(answer):
    readings = [
        make_reading(1, 5, pos=None, aqi=1),
        make_reading(2, None, pos=1, aqi=2),
        make_reading(3, 5, slug=None, aqi=3),
    ]
    readings += [make_reading(4, 6, pos=2, aqi=4) | {"observed_at": None}]
    calls = [
        (1, "alder", None, None, timestamp_after(9)),
        (2, None, None, None, timestamp_after(9)),
        (3, "alder"),
    ]
    result = answer(
        "last_known_at_failure",
        "call_id",
        "aqi",
        api_responses=calls * 2,
        raw_readings=readings * 2,
    )
    assert result == [(1, 1)] * 2
    assert answer("last_known_at_failure", "call_id", "aqi", api_responses=calls) == [
        (1, None)
    ]


RAW_FILES = [
    make_raw_file(
        "alder",
        "2024-03-01 01:00",
        entry("2024-03-01 00:00", co=1),
        {"dt": 5},
        entry("2024-03-01 00:59:59"),
    ),
    make_raw_file(
        "alder", "2024-03-01 02:00", entry("2024-03-01 00:00", co=None, CO=7)
    ),
    make_raw_file("new_birch", "2024-03-01 01:00"),
    make_raw_file("Alder", "2024-03-01 03:00"),
    ("raw/Alder/x_20240230T000000.json", ""),
    ("raw/alder/empty.json", ""),
    ("raw/alder/upper.JSON", payload(entry("2024-03-01"))),
]


def test_raw_file_audits_report_verdicts_and_counts(answer):
    tables = {"raw_files": RAW_FILES, "city_registry": REGISTRY}
    assert answer("unknown_city_report", **tables) == [
        ("Alder", 2, timestamp_after(10800), timestamp_after(10800))
    ]
    audit = {
        row[0]: row[1:]
        for row in answer(
            "raw_file_audit", "file_path", "verdict", "n_incomplete", **tables
        )
    }
    verdicts = [
        "ok",
        "ok",
        "no_entries",
        "unknown_city",
        "unknown_city",
        "unreadable",
        "ignored",
    ]
    assert [audit[path] for path, _ in RAW_FILES] == list(
        zip(verdicts, [1, 0, *[None] * 5])
    )
    assert dict(answer("run_stage_counts", **tables)) == (
        {
            "planned_calls": 24,
            "files_found": 6,
            "files_skipped": 2,
            "files_unreadable": 1,
            "readings": 3,
        }
        | {"clean_rows": 2, "cities_staged": 1, "hours_staged": 1, "facts_staged": 1}
    )


def test_duplicate_component_key_counts_once_with_last_value(answer):
    duplicate_key_file = (
        "raw/other/x.json",
        '{"list": [{"dt": 0, "components": {"co": 9, "co": 3}}]}',
    )
    columns = (
        "component",
        "is_stored",
        "n_entries",
        "n_null",
        "n_folders",
        "min_value",
        "max_value",
    )
    assert answer(
        "component_census", *columns, raw_files=[*RAW_FILES, duplicate_key_file]
    ) == [
        ("CO", False, 1, 0, 1, 7, 7),
        ("co", True, 3, 1, 2, 1, 3),
    ]


def test_union_preserves_duplicates_and_original_entry_positions(answer):
    calls = [
        (status, "x", None, None, T0, status, payload(None, entry("2024-03-01")))
        for status in (200, 500)
    ]
    tables = {
        "raw_files": RAW_FILES,
        "api_responses": calls,
        "raw_readings": [make_reading(0, None, pos=7)] * 2,
    }
    assert answer("union_raw_batches", "origin", "pos", **tables) == [
        *[("archive", 7)] * 2,
        ("call", 1),
        *(("file", pos) for pos in (0, 0, 2)),
    ]


def test_coordinate_drift_flags_distances_over_five_kilometres(answer):
    # A degree of latitude is 111.195 km.
    latitudes = [48.8, 48.844, 48.846, 90.1]
    files = [
        (f"raw/alder/{lat}.json", json.dumps({"coord": {"lat": lat, "lon": 2.3}}))
        for lat in latitudes
    ]
    (result,) = answer("coordinate_drift", raw_files=files, city_registry=REGISTRY)
    assert result == (
        "alder",
        3,
        2,
        1,
        pytest.approx(0.03 * 111.195, 1e-5),
        pytest.approx(0.046 * 111.195, 1e-5),
    )


def test_rows_per_city_merges_slug_aliases_and_distinguishes_countries(answer):
    cities = [
        ("alder", "Alder", "N", 0.0, 0.0),
        ("twin", "Alder", "N", 0.0, 0.0),
        ("abroad", "Alder", "S", 0.0, 0.0),
    ]
    readings = [
        make_reading(0, 0),
        make_reading(0, 0),
        make_reading(0, 0, "twin"),
        make_reading(3599, 0),
        make_reading(0, 0, "abroad"),
    ]
    assert answer("rows_per_city", raw_readings=readings, city_registry=cities) == [
        ("Alder", 5, 3, 2)
    ]


def test_plausibility_of_borderline_readings(answer):
    valid_measures = dict.fromkeys(
        ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"), 0.0
    ) | {"aqi": 5}
    overrides = [
        {},
        {"aqi": 6},
        {"pm10": -9999.0},
        {"pm2_5": 0.1},
        {"co": math.nan},
        dict.fromkeys(valid_measures),
    ]
    readings = [
        make_reading(0, 0, pos=n, **valid_measures | override)
        for n, override in enumerate(overrides)
    ]
    assert answer("reading_plausibility", raw_readings=readings * 2) == [
        ("alder", 6, 1, 1, 1, 2, 1, 1)
    ]


def test_revision_requires_changed_measures(answer):
    unchanged = [make_reading(1, n, pos=n, co=math.nan) for n in (1, 2)]
    revised = [
        make_reading(0, 5, file="a", aqi=2),
        make_reading(0, 5, file="b"),
        make_reading(0, None, file="z", aqi=2),
    ]
    columns = (
        "n_deliveries",
        "n_versions",
        "first_file",
        "first_aqi",
        "last_file",
        "last_aqi",
    )
    assert answer(
        "revised_readings", *columns, raw_readings=unchanged + revised * 2
    ) == [(3, 2, "z", 2, "b", None)]


@pytest.mark.parametrize("n_quiet_days", [0, 2000], ids=["crowded day", "ordinary day"])
def test_revisions_handle_null_keys_duplicates_and_float_edge_cases(
    answer, n_quiet_days
):
    pairs = [
        (None, None),
        (math.nan, math.nan),
        (0.0, -0.0),
        (None, math.nan),
        (None, 0.0),
        (1.0, 1.00001),
    ]
    readings = [
        make_reading(n, pos, file=f"f{n}", pos=pos, nh3=x)
        for n, xs in enumerate(pairs)
        for pos, x in enumerate(xs)
    ]
    readings += [
        make_reading(6, 0, file="g", pm2_5=-0.0),
        make_reading(6, 0, file="h", pm10=-0.0),
    ]
    for key in ("city_slug", "observed_at"):
        readings += [
            make_reading(7, 0, file=key, pos=n, aqi=n) | {key: None} for n in (1, 2)
        ]
    unrevised = [
        make_reading(86400 * n, None, pos=n) for n in range(1, n_quiet_days + 1)
    ]
    columns = ("observed_at", "n_deliveries", "n_versions", "string(first_pm2_5)")
    result = answer("revised_readings", *columns, raw_readings=readings * 2 + unrevised)
    assert result == [(timestamp_after(n), 2, 2, None) for n in (3, 4, 5)] + [
        (timestamp_after(6), 2, 2, "0.0")
    ]
    assert answer("revised_readings", raw_readings=unrevised) == []


def test_lag_classes_have_exclusive_upper_bounds(answer):
    lags = [-1, 0, 3599, 3600, 86400, 2591999, 2592000]
    readings = [make_reading(n, n + lag, pos=n) for n, lag in enumerate(lags)] + [
        make_reading(9, None),
        make_reading(0, 9**7),
    ]
    assert answer(
        "arrival_lag_profile",
        "lag_class",
        "max_lag_seconds",
        "share * 8",
        raw_readings=readings,
    ) == [
        ("early", -1, 1),
        ("older", 2592000, 1),
        ("unknown", None, 1),
        ("within_30_days", 2591999, 2),
        ("within_day", 3600, 1),
        ("within_hour", 3599, 2),
    ]


def test_reconciles_clean_rows_with_warehouse(answer):
    facts = [{"id_city": 1, "start": T0 + n * HOUR, "co": 1.0001} for n in range(3)] + [
        {"id_city": 2, "start": T0}
    ]
    values = [(0, 5.0), (1, 1.00005), (3600, 1e6), (10800, 1.0)]
    clean_rows = [
        ("City 1", "Norland", 0.0, 0.0, timestamp_after(offset), None, co)
        for offset, co in values
    ]
    tables = make_star_tables(facts) | {"clean_readings": clean_rows}
    assert answer("volume_reconciliation", **tables) == [(4, 3, 2, 6, 2, 4 / 6)]
    assert [row[3:] for row in answer("clean_warehouse_diff", **tables)] == [
        (1, 1, 1, 1),
        (0, 0, 0, 1),
    ]
    assert answer("clean_rejection_report", "reason", "n_rows", **tables) == [
        ("co overflow", 1)
    ]


def test_gap_requests_are_narrowed_to_missing_hours(spark):
    hours = [n for n in range(1440) if n not in (3, 719)]
    star = make_star_schema(
        spark, [{"id_city": 1, "start": T0 + n * HOUR} for n in hours]
    )
    cities_df = registry(spark).limit(1).replace("Alder", "City 1")
    start_epoch = int(T0.timestamp())
    requests_df = build_gap_requests(
        cities_df, star, start_epoch + 1440 * 3600, n_windows=2
    )
    assert rows_of(
        requests_df, "window_no", "start_epoch", "end_epoch", "n_missing"
    ) == [(1, start_epoch + 3 * 3600, start_epoch + 719 * 3600, 2)]


def test_contract_check_compares_rows_across_malformed_lines_and_line_number_gaps(
    answer,
):
    def make_line(city: str, time: str, aqi: str = "") -> str:
        return f"{city},N,1,2,2024-03-01 {time}+00:00,{aqi},,,,,,,,"

    lines = [
        (-5, make_line("a", "10:59:59", "5")),
        (0, HEADER),
        (1, "damage"),
        (2**50, make_line("a", "10:00:00", "6")),
    ]
    lines += [
        (2**50 + n, make_line(*fields))
        for n, fields in enumerate([("a", "10:00:00"), ("B", "11:00:00")], 1)
    ]
    assert answer(
        "clean_contract_check",
        "line_no",
        "problem",
        "other_line_no",
        clean_csv_lines=lines,
    ) == [
        (2**50, "off_scale", None),
        (2**50, "out_of_order", -5),
        (2**50, "repeated_hour", -5),
        (2**50 + 1, "repeated_key", 2**50),
        (2**50 + 2, "out_of_order", 2**50 + 1),
    ]
