"""Test the physical plan properties that affect scalability, and the row order of sorted reports."""

import re

import pytest

from airlake.catalog import get_named_queries
from airlake.quality.calls import get_latest_reading_at_failure
from airlake.quality.readings import find_revised_readings
from airlake.reports import cities
from airlake.schemas import CALLS, RAW_READINGS
from airlake.sources.folders import materialize
from tests.builders import HOUR, at, make_dataframe, rows_shuffled, make_star_schema

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(spark, data_root, settings, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(name: str) -> str:
        QUERIES[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["city_overview", "pm_spikes", "smoothed_pm_level", "last_known_at_failure"]
    + [
        "fetch_failure_report",
        "coverage_gaps",
        "union_raw_batches",
        "backfill_plan",
        "check_foreign_keys",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_single_partition_or_python_udf(
    plan_of, name
):
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan_of(name))


@pytest.mark.parametrize("name", ["rolling_pollutant_means", "pm_spikes"])
def test_time_series_shuffle_key_includes_city_and_block(plan_of, name):
    shuffle_keys = re.findall(r"hashpartitioning\((id_city.*?)\)", plan_of(name))
    assert len(shuffle_keys) == 1 and "_block" in shuffle_keys[0]


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<id_city:bigint,aqi:smallint>" in plan_of(
        "avg_aqi_by_city"
    )
    assert "ReadSchema: struct<file_path:string>" in plan_of("unknown_city_report")
    assert "EqualTo(name,Vessary Quay)" in plan_of("daily_aqi_trend")


@pytest.mark.parametrize("name", ["component_census", "coordinate_drift"])
def test_raw_json_is_parsed_once_and_never_shuffled(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert not re.search(r"Exchange\nInput .*content#", plan)


def test_revision_detection_shuffles_each_reading_once(spark, settings, written_plans):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    readings = [
        {
            "city_slug": "alder",
            "observed_at": at("2024-01-01") + n * HOUR,
            "aqi": aqi,
            "source_file": file,
            "pos": n,
        }
        for n in range(5000)
        for file, aqi in (("first", 1), ("second", 1 if n % 10 else 2))
    ]
    assert (
        materialize(
            find_revised_readings(
                make_dataframe(spark, RAW_READINGS, readings).coalesce(4)
            )
        ).count()
        == 500
    )
    assert sum(map(rows_shuffled, written_plans)) < 1.1 * len(readings)


def test_latest_reading_at_failure_shuffles_about_one_row_per_fetch(
    spark, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    times = [at("2024-01-01") + n * HOUR / 12 for n in range(5000)]
    current = [
        {"observed_at": time, "fetched_at": time, "source_file": f"{time}", "pos": 0}
        for time in times
    ]
    history = [
        row | {"fetched_at": times[-1], "source_file": "history", "pos": n}
        for n, row in enumerate(current)
    ]
    readings = make_dataframe(
        spark, RAW_READINGS, [row | {"city_slug": "alder"} for row in current + history]
    )
    calls = make_dataframe(
        spark,
        CALLS,
        [(n, "alder", None, None, time, 503) for n, time in enumerate(times[::500])],
    )
    assert (
        materialize(get_latest_reading_at_failure(calls, readings))
        .filter("age_seconds = 0")
        .count()
        == 10
    )
    assert sum(map(rows_shuffled, written_plans)) < 1.1 * len(times)


def test_sorted_reports_return_rows_in_order(spark):
    facts = [
        (1, "03-03", 1),
        (1, "03-01", 2),
        (1, "03-02", 3),
        (2, "03-01", 5),
        (3, "03-01", None),
        (3, "03-02", None),
    ]
    star = make_star_schema(
        spark,
        [
            {"id_city": city, "start": at(f"2024-{day}"), "aqi": aqi}
            for city, day, aqi in facts
        ],
    )
    assert [row.n_readings for row in cities.overview(star).collect()] == [3, 2, 1]
    assert [row.avg_aqi for row in cities.mean_aqi_by_city(star).collect()] == [
        None,
        5,
        2,
    ]
    assert [row.avg_aqi for row in cities.daily_index(star, "City 1").collect()] == [
        2,
        3,
        1,
    ]
    assert cities.daily_index(star, "city 1").isEmpty()
