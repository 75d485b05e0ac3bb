"""Tests for warehouse loads: idempotency, validation before publishing, and recovery from interruption."""

from contextlib import nullcontext
from datetime import date
from unittest.mock import Mock

import pytest

from airlake import schemas
from airlake.plans import hourly
from airlake.plans.exports import DailySummary, export_denormalized
from airlake.plans.staged import ResumableLoad, TableCounts, merge_dimension
from airlake.sources.clean_csv import HEADER
from airlake.sources.dataset import Dataset
from airlake.sources.folders import Staging
from airlake.warehouse.changes import count_violations
from airlake.warehouse.rules import DIM_CITY
from airlake.warehouse.star import Star
from airlake.warehouse.store import Warehouse
from tests.builders import (
    at,
    list_data_files,
    make_dataframe,
    make_dim_time_row,
    rows_of,
    make_star_schema,
)


@pytest.fixture
def star(spark):
    """Star schema with one city and one fact per month from January to March (id_time 3, 2 and 1)."""
    return make_star_schema(
        spark,
        [
            {"id_city": 1, "start": at(f"2024-0{m}-01"), "aqi": m, "co": 7}
            for m in (1, 2, 3)
        ],
    )


@pytest.fixture
def warehouse(spark, star, tmp_path):
    return Warehouse(spark, str(tmp_path)).restore(star)


@pytest.fixture
def stagings(monkeypatch):
    """Record every staging directory created during the test."""
    staging_dirs = []
    original_enter = Staging.__enter__
    monkeypatch.setattr(
        Staging,
        "__enter__",
        lambda staging: staging_dirs.append(staging) or original_enter(staging),
    )
    return staging_dirs


def test_count_violations_detects_every_violation_type(star):
    invalid_star = Star(
        star.cities.selectExpr(
            "id_city",
            "repeat('x', 101) AS name",
            "country",
            "NULL AS latitude",
            "longitude",
        ),
        star.hours.filter("id_time > 1").replace(1, 13, "month"),
        star.facts.replace(2, 1, "id_fact"),
    )
    assert count_violations(star).isEmpty()
    assert [rule for rule, _ in rows_of(count_violations(invalid_star))] == [
        "dim_city.latitude missing",
        "dim_city.name too_long",
        "dim_time.month out_of_range",
        "fact_aqi (id_fact) repeated",
        "fact_aqi.id_time unknown",
    ]


def test_date_range_filter_prunes_partitions(warehouse, tmp_path):
    # Corrupt the January files so that scanning that partition would raise.
    for file in list_data_files(tmp_path / "fact_aqi/part=2024-01"):
        file.write_text("damaged")
    assert rows_of(warehouse.star(since=date(2024, 2, 1)).facts, "aqi") == [(2,), (3,)]
    assert rows_of(warehouse.star(date(2024, 2, 2), date(2024, 3, 1)).facts, "aqi") == [
        (3,)
    ]
    assert warehouse.star(until=date(2023, 12, 31)).facts.isEmpty()


def test_merge_dimension_preserves_surrogate_keys_on_rerun(spark, warehouse):
    staged_df = make_dataframe(
        spark,
        schemas.STAGED_CITIES,
        [(n, f"City {n}", "Norland", 5.0, 5.0) for n in range(4)],
    )
    assert merge_dimension(DIM_CITY, staged_df, warehouse) == {
        "inserted": 3,
        "unchanged": 1,
    }
    expected_cities = rows_of(warehouse.cities.read())
    assert merge_dimension(DIM_CITY, staged_df, warehouse) == {"unchanged": 4}
    assert rows_of(warehouse.cities.read()) == expected_cities


def test_load_interrupted_after_each_step_resumes_without_data_loss(
    spark, warehouse, stagings
):
    # City IDs 2 to 40 are not in dim_city when the load starts, though the new city will be assigned one of them.
    fact_rows = [(0, 3, 1, 5), (1, 2, 1, 4), *((n, 1, n, 1) for n in range(2, 41))]
    staged_star = Star(
        make_dataframe(spark, schemas.STAGED_CITIES, [(0, "New", "Norland", 1.0, 1.0)]),
        make_dataframe(
            spark,
            schemas.STAGED_HOURS,
            [
                make_dim_time_row(0, at("2024-04-01")),
                make_dim_time_row(1, at("2024-03-01")),
                (2,),
            ],
        ),
        make_dataframe(spark, schemas.STAGED_FACTS, fact_rows),
    )

    def interrupt_load(table: str) -> None:
        raise InterruptedError(table)

    for step in ("dim_city", "dim_time", "fact_aqi", "fact_aqi"):
        with pytest.raises(InterruptedError, match=step):
            ResumableLoad(staged_star, warehouse, "monday").run(
                interrupt_load, partitions_per_step=1
            )
        assert bool(warehouse.facts.folder.read_note("pending")) == (step == "fact_aqi")
        assert rows_of(warehouse.facts.read(), "id_fact", "id_time") == [
            (1, 3),
            (2, 2),
            (3, 1),
        ]

    assert ResumableLoad(staged_star, warehouse, "monday").run() == {
        "dim_city": TableCounts(1, 1, 0, 1, 0),
        "dim_time": TableCounts(3, 3, 1, 1, 1),
        "fact_aqi": TableCounts(3, 41, 39, 0, 2),
    }
    assert rows_of(warehouse.facts.read(), "id_fact", "aqi") == [(1, 5), (2, 4), (3, 3)]
    assert not any(
        list_data_files(staging.path.removeprefix("file:")) for staging in stagings
    )


def test_surrogate_keys_stay_unique_when_existing_key_is_bigint_max(
    spark, star, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.cities.overwrite(
        star.cities.selectExpr(f"{2**63 - 1} AS id_city", *star.cities.columns[1:])
    )
    merge_dimension(
        DIM_CITY,
        make_dataframe(spark, schemas.STAGED_CITIES, [(0, "New", "Norland", 1.0, 1.0)]),
        warehouse,
    )
    assert len(set(rows_of(warehouse.cities.read(), "id_city"))) == 2


def test_summary_refresh_reads_only_affected_partitions(spark, warehouse, tmp_path):
    summary = DailySummary(spark, str(tmp_path / "summary"))
    # Corrupt the January files so that scanning that partition would raise.
    for file in list_data_files(tmp_path / "fact_aqi/part=2024-01"):
        file.write_text("damaged")
    dataset = Dataset(spark, str(tmp_path))
    summary.refresh(
        dataset.star_between,
        loaded=warehouse.star(since=date(2024, 3, 1)).timed_facts(),
    )
    assert rows_of(summary.read(), "max_aqi") == [(3,)]


def test_summary_refresh_reflects_updated_facts_and_preserves_other_partitions(
    spark, star, tmp_path
):
    summary = DailySummary(spark, str(tmp_path))
    summary.rebuild(star.timed_facts())
    january_files = list_data_files(tmp_path / "part=2024-01")
    updated_star = Star(star.cities, star.hours, star.facts.replace(3, 5, "aqi"))
    for _ in range(2):
        summary.refresh(
            lambda start_date, end_date: updated_star,
            loaded=updated_star.timed_facts().filter("month = 3"),
        )
        assert rows_of(summary.read(), "n_facts", "max_aqi") == [(1, 1), (1, 2), (1, 5)]
    assert list_data_files(tmp_path / "part=2024-01") == january_files


def test_export_denormalized_overwrites_previous_export(star, tmp_path):
    export_denormalized(star, str(tmp_path))
    assert (
        export_denormalized(
            Star(star.cities, star.hours, star.facts.filter("aqi = 2")), str(tmp_path)
        ).count()
        == 1
    )
    assert [file.parent.name for file in list_data_files(tmp_path)] == ["part=2024-02"]


@pytest.mark.parametrize(("n_failures", "afterwards"), [(2, ["load"]), (3, [])])
def test_run_hourly_retries_stage_twice_and_aborts_when_retries_are_exhausted(
    monkeypatch, n_failures, afterwards
):
    stage_calls, retry_delays = [], []

    def make_stage_stub(name: str):
        def run(*_):
            stage_calls.append(name)
            if name == "clean" and stage_calls.count(name) <= n_failures:
                raise OSError("made-up failure")
            return Mock(clean_rows=1)

        return run

    for function_name, name in (
        ("collect_current", "collect"),
        ("rebuild_clean", "clean"),
        ("load_clean", "load"),
    ):
        monkeypatch.setattr(hourly, function_name, make_stage_stub(name))
    monkeypatch.setattr(hourly, "time", Mock(sleep=retry_delays.append))
    with pytest.raises(OSError) if n_failures > 2 else nullcontext():
        hourly.run_hourly(*[Mock()] * 6)
    assert stage_calls == [
        "collect",
        "clean",
        "clean",
        "clean",
        *afterwards,
    ] and retry_delays == [300, 300]
