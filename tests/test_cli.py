"""End-to-end CLI tests on a small data lake, from ingestion to reporting."""

import pytest

from airlake import schemas
from airlake.cli import main
from airlake.sources.registry import read_registry
from airlake.warehouse.store import Warehouse
from tests.builders import (
    at,
    entry,
    make_dataframe,
    payload,
    make_raw_file,
    rows_of,
    make_star_schema,
)

REGISTRY_CSV = 'city,country,latitude,longitude\nAlder,Norland,48.8,2.3\nNew Birch,"Sudland, The",28.6,77.2\n'


@pytest.fixture
def lake(spark, tmp_path):
    (tmp_path / "registry.csv").write_text(REGISTRY_CSV)
    path, content = make_raw_file(
        "alder", "2024-03-01 10:05", entry("2024-03-01 10:00", 2)
    )
    (tmp_path / path).parent.mkdir(parents=True)
    (tmp_path / path).write_text(content)
    calls = [
        (
            1,
            "new_birch",
            None,
            None,
            at("2024-03-02 10:01"),
            200,
            payload(entry("2024-03-02 10:00", 5)),
        ),
        (
            2,
            "alder",
            1706918400,
            1709510400,
            at("2024-03-04"),
            200,
            payload(entry("2024-02-20", 3)),
        ),
    ]
    make_dataframe(spark, schemas.CALLS, calls).write.parquet(
        str(tmp_path / "recorded")
    )
    return str(tmp_path)


def parse_printed_rows(capsys) -> list[list[str]]:
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]]


def test_hourly_backfill_and_refresh_end_to_end(lake, capsys):
    main(["hourly", lake, "--recorded", f"{lake}/recorded"])
    assert "clean_rows=2" in capsys.readouterr().out
    main(["ranking", lake])
    assert parse_printed_rows(capsys) == [["New Birch", "5.0"], ["Alder", "2.0"]]

    main(
        [
            "backfill",
            lake,
            "--recorded",
            f"{lake}/recorded",
            "--as-of",
            "2024-03-04T01:00+01:00",
            "--windows",
            "1",
        ]
    )
    assert sorted(row[5] for row in parse_printed_rows(capsys)) == [
        "landed",
        "unanswered",
    ]
    main(["refresh", lake])
    main(["trend", lake, "Alder"])
    assert parse_printed_rows(capsys) == [["2024-02-20", "3.0"], ["2024-03-01", "2.0"]]
    main(
        [
            "sql",
            lake,
            "SELECT country, count(*) FROM fact_aqi JOIN dim_city USING (id_city) GROUP BY 1 ORDER BY 2",
        ]
    )
    assert parse_printed_rows(capsys) == [["Sudland, The", "1"], ["Norland", "2"]]
    main(["query", f"{lake}/warehouse", "coverage_gaps"])
    assert parse_printed_rows(capsys) == [
        ["Alder", "Norland", "2024-02-20 01:00:00", "2024-03-01 09:00:00", "249"]
    ]


def test_create_requires_drop_flag_to_delete_existing_facts(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.restore(
        make_star_schema(spark, [{"id_city": 1, "start": at("2024-03-01")}])
    )
    with pytest.raises(SystemExit, match="--drop"):
        main(["create", str(tmp_path)])
    assert warehouse.facts.read().count() == 1
    main(["create", str(tmp_path), "--drop"])
    assert warehouse.facts.read().isEmpty()


@pytest.mark.parametrize("command", ["ranking", "load"])
def test_nonexistent_lake_path_exits_with_error(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="does not exist"):
        main([command, str(tmp_path / "lkae")])


def test_named_query_writes_parquet_output(spark, data_root, tmp_path):
    main(
        [
            "query",
            str(data_root / "sf0.001"),
            "volume_reconciliation",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out")), "n_facts > 0") == [
        (True,)
    ]


def test_live_provider_requires_api_key(lake, monkeypatch):
    monkeypatch.delenv("AIRLAKE_PROVIDER_KEY", raising=False)
    with pytest.raises(SystemExit, match="AIRLAKE_PROVIDER_KEY"):
        main(["collect", lake, "--provider-url", "https://provider.invalid"])


@pytest.mark.parametrize("row", ["ALDER,Sudland,1,1", "Cedar,Sudland,north,1"])
def test_registry_rejects_duplicate_slugs_and_incomplete_rows(spark, tmp_path, row):
    (tmp_path / "registry.csv").write_text(REGISTRY_CSV + row)
    with pytest.raises(ValueError, match="repeated or incomplete"):
        read_registry(spark, str(tmp_path / "registry.csv"))
