"""Tests for the clean dataset: rebuild from raw files, CSV export and import, and late-arriving readings."""

import csv
import io

import pytest

from airlake import schemas
from airlake.plans import clean
from airlake.plans.exports import archive_raw_files
from airlake.sources import clean_csv
from tests.builders import (
    at,
    make_clean_row,
    entry,
    list_data_files,
    make_dataframe,
    payload,
    make_raw_file,
    registry,
    rows_of,
)

# The last four files are synthetic invalid inputs.
RAW_FILES = [
    make_raw_file("alder", "2024-01-05 23:10", entry("2024-01-05 23:05", 1, pm2_5=10)),
    make_raw_file("alder", "2024-01-05 23:12", entry("2024-01-05 23:05", 2)),
    make_raw_file(
        "alder",
        "2024-01-07 12:00",
        entry("2024-01-06", 4, pm2_5=20),
        entry("2024-01-06", 2, pm2_5=21),
    ),
    ("raw/alder/a copy 100%.json", payload(entry("2024-01-06", 5))),
    make_raw_file("new_birch", "2024-01-06 01:00"),
    make_raw_file(
        "new_birch",
        "2024-01-06 00:00",
        entry("2024-01-06", 5, pm2_5=100.00005, ch4=1),
        {"dt": 1},
    ),
    make_raw_file("atlantis", "2024-01-06 00:00", entry("2024-01-06")),
    ("raw/alder/cut.json", '{"list": ['),
    ("raw/alder/deeper/alder_20240109T000000.json", payload(entry("2024-01-06", 5))),
]


def read_lines(directory: str) -> list[str]:
    return [
        line
        for file in sorted(list_data_files(directory))
        for line in file.read_text().splitlines()
    ]


def test_rebuild_writes_sorted_csv_and_preserves_it_on_empty_input(spark, tmp_path):
    for path, content in RAW_FILES:
        file = tmp_path / path.replace("raw/", "raw zone/", 1)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content)
    output = clean.CleanFolder(spark, str(tmp_path / "clean"))

    counts = clean.rebuild_clean(str(tmp_path / "raw zone"), registry(spark), output)

    assert counts == clean.CleanCounts(
        files_found=8,
        files_skipped=1,
        files_unreadable=1,
        entries_incomplete=1,
        readings=6,
        clean_rows=3,
    )
    expected_lines = [
        "ville,pays,latitude,longitude,date_heure,aqi,co,no,no2,o3,so2,pm2_5,pm10,nh3",
        "Alder,Norland,48.8,2.3,2024-01-05 23:05:00+00:00,2,,,,,,,,",
        "Alder,Norland,48.8,2.3,2024-01-06 00:00:00+00:00,2,,,,,,21.0,,",
        "New Birch,Sudland,28.6,77.2,2024-01-06 00:00:00+00:00,5,,,,,,100.00005,,",
    ]
    assert read_lines(output.csv_path) == expected_lines
    assert rows_of(spark.read.parquet(output.skipped_path), "folder", "n_files") == [
        ("atlantis", 1)
    ]
    assert rows_of(
        output.quarantine.read(), "reason", "get_json_object(record, '$.content')"
    ) == [
        ("incomplete", None),
        ("unreadable", '{"list": ['),
    ]

    assert (
        clean.rebuild_clean(
            str(tmp_path / "nowhere"), registry(spark), output
        ).files_found
        == 0
    )
    assert read_lines(output.csv_path) == expected_lines


def test_components_become_columns_with_exact_names(spark, tmp_path):
    components = {"pm10": 1, "PM10": 2, "pm2.5": 3, 'a,"b"\n': 4, "": 5, "`": 6e-05}
    latest_payload = payload(entry("2024-03-01", **components, co=None)).replace(
        '"PM10": 2', '"PM10": 9, "PM10": 2'
    )
    files = [
        ("raw/alder/b.json", latest_payload),
        ("raw/alder/a.json", payload(entry("2024-03-01", co=1, ch4=1))),
    ]
    output = clean.CleanFolder(spark, str(tmp_path))
    component_names = clean.rebuild_with_all_components(
        make_dataframe(spark, schemas.RAW_FILES, files), registry(spark), output
    )
    assert (
        clean.rebuild_with_all_components(
            make_dataframe(spark, schemas.RAW_FILES, []), registry(spark), output
        )
        == []
    )

    (file,) = list_data_files(output.csv_path)
    assert next(csv.reader(io.StringIO(file.read_text()))) == [
        *clean_csv.LEADING_COLUMNS,
        *component_names,
    ]
    assert set(component_names) == {*components, "co", "ch4"}
    assert (
        dict(
            rows_of(
                clean_csv.read_components(spark, output.csv_path), "component", "value"
            )
        )
        == components
    )


def test_export_round_trips_edge_case_city_names(spark, tmp_path):
    names = [
        "",
        " ",
        '"',
        '""',
        "a,b",
        "#a",
        "a\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "\n",
        " a\t",
    ]
    names += ["NaN", "null", "ville", "新港"]
    df = make_dataframe(
        spark,
        schemas.CLEAN,
        [make_clean_row("2024-03-01", city=name, co=5e-05) for name in names],
    )
    assert clean.export_clean(df.limit(1), str(tmp_path))
    assert clean.export_clean(df, str(tmp_path))
    assert not clean.export_clean(df.limit(0), str(tmp_path))
    assert rows_of(clean_csv.read_export(spark, str(tmp_path))) == rows_of(df)


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        clean.export_clean(
            make_dataframe(spark, schemas.CLEAN, [make_clean_row("2024-03-01")]),
            str(tmp_path),
        )
    assert (tmp_path / "thesis.txt").read_text() == "keep"


def test_export_is_sorted_across_part_files(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = [
        (city, f"2024-03-{day:02} 00:00:00+00:00")
        for city in ("Z", "a", "Ｗ", "🌫")
        for day in range(1, 30)
    ]
    df = make_dataframe(
        spark,
        schemas.CLEAN,
        [make_clean_row(timestamp, city=city) for city, timestamp in reversed(keys)],
    )
    clean.export_clean(df, str(tmp_path))
    numbered_rows = rows_of(
        clean_csv.read_export_in_order(spark, str(tmp_path)),
        "row_no",
        "ville",
        "date_heure",
    )
    assert len(list_data_files(tmp_path)) > 4
    assert numbered_rows == [(row_no, *key) for row_no, key in enumerate(keys, 1)]


def test_import_stores_valid_rows_and_quarantines_malformed_lines(spark, tmp_path):
    valid_line = '"A, ""B""",C,1,2,2024-03-01 00:00:00+00:00,3.0,5e-05,,,,,,,'
    # Synthetic corruptions, most of which Spark's built-in CSV reader would accept.
    corruptions = [
        ("5e-05", "NaN"),
        ("5e-05", "1d"),
        ("3.0", "3.5"),
        ("3.0", "3e10"),
        ("03-01", "02-30"),
        (",,,", ","),
    ]
    malformed_lines = [valid_line.replace(old, new) for old, new in corruptions]
    lines_df = make_dataframe(
        spark,
        schemas.CSV_LINES,
        enumerate([clean_csv.HEADER, "", valid_line, *malformed_lines]),
    )
    verdicts = rows_of(
        clean.import_clean(lines_df, str(tmp_path)), "line_no", "verdict"
    )
    assert [verdict for _, verdict in verdicts] == ["header", "blank", "ok"] + [
        "malformed"
    ] * len(malformed_lines)
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/lines/verdict=ok"), "ville", "aqi", "co"
    ) == [('A, "B"', 3, 5e-05)]
    quarantined = rows_of(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        "get_json_object(record, '$.line_text')",
    )
    assert quarantined == sorted((line,) for line in malformed_lines)


def test_late_reading_does_not_replace_newer_stored_reading(spark, tmp_path):
    table = clean.CleanTable(spark, str(tmp_path / "clean"))
    stored_rows = [
        make_clean_row("2024-03-01 14:52", 1),
        make_clean_row("2024-03-01 15:00", 2),
        make_clean_row("2023-01-01", 3),
    ]
    table.overwrite(make_dataframe(spark, schemas.CLEAN, stored_rows))
    late_rows = [
        {
            "city_slug": "alder",
            "observed_at": at(timestamp),
            "aqi": 5,
            "source_file": "late",
            "pos": pos,
        }
        for pos, timestamp in enumerate(["2024-03-01 14:00", "2024-03-01 15:00"])
    ]
    late_df = make_dataframe(spark, schemas.RAW_READINGS, late_rows)
    for _ in range(2):
        hours_df = clean.replay_late_readings(
            late_df, registry(spark), table, str(tmp_path / "hours")
        )
        assert rows_of(hours_df, "aqi", "origin") == [(1, "stored"), (5, "late")]
        assert rows_of(table.read(), "aqi") == [(1,), (3,), (5,), (5,)]


def test_archive_partitions_by_month_and_is_idempotent(spark, tmp_path):
    files_df = make_dataframe(spark, schemas.RAW_FILES, [*RAW_FILES, ("empty", "")])
    for _ in range(2):
        assert rows_of(
            archive_raw_files(files_df, str(tmp_path)), "file_path", "content"
        ) == rows_of(files_df)
    assert sorted(file.parent.name for file in list_data_files(tmp_path)) == [
        "part=2024-01",
        "part=unknown",
    ]
