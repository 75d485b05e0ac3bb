"""Tests for restoring a raw zone from a table to disk, and for batch and streaming reads matching that table."""

from pathlib import Path

import pytest

from airlake import schemas
from airlake.plans.clean import CleanFolder, rebuild_clean
from airlake.sources.file_tree import FileTree, TreeWatcher
from airlake.sources.folders import Staging
from airlake.sources.raw_zone import (
    files_to_documents,
    read_file_tree,
    read_listed_documents,
)
from airlake.streaming.refresh import WarehouseRefresh
from airlake.warehouse.store import Warehouse
from tests.builders import (
    REGISTRY,
    entry,
    make_dataframe,
    payload,
    make_raw_file,
    rows_of,
)

# empty.json and cut.json are synthetic corrupt files.
RAW_FILES = [
    make_raw_file("alder", "2024-03-01 10:05", entry("2024-03-01 10:00", 1)),
    make_raw_file("_elm", "2024-03-01 10:05", entry("2024-03-01 10:00", 2)),
    ("raw/alder/_manual.json", payload(entry("2024-03-01 11:00", 3))),
    ("raw/alder/.é *: 100%.json", payload(entry("2024-03-01 12:00", 4))),
    ("raw/alder/empty.json", ""),
    (
        "raw/alder/cut.json",
        payload(entry("2024-03-01 13:00")) + '],"closed":true} <html>',
    ),
    ("raw/alder/old/deeper.json.gz", "not compressed"),
    ("raw/x=1/a.json", "{}"),
]


@pytest.fixture
def files(spark):
    return make_dataframe(spark, schemas.RAW_FILES, RAW_FILES)


@pytest.fixture
def cities(spark):
    return make_dataframe(
        spark, schemas.REGISTRY, [*REGISTRY, ("_elm", " Elm", "Norland", 1.0, 1.0)]
    )


@pytest.fixture
def raw(spark, files, tmp_path) -> Path:
    assert FileTree(spark, str(tmp_path / "a tree")).restore(files).isEmpty()
    return tmp_path / "a tree/raw"


def test_restore_round_trips_and_does_not_overwrite_existing_files(spark, files, raw):
    assert rows_of(read_file_tree(spark, str(raw))) == sorted(RAW_FILES)
    (raw / "alder/empty.json").write_text("edited by hand")
    FileTree(spark, str(raw.parent)).restore(files)
    assert (raw / "alder/empty.json").read_text() == "edited by hand"
    assert sum(path.is_file() for path in raw.parent.rglob("*")) == len(RAW_FILES)


def test_listing_partitions_are_contiguous_and_split_large_directories(spark, tmp_path):
    directories = ("large" if n % 3 else f"city_{n % 100}" for n in range(9000))
    paths = sorted(
        f"raw/{directory}/{'old/' * (n % 7 == 0)}{n}.json"
        for n, directory in enumerate(directories)
    )
    tree = FileTree(spark, str(tmp_path / "tree"))
    assert tree.restore(
        make_dataframe(
            spark, schemas.RAW_FILES, [(path, path) for path in paths + paths[::50]]
        )
    ).isEmpty()
    with Staging(spark) as staging:
        listing_df = tree.list_into(staging)
        task_assignments = listing_df.selectExpr(
            "path", "spark_partition_id() AS task"
        ).collect()
        assert rows_of(tree.contents(listing_df)) == [
            (path, path.encode()) for path in paths
        ]
    assert [row.path for row in task_assignments] == paths
    assert (
        len({row.task for row in task_assignments if row.path.startswith("raw/large/")})
        > 1
    )


def test_restore_adds_missing_files_to_existing_directory(spark, files, tmp_path):
    (tmp_path / "raw/alder").mkdir(parents=True)
    (tmp_path / "raw/alder/empty.json").write_text("kept")
    FileTree(spark, str(tmp_path)).restore(files)
    assert dict(rows_of(read_file_tree(spark, str(tmp_path / "raw")))) == dict(
        RAW_FILES
    ) | {"raw/alder/empty.json": "kept"}


def test_restore_rejects_invalid_and_unsafe_paths(spark, tmp_path):
    invalid_paths = [
        "",
        "/root",
        "../out",
        "a/./b",
        "a//b",
        "a/",
        "é" * 128,
        "nul\0",
        "folder",
    ]
    files = make_dataframe(
        spark,
        schemas.RAW_FILES,
        [(path, "x") for path in [*invalid_paths, "folder/" + "x" * 255]],
    )
    assert rows_of(FileTree(spark, str(tmp_path / "tree")).restore(files)) == sorted(
        zip(invalid_paths)
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["x" * 255]


def test_rebuild_from_file_tree_matches_table(spark, files, cities, raw, tmp_path):
    results = []
    for name, source in (("table", files), ("tree", str(raw))):
        output = CleanFolder(spark, str(tmp_path / name))
        counts = rebuild_clean(source, cities, output)
        results.append(
            (counts, rows_of(output.table.read()), rows_of(output.quarantine.read()))
        )
    assert results[0] == results[1]
    assert (counts.files_found, counts.files_unreadable, counts.clean_rows) == (7, 2, 4)


def test_stream_from_file_tree_matches_table_and_reprocesses_appended_file(
    spark, files, cities, raw, tmp_path
):
    table_refresh, tree_refresh = (
        WarehouseRefresh(
            str(tmp_path / name),
            cities,
            Warehouse(spark, str(tmp_path / name / "warehouse")),
        )
        for name in ("table", "tree")
    )
    table_refresh.absorb(files_to_documents(files))
    watcher = TreeWatcher(FileTree(spark, str(raw)), str(tmp_path / "seen"))

    def process_pending_files() -> list[tuple]:
        watcher.look()
        tree_refresh.catch_up(read_listed_documents(watcher.tree, watcher.stream()))
        return rows_of(tree_refresh.result())

    assert process_pending_files() == rows_of(table_refresh.result())
    assert rows_of(tree_refresh.warehouse.quarantine.read()) == rows_of(
        table_refresh.warehouse.quarantine.read()
    )
    (raw / "alder/empty.json").write_text(payload(entry("2024-03-01 14:00", 5)))
    assert len(process_pending_files()) == 5
