"""Test partitioned tables, staging and the quarantine."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airlake.sources import folders
from airlake.sources.folders import Folder, Staging, materialize, shared_folder
from airlake.sources.quarantine import Quarantine
from airlake.sources.tables import (
    BUCKETS_OPTION,
    MONTHLY_LAYOUT,
    PERIOD_OPTION,
    Layout,
    PartitionedTable,
)
from tests.builders import (
    at,
    list_data_files,
    make_dataframe,
    get_metric_values,
    rows_of,
    rows_shuffled,
)

SCHEMA = "city STRING, t TIMESTAMP, version INT"
JANUARY = at("2024-01-31 23:59:59")
FEBRUARY = at("2024-02-01")


def make_partitioned_table(
    spark, path: Path, layout: Layout = MONTHLY_LAYOUT
) -> PartitionedTable:
    return PartitionedTable(spark, str(path), SCHEMA, "t", "city", layout)


def merge(table: PartitionedTable, *rows: tuple) -> list[str]:
    return table.merge_latest(
        make_dataframe(table.spark, SCHEMA, rows), ["city", "t"], ["version"]
    )


def test_merge_rewrites_only_partitions_with_updated_rows(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    assert merge(table, ("a", JANUARY, 1), ("a", FEBRUARY, 2), ("b", FEBRUARY, 2)) == [
        "2024-01",
        "2024-02",
    ]
    january_files = list_data_files(tmp_path / "part=2024-01")
    february_files = list_data_files(tmp_path / "part=2024-02")
    merge(
        table,
        ("a", JANUARY, None),
        ("a", FEBRUARY, 1),
        ("b", FEBRUARY, 3),
        ("c", FEBRUARY, 1),
    )
    assert rows_of(table.read(["2024-02", "2030-01"]), "city", "version") == [
        ("a", 2),
        ("b", 3),
        ("c", 1),
    ]
    assert list_data_files(
        tmp_path / "part=2024-01"
    ) == january_files and not february_files & list_data_files(tmp_path)


def test_merge_appends_new_keys_and_replay_writes_no_files(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    merge(table, *((f"city {n}", JANUARY, 1) for n in range(50)))
    existing_files = list_data_files(tmp_path)
    batch = (("city 1", JANUARY, 1), ("new", JANUARY, 1))
    merge(table, *batch)
    (new_file,) = list_data_files(tmp_path) - existing_files
    assert spark.read.parquet(str(new_file)).count() == 1
    assert merge(table, *batch) == ["2024-01"]
    assert list_data_files(tmp_path) == existing_files | {new_file}


def test_small_batch_finds_new_keys_without_shuffling_existing_keys(
    spark, tmp_path, settings
):
    table = make_partitioned_table(spark, tmp_path)
    january_df = make_dataframe(spark, SCHEMA, [(None, JANUARY, 1)])
    table.append(
        january_df.withColumn(
            "city", F.expr("explode(CAST(sequence(1, 50000) AS ARRAY<STRING>))")
        )
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    batch = materialize(
        make_dataframe(spark, SCHEMA, [("7", JANUARY, 2), ("new", JANUARY, 2)])
    )
    inserts_df = table.unseen(batch, ["city", "t"], ["2024-01"])
    assert [row.city for row in inserts_df.collect()] == ["new"]
    assert rows_shuffled(inserts_df._jdf.queryExecution().executedPlan()) < 10


def test_large_batch_merge_shuffles_full_rows_only_once(
    spark, tmp_path, settings, written_plans
):
    def make_batch(version: int):
        columns = (
            F.col("id").cast("string"),
            F.lit(JANUARY),
            F.lit(version),
            F.lit(str(version) * 400),
        )
        return (
            spark.range(110_000).select(*columns).toDF("city", "t", "version", "note")
        )

    table = PartitionedTable(
        spark, str(tmp_path), f"{SCHEMA}, note STRING", "t", "city"
    )
    table.append(make_batch(1).filter("city LIKE '%00'"))
    written_plans.clear()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table.merge_latest(make_batch(2), ["city", "t"], ["version"])
    assert rows_of(table.read().groupBy("version", "note").count()) == [
        (2, "2" * 400, 110_000)
    ]
    assert (
        sum(get_metric_values(written_plans, "ShuffleExchangeExec", "dataSize"))
        < 1.5 * 400 * 110_000
    )


def test_large_batch_merge_breaks_ties_and_rewrites_only_updated_partitions(
    spark, tmp_path
):
    schema = f"{SCHEMA}, pos INT"
    march = at("2024-03-01")
    table = PartitionedTable(spark, str(tmp_path), schema, "t", "city")
    table.append(
        make_dataframe(
            spark, schema, [("a", month, 1, 1) for month in (JANUARY, FEBRUARY, march)]
        )
    )
    march_files = list_data_files(tmp_path / "part=2024-03")
    updates_df = make_dataframe(
        spark,
        schema,
        [("a", JANUARY, 2, 0), ("a", FEBRUARY, 1, 2), ("a", march, None, 9)],
    )
    inserts_df = spark.range(110_000).select(
        F.col("id").cast("string"), F.lit(march), F.lit(1), F.lit(1)
    )
    assert (
        len(
            table.merge_latest(
                updates_df.union(inserts_df), ["city", "t"], ["version", "pos"]
            )
        )
        == 3
    )
    merged_rows = rows_of(table.read().filter("city = 'a'"), "t", "version", "pos")
    assert merged_rows == [(JANUARY, 2, 0), (FEBRUARY, 1, 2), (march, 1, 1)]
    assert march_files < list_data_files(tmp_path) and table.read().count() == 110_003


@pytest.mark.parametrize(
    ("least", "expected"), [(1, {"n": 2, "top": 2}), (9, {"n": 0, "top": None})]
)
def test_overwrite_returns_metrics_even_for_empty_input(
    spark, tmp_path, least, expected
):
    df = materialize(
        make_dataframe(spark, SCHEMA, [("a", JANUARY, 1), ("a", FEBRUARY, 2)])
    ).filter(F.col("version") >= least)
    assert (
        make_partitioned_table(spark, tmp_path).overwrite(
            df, n=F.count("*"), top=F.max("version")
        )
        == expected
    )


def test_upsert_applies_lower_and_null_values(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    merge(table, ("a", JANUARY, 5), ("b", JANUARY, 5), ("c", JANUARY, 5))
    table.upsert(
        make_dataframe(spark, SCHEMA, [("a", JANUARY, 1), ("b", JANUARY, None)]),
        ["city", "t"],
    )
    assert rows_of(table.read(), "city", "version") == [("a", 1), ("b", None), ("c", 5)]


def test_existing_table_layout_changes_only_on_reset(spark, tmp_path):
    merge(make_partitioned_table(spark, tmp_path), ("a", JANUARY, 1))
    make_partitioned_table(spark, tmp_path, Layout("day", 4)).reset()
    reopened = make_partitioned_table(spark, tmp_path)
    (partition,) = merge(reopened, ("a", FEBRUARY, 1))
    assert reopened.layout == Layout.of_partition(partition) == Layout("day", 4)


def test_layout_uses_session_config_and_defaults_to_monthly(spark, settings):
    assert Layout.of_session(spark) == Layout("month", 1)
    settings({PERIOD_OPTION: "day", BUCKETS_OPTION: "64"})
    assert Layout.of_session(spark) == Layout("day", 64)
    with pytest.raises(ValueError):
        Layout("week")


def test_replace_can_empty_a_partition(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    merge(table, ("a", JANUARY, 1), ("a", FEBRUARY, 2))
    table.replace(table.read().filter("version = 2"), ["2024-01", "2024-02"])
    assert rows_of(table.read(), "t") == [(FEBRUARY,)]


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch) -> PartitionedTable:
    """Return a table whose writer crashed while updating city `a`, after clearing the partition."""
    table = make_partitioned_table(spark, tmp_path / "table")
    merge(table, ("a", JANUARY, 1), ("b", JANUARY, 1), ("a", FEBRUARY, 1))

    original_overwrite = table._overwrite_dynamically

    def overwrite_and_fail(markers):
        original_overwrite(markers)
        assert not list_data_files(tmp_path / "table/part=2024-01")
        raise ConnectionError

    monkeypatch.setattr(table, "_overwrite_dynamically", overwrite_and_fail)
    with pytest.raises(ConnectionError):
        merge(table, ("a", JANUARY, 2))
    return make_partitioned_table(spark, tmp_path / "table")


CORRECTED_ROWS = [("a", 1), ("a", 2), ("b", 1)]


def test_read_after_crash_returns_all_rows(interrupted):
    assert rows_of(interrupted.read(), "city", "version") == CORRECTED_ROWS
    assert (
        rows_of(interrupted.read(["2024-01"]), "city", "version") == CORRECTED_ROWS[1:]
    )
    assert (
        rows_of(interrupted.read(["2024-02"]), "city", "version") == CORRECTED_ROWS[:1]
    )


def test_recovery_works_without_original_scratch_dir_and_removes_staged_files(
    interrupted, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        folders, "shared_folder", lambda _: str(tmp_path / "another scratch folder")
    )
    merge(interrupted, ("c", JANUARY, 1))
    assert rows_of(
        interrupted.spark.read.parquet(interrupted.path), "city", "version"
    ) == [*CORRECTED_ROWS, ("c", 1)]
    assert not list_data_files(tmp_path / "table/_pending")


def test_crash_during_recovery_causes_no_data_loss_or_duplicates(
    interrupted, monkeypatch
):
    original_rename = interrupted.folder.rename

    def rename_and_fail(*names: str):
        original_rename(*names)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(interrupted.folder, "rename", rename_and_fail)
        interrupted.recover()
    assert rows_of(interrupted.read(), "city", "version") == CORRECTED_ROWS
    interrupted.recover()
    assert rows_of(interrupted.read(), "city", "version") == CORRECTED_ROWS


@pytest.mark.parametrize(
    "foreign",
    [
        "zzz.txt",
        "_manual.json",
        "part-00000-other.parquet",
        "year=2024/thesis.txt",
        "part=2024-01/a=1/b=2/notes",
    ],
)
def test_reset_raises_on_unmanaged_file_at_any_depth(spark, tmp_path, foreign):
    table = make_partitioned_table(spark, tmp_path)
    merge(table, ("a", JANUARY, 1))
    for i in range(1200):
        (tmp_path / f"part=2024-01/part-airlake-{i}.parquet").touch()
    (tmp_path / foreign).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / foreign).write_text("keep")
    with pytest.raises(FileExistsError, match=foreign):
        table.reset()
    assert (tmp_path / foreign).read_text() == "keep"


def test_partition_with_unmanaged_file_is_not_overwritten(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    merge(table, ("a", JANUARY, 1))
    (tmp_path / "part=2024-01/_notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="_notes.txt"):
        merge(table, ("a", JANUARY, 2))
    assert rows_of(table.read(), "version") == [(1,)]


def test_append_ignores_uncommitted_files_from_failed_writer(spark, tmp_path):
    df = make_dataframe(spark, SCHEMA, [("a", JANUARY, 1)])
    df.write.parquet(
        str(tmp_path / "_temporary/0/task_202403010000_0001_m_000000/part=2024-01")
    )
    table = make_partitioned_table(spark, tmp_path)
    table.append_unseen(df, ["city"])
    assert table.read().count() == 1


def test_staging_uses_shared_folder_and_is_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), Staging(spark) as staging:
        assert staging.keep(spark.range(3)).count() == 3
        raise KeyError
    assert staging.path.startswith(shared_folder(spark)) and not staging.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_truncated_metadata_file_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "_cut.json").write_text('{"staged": ')
    assert Folder(spark, str(tmp_path)).read_note("cut") is None


def test_quarantine_deduplicates_records_per_source(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    df = make_dataframe(
        spark, "reason STRING, record STRING", [("odd", "1"), ("odd", "1"), (None, "2")]
    )
    assert [quarantine.add(source, df) for source in ("here", "here", "there")] == [
        2,
        2,
        2,
    ]
    assert rows_of(quarantine.read()) == [("here", "odd", "1"), ("there", "odd", "1")]
