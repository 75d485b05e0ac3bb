"""Entry points that run the batch jobs against a directory of snapshots.

Each job writes to its own tables in the cluster's shared directory and reads its result back from
there, so the snapshots are never modified.
"""

from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.clock import hour_start
from airlake.functions.numbers import cast_to_portable_types
from airlake.operators.groups import is_assigned_after
from airlake.plans import clean, collect, exports, hourly, repair, staged
from airlake.quality.raw_files import build_file_inventory
from airlake.schemas import MEASURES, CITY_KEY
from airlake.sources import clean_csv
from airlake.sources.dataset import Dataset
from airlake.sources.file_tree import FileTree
from airlake.sources.folders import Folder, materialize, new_folder_path
from airlake.sources.provider import (
    WINDOW,
    RecordedHistoryProvider,
    RecordedProvider,
    request_path,
)
from airlake.sources.quarantine import Quarantine
from airlake.sources.raw_zone import LandingZone
from airlake.sources.tables import PARTITION_COLUMN, empty_dataframe, store
from airlake.warehouse.rules import DIM_CITY, DIM_TIME, FACT_AQI, TABLES, TableRules
from airlake.warehouse.star import Star
from airlake.warehouse.store import Warehouse

BACKFILL_AS_OF = int(datetime(2024, 3, 4, tzinfo=UTC).timestamp())
REPAIR_AS_OF = int(datetime(2024, 3, 6, 9, 17, 23, tzinfo=UTC).timestamp())
FIRST_SUMMARY_UNTIL = datetime(2024, 3, 5, 12, tzinfo=UTC)


def _new_landing_zone(dataset: Dataset) -> LandingZone:
    return LandingZone(
        dataset.spark, new_folder_path(dataset.spark, "raw"), dataset.layout
    )


def _new_warehouse(dataset: Dataset) -> Warehouse:
    return Warehouse(
        dataset.spark, new_folder_path(dataset.spark, "warehouse"), dataset.layout
    )


def collect_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect current readings from recorded API calls and return the outcome of each call."""
    dataset = Dataset(spark, data_dir)
    landing_zone = _new_landing_zone(dataset)
    collect.collect_current(
        dataset.registry(), RecordedProvider(dataset.calls()), landing_zone
    )
    return landing_zone.calls().select(
        "call_id", "city_slug", "fetched_at", "outcome", "file_path", "n_entries"
    )


def backfill_plan(
    spark: SparkSession, data_dir: str, as_of: int = BACKFILL_AS_OF
) -> DataFrame:
    """Dry-run the backfill and return each planned request with its endpoint and query string."""
    requests = collect.build_history_requests(
        Dataset(spark, data_dir).registry(), as_of
    )
    return requests.select(
        "city_slug", "window_no", *WINDOW, request_path().alias("request")
    )


def backfill_history(
    spark: SparkSession, data_dir: str, as_of: int = BACKFILL_AS_OF
) -> DataFrame:
    """Backfill a year from recorded API calls and return the outcome for each city and 30-day window."""
    dataset = Dataset(spark, data_dir)
    return collect.backfill(
        dataset.registry(),
        RecordedProvider(dataset.calls()),
        _new_landing_zone(dataset),
        as_of,
    )


def backfill_gap_plan(
    spark: SparkSession, data_dir: str, as_of: int = BACKFILL_AS_OF
) -> DataFrame:
    """Write and return the history requests needed to backfill the warehouse's missing hours."""
    dataset = Dataset(spark, data_dir)
    return store(
        collect.build_gap_requests(dataset.registry(), dataset.star(), as_of),
        new_folder_path(spark, "requests"),
    )


def gap_repair_run(
    spark: SparkSession, data_dir: str, as_of: int = REPAIR_AS_OF
) -> DataFrame:
    """Backfill missing hours in a copy of the warehouse from recorded history and return all facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = _new_warehouse(dataset).restore(dataset.star())
    last_id = warehouse.last_id(FACT_AQI)
    repair.repair_gaps(
        dataset.registry(),
        as_of,
        RecordedHistoryProvider(dataset.calls()),
        _new_landing_zone(dataset),
        warehouse,
    )
    return _facts_with_stored_id(warehouse, last_id)


def raw_tree_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the raw files to a directory tree and return its file inventory plus the rejected paths."""
    tree = FileTree(spark, new_folder_path(spark, "tree"))
    rejected = tree.restore(Dataset(spark, data_dir).raw_files()).withColumn(
        "restored", F.lit(False)
    )
    return rejected.unionByName(
        build_file_inventory(tree).withColumn("restored", F.lit(True)),
        allowMissingColumns=True,
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw zone and return the size and checksum of each file as read from the archive."""
    archive = exports.archive_raw_files(
        Dataset(spark, data_dir).raw_files(), new_folder_path(spark, "archive")
    )
    return archive.select(
        "file_path",
        "fetch_month",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def union_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings from raw files, API responses and the flattened archive, tagged with their origin."""
    dataset = Dataset(spark, data_dir)
    return clean.union_readings(
        dataset.raw_files(), dataset.calls(), dataset.raw_readings()
    )


def clean_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table and its CSV from all raw files and return one row per city and timestamp."""
    dataset = Dataset(spark, data_dir)
    output = clean.CleanFolder(spark, new_folder_path(spark, "clean"))
    clean.rebuild_clean(dataset.raw_files(), dataset.registry(), output)
    return clean_csv.to_exchange(output.table.read())


def clean_open_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the CSV with a column per observed component and read back the non-null values in long format."""
    dataset = Dataset(spark, data_dir)
    output = clean.CleanFolder(spark, new_folder_path(spark, "clean"))
    if clean.rebuild_with_all_components(
        dataset.raw_files(), dataset.registry(), output
    ):
        return clean_csv.read_components(spark, output.csv_path)
    return empty_dataframe(
        spark,
        "ville STRING, pays STRING, date_heure TIMESTAMP, component STRING, value DOUBLE",
    )


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean data as sorted CSV and read the records back with their row numbers."""
    export_folder = Folder(spark, new_folder_path(spark, "export"))
    export_folder.create()
    clean.export_clean(Dataset(spark, data_dir).clean(), export_folder.path)
    return clean_csv.read_export_in_order(spark, export_folder.path)


def clean_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse previous CSV exports and return each line's validation status and typed fields."""
    return clean.import_clean(
        Dataset(spark, data_dir).csv_lines(), new_folder_path(spark, "import")
    )


def late_data_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw readings into the clean table as late-arriving data and return the affected city-hours."""
    dataset = Dataset(spark, data_dir)
    base_path = new_folder_path(spark, "replay")
    table = clean.CleanTable(spark, f"{base_path}/clean", dataset.layout)
    table.overwrite(dataset.clean())
    affected_hours = clean.replay_late_readings(
        dataset.raw_readings(), dataset.registry(), table, f"{base_path}/hours"
    )
    return affected_hours.select(
        *CITY_KEY, "hour_start", "observed_at", "origin", *MEASURES
    )


def warehouse_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a copy of the warehouse and return one row per table column, with row counts before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = _new_warehouse(dataset).restore(dataset.star())
    counts_before = materialize(_count_table_rows(warehouse.star(), "rows_before"))
    warehouse.create()
    counts_after = _count_table_rows(warehouse.star(), "rows_after")
    return (
        warehouse.describe()
        .join(counts_before, "table_name")
        .join(counts_after, "table_name")
    )


def _count_table_rows(star: Star, count_column: str) -> DataFrame:
    counts = (
        df.select(F.lit(name).alias("table_name"), F.count("*").alias(count_column))
        for name, df in star.tables().items()
    )
    return reduce(DataFrame.union, counts)


def _facts_with_stored_id(warehouse: Warehouse, last_id: int) -> DataFrame:
    stored_id = F.when(
        ~is_assigned_after(FACT_AQI.id, last_id), F.col(FACT_AQI.id)
    ).alias("stored_id")
    return (
        warehouse.star().flat().select(*CITY_KEY, "date", "hour", stored_id, *MEASURES)
    )


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, clean and load readings into a copy of the warehouse and return all facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = _new_warehouse(dataset).restore(dataset.star())
    hourly.run_hourly(
        dataset.registry(),
        RecordedProvider(dataset.calls()),
        dataset.raw_files(),
        _new_landing_zone(dataset),
        clean.CleanFolder(spark, new_folder_path(spark, "clean")),
        warehouse,
        # Recorded calls have no transient outages, so no retry delay is needed.
        hourly.RetryPolicy(delay_seconds=0),
    )
    return warehouse.star().flat().select(*CITY_KEY, "date", "hour", *MEASURES)


def merge_dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged cities into a copy of `dim_city` and return all rows with an `is_new` flag."""
    return _run_dimension_merge(Dataset(spark, data_dir), DIM_CITY)


def merge_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged hours into a copy of `dim_time` and return all rows with an `is_new` flag."""
    return _run_dimension_merge(Dataset(spark, data_dir), DIM_TIME)


def _run_dimension_merge(dataset: Dataset, rules: TableRules) -> DataFrame:
    warehouse = _new_warehouse(dataset)
    warehouse.table(rules).overwrite(dataset.stored(rules))
    last_id = warehouse.last_id(rules)
    staged.merge_dimension(rules, dataset.staged(rules), warehouse)
    return cast_to_portable_types(warehouse.table(rules).read()).withColumn(
        "is_new", is_assigned_after(rules.id, last_id)
    )


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged facts into a copy of the warehouse and return all facts with their merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = _new_warehouse(dataset).restore(dataset.star())
    actions = staged.upsert_staged_facts(
        dataset.staged(FACT_AQI), warehouse, new_folder_path(spark, "actions")
    )
    facts = (
        warehouse.facts.read()
        .join(actions, list(FACT_AQI.key), "left")
        .fillna({"action": "untouched"})
    )
    return cast_to_portable_types(
        facts.select(FACT_AQI.id, *FACT_AQI.key, "action", *MEASURES)
    )


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a load."""


def warehouse_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three staging tables to a copy of the warehouse, resuming after two simulated failures.

    The load is interrupted after the dimensions and again while replacing the first fact partition. Returns
    per-table counts for the entire load.
    """
    dataset = Dataset(spark, data_dir)
    warehouse_path = _new_warehouse(dataset).restore(dataset.star()).folder.path

    def create_load() -> staged.ResumableLoad:
        return staged.ResumableLoad(
            Star(*map(dataset.staged, TABLES)),
            Warehouse(spark, warehouse_path),
            "drill",
        )

    def inject_failure(table_name: str) -> None:
        if table_name != DIM_CITY.name:
            raise _SimulatedFailure

    for _ in range(2):
        with suppress(_SimulatedFailure):
            create_load().run(inject_failure, partitions_per_step=1)
    counts = create_load().run()

    tables = Warehouse(spark, warehouse_path).star().tables()
    reports = (
        tables[name].select(
            F.lit(name).alias("table_name"),
            *(
                F.lit(value).cast("bigint").alias(column)
                for column, value in asdict(counts[name]).items()
            ),
            F.count("*").alias("rows_after"),
        )
        for name in tables
    )
    return reduce(DataFrame.union, reports)


def star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all facts with their city and calendar attributes as a denormalized table, and read it back."""
    return exports.export_denormalized(
        Dataset(spark, data_dir).star(), new_folder_path(spark, "flat")
    )


def daily_summary_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_SUMMARY_UNTIL
) -> DataFrame:
    """Aggregate the facts before `cutoff` by city and day, then refresh incrementally with the remaining facts."""
    dataset = Dataset(spark, data_dir)
    facts = dataset.star().timed_facts()
    is_incremental = hour_start(F.col("epoch_hour")) >= F.lit(cutoff)
    summary = exports.DailySummary(
        spark, new_folder_path(spark, "summary"), dataset.layout
    )
    summary.rebuild(facts.filter(~is_incremental))
    summary.refresh(dataset.star_between, loaded=facts.filter(is_incremental))
    return summary.read().drop(PARTITION_COLUMN)
