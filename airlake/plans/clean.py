"""Transform raw documents into the clean dataset: one reading per registered city and second."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.clock import epoch_hour, hour_start
from airlake.operators.latest import keep_last
from airlake.schemas import (
    CLEAN,
    CLEAN_COLUMNS,
    CLEAN_KEY,
    DELIVERY,
    MEASURES,
    CITY_KEY,
    POLLUTANTS,
)
from airlake.session import run_concurrently, configure_session
from airlake.sources import clean_csv
from airlake.sources.file_tree import FileTree
from airlake.sources.folders import MARKED, Folder, Staging
from airlake.sources.payloads import (
    entries,
    flatten,
    is_complete,
    last_component,
    reading_columns,
    with_payload,
)
from airlake.sources.provider import succeeded
from airlake.sources.quarantine import Quarantine
from airlake.sources.raw_zone import (
    LandingZone,
    select_raw_documents,
    read_listed_documents,
)
from airlake.sources.tables import (
    MONTHLY_LAYOUT,
    Batch,
    Layout,
    PartitionedTable,
    Table,
    store,
)

log = logging.getLogger(__name__)

# For equal fetch times, a landed call (non-null `call_id`) takes precedence over a file (null `call_id`).
_DOCUMENT_ORDER = ("fetched_at", "call_id", "source_file", "pos")


def flatten_and_classify(
    documents: DataFrame, registry: DataFrame, keep_entry: bool = False
) -> DataFrame:
    """Flatten documents to one row per list entry, or a single row for a document with no entries.

    `state` is 'unknown_city', 'unreadable', 'no_entries', 'incomplete' or, for a valid reading, 'ok'. A reading's
    location comes from the registry, because the coordinates in payloads drift. Unreadable documents and
    incomplete entries get a `reason` and a `record` for the quarantine. `keep_entry` adds the full `entry` struct.
    """
    # Drop the raw JSON here so that it is neither duplicated per entry nor shuffled by the join.
    document_record = F.when(
        F.col("payload").isNull(),
        F.to_json(F.struct("file_path", "call_id", "content")),
    )
    flattened = entries(
        with_payload(documents)
        .withColumn("whole_record", document_record)
        .drop("content")
    )
    is_unreadable = F.col("whole_record").isNotNull()
    is_incomplete = F.col("pos").isNotNull() & ~is_complete(F.col("entry"))
    entry_record = F.when(
        is_incomplete, F.to_json(F.struct("file_path", "call_id", "pos", "entry"))
    )
    parsed = flattened.select(
        "city_slug",
        "fetched_at",
        "call_id",
        F.col("file_path").alias("source_file"),
        "pos",
        *reading_columns(),
        *["entry"] * keep_entry,
        F.when(is_unreadable, "unreadable")
        .when(is_incomplete, "incomplete")
        .alias("reason"),
        F.coalesce("whole_record", entry_record).alias("record"),
    )
    is_registered = F.col("city").isNotNull()
    state = F.coalesce(
        "reason", F.when(F.col("pos").isNull(), "no_entries").otherwise("ok")
    )
    return parsed.join(registry, "city_slug", "left").withColumns(
        {
            "state": F.when(is_registered, state).otherwise("unknown_city"),
            "reason": F.when(is_registered, F.col("reason")),
        }
    )


def extract_readings(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid readings from classified rows, including duplicates."""
    return classified.filter("state = 'ok'").select(
        *CLEAN_COLUMNS, *_DOCUMENT_ORDER, *extra_cols
    )


def deduplicate_readings(classified: DataFrame) -> DataFrame:
    """Deduplicate readings by city and second, keeping the entire row from the latest fetch."""
    return keep_last(extract_readings(classified), CLEAN_KEY, _DOCUMENT_ORDER)


def extract_documents(classified: DataFrame) -> DataFrame:
    """Return one classified row per document."""
    return classified.filter("pos IS NULL OR pos = 0")


def summarize_folders(documents: DataFrame) -> DataFrame:
    """Return the document count and the first and last fetch time for each folder."""
    return documents.groupBy(F.col("city_slug").alias("folder")).agg(
        F.count("*").alias("n_files"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


@dataclass(frozen=True)
class CleanCounts:
    """File and row counts from a rebuild."""

    files_found: int
    files_skipped: int
    files_unreadable: int
    entries_incomplete: int
    readings: int
    clean_rows: int


class CleanFolder:
    """The output of a rebuild: the clean rows as Parquet and as CSV, the skipped folders and a quarantine."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = Table(spark, f"{path}/parquet", CLEAN)
        self.csv_path = f"{path}/csv"
        self.skipped_path = f"{path}/skipped_folders"
        self.quarantine = Quarantine(spark, f"{path}/quarantine")


def rebuild_clean(
    raw: DataFrame | str,
    registry: DataFrame,
    output: CleanFolder,
    landing_zone: LandingZone | None = None,
) -> CleanCounts:
    """Rebuild the clean data from an entire raw zone: a directory tree or table of files, plus any landed payloads.

    Duplicates of a city and second resolve to the entire row from the latest fetch. If there are no readings, the
    existing clean data is preserved, since an empty raw zone most likely means a wrong path.
    """
    spark = output.spark
    with Staging(spark) as staging:
        documents = _read_documents(raw, landing_zone, spark, staging)
        state = F.col("state")
        is_first_in_file = F.expr("pos IS NULL OR pos = 0")
        classified, metrics = staging.keep_with(
            flatten_and_classify(documents, registry),
            files_found=F.count_if(is_first_in_file),
            files_skipped=F.count_if(is_first_in_file & (state == "unknown_city")),
            files_unreadable=F.count_if(state == "unreadable"),
            entries_incomplete=F.count_if(state == "incomplete"),
            readings=F.count_if(state == "ok"),
        )
        skipped_folders = summarize_folders(
            extract_documents(classified).filter(state == "unknown_city")
        )
        n_clean_rows, *_ = run_concurrently(
            spark,
            lambda: metrics["readings"]
            and _overwrite_output(deduplicate_readings(classified), output),
            lambda: output.quarantine.add("raw", classified),
            lambda: store(skipped_folders, output.skipped_path),
        )
    counts = CleanCounts(**metrics, clean_rows=n_clean_rows)
    log.info("rebuilt %s: %s", output.csv_path, counts)
    return counts


def _read_documents(
    raw: DataFrame | str,
    landing_zone: LandingZone | None,
    spark: SparkSession,
    staging: Staging,
) -> DataFrame:
    if isinstance(raw, DataFrame):
        documents = select_raw_documents(raw)
    else:
        tree = FileTree(spark, raw)
        documents = read_listed_documents(tree, tree.list_into(staging))
    return (
        documents.unionByName(landing_zone.documents()) if landing_zone else documents
    )


def _overwrite_output(readings: DataFrame, output: CleanFolder) -> int:
    n_rows = output.table.overwrite(readings, n_rows=F.count("*"))["n_rows"]
    clean_csv.write_export(output.table.read(), output.csv_path)
    return n_rows


def rebuild_with_all_components(
    raw: DataFrame | str,
    registry: DataFrame,
    output: CleanFolder,
    landing_zone: LandingZone | None = None,
) -> list[str]:
    """Rebuild only the CSV, with a column for every component found in the readings, and return the component names.

    The standard pollutants come first. Names are case-sensitive, so `PM10` differs from `pm10`; only names that
    collide with the leading columns are excluded. Otherwise behaves like `rebuild_clean`.
    """
    with Staging(output.spark) as staging:
        classified = staging.keep(
            flatten_and_classify(
                _read_documents(raw, landing_zone, output.spark, staging),
                registry,
                keep_entry=True,
            )
        )
        output.quarantine.add("raw", classified)
        readings = classified.filter("state = 'ok'")
        if readings.isEmpty():
            return []
        found_components = (
            readings.select(F.explode(F.map_keys("entry.components")))
            .distinct()
            .take(clean_csv.MAX_COMPONENTS + 1)
        )
        if len(found_components) > clean_csv.MAX_COMPONENTS:
            raise ValueError(
                f"a CSV cannot have more than {clean_csv.MAX_COMPONENTS} component columns"
            )
        found_components = {name for (name,) in found_components} - set(
            clean_csv.LEADING_COLUMNS
        )
        component_names = [
            name for name in POLLUTANTS if name in found_components
        ] + sorted(found_components - set(POLLUTANTS))
        component_values = F.transform(
            F.lit(component_names).cast("array<string>"), last_component
        ).alias("components")
        candidates = readings.select(
            *CLEAN_KEY,
            "latitude",
            "longitude",
            "aqi",
            component_values,
            *_DOCUMENT_ORDER,
        )
        clean_csv.write_export_with_components(
            keep_last(candidates, CLEAN_KEY, _DOCUMENT_ORDER),
            component_names,
            output.csv_path,
        )
    return component_names


def export_clean(clean_df: DataFrame, path: str) -> bool:
    """Overwrite the CSV export at `path` unless the input is empty. Return whether it was written."""
    if clean_df.isEmpty():
        return False
    clean_csv.write_export(clean_df, path)
    return True


def import_clean(lines: DataFrame, path: str) -> DataFrame:
    """Parse CSV lines into the typed table `<path>/lines` and return it, with each line's parse status in `verdict`.

    The table is partitioned by `verdict`, so the `verdict=ok` partition contains only well-formed rows.
    Malformed lines are written to `<path>/quarantine` with their raw text.
    """
    spark = configure_session(lines.sparkSession)
    double_cols = {
        name: F.col(name).cast("double") for name in clean_csv.DECIMAL_COLUMNS
    }
    parsed = clean_csv.parse_lines(lines).withColumns(double_cols)
    Folder(spark, f"{path}/lines").require_replaceable()
    writer = parsed.write.options(**MARKED, partitionOverwriteMode="static")
    writer.parquet(f"{path}/lines", "overwrite", partitionBy="verdict")
    stored = spark.read.schema(parsed.schema).parquet(f"{path}/lines")
    Quarantine(spark, f"{path}/quarantine").add(
        "clean_csv", clean_csv.get_malformed_lines(stored)
    )
    return stored.select("line_no", "verdict", *clean_csv.COLUMNS)


def union_readings(files: DataFrame, calls: DataFrame, archive: DataFrame) -> DataFrame:
    """Union the readings from raw files, successful calls and an unpacked archive, tagging each with its `origin`."""
    sources = {
        "file": flatten(select_raw_documents(files)),
        "call": flatten(calls.filter(succeeded()).withColumnRenamed("body", "content")),
        "archive": archive,
    }
    file_readings, call_readings, archive_readings = (
        df.select(
            F.lit(origin).alias("origin"),
            "city_slug",
            "fetched_at",
            "pos",
            "observed_at",
            *MEASURES,
        )
        for origin, df in sources.items()
    )
    return file_readings.unionByName(call_readings).unionByName(archive_readings)


class CleanTable(PartitionedTable):
    """A table of clean readings that supports out-of-order upserts. Each row stores its delivery metadata.

    Rows imported from an export have no delivery metadata, so any incoming reading with the same key replaces them.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = MONTHLY_LAYOUT):
        super().__init__(
            spark,
            path,
            f"{CLEAN}, {DELIVERY}, call_id BIGINT",
            "observed_at",
            "city",
            layout,
        )

    def absorb(self, readings: DataFrame | Batch) -> list[str]:
        """Upsert readings that already have their registry columns, and return the affected partitions."""
        return self.merge_latest(readings, CLEAN_KEY, _DOCUMENT_ORDER)

    def hours_touched_by(self, readings: Batch) -> DataFrame:
        """Return all stored rows for the city-hours affected by `readings`, with their `epoch_hour`.

        An hour must be recomputed from these rows and not from the incoming batch alone: a late-arriving 14:00
        reading must not replace a stored 14:52 reading.
        """
        hour = epoch_hour("observed_at").alias("epoch_hour")
        affected_hours = readings.rows.select(*CITY_KEY, hour).distinct()
        if readings.is_large:
            affected_hours = affected_hours.hint("merge")
        return (
            self.read(readings.partitions)
            .select("*", hour)
            .join(affected_hours, affected_hours.columns, "left_semi")
        )


def replay_late_readings(
    late_readings: DataFrame, registry: DataFrame, clean_table: CleanTable, path: str
) -> DataFrame:
    """Upsert late-arriving readings of any age into the clean table, and write the affected city-hours to `path`.

    Each output row is the latest clean row of its hour, ready for `load_clean`, with `hour_start` and an `origin`:
    'late' if it came from a late-arriving reading, or 'stored' if it came from an export.
    """
    with Staging(clean_table.spark) as staging:
        batch = clean_table.stage(late_readings.join(registry, "city_slug"), staging)
        clean_table.absorb(batch)
        affected_rows = clean_table.hours_touched_by(batch)
        with_origin = affected_rows.selectExpr(
            *CLEAN_COLUMNS,
            "epoch_hour",
            "IF(source_file IS NULL, 'stored', 'late') AS origin",
        )
        latest = keep_last(with_origin, [*CITY_KEY, "epoch_hour"], ["observed_at"])
        return store(
            latest.withColumn("hour_start", hour_start(F.col("epoch_hour"))).drop(
                "epoch_hour"
            ),
            path,
        )
