"""Audits of the raw zone: file inventory, files skipped by the clean build, and payload drift.

Documents are projected to a few columns before any join, so their text is never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.clock import epoch_hour
from airlake.functions.geo import distance_km, is_valid_coordinate
from airlake.functions.paths import extract_folder
from airlake.plans.clean import summarize_folders, flatten_and_classify
from airlake.plans.collect import N_WINDOWS
from airlake.schemas import CITY_KEY, POLLUTANTS
from airlake.sources.file_tree import FileTree
from airlake.sources.folders import Staging, materialize
from airlake.sources.payloads import (
    entries,
    entry_count,
    is_complete,
    last_component,
    with_payload,
)
from airlake.sources.raw_zone import files_to_documents, select_raw_documents


def find_unknown_folders(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Find folders that the clean build skips because they match no registered slug. Only paths are read."""
    registered = registry.select(F.col("city_slug").alias("folder"))
    return summarize_folders(select_raw_documents(files)).join(
        registered, "folder", "left_anti"
    )


def manifest(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per file with its `verdict`, plus entry counts and the observed time range for 'ok' files."""
    timestamps = F.filter("payload.list", is_complete)["dt"]
    summary = F.struct(
        entry_count().alias("n_entries"),
        (entry_count() - F.array_size("times")).alias("n_incomplete"),
        F.timestamp_seconds(F.array_min("times")).alias("first_observed_at"),
        F.timestamp_seconds(F.array_max("times")).alias("last_observed_at"),
    )
    documents = with_payload(files_to_documents(files)).withColumn("times", timestamps)
    with_summary = documents.withColumn(
        "summary", F.when(F.col("payload").isNotNull(), summary)
    )
    verdict = (
        F.when(F.col("city_slug").isNull(), "ignored")
        .when(F.col("city").isNull(), "unknown_city")
        .when(F.col("summary").isNull(), "unreadable")
        .when(F.col("summary.n_entries") == 0, "no_entries")
        .otherwise("ok")
    )
    return (
        with_summary.join(registry, "city_slug", "left")
        .withColumn("verdict", verdict)
        .withColumn("summary", F.when(F.col("verdict") == "ok", F.col("summary")))
        .select(
            "file_path",
            "verdict",
            F.col("city_slug").alias("folder"),
            "fetched_at",
            "summary.*",
        )
    )


def build_file_inventory(tree: FileTree) -> DataFrame:
    """List the files in a tree containing `raw`, with size, checksum and, for documents, the complete entry count."""
    files = tree.contents(tree.listing()).withColumnRenamed("path", "file_path")
    is_document = extract_folder("file_path").isNotNull()
    parsed = with_payload(files, F.when(is_document, F.col("content").cast("string")))
    return parsed.select(
        "file_path",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
        F.when(
            is_document,
            F.zeroifnull(F.array_size(F.filter("payload.list", is_complete))),
        ).alias("n_readings"),
    )


def profile_components(files: DataFrame) -> DataFrame:
    """Profile each component across all folders: counts, value range, time range and whether it is stored."""
    timestamped = entries(with_payload(select_raw_documents(files))).filter(
        F.col("entry.dt").isNotNull()
    )
    exploded = timestamped.withColumn(
        "component", F.explode(F.array_distinct(F.map_keys("entry.components")))
    )
    values = exploded.select(
        "city_slug",
        "entry.dt",
        "component",
        last_component(F.col("component")).alias("value"),
    )
    return values.groupBy("component").agg(
        F.col("component").isin(*POLLUTANTS).alias("is_stored"),
        F.count("*").alias("n_entries"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("city_slug").alias("n_folders"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.timestamp_seconds(F.min("dt")).alias("first_seen"),
        F.timestamp_seconds(F.max("dt")).alias("last_seen"),
    )


def measure_coordinate_drift(
    files: DataFrame, registry: DataFrame, threshold_km: float = 5.0
) -> DataFrame:
    """Measure how often and how far payload coordinates differ from the registered ones, per city slug."""
    reported = with_payload(select_raw_documents(files)).select(
        "city_slug", "payload.coord.*"
    )
    coordinate_counts = (
        reported.filter(is_valid_coordinate("lat", "lon"))
        .groupBy("city_slug", "lat", "lon")
        .count()
    )
    distances = coordinate_counts.join(
        registry.filter(is_valid_coordinate()), "city_slug"
    ).withColumn("km", distance_km("lat", "lon", "latitude", "longitude"))
    n_files = F.col("count")
    return distances.groupBy("city_slug").agg(
        F.sum(n_files).alias("n_files"),
        F.sum(
            F.when(F.expr("lat <> latitude OR lon <> longitude"), n_files).otherwise(0)
        ).alias("n_moved"),
        F.sum(F.when(F.col("km") > threshold_km, n_files).otherwise(0)).alias("n_far"),
        (F.sum(n_files * F.col("km")) / F.sum(n_files)).alias("mean_km"),
        F.max("km").alias("max_km"),
    )


def count_rows_by_stage(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return a dry-run count `n` for each `stage`, from planned backfill calls to the rows a load would stage."""
    hour = epoch_hour("observed_at").alias("hour")
    rows = flatten_and_classify(select_raw_documents(files), registry).select(
        "state", "pos", *CITY_KEY, "observed_at", hour
    )
    with Staging(files.sparkSession) as staging:
        return materialize(_count_stages(staging.keep(rows), registry))


def _count_stages(rows: DataFrame, registry: DataFrame) -> DataFrame:
    planned = registry.select((F.count("*") * N_WINDOWS).alias("planned_calls"))
    raw = rows.selectExpr(
        "count_if(pos IS NULL OR pos = 0) AS files_found",
        "count_if((pos IS NULL OR pos = 0) AND state = 'unknown_city') AS files_skipped",
        "count_if(state = 'unreadable') AS files_unreadable",
        "count_if(state = 'ok') AS readings",
    )
    city_hours = (
        rows.filter("state = 'ok'")
        .groupBy(*CITY_KEY, "hour")
        .agg(F.count_distinct("observed_at").alias("n"))
    )
    staged = city_hours.selectExpr(
        "coalesce(sum(n), 0) AS clean_rows",
        "count(DISTINCT city, country) AS cities_staged",
        "count(DISTINCT hour) AS hours_staged",
        "count(*) AS facts_staged",
    )
    planned, raw, staged = (
        counts.unpivot([], None, "stage", "n") for counts in (planned, raw, staged)
    )
    return planned.union(raw).union(staged)
