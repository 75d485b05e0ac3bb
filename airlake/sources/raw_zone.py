"""The raw zone: immutable storage for complete provider payloads.

It has two forms: a tree of one JSON file per call, and the `LandingZone` tables that ingestion appends to,
which hold many payloads per file. Both are read as *documents*: `file_path`, `city_slug`, `fetched_at`,
`call_id` and `content`.
"""

import logging
from collections import Counter, defaultdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.paths import extract_fetch_time, extract_folder, raw_file_path
from airlake.schemas import CALLS
from airlake.session import run_concurrently
from airlake.sources.file_tree import FileTree
from airlake.sources.payloads import entry_count, with_payload
from airlake.sources.provider import succeeded
from airlake.sources.tables import (
    MONTHLY_LAYOUT,
    PARTITION_COLUMN,
    Layout,
    PartitionedTable,
)

log = logging.getLogger(__name__)

_CLASSIFIED_CALLS_SCHEMA = f"{CALLS}, outcome STRING, file_path STRING, n_entries INT"
_CALL_KEY = ("call_id", "city_slug", "fetched_at")


def read_file_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under `path` as `file_path` (the relative path prefixed with `raw/`) and `content`."""
    tree = FileTree(spark, path)
    return read_listed_files(tree, tree.listing())


def read_listed_files(tree: FileTree, listing_df: DataFrame) -> DataFrame:
    """Like `read_file_tree`, but read only the listed files. Accepts a streaming DataFrame."""
    return tree.contents(listing_df).selectExpr(
        "concat('raw/', path) AS file_path", "CAST(content AS STRING) AS content"
    )


def read_listed_documents(tree: FileTree, listing_df: DataFrame) -> DataFrame:
    """Like `select_raw_documents`, but filter the listing first so that only matching files are opened."""
    matched_df = listing_df.withColumn(
        "file_path", F.concat(F.lit("raw/"), "path")
    ).filter(extract_folder("file_path").isNotNull())
    return files_to_documents(read_listed_files(tree, matched_df))


def calls_to_documents(classified_df: DataFrame) -> DataFrame:
    """Convert classified calls to documents, using the response body as `content`."""
    return classified_df.selectExpr(
        "file_path", "city_slug", "fetched_at", "call_id", "body AS content"
    )


def files_to_documents(files_df: DataFrame) -> DataFrame:
    """Convert raw files to documents. `city_slug` is null if the path does not follow the naming convention."""
    return files_df.select(
        "file_path",
        extract_folder("file_path").alias("city_slug"),
        extract_fetch_time("file_path").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("call_id"),
        "content",
    )


def select_raw_documents(files_df: DataFrame) -> DataFrame:
    """Return documents for the files whose path exactly matches `raw/<folder>/<name>.json`."""
    return files_to_documents(files_df).filter(F.col("city_slug").isNotNull())


def classify_calls(calls_df: DataFrame) -> DataFrame:
    """Add each call's `outcome` ('failed', 'unreadable' or 'landed'), plus `file_path` and `n_entries` if landed."""
    is_landed = F.col("payload").isNotNull()
    outcome_cols = {
        "outcome": F.when(is_landed, "landed")
        .when(succeeded(), "unreadable")
        .otherwise("failed"),
        "file_path": F.when(is_landed, raw_file_path("city_slug", "fetched_at")),
        "n_entries": F.when(is_landed, entry_count()),
    }
    return (
        with_payload(calls_df, F.when(succeeded(), F.col("body")))
        .withColumns(outcome_cols)
        .drop("payload")
    )


class LandingZone:
    """Append-only tables of provider responses, partitioned by fetch time.

    `payloads` holds the calls that landed, `failures` those that failed or were unreadable, and
    `superseded` valid responses for a backfill window that were replaced by a later response.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = MONTHLY_LAYOUT):
        self.spark = spark
        self.payloads, self.failures, self.superseded = (
            PartitionedTable(
                spark,
                f"{path}/{name}",
                _CLASSIFIED_CALLS_SCHEMA,
                "fetched_at",
                "city_slug",
                layout,
            )
            for name in ("payloads", "failures", "superseded")
        )

    def land(self, classified_df: DataFrame) -> dict[str, int]:
        """Idempotently append materialized, classified calls, and return the input row counts by outcome."""
        routes = {
            self.payloads: ["landed"],
            self.failures: ["failed", "unreadable"],
            self.superseded: ["superseded"],
        }
        routed_dfs = {
            table: table.locate(classified_df.filter(F.col("outcome").isin(outcomes)))
            for table, outcomes in routes.items()
        }
        count_rows = (
            reduce(DataFrame.union, routed_dfs.values())
            .groupBy("outcome", PARTITION_COLUMN)
            .count()
            .collect()
        )
        counts, partitions = Counter(), defaultdict(set)
        for outcome, partition, n_calls in count_rows:
            counts[outcome] += n_calls
            partitions[
                next(table for table, outcomes in routes.items() if outcome in outcomes)
            ].add(partition)
        appends = (
            partial(
                sink.append_unseen,
                routed_dfs[sink],
                _CALL_KEY,
                sorted(partitions[sink]),
            )
            for sink in routes
        )
        run_concurrently(self.spark, *appends)
        log.info("calls by outcome: %s", dict(counts))
        return dict(counts)

    def calls(self) -> DataFrame:
        """Read all stored calls with their outcomes."""
        tables = (self.payloads, self.failures, self.superseded)
        return reduce(DataFrame.unionByName, (table.read() for table in tables)).drop(
            PARTITION_COLUMN
        )

    def documents(self) -> DataFrame:
        """Read the landed payloads as documents."""
        return calls_to_documents(self.payloads.read())

    def stream_documents(self) -> DataFrame:
        """Read the landed payloads as a stream of documents."""
        return calls_to_documents(self.payloads.stream_appends())
