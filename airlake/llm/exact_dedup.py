"""Incremental exact deduplication of a corpus ingested in batches.

Each batch writes an immutable *snapshot*: its previously unseen texts, an index of them bucketed by digest, and
binary fuse filters over those digests. A later batch groups its own duplicates, probes the filters with its digests,
and joins only the filter hits to the buckets, where the texts are compared byte by byte. Historical data is
never shuffled: its filters take two to three bytes per text, and only buckets with a hit are read.

The batch's own texts are not shuffled either, except for the hits. Texts are bucketed by *part*, a subset of the rows
read by one task, so each task writes its own. Text lookups shuffle `part` and `row_no` to the matching bucket.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null is treated as empty.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.frames import select_id_and_text, doc_id_sort_key, workspace
from airlake.llm.peeling import FuseFilter, FuseLayout
from airlake.session import get_shuffle_partitions
from airlake.sources.folders import Folder, Staging, materialize

KEYS_PER_FILTER = 500_000

_MAX_BUCKETS = 100_000
# Parts are hashed to buckets, so several small parts per task cause less skew than a few large ones.
_PARTS_PER_TASK = 8
_BUCKET_ID_PATTERN = r"_(\d+)\."

# Lets a join use bucketing on just one of its join keys. By default, Spark would shuffle on all of them.
_CO_PARTITION_CONF = ("spark.sql.requireAllClusterKeysForCoPartition", "false")
# With a spare concurrent writer, a task that writes a single bucket streams its rows instead of sorting them.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "2")

_LOCATION_COLUMNS = ["part", "row_no"]
_ENTRY_SCHEMA = "text_sha256 STRING, keep_id BIGINT, part BIGINT, row_no BIGINT"
_BUCKETED_SCHEMAS = {
    "index": f"{_ENTRY_SCHEMA}, repeated BOOLEAN",
    "texts": f"{_ENTRY_SCHEMA}, text STRING",
}
_FILTERS_SCHEMA = "shard INT, n_keys BIGINT, seed INT, cells BINARY"
_DECISIONS_SCHEMA = "doc_id BIGINT, keep_id BIGINT, kept BOOLEAN, text_sha256 STRING"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, which need no change."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")),
        r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))",
        " ",
    )


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one ingested batch. Legacy snapshots have no index, and their texts are bucketed by digest."""

    folder: str
    n_buckets: int
    n_filters: int
    indexed: bool = False


class SnapshotStore:
    """Stores the distinct texts seen so far in a folder accessible to all executors. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, keys_per_filter: int = KEYS_PER_FILTER
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.keys_per_filter = keys_per_filter

    def snapshots(self) -> dict[str, Snapshot]:
        """Return the committed snapshots, keyed by batch name."""
        batch_names = (
            name[1:-5]
            for name in self.folder.names()
            if name.startswith("_") and name.endswith(".json")
        )
        return {
            name: Snapshot(**metadata)
            for name in sorted(batch_names)
            if (metadata := self.folder.read_note(name))
        }

    def ingest(self, batch: DataFrame, batch_name: str) -> DataFrame:
        """Ingest a batch (`doc_id`, `text`) and return `doc_id`, `keep_id`, `kept` and `text_sha256` for each row.

        A text seen in an earlier batch retains its `keep_id`. For each new text, exactly one row with the smallest
        id (nulls last) is kept, even if that row is duplicated. A snapshot is committed only once its metadata is
        written, so an interrupted call can be retried. A committed batch name returns its stored decisions.
        """
        committed = self.snapshots()
        snapshot = committed.get(batch_name) or self._write_snapshot(
            batch, batch_name, list(committed.values())
        )
        return self.spark.read.schema(_DECISIONS_SCHEMA).parquet(
            self._path(snapshot, "decisions")
        )

    def _path(self, snapshot: Snapshot, table: str) -> str:
        return f"{self.folder.path}/{snapshot.folder}/{table}"

    def _write_snapshot(
        self, batch: DataFrame, batch_name: str, prior_snapshots: list[Snapshot]
    ) -> Snapshot:
        texts = select_id_and_text(batch).withColumn(
            "text", normalise_whitespace(F.col("text"))
        )
        texts = texts.withColumn("text_sha256", F.sha2("text", 256))
        n_buckets = min(get_shuffle_partitions(self.spark), _MAX_BUCKETS)
        with workspace(self.spark) as staging, _temporary_conf(
            self.spark, *_CO_PARTITION_CONF
        ):
            incoming = _materialise_buckets(
                _with_row_location(texts), f"{staging.path}/incoming", "part", n_buckets
            )
            first_rows = _materialise_buckets(
                _get_first_occurrences(incoming),
                f"{staging.path}/firsts",
                "text_sha256",
                n_buckets,
            )
            snapshot = Snapshot(
                folder=f"{batch_name}-{uuid.uuid4().hex}",
                n_buckets=n_buckets,
                n_filters=max(
                    math.ceil(first_rows.count() / self.keys_per_filter),
                    4 * get_shuffle_partitions(self.spark),
                ),
                indexed=True,
            )

            empty_df = first_rows.select(
                "text_sha256", "keep_id", F.lit(True).alias("known")
            ).limit(0)
            comparisons = (
                self._compare(incoming, first_rows, prior, staging)
                for prior in prior_snapshots
            )
            existing_entries = (
                staging.keep(reduce(DataFrame.union, comparisons, empty_df))
                .filter("known")
                .drop("known")
            )

            new_entries = first_rows.join(existing_entries, "text_sha256", "left_anti")
            new_entries = _materialise_buckets(
                new_entries, self._path(snapshot, "index"), "text_sha256", n_buckets
            )
            new_texts = _join_on_location(incoming, new_entries).withColumnRenamed(
                "doc_id", "keep_id"
            )
            with _temporary_conf(self.spark, *_CONCURRENT_WRITERS_CONF):
                _write_buckets(
                    new_texts, self._path(snapshot, "texts"), "part", n_buckets
                )
            filters = (
                _with_filter_shard(new_entries, snapshot)
                .drop("text_sha256")
                .groupBy("shard")
                .applyInArrow(_build_filter, _FILTERS_SCHEMA)
            )
            filters.write.parquet(self._path(snapshot, "filters"))
            _build_dedup_decisions(
                incoming, new_entries, existing_entries
            ).write.parquet(self._path(snapshot, "decisions"))
        self.folder.write_note(batch_name, asdict(snapshot))
        return snapshot

    def screen(self, digests: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Return the `text_sha256` values that pass the snapshot's filters: all matches and a few false positives."""
        filters = self.spark.read.schema(_FILTERS_SCHEMA).parquet(
            self._path(snapshot, "filters")
        )
        # Sort each filter first in its shard so that any number of digests can be streamed through it.
        merged = filters.unionByName(
            _with_filter_shard(digests, snapshot), allowMissingColumns=True
        )
        ordered = merged.repartition("shard").sortWithinPartitions(
            "shard", F.col("cells").isNull()
        )
        return ordered.mapInArrow(_probe_filters, "text_sha256 STRING")

    def _compare(
        self,
        incoming: DataFrame,
        first_rows: DataFrame,
        snapshot: Snapshot,
        staging: Staging,
    ) -> DataFrame:
        """Return the filter hits that have a text in the snapshot, with `known` true if it is byte-identical."""
        digest_table = "index" if snapshot.indexed else "texts"
        filter_hits = self.screen(first_rows, snapshot)
        filter_hits, stored = self._buckets_for(
            filter_hits, snapshot, digest_table, "text_sha256", staging
        )
        if snapshot.indexed:
            locations = first_rows.select(
                "text_sha256", F.struct(*_LOCATION_COLUMNS).alias("incoming")
            )
            matches = stored.join(filter_hits, "text_sha256", "left_semi").join(
                locations, "text_sha256"
            )
            matches, stored_texts = self._buckets_for(
                matches, snapshot, "texts", "part", staging
            )
            candidates = _join_on_location(
                incoming,
                matches.select(
                    "incoming.*", F.struct(*_LOCATION_COLUMNS).alias("stored")
                ),
                "inner",
            )
            pairs = _join_on_location(stored_texts, matches).join(
                candidates.selectExpr("stored.*", "text AS suspect"), _LOCATION_COLUMNS
            )
        else:
            candidates = _join_on_location(
                incoming, first_rows.join(filter_hits, "text_sha256", "left_semi")
            )
            pairs = stored.join(
                candidates.selectExpr("text_sha256", "text AS suspect"), "text_sha256"
            )
        # Compare after the join. In the join condition, the full text would become a join key and Spark would sort on it.
        return pairs.selectExpr("text_sha256", "keep_id", "text = suspect AS known")

    def _buckets_for(
        self,
        lookups: DataFrame,
        snapshot: Snapshot,
        table: str,
        key: str,
        staging: Staging,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the staged lookup rows and the snapshot table pruned to the buckets that their `key` hashes to."""
        lookups, metrics = staging.keep_with(
            lookups, buckets=F.collect_set(F.pmod(F.hash(key), snapshot.n_buckets))
        )
        stored = _read_buckets(
            self.spark,
            self._path(snapshot, table),
            _BUCKETED_SCHEMAS[table],
            key,
            snapshot.n_buckets,
        )
        file_bucket = F.regexp_extract(
            "_metadata.file_name", _BUCKET_ID_PATTERN, 1
        ).cast("int")
        return lookups, stored.filter(file_bucket.isin(metrics["buckets"]))


def deduplicate(docs: DataFrame, store: SnapshotStore, n_batches: int = 3) -> DataFrame:
    """Deduplicate a corpus into an empty store, ingesting by ascending `doc_id` so that the smallest id is kept.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size` (number of rows with the same text), `kept` and
    `text_sha256`. An empty corpus returns no rows. Other input columns are ignored.
    """
    docs = select_id_and_text(docs)
    quantiles = [(i + 1) / n_batches for i in range(n_batches)]
    boundaries = sorted(
        set(
            (docs.select(F.percentile_approx("doc_id", quantiles)).first()[0] or [])[
                :-1
            ]
        )
    )
    batches = (
        docs.filter(_id_between(low, high))
        for low, high in pairwise([None, *boundaries, None])
    )
    run_id = uuid.uuid4().hex[:8]
    decisions = reduce(
        DataFrame.union,
        [store.ingest(batch, f"{run_id}_{i}") for i, batch in enumerate(batches)],
    )
    group_sizes = materialize(
        decisions.groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    decisions_with_size = decisions.join(group_sizes, "text_sha256", "left").fillna(
        {"group_size": 1}
    )
    return decisions_with_size.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _id_between(low: int | None, high: int | None) -> Column:
    doc_id = F.col("doc_id")
    above_low = F.lit(True) if low is None else doc_id > low
    return above_low | doc_id.isNull() if high is None else above_low & (doc_id <= high)


def _with_row_location(texts: DataFrame) -> DataFrame:
    """Add `row_no` and `part` columns. Both depend on partitioning, so materialise the rows before using them."""
    part = F.spark_partition_id() * _PARTS_PER_TASK + F.col("row_no") % _PARTS_PER_TASK
    return texts.withColumn("row_no", F.monotonically_increasing_id()).withColumn(
        "part", part
    )


def _join_on_location(
    texts: DataFrame, locations: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Join texts bucketed by `part` to row locations, using a per-bucket hash join to avoid sorting the texts."""
    return texts.join(locations.hint("shuffle_hash"), _LOCATION_COLUMNS, how)


def _get_first_occurrences(incoming: DataFrame) -> DataFrame:
    """Return the id and location of the first row for each digest, and whether it has duplicates in the batch."""
    first_row = F.min(F.struct(doc_id_sort_key(), "doc_id", "row_no", "part")).alias(
        "first"
    )
    groups = incoming.groupBy("text_sha256").agg(
        first_row, (F.count("*") > 1).alias("repeated")
    )
    return groups.selectExpr(
        "text_sha256",
        "first.doc_id AS keep_id",
        "first.part",
        "first.row_no",
        "repeated",
    )


def _build_dedup_decisions(
    incoming: DataFrame, new_entries: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Build one decision per row. The first row of a new text uses its own id, so only duplicates look up `keep_id`."""
    canonical_rows = new_entries.selectExpr(
        "keep_id AS doc_id", "keep_id", "true AS kept", "text_sha256"
    )
    keep_ids = (
        new_entries.filter("repeated")
        .select(existing_entries.columns)
        .union(existing_entries)
    )
    duplicates = _join_on_location(incoming, new_entries, "left_anti").join(
        keep_ids, "text_sha256"
    )
    return canonical_rows.union(
        duplicates.selectExpr("doc_id", "keep_id", "false AS kept", "text_sha256")
    )


def _with_filter_shard(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    key = F.xxhash64("text_sha256")
    return digests.select(
        "text_sha256",
        key.alias("key"),
        F.pmod(key, snapshot.n_filters).cast("int").alias("shard"),
    )


def _build_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(np.unique(digests["key"].to_numpy())[:, None])
    seed = pa.array([fuse_filter.layout.seed], pa.int32())
    return pa.table(
        {
            "shard": digests["shard"][:1],
            "n_keys": [fuse_filter.layout.n_keys],
            "seed": seed,
            "cells": [fuse_filter.cells.tobytes()],
        }
    )


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, fuse_filter = None, None
    for batch in batches:
        filter_indices = np.flatnonzero(batch["cells"].is_valid())
        for start, stop in pairwise(np.unique([0, *filter_indices, len(batch)])):
            first_row = batch[start : start + 1].to_pylist()[0]
            if first_row["cells"] is not None:
                fuse_filter = FuseFilter(
                    FuseLayout(first_row["n_keys"], first_row["seed"]),
                    np.frombuffer(first_row["cells"], "<u2"),
                )
                shard, start = first_row["shard"], start + 1
            if fuse_filter:
                digests = batch[start:stop]
                is_hit = fuse_filter.may_contain(digests["key"].to_numpy()[:, None])
                yield digests.select(["text_sha256"]).filter(
                    is_hit & (digests["shard"].to_numpy() == shard)
                )


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _materialise_buckets(
    df: DataFrame, path: str, key: str, n_buckets: int
) -> DataFrame:
    """Write bucketed Parquet files and read them back."""
    _write_buckets(df, path, key, n_buckets)
    return _read_buckets(
        df.sparkSession, path, df.schema.toNullable().toDDL(), key, n_buckets
    )


def _write_buckets(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write bucketed Parquet files through a temporary external table, since Spark only buckets catalog tables."""
    spark = df.sparkSession
    table = f"airlake_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(n_buckets, key)
    writer.saveAsTable(table, path=Folder(spark, path).qualified())
    spark.sql(f"DROP TABLE {table}")


def _read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read bucketed Parquet files as a DataFrame that Spark knows is partitioned by `key`."""
    table = f"airlake_{uuid.uuid4().hex}"
    location = Folder(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({schema}) USING parquet "
        f"CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
