"""Parquet-backed tables with a declared schema. Each table supports one writer at a time."""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from airlake.session import run_concurrently, configure_session
from airlake.sources.folders import CLEARED, MARKED, ObservedMetrics, Folder, Staging

PARTITION_COLUMN = "part"
# Matches the day component that distinguishes a daily partition name from a monthly one.
PARTITION_DAY_PATTERN = r"-\d\d(?=_|$)"

# By default, the file stream source ignores files more than a week older than the latest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Session config keys that set the `Layout` of tables created by the named queries.
PERIOD_OPTION = "spark.airlake.layout.period"
BUCKETS_OPTION = "spark.airlake.layout.buckets"

_PERIOD_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}
_NO_METRICS = ObservedMetrics()

# Roughly how many keys fit in memory under Spark's default broadcast threshold, regardless of size on disk.
_SMALL_BATCH_ROWS = 100_000
_MAX_FILES_PER_TASK = 32


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme: by month or day, and optionally by a hash bucket of the city.

    Updating Parquet means rewriting partitions, so the layout bounds the cost of a small update. Partition
    names look like `2024-03` or `2024-03-05_7of64`.
    """

    period: str = "month"
    buckets: int = 1

    def __post_init__(self):
        if self.period not in _PERIOD_FORMATS or self.buckets < 1:
            raise ValueError(
                f"a layout needs a period of 'month' or 'day' and at least one bucket: {self}"
            )

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Layout":
        """Return the layout set in the session config, defaulting to monthly partitions without bucketing."""
        return cls(
            spark.conf.get(PERIOD_OPTION, cls.period),
            int(spark.conf.get(BUCKETS_OPTION, str(cls.buckets))),
        )

    @classmethod
    def of_partition(cls, name: str) -> "Layout":
        """Infer the layout from a partition name."""
        period, _, bucket = name.partition("_")
        return cls(
            "day" if period.count("-") == 2 else "month",
            int(bucket.partition("of")[2] or 1),
        )

    def partition(self, time: Column | str | None, city: Column | str) -> Column:
        """Build the partition name expression. If `time` is None, partition by bucket only."""
        period = (
            F.lit("all")
            if time is None
            else F.date_format(time, _PERIOD_FORMATS[self.period])
        )
        if self.buckets == 1:
            return period
        bucket = F.pmod(F.xxhash64(city), self.buckets).cast("string")
        return F.concat(period, F.lit("_"), bucket, F.lit(f"of{self.buckets}"))


MONTHLY_LAYOUT = Layout()


@dataclass(frozen=True)
class Batch:
    """Rows staged for a `PartitionedTable`, with their row count and target partitions."""

    rows: DataFrame
    n_rows: int
    partitions: list[str]

    @property
    def is_large(self) -> bool:
        """Whether there are too many rows to broadcast their keys."""
        return self.n_rows > _SMALL_BATCH_ROWS


def needs_rebalance(n_rows: int, partitions: Sequence[str]) -> bool:
    """Return whether writing evenly distributed rows without a rebalance would create too many small files."""
    return n_rows <= _SMALL_BATCH_ROWS or len(partitions) > _MAX_FILES_PER_TASK


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    nullable_schema = StructType(
        [
            StructField(f.name, f.dataType, metadata=f.metadata)
            for f in _parse_schema(schema)
        ]
    )
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(ArrayType(nullable_schema))))
        .limit(0)
    )


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class Table:
    """A table that supports appends and full overwrites. A missing directory reads as an empty table.

    Columns are matched to the schema by name: extra columns are dropped and missing ones are filled with null.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = _parse_schema(schema)

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        if not self.folder.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream_appends(self) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        self.folder.create()
        return (
            self.spark.readStream.schema(self.schema)
            .options(**UNLIMITED_FILE_AGE_OPTIONS)
            .parquet(self.path)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._append(self._writer(df))

    def _append(self, writer: DataFrameWriter) -> None:
        # Hadoop commits all completed tasks under the same attempt ID, including those left by a crashed
        # writer. A unique ID prevents this write from committing their output as duplicate rows.
        attempt_id = secrets.randbits(31)
        writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
            self.path, "append"
        )

    def overwrite(self, df: DataFrame, **metric_exprs: Column) -> dict[str, Any]:
        """Overwrite the table and return any requested metrics. `df` must not be derived from this table."""
        self.folder.require_replaceable()
        metrics = ObservedMetrics(**metric_exprs)
        self._writer(df, metrics).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)
        return metrics.values()

    def reset(self) -> None:
        """Create or truncate the table, keeping its schema readable from disk."""
        self.folder.require_replaceable()
        self._writer(empty_dataframe(self.spark, self.schema)).parquet(
            self.path, "overwrite"
        )

    def _writer(
        self, df: DataFrame, metrics: ObservedMetrics = _NO_METRICS
    ) -> DataFrameWriter:
        return metrics.watch(df.to(self.schema)).write.options(**MARKED)


class PartitionedTable(Table):
    """A table that supports partition-level reads and writes.

    `time` and `city` name the columns that determine a row's partition. Files are sorted by `sort_first` and
    those two columns, so filters on them can skip row groups. `layout` applies only to a new table; an existing
    table keeps its current layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time: str | None,
        city: str,
        layout: Layout = MONTHLY_LAYOUT,
        sort_first: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            path,
            StructType(
                [*_parse_schema(schema), StructField(PARTITION_COLUMN, StringType())]
            ),
        )
        prefix = f"{PARTITION_COLUMN}="
        existing_partition = next(
            (name for name in self.folder.names() if name.startswith(prefix)), None
        )
        self.layout = (
            Layout.of_partition(existing_partition.removeprefix(prefix))
            if existing_partition
            else layout
        )
        self._layout_when_new = layout
        self._located_by = (time, city)
        self._file_order = [
            name
            for name in (PARTITION_COLUMN, *sort_first, city, time)
            if name in self.schema.names
        ]

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is missing."""
        if PARTITION_COLUMN in df.columns:
            return df
        return df.withColumn(PARTITION_COLUMN, self.layout.partition(*self._located_by))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition names in `df`. The result size is bounded by periods times buckets."""
        return sorted(
            row[0]
            for row in self.locate(df).select(PARTITION_COLUMN).distinct().collect()
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read `partitions` (default: all), including the partition column, without listing other partitions.

        If a writer crashed during `replace`, return the rows the table will contain after recovery.
        """
        df = self._read_folder(self.folder, partitions)
        pending = self.folder.read_note("pending")
        if not pending:
            return df
        staging_dir = self._staged(pending)
        if not staging_dir.read_note("cleared"):
            df = df.filter(~F.col(PARTITION_COLUMN).isin(pending["partitions"]))
        return df.union(self._read_folder(staging_dir, partitions))

    def _read_folder(
        self, folder: Folder, partitions: Sequence[str] | None
    ) -> DataFrame:
        subdirs = (
            [""]
            if partitions is None
            else [f"{PARTITION_COLUMN}={name}" for name in partitions]
        )
        paths = [f"{folder.path}/{name}" for name in subdirs if folder.exists(name)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", folder.path)
            .parquet(*paths)
        )

    def read_dates(self, start: date, end: date) -> DataFrame:
        """Read only the partitions that overlap an inclusive date range."""
        bounds = (
            F.date_format(F.lit(str(day)), _PERIOD_FORMATS[self.layout.period])
            for day in (start, end)
        )
        return self.read().filter(
            F.substring_index(PARTITION_COLUMN, "_", 1).between(*bounds)
            | F.isnull(PARTITION_COLUMN)
        )

    def reset(self) -> None:
        """Recreate the table with a single empty partition that records its schema and layout."""
        self.layout = self._layout_when_new
        self.overwrite(empty_dataframe(self.spark, self.schema))
        epoch_partition = self.layout.partition(F.timestamp_seconds("id"), "id")
        partition_path = f"{self.path}/{PARTITION_COLUMN}={self.spark.range(1).select(epoch_partition).first()[0]}"
        empty_dataframe(self.spark, self.schema[:-1]).write.options(**MARKED).parquet(
            partition_path
        )

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows as new files. If `rebalance` is False, each task writes its rows without a shuffle."""
        self._append(self._writer(df, rebalance=rebalance))

    def stage(self, df: DataFrame, staging: Staging) -> Batch:
        """Materialize `df` as a batch for this table, valid for the lifetime of `staging`."""
        metric_exprs = {
            "n_rows": F.count("*"),
            "partitions": F.collect_set(PARTITION_COLUMN),
        }
        staged_df, metrics = staging.keep_with(
            self.locate(df).to(self.schema), **metric_exprs
        )
        return Batch(staged_df, **metrics)

    def unseen(
        self, df: DataFrame, keys: Sequence[str], partitions: Sequence[str]
    ) -> DataFrame:
        """Return the rows whose key does not exist in `partitions`. `df` is read twice, so it should be staged."""
        # An anti join cannot broadcast its left side, so on its own it would shuffle all existing keys for a few rows.
        matched_df = self.read(partitions).join(df, list(keys), "left_semi")
        return df.join(matched_df, list(keys), "left_anti").select(df.columns)

    def append_unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Append rows with new keys, leaving existing files unchanged. Pass their `partitions` if already known."""
        partitions = self.partitions_of(df) if partitions is None else partitions
        if partitions:
            self.append(self.unseen(df, keys, partitions))

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Union `df` with its target partitions, apply `merge_fn`, write the result and return the partition names.

        The partitions are fully rewritten, so use this only for state that does not grow with history.
        """
        self.recover()
        partitions = self.partitions_of(df)
        self.replace(
            merge_fn(self.read(partitions).union(self.locate(df).to(self.schema))),
            partitions,
        )
        return partitions

    def merge_latest(
        self, source: DataFrame | Batch, keys: Sequence[str], order_by: Sequence[str]
    ) -> list[str]:
        """Merge `source`, keeping the row with the highest `order_by` per key. Return the source's partition names.

        The result does not depend on how batches are split or ordered. See `upsert` for write behaviour.
        """
        sort_cols = [
            *order_by,
            *(name for name in self.schema.names if name not in (*keys, *order_by)),
        ]
        rank = F.expr(
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {' DESC, '.join(sort_cols)} DESC)"
        )

        # Spark drops lower-ranked rows in each task before the shuffle, so heavily duplicated keys do not cause skew.
        def deduplicate(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return (
                target_df.union(source_df).withColumn("place", rank).filter("place = 1")
            )

        return self._upsert(
            source, keys, sort_cols, ">", deduplicate, settles_evenly=True
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Insert or update rows by key and return their partition names. Keys must be unique and non-null.

        Only partitions with an updated row are rewritten; new keys are appended to the others. An insert-only
        batch therefore leaves existing files unchanged, and replaying a batch writes no files to the table.
        """

        def apply_updates(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return source_df.unionByName(
                target_df.join(source_df, list(keys), "left_anti")
            )

        return self._upsert(
            df,
            keys,
            [name for name in self.schema.names if name not in keys],
            "<>",
            apply_updates,
        )

    def _upsert(
        self,
        source: DataFrame | Batch,
        keys: Sequence[str],
        compare_cols: Sequence[str],
        compare_op: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        settles_evenly: bool = False,
    ) -> list[str]:
        """Upsert `source`, updating a matched row when `source <compare_op> target` holds on `compare_cols`.

        Set `settles_evenly` if `merge_fn` ends with a shuffle by key, so the write can skip a second shuffle.
        """
        self.recover()
        partition = F.col(PARTITION_COLUMN)
        version = F.struct(*compare_cols)
        empty_df = empty_dataframe(self.spark, self.schema)
        with Staging(self.spark) as staging:
            batch = source if isinstance(source, Batch) else self.stage(source, staging)

            def read_source(partitions: list[str]) -> DataFrame:
                return (
                    self.locate(batch.rows)
                    .to(self.schema)
                    .filter(partition.isin(partitions))
                )

            overlapping, to_rewrite = [], []
            if batch.is_large and (
                existing := _existing_partitions(self.folder, batch.partitions)
            ):
                to_rewrite = self._beaten_on(
                    compare_cols[0], compare_op, read_source(existing), keys, existing
                )
            to_append = sorted(set(batch.partitions) - set(to_rewrite))
            if _existing_partitions(self.folder, to_append):
                source_df = read_source(to_append)
                # Spark knows the staged batch's size and broadcasts a small one, avoiding a shuffle of the target.
                target_df = self.read(to_append).select(*keys, version.alias("stored"))
                matched_df = source_df.select(
                    *keys, partition, version.alias("given")
                ).join(target_df, list(keys))
                changes_df = matched_df.selectExpr(
                    PARTITION_COLUMN,
                    "-1 AS n_new",
                    f"given {compare_op} stored AS wins",
                )
                changes_df = changes_df.union(
                    source_df.selectExpr(PARTITION_COLUMN, "1", "NULL")
                )
                partition_stats = sorted(
                    changes_df.groupBy(partition)
                    .agg(F.sum("n_new"), F.bool_or("wins"))
                    .collect()
                )
                to_append = [
                    name
                    for name, n_new, has_updates in partition_stats
                    if n_new and not has_updates
                ]
                # `has_updates` is null for partitions with no matching keys, which need not be read again.
                overlapping = [
                    name
                    for name, n_new, has_updates in partition_stats
                    if n_new and has_updates is False
                ]
                to_rewrite += [
                    name for name, _, has_updates in partition_stats if has_updates
                ]
            rebalance = not settles_evenly or needs_rebalance(
                batch.n_rows, batch.partitions
            )

            def append_new_rows() -> None:
                self.append(
                    merge_fn(
                        empty_df, self.unseen(read_source(to_append), keys, overlapping)
                    ),
                    rebalance,
                )

            def rewrite_partitions() -> None:
                self.replace(
                    merge_fn(self.read(to_rewrite), read_source(to_rewrite)),
                    to_rewrite,
                    rebalance=rebalance,
                )

            run_concurrently(
                self.spark,
                *(
                    step
                    for step, needed in (
                        (append_new_rows, to_append),
                        (rewrite_partitions, to_rewrite),
                    )
                    if needed
                ),
            )
        return sorted(batch.partitions)

    def _beaten_on(
        self,
        column: str,
        compare_op: str,
        source_df: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[str],
    ) -> list[str]:
        """Return the partitions where comparing `column` alone detects an update. The rest need a full comparison.

        Only that column and a hash of the key are shuffled. A hash collision may cause an unnecessary partition
        rewrite, but does not affect the result.
        """
        key_hash = F.xxhash64(*keys).alias("key")
        value = F.struct(column)
        target_df = self.read(partitions).select(
            key_hash, PARTITION_COLUMN, value.alias("stored")
        )
        matched_df = source_df.select(key_hash, value.alias("given")).join(
            target_df.hint("merge"), "key"
        )
        return self.partitions_of(matched_df.filter(f"given {compare_op} stored"))

    def overwrite_partitions(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite the `partitions` that have rows in `df`. Use only for data that can be recomputed after a crash."""
        if partitions:
            self._require_replaceable(partitions)
            self._overwrite_dynamically(self._writer(df).format("parquet"))

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[str],
        midway: Callable[[], None] = lambda: None,
        rebalance: bool = True,
    ) -> None:
        """Replace the contents of `partitions` with `df`, which may be derived from those same partitions.

        Spark's overwrite deletes a partition before moving the new files in, so a crash in between would lose
        data. The rows are therefore staged inside the table first and committed by writing a pending manifest:
        from then on, `read` returns them and `recover` can complete the replacement. The `midway` callback runs
        right after the partitions are cleared, and may raise to interrupt the write. For `rebalance`, see `append`.
        """
        if not _existing_partitions(
            self.folder, partitions
        ) and not self.folder.read_note("pending"):
            self.overwrite_partitions(df, partitions)
            return
        self._require_replaceable(partitions)
        with Staging(self.spark, f"{self.path}/_pending") as staging:
            self._writer(df, rebalance=rebalance).parquet(staging.path, "append")
            self.recover()
            staging.irreplaceable = True
            pending = {
                "staged": staging.path.removeprefix(f"{self.path}/"),
                "partitions": list(partitions),
            }
            self.folder.write_note("pending", pending)
            self._finish(pending, midway)
            staging.irreplaceable = False

    def recover(self) -> None:
        """Complete any `replace` interrupted by a crash. Writers call this before reading."""
        if pending := self.folder.read_note("pending"):
            self._require_replaceable(pending["partitions"])
            self._finish(pending)

    def _finish(self, pending: dict, midway: Callable[[], None] = lambda: None) -> None:
        """Clear the partitions and move the staged files in, so data is written only once and leaves no copy behind."""
        staging_dir = self._staged(pending)
        if not staging_dir.read_note("cleared"):
            # Clear all partitions in one job by overwriting each with a marker file that readers ignore.
            partition_names = F.explode(
                F.lit(pending["partitions"]).cast("array<string>")
            ).alias(PARTITION_COLUMN)
            marker_writer = (
                self.spark.range(0, 1, 1, 1)
                .select(F.lit(""), partition_names)
                .write.format("text")
            )
            self._overwrite_dynamically(
                marker_writer.options(**CLEARED).partitionBy(PARTITION_COLUMN)
            )
            midway()
            staging_dir.write_note("cleared", True)
        for partition_dir in (
            f"{PARTITION_COLUMN}={name}" for name in pending["partitions"]
        ):
            for file in list(
                Folder(self.spark, f"{staging_dir.path}/{partition_dir}").names()
            ):
                self.folder.rename(
                    f"{pending['staged']}/{partition_dir}/{file}",
                    f"{partition_dir}/{file}",
                )
        self.folder.write_note("pending", None)

    def _staged(self, pending: dict) -> Folder:
        staging_dir = Folder(self.spark, f"{self.path}/{pending['staged']}")
        if not staging_dir.exists():
            raise FileNotFoundError(
                f"{staging_dir.path} is gone, and with it rows of {self.path}"
            )
        return staging_dir

    def _require_replaceable(self, partitions: Sequence[str]) -> None:
        for name in partitions:
            self.folder.require_replaceable(f"{PARTITION_COLUMN}={name}")

    def _overwrite_dynamically(self, writer: DataFrameWriter) -> None:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )

    def _writer(
        self,
        df: DataFrame,
        metrics: ObservedMetrics = _NO_METRICS,
        rebalance: bool = True,
    ) -> DataFrameWriter:
        conformed_df = self.locate(df).to(self.schema)
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        output_df = metrics.watch(
            conformed_df.hint("rebalance", PARTITION_COLUMN)
            if rebalance
            else conformed_df
        )
        return (
            output_df.sortWithinPartitions(*self._file_order)
            .write.options(**MARKED)
            .partitionBy(PARTITION_COLUMN)
        )


def _existing_partitions(folder: Folder, partitions: Sequence[str]) -> list[str]:
    return [name for name in partitions if folder.exists(f"{PARTITION_COLUMN}={name}")]


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, overwriting any existing table, and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.overwrite(df)
    return table.read()
