"""Warehouse storage: three Parquet tables and a quarantine under one root directory."""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators.groups import assign_missing_ids, id_high_watermark
from airlake.operators.latest import keep_last
from airlake.session import run_concurrently
from airlake.sources.folders import Folder, Staging
from airlake.sources.quarantine import Quarantine
from airlake.sources.tables import (
    MONTHLY_LAYOUT,
    PARTITION_COLUMN,
    Layout,
    PartitionedTable,
    Table,
    needs_rebalance,
)
from airlake.warehouse.changes import (
    ACTIONS,
    INSERTED,
    UPDATED,
    WITHDRAWN,
    build_dimension_changes,
    build_fact_changes,
    filter_by_action,
)
from airlake.warehouse.rules import DIM_CITY, DIM_TIME, FACT_AQI, TABLES, TableRules
from airlake.warehouse.star import Star

PARTITIONS_PER_BATCH = 1024

_LAST_ID = "last_id"
_COLUMN_METADATA_SCHEMA = "table_name STRING, column_name STRING, column_no INT, data_type STRING, required BOOLEAN, max_length INT"


class StagedChanges:
    """A change set with all ids assigned, materialized in staging so it stays stable while its target is modified."""

    def __init__(self, staging: Staging, rules: TableRules, changes: DataFrame):
        self.rules = rules
        action = F.col("action")
        metrics = {name: F.count_if(action == name) for name in ACTIONS}
        if PARTITION_COLUMN in changes.columns:
            metrics |= {
                f"{name}_in": F.collect_set(
                    F.when(action == name, F.col(PARTITION_COLUMN))
                )
                for name in ACTIONS
            }
        self.rows, self._found = staging.keep_with(
            changes, last_id=id_high_watermark(rules.id), **metrics
        )
        self.counts = +Counter({name: self._found[name] for name in ACTIONS})
        self.last_id = self._found["last_id"]

    def partitions(self, *actions: str) -> set[str]:
        """Return the partitions that contain any of the given actions."""
        return {
            partition for action in actions for partition in self._found[f"{action}_in"]
        }


class Warehouse:
    """The star schema stored at `path`. Missing tables are treated as empty. Only one load may run at a time.

    Facts are partitioned by date; `layout` sets the partition granularity when the table is first created.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = MONTHLY_LAYOUT):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.cities = Table(spark, f"{path}/{DIM_CITY.name}", DIM_CITY.schema())
        self.hours = Table(spark, f"{path}/{DIM_TIME.name}", DIM_TIME.schema())
        self.facts = PartitionedTable(
            spark,
            f"{path}/{FACT_AQI.name}",
            FACT_AQI.schema(),
            "date",
            "id_city",
            layout,
        )
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def table(self, rules: TableRules) -> Table:
        """Return the stored table defined by `rules`."""
        return {
            DIM_CITY.name: self.cities,
            DIM_TIME.name: self.hours,
            FACT_AQI.name: self.facts,
        }[rules.name]

    def star(self, since: date | None = None, until: date | None = None) -> Star:
        """Read the current tables. The optional date bounds are inclusive and are used to prune fact partitions."""
        hours = self.hours.read()
        if not (since or until):
            return Star(
                self.cities.read(), hours, self.facts.read().drop(PARTITION_COLUMN)
            )
        date_range = (since or date.min, until or date.max)
        hours = hours.filter(F.col("date").between(*map(str, date_range)))
        facts = self.facts.read_dates(*date_range).join(hours, "id_time", "left_semi")
        return Star(self.cities.read(), hours, facts.select(FACT_AQI.schema().names))

    def create(self) -> None:
        """Drop the tables and recreate them empty. Facts are dropped first so that none is ever orphaned."""
        for table in (self.facts, self.hours, self.cities):
            table.reset()

    def describe(self) -> DataFrame:
        """Return one row per table column, with the data type and constraints declared in the Parquet files."""
        columns = [
            {
                "table_name": rules.name,
                "column_name": field.name,
                "column_no": position,
                "data_type": field.dataType.simpleString(),
                "required": field.metadata.get("required"),
                "max_length": field.metadata.get("max_length"),
            }
            for rules in TABLES
            for position, field in enumerate(
                self.spark.read.parquet(self.table(rules).path).schema, 1
            )
            if field.name != PARTITION_COLUMN
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(columns), _COLUMN_METADATA_SCHEMA
        )

    def restore(self, star: Star) -> "Warehouse":
        """Overwrite the tables with a copy of another star schema, preserving its ids."""
        run_concurrently(
            self.spark,
            lambda: self._overwrite(DIM_CITY, star.cities),
            lambda: self._overwrite(DIM_TIME, star.hours),
            lambda: self._overwrite(FACT_AQI, star.timed_facts()),
        )
        return self

    def _overwrite(self, rules: TableRules, df: DataFrame) -> None:
        table = self.table(rules)
        table.folder.write_note(
            _LAST_ID,
            table.overwrite(df, last_id=id_high_watermark(rules.id))["last_id"],
        )

    def stage_dimension(
        self,
        staging: Staging,
        rules: TableRules,
        source: DataFrame,
        order_by: Sequence[str] = (),
    ) -> StagedChanges:
        """Stage an insert for each new key in `source`, using its first row by `order_by` and a new id."""
        changes = build_dimension_changes(
            rules, source, self.table(rules).read(), order_by
        )
        # There are far fewer keys than rows. Assigning ids to new keys separately would aggregate all rows twice.
        return StagedChanges(
            staging,
            rules,
            assign_missing_ids(changes, rules.id, rules.key, self.last_id(rules)),
        )

    def stage_facts(
        self, staging: Staging, source: DataFrame, order_by: Sequence[str]
    ) -> StagedChanges:
        """Stage the changes that upsert each key's last row by `order_by`.

        `source` must include the `date` of each row's hour. It is read twice, so it should come from staging.
        """
        self.facts.recover()
        latest = self.facts.locate(keep_last(source, FACT_AQI.key, order_by))
        # The deduplication shuffle is reused for the single join against the existing facts.
        changes = build_fact_changes(
            latest, self.facts.read(self.facts.partitions_of(source))
        )
        return StagedChanges(
            staging,
            FACT_AQI,
            assign_missing_ids(
                changes, FACT_AQI.id, FACT_AQI.key, self.last_id(FACT_AQI)
            ),
        )

    def publish_dimension(self, changes: StagedChanges) -> None:
        """Append the staged inserts to the dimension table."""
        if changes.counts[INSERTED]:
            self.table(changes.rules).folder.write_note(_LAST_ID, changes.last_id)
            self.table(changes.rules).append(filter_by_action(changes.rows, INSERTED))

    def publish_facts(
        self,
        changes: StagedChanges,
        partitions_per_batch: int = PARTITIONS_PER_BATCH,
        on_batch: Callable[[], None] = lambda: None,
    ) -> None:
        """Apply the changes in batches of partitions. `on_batch` is called once per batch and may raise to abort.

        Only partitions with updates or deletes are rewritten. Insert-only partitions are appended to and
        unchanged partitions are skipped, so rerunning a load writes nothing.
        """
        if changes.counts[INSERTED]:
            self.facts.folder.write_note(_LAST_ID, changes.last_id)
        rewrite_partitions = changes.partitions(UPDATED, WITHDRAWN)
        changed_partitions = sorted(rewrite_partitions) + sorted(
            changes.partitions(INSERTED) - rewrite_partitions
        )
        rebalance = needs_rebalance(
            changes.counts[INSERTED] + changes.counts[UPDATED], changed_partitions
        )
        for start in range(0, len(changed_partitions), partitions_per_batch):
            batch = set(changed_partitions[start : start + partitions_per_batch])
            append = partial(
                self._extend,
                changes.rows,
                sorted(batch - rewrite_partitions),
                rebalance,
            )
            if batch & rewrite_partitions:
                rewrite = partial(
                    self._rewrite,
                    changes.rows,
                    sorted(batch & rewrite_partitions),
                    rebalance,
                    midway=on_batch,
                )
                run_concurrently(self.spark, append, rewrite)
            else:
                append()
                on_batch()

    def _rewrite(
        self,
        changes: DataFrame,
        partitions: list[str],
        rebalance: bool,
        midway: Callable[[], None],
    ) -> None:
        changes = changes.filter(F.col(PARTITION_COLUMN).isin(partitions))
        stale_keys = filter_by_action(changes, UPDATED, WITHDRAWN).select(*FACT_AQI.key)
        unchanged = self.facts.read(partitions).join(
            stale_keys, list(FACT_AQI.key), "left_anti"
        )
        upserts = filter_by_action(changes, INSERTED, UPDATED).select(unchanged.columns)
        self.facts.replace(unchanged.union(upserts), partitions, midway, rebalance)

    def _extend(
        self, changes: DataFrame, partitions: list[str], rebalance: bool
    ) -> None:
        if partitions:
            self.facts.append(
                filter_by_action(
                    changes.filter(F.col(PARTITION_COLUMN).isin(partitions)), INSERTED
                ),
                rebalance,
            )

    def last_id(self, rules: TableRules) -> int:
        """Return the highest id assigned. This high watermark is stored in a sidecar file to avoid a table scan."""
        table = self.table(rules)
        last_id = table.folder.read_note(_LAST_ID)
        if last_id is None:
            last_id = table.read().select(id_high_watermark(rules.id)).first()[0]
            table.folder.write_note(_LAST_ID, last_id)
        return last_id
