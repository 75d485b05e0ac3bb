"""Publish externally staged rows to the warehouse. Input rows are unvalidated and ordered by `row_no`."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.session import run_concurrently
from airlake.sources.folders import Folder, Staging
from airlake.sources.tables import store
from airlake.warehouse.changes import INSERTED
from airlake.warehouse.rules import (
    DIM_CITY,
    DIM_TIME,
    FACT_AQI,
    TableRules,
    filter_accepted,
    conform,
)
from airlake.warehouse.star import Star
from airlake.warehouse.store import PARTITIONS_PER_BATCH, StagedChanges, Warehouse


def merge_dimension(
    rules: TableRules, staged: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Insert the first valid row for each new dimension key and return key counts by action."""
    with Staging(warehouse.spark) as staging:
        changes, _ = _validate_and_diff_dimension(rules, staged, warehouse, staging)
        warehouse.publish_dimension(changes)
        return dict(changes.counts)


def upsert_staged_facts(
    staged: DataFrame, warehouse: Warehouse, report_path: str
) -> DataFrame:
    """Upsert the last valid row for each key, then write and return a report of each key's `action`."""
    with Staging(warehouse.spark) as staging:
        changes, _ = _validate_and_diff_facts(
            staged, warehouse.cities.read(), warehouse.hours.read(), warehouse, staging
        )
        warehouse.publish_facts(changes)
        return store(changes.rows.select(*FACT_AQI.key, "action"), report_path)


def _validate_and_diff_dimension(
    rules: TableRules, staged: DataFrame, warehouse: Warehouse, staging: Staging
) -> tuple[StagedChanges, int]:
    """Diff valid rows against the dimension and quarantine the rest. Return the changes and the rejected row count."""
    conformed = conform(staged, rules.fields)
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage_dimension(
            staging, rules, filter_accepted(conformed), ["row_no"]
        ),
        lambda: warehouse.quarantine.add(rules.staged_as, conformed),
    )


def _validate_and_diff_facts(
    staged: DataFrame,
    dim_city: DataFrame,
    dim_time: DataFrame,
    warehouse: Warehouse,
    staging: Staging,
) -> tuple[StagedChanges, int]:
    """Like `_validate_and_diff_dimension`, but also reject facts whose foreign keys are missing from the dimensions."""
    joined = staged.join(
        dim_city.selectExpr("id_city", "true AS city_found"), "id_city", "left"
    )
    joined = joined.join(dim_time.select("id_time", "date"), "id_time", "left")
    foreign_key_checks = (
        ("id_city unknown", "id_city IS NOT NULL AND city_found IS NULL"),
        ("id_time unknown", "id_time IS NOT NULL AND date IS NULL"),
    )
    conformed = staging.keep(
        conform(joined, FACT_AQI.fields, *foreign_key_checks).drop("city_found")
    )
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage_facts(staging, filter_accepted(conformed), ["row_no"]),
        lambda: warehouse.quarantine.add(FACT_AQI.staged_as, conformed),
    )


@dataclass(frozen=True)
class TableCounts:
    """Row and key counts for one table across an entire load."""

    rows_before: int
    rows_staged: int
    rows_rejected: int
    keys_inserted: int
    keys_matched: int


class ResumableLoad:
    """Load of staged dimensions and facts that can resume after an interruption at any point.

    Each step diffs the staged rows against the target table, so a rerun applies only the remaining changes. A
    journal keyed by `load_id` records the completed tables and each table's pre-load state, which is the
    baseline for the reported counts and for foreign key validation.
    """

    def __init__(self, staged: Star, warehouse: Warehouse, load_id: str):
        self._staged = staged.tables()
        self._warehouse = warehouse
        self._journal = Folder(
            warehouse.spark, f"{warehouse.folder.path}/loads/{load_id}"
        )

    def run(
        self,
        on_step: Callable[[str], None] = lambda table_name: None,
        partitions_per_step: int = PARTITIONS_PER_BATCH,
    ) -> dict[str, TableCounts]:
        """Publish the remaining changes. `on_step` is called with the table name once per step and may raise to abort.

        When a step rewrites facts, the callback runs midway through partition replacement, the worst point to fail.
        """
        for rules in (DIM_CITY, DIM_TIME):
            if not self._is_done(rules):
                self._publish_dimension(rules)
                on_step(rules.name)
        if not self._is_done(FACT_AQI):
            self._publish_facts(partitions_per_step, lambda: on_step(FACT_AQI.name))
        return {
            name: TableCounts(**self._journal.read_note(name)["counts"])
            for name in self._staged
        }

    def _publish_dimension(self, rules: TableRules) -> None:
        with Staging(self._warehouse.spark) as staging:
            changes, n_rejected = _validate_and_diff_dimension(
                rules, self._staged[rules.name], self._warehouse, staging
            )
            self._note_start(changes, n_rejected)
            self._warehouse.publish_dimension(changes)
        self._journal.write_note(f"{rules.name}_done", True)

    def _publish_facts(
        self, partitions_per_step: int, on_step: Callable[[], None]
    ) -> None:
        # Validate against the pre-load dimensions: an unknown foreign key must still be rejected
        # even if this load has since assigned that id to a new row.
        staged, dim_city, dim_time = self._staged[FACT_AQI.name], *map(
            self._rows_before, (DIM_CITY, DIM_TIME)
        )
        with Staging(self._warehouse.spark) as staging:
            changes, n_rejected = _validate_and_diff_facts(
                staged, dim_city, dim_time, self._warehouse, staging
            )
            self._note_start(changes, n_rejected)
            self._warehouse.publish_facts(changes, partitions_per_step, on_step)
        self._journal.write_note(f"{FACT_AQI.name}_done", True)

    def _is_done(self, rules: TableRules) -> bool:
        return bool(self._journal.read_note(f"{rules.name}_done"))

    def _note_start(self, changes: StagedChanges, n_rejected: int) -> None:
        """Write a table's pre-load state and load counts to the journal, unless already recorded."""
        rules = changes.rules
        if self._journal.read_note(rules.name):
            return
        stats = (
            self._warehouse.table(rules).read().select(F.count("*"), F.max(rules.id))
        )
        (n_before, last_id), n_staged = run_concurrently(
            stats.sparkSession, stats.first, self._staged[rules.name].count
        )
        n_inserted = changes.counts[INSERTED]
        counts = TableCounts(
            n_before,
            n_staged,
            n_rejected,
            n_inserted,
            changes.counts.total() - n_inserted,
        )
        self._journal.write_note(
            rules.name, {"last_id": last_id, "counts": asdict(counts)}
        )

    def _rows_before(self, rules: TableRules) -> DataFrame:
        last_id = self._journal.read_note(rules.name)["last_id"]
        return (
            self._warehouse.table(rules)
            .read()
            .filter(F.col(rules.id) <= F.lit(last_id))
        )
