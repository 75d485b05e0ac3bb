"""Change sets for a load, computed per table as DataFrames before anything is written.

A change set has one row per key, with an `action` and the existing row's id, which is null for a new key.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from airlake.operators.latest import keep_first
from airlake.schemas import MEASURES
from airlake.warehouse.rules import FACT_AQI, TABLES, TableRules
from airlake.warehouse.star import Star

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
WITHDRAWN = "withdrawn"
ACTIONS = (INSERTED, UPDATED, UNCHANGED, WITHDRAWN)


class IntegrityError(Exception):
    """Raised when a load would violate the warehouse's constraints."""


def build_dimension_changes(
    rules: TableRules,
    source: DataFrame,
    target: DataFrame,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Build an insert-only change set from each key's first row by `order_by`. Existing rows are never updated."""
    deduplicated = keep_first(
        source.select(*(field.name for field in rules.fields), *order_by),
        rules.key,
        order_by,
    )
    joined = deduplicated.drop(*order_by).join(
        target.select(rules.id, *rules.key), list(rules.key), "left"
    )
    return joined.withColumn(
        "action", F.when(F.col(rules.id).isNull(), INSERTED).otherwise(UNCHANGED)
    )


def build_fact_changes(source: DataFrame, target: DataFrame) -> DataFrame:
    """Build an upsert change set from one source row per key. Updates overwrite all measures, even with nulls.

    A row whose `is_accepted` column is false deletes the matching fact instead, if one exists.
    """
    is_rejected = (
        ~F.col("is_accepted") if "is_accepted" in source.columns else F.lit(False)
    )
    existing = target.select(
        FACT_AQI.id, *FACT_AQI.key, F.struct(*MEASURES).alias("before")
    )
    is_new = F.col(FACT_AQI.id).isNull()
    action = (
        F.when(is_new, INSERTED)
        .when(is_rejected, WITHDRAWN)
        .when(F.struct(*MEASURES) == F.col("before"), UNCHANGED)
        .otherwise(UPDATED)
    )
    # Force a sort-merge join: file size is a poor estimate of the memory needed to broadcast the existing facts.
    joined = source.join(existing.hint("merge"), list(FACT_AQI.key), "left").filter(
        ~(is_rejected & is_new)
    )
    # Most rows of a full reload are unchanged and only counted, so null their measures rather than pass them downstream.
    new_values = {
        name: F.expr(f"IF(action = '{UNCHANGED}', NULL, {name})") for name in MEASURES
    }
    return (
        joined.withColumn("action", action)
        .withColumns(new_values)
        .drop("before", "is_accepted")
    )


def filter_by_action(changes: DataFrame, *actions: str) -> DataFrame:
    """Return the rows matching any of `actions`, without the `action` column."""
    return changes.filter(F.col("action").isin(*actions)).drop("action")


def count_violations(
    star: Star, table_rules: Sequence[TableRules] = TABLES
) -> DataFrame:
    """Count the offending rows or keys for each violated constraint, as `rule` and `n_violations`."""
    return (
        _find_violations(star, table_rules)
        .groupBy("rule")
        .agg(F.count("*").alias("n_violations"))
    )


def _find_violations(star: Star, table_rules: Sequence[TableRules]) -> DataFrame:
    tables, violations = star.tables(), []
    for rules in table_rules:
        df = tables[rules.name]
        row_checks = (
            f"IF({condition}, '{rules.name}.{field.name} {violation}', NULL)"
            for field in rules.columns
            for violation, condition in field.problems().items()
        )
        violations.append(
            df.selectExpr(f"explode(array({', '.join(row_checks)})) AS rule").dropna()
        )
        for key in ((rules.id,), rules.key):
            duplicates = df.groupBy(*key).count().filter("count > 1")
            violations.append(
                duplicates.select(
                    F.lit(f"{rules.name} ({', '.join(key)}) repeated").alias("rule")
                )
            )
        for field in rules.fields:
            if field.refers_to:
                orphans = df.join(
                    tables[field.refers_to].select(field.name), field.name, "left_anti"
                )
                violations.append(
                    orphans.selectExpr(f"'{rules.name}.{field.name} unknown' AS rule")
                )
    return reduce(DataFrame.union, violations)


def require_integrity(star: Star, table_rules: Sequence[TableRules] = TABLES) -> None:
    """Raise `IntegrityError` if any constraint in `table_rules` is violated."""
    if not table_rules:
        return
    observation = Observation()
    _find_violations(star, table_rules).observe(
        observation, F.count("*").alias("n")
    ).write.format("noop").mode("append").save()
    if observation.get["n"]:
        violation_counts = sorted(count_violations(star, table_rules).collect())
        raise IntegrityError(
            "; ".join(f"{rule}: {count}" for rule, count in violation_counts)
        )
