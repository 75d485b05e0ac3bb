"""Data quality checks that report which staged rows a warehouse load would reject and why.

`staged` maps each table's rules to its staged DataFrame, whose rows are numbered by `row_no`.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.operators.groups import with_group_aggregates
from airlake.warehouse.rules import FACT_AQI, TableRules, replace_nan_with_null
from airlake.warehouse.star import Star

StagedTables = Mapping[TableRules, DataFrame]


def count_missing_values(staged: StagedTables) -> DataFrame:
    """Count the missing values in each required column and report the first affected row."""

    def check(rules: TableRules, df: DataFrame) -> DataFrame:
        missing_conditions = {
            field.name: field.problems()["missing"]
            for field in rules.fields
            if field.required
        }
        counts_sql = ", ".join(
            f"struct('{name}' AS column_name, count(*) AS n_rows, count_if({condition}) AS n_missing,"
            f" min(IF({condition}, row_no, NULL)) AS first_row_no)"
            for name, condition in missing_conditions.items()
        )
        return (
            replace_nan_with_null(df)
            .selectExpr(f"array({counts_sql}) AS counts")
            .select(F.inline("counts"))
        )

    return _check_each_table(staged, check).withColumn(
        "passed", F.col("n_missing") == 0
    )


def out_of_range(rules: TableRules, df: DataFrame) -> DataFrame:
    """Return one row per value outside its column's bounds. Nulls pass the check."""
    bounds_sql = ", ".join(
        f"struct('{field.name}' AS column_name, {field.name} AS bad_value,"
        f" {field.bounds[0]} AS lower_bound, {field.bounds[1]} AS upper_bound)"
        for field in rules.fields
        if field.bounds
    )
    values_df = df.selectExpr("row_no", f"inline(array({bounds_sql}))")
    return values_df.filter("bad_value NOT BETWEEN lower_bound AND upper_bound")


def find_duplicate_keys(staged: StagedTables) -> DataFrame:
    """Return the duplicate natural keys. `n_versions` above 1 means the rows have conflicting values."""

    def check(rules: TableRules, df: DataFrame) -> DataFrame:
        non_key_cols = (
            field.name for field in rules.fields if field.name not in rules.key
        )
        grouped = df.dropna(subset=list(rules.key)).groupBy(*rules.key)
        duplicates_df = grouped.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*non_key_cols)).alias("n_versions"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        ).filter("n_rows > 1")
        key_exprs = (
            f"CAST({name} AS STRING) AS key_{i}" for i, name in enumerate(rules.key, 1)
        )
        return duplicates_df.selectExpr(
            *key_exprs, "n_rows", "n_versions", "first_row_no", "last_row_no"
        )

    return _check_each_table(staged, check)


def find_foreign_key_violations(facts_df: DataFrame, star: Star) -> DataFrame:
    """Return one row per staged fact and orphaned foreign key, with the number of rows sharing that key."""

    def find_orphans(fk_col: str, dimension_df: DataFrame) -> DataFrame:
        orphans_df = facts_df.filter(F.col(fk_col).isNotNull()).join(
            dimension_df, fk_col, "left_anti"
        )
        return orphans_df.select(
            "row_no",
            F.lit(fk_col).alias("column_name"),
            F.col(fk_col).alias("missing_id"),
        )

    orphan_dfs = (
        find_orphans(field.name, star.tables()[field.refers_to])
        for field in FACT_AQI.fields
        if field.refers_to
    )
    violations_df = with_group_aggregates(
        reduce(DataFrame.union, orphan_dfs),
        ["column_name", "missing_id"],
        {"n_sharing": (F.sum, F.lit(1))},
        ["row_no"],
    )
    return violations_df.select("row_no", "column_name", "missing_id", "n_sharing")


def find_type_bound_violations(staged: StagedTables) -> DataFrame:
    """Return one row per value that exceeds its column type: 'too_long' for strings, 'overflow' for numbers."""

    def check(rules: TableRules, df: DataFrame) -> DataFrame:
        checks_sql = ", ".join(
            f"struct('{field.name}' AS column_name, '{problem}' AS problem, {condition} AS found)"
            for field in rules.fields
            for problem, condition in field.problems().items()
            if problem in ("too_long", "overflow")
        )
        return (
            replace_nan_with_null(df)
            .selectExpr("row_no", f"inline(array({checks_sql}))")
            .filter("found")
            .drop("found")
        )

    return _check_each_table(staged, check)


def _check_each_table(
    staged: StagedTables, check: Callable[[TableRules, DataFrame], DataFrame]
) -> DataFrame:
    report_dfs = (
        check(rules, df).select(F.lit(rules.staged_as).alias("table_name"), "*")
        for rules, df in staged.items()
    )
    return reduce(DataFrame.unionByName, report_dfs)
