"""Helpers for comparing Spark query results against DuckDB reference SQL."""

import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from airlake.catalog import get_named_queries

QUERIES = get_named_queries()

# Query name -> (surrogate key column, predicate for new rows, where any unused key is valid).
SURROGATE_KEY_COLUMNS = {
    "merge_dim_city": ("id_city", "is_new"),
    "merge_dim_time": ("id_time", "is_new"),
    "upsert_facts": ("id_fact", "action = 'inserted'"),
}


def get_reference_sql(query_name: str) -> str | None:
    module = QUERIES[query_name].__module__.rpartition(".")[0] + ".duckdb_sql"
    return (
        getattr(import_module(module), query_name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def run_sql(snapshot_dir: Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # Parquet statistics exclude NaN, so DuckDB would otherwise optimise away NaN checks.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    spark: SparkSession, query_name: str, snapshot_dir: Path
) -> None:
    result_df = QUERIES[query_name](spark, str(snapshot_dir))
    if query_name in SURROGATE_KEY_COLUMNS:
        key_column, is_new = SURROGATE_KEY_COLUMNS[query_name]
        assert result_df.select(F.count("*") == F.count_distinct(key_column)).first()[0]
        result_df = result_df.withColumn(
            key_column, F.when(~F.expr(is_new), F.col(key_column))
        )
    assert_same_table(
        result_df.toArrow(), run_sql(snapshot_dir, get_reference_sql(query_name))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
