import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from airlake.catalog import get_named_queries
from airlake.session import configure_session
from tests.builders import SNAPSHOT_SCHEMAS, make_arrow_table, rows_of

# Query planning dominates test runtime, so the optimising JIT compiler would cost more time than it saves.
SHORT_LIVED_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", SHORT_LIVED_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample snapshots",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of a test."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch) -> list:
    """Capture an executed physical plan for each DataFrame that the test writes as Parquet."""
    plans = []

    def with_plan_capture(write):
        def execute_and_write(writer, *args, **options):
            plan = writer._df._jdf.queryExecution().executedPlan()
            plan.execute().count()
            plans.append(plan)
            write(writer, *args, **options)

        return execute_and_write

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a named query on the given snapshot rows and collects some or all columns."""

    def run_query(query_name: str, *columns: str, **tables: list) -> list[tuple]:
        snapshot_dir = tmp_path_factory.mktemp("snapshots")
        for table, schema in SNAPSHOT_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(table, [])),
                snapshot_dir / f"{table}.parquet",
            )
        return rows_of(
            get_named_queries()[query_name](spark, str(snapshot_dir)), *columns
        )

    return run_query
