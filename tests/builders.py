"""Builders for small test inputs. All cities, payloads and malformed records are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlake import schemas
from airlake.warehouse.rules import DIM_CITY, DIM_TIME, FACT_AQI, TABLES
from airlake.warehouse.star import Star

HOUR = timedelta(hours=1)

SNAPSHOT_SCHEMAS = {
    "city_registry": schemas.REGISTRY,
    "api_responses": schemas.CALLS,
    "raw_files": schemas.RAW_FILES,
    "raw_readings": schemas.RAW_READINGS,
    "clean_readings": schemas.EXCHANGE,
    "clean_csv_lines": schemas.CSV_LINES,
    "staging_city": schemas.STAGED_CITIES,
    "staging_time": schemas.STAGED_HOURS,
    "staging_fact": schemas.STAGED_FACTS,
} | {rules.name: rules.schema() for rules in TABLES}

REGISTRY = [
    ("alder", "Alder", "Norland", 48.8, 2.3),
    ("new_birch", "New Birch", "Sudland", 28.6, 77.2),
]


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_arrow_table(
    schema: StructType | str, rows: Iterable[tuple | dict]
) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with UTC timestamps and nulls last."""
    table = (rows.selectExpr(*columns) if columns else rows).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def registry(spark: SparkSession) -> DataFrame:
    return make_dataframe(spark, schemas.REGISTRY, REGISTRY)


def entry(timestamp: str, aqi: int | None = 1, **components: float | None) -> dict:
    return {
        "main": {"aqi": aqi},
        "components": components,
        "dt": int(at(timestamp).timestamp()),
    }


def payload(*entries: dict | None) -> str:
    return json.dumps(
        {"coord": {"lon": 2.31, "lat": 48.81}, "list": list(entries)}, indent=2
    )


def make_raw_file(slug: str, fetched_at: str, *entries: dict | None) -> tuple[str, str]:
    return f"raw/{slug}/{slug}_{at(fetched_at):%Y%m%dT%H%M%S}.json", payload(*entries)


def make_clean_row(
    timestamp: str, aqi: int | None = 1, city: str = "Alder", **overrides
) -> dict:
    location = {"city": city, "country": "Norland", "latitude": 48.8, "longitude": 2.3}
    return {**location, "observed_at": at(timestamp), "aqi": aqi, **overrides}


def make_dim_time_row(id_time: int, start: datetime) -> tuple:
    return (
        id_time,
        start.date(),
        start.hour,
        f"{start:%A}",
        start.weekday() >= 5,
        start.month,
        start.year,
    )


def stored(value: float | None, scale: int = 4) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.{scale}f}")


def make_star_tables(facts: list[dict]) -> dict[str, list]:
    """Build dimension and fact rows from dicts containing `id_city`, the hour's `start` and any measures."""
    hour_starts = sorted({fact["start"] for fact in facts}, reverse=True)
    time_ids = {start: id_time for id_time, start in enumerate(hour_starts, 1)}
    return {
        DIM_CITY.name: [
            (i, f"City {i}", "Norland", stored(0), stored(i))
            for i in {f["id_city"] for f in facts}
        ],
        DIM_TIME.name: [
            make_dim_time_row(id_time, start) for start, id_time in time_ids.items()
        ],
        FACT_AQI.name: [
            {**fact, "id_fact": id_fact, "id_time": time_ids[fact["start"]]}
            | {name: stored(fact.get(name)) for name in schemas.POLLUTANTS}
            for id_fact, fact in enumerate(facts, 1)
        ],
    }


def make_star_schema(spark: SparkSession, facts: list[dict]) -> Star:
    tables = make_star_tables(facts)
    return Star(
        *(make_dataframe(spark, rules.schema(), tables[rules.name]) for rules in TABLES)
    )


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the data files in a directory. Spark gives every file it writes a unique name."""
    return set(Path(directory).rglob("part-*"))


def rows_shuffled(plan) -> int:
    """Return the total shuffle records written by all exchanges in an executed physical plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return rows_shuffled(
            plan.executedPlan() if node_type == "AdaptiveSparkPlanExec" else plan.plan()
        )
    n_records = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return n_records + sum(
        rows_shuffled(plan.children().apply(n)) for n in range(plan.children().size())
    )


def get_metric_values(plans: Iterable, target_node_type: str, metric: str) -> list[int]:
    """Collect a metric from every node of the given type in the executed physical plans."""
    values = []
    for plan in plans:
        node_type = plan.getClass().getSimpleName()
        if node_type == target_node_type:
            values.append(plan.metrics().apply(metric).value())
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            children = [
                (
                    plan.executedPlan()
                    if node_type == "AdaptiveSparkPlanExec"
                    else plan.plan()
                )
            ]
        else:
            children = [plan.children().apply(n) for n in range(plan.children().size())]
        values += get_metric_values(children, target_node_type, metric)
    return values
