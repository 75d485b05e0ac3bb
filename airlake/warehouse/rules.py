"""Star schema table definitions and constraints. Parquet does not enforce constraints, so the loads do."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from airlake.functions.numbers import nan_as_null
from airlake.schemas import POLLUTANTS


@dataclass(frozen=True)
class Field:
    """A column definition with its data type and constraints."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    refers_to: str | None = None

    def problems(self) -> dict[str, str]:
        """Map each violation type to the SQL condition that detects it in this column."""
        name, checks = self.name, {}
        if self.required:
            checks["missing"] = f"{name} IS NULL"
        if self.max_length:
            checks["too_long"] = f"length({name}) > {self.max_length}"
        if isinstance(self.type, DecimalType | ShortType):
            checks["overflow"] = f"{self.stored_value()} IS NULL AND {name} IS NOT NULL"
        if self.bounds:
            checks["out_of_range"] = (
                f"{name} NOT BETWEEN {self.bounds[0]} AND {self.bounds[1]}"
            )
        return checks

    def stored_value(self) -> str:
        """Return SQL that casts to the target type. Decimals round half away from zero; overflow yields null."""
        return f"try_cast({self.name} AS {self.type.simpleString()})"


@dataclass(frozen=True)
class TableRules:
    """A table definition with a unique surrogate `id` and a unique natural `key` among its `fields`."""

    name: str
    staged_as: str
    id: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> tuple[Field, ...]:
        """The surrogate key followed by the other fields."""
        return (Field(self.id, LongType()), *self.fields)

    def schema(self) -> StructType:
        """Return the table schema, with constraints as field metadata so they persist in the Parquet files."""
        return StructType(
            [
                StructField(f.name, f.type, metadata=self._metadata(f))
                for f in self.columns
            ]
        )

    def _metadata(self, field: Field) -> dict:
        metadata = {
            "required": field.required,
            "max_length": field.max_length,
            "bounds": field.bounds and list(field.bounds),
            "refers_to": field.refers_to,
            "unique": next(
                (list(key) for key in ((self.id,), self.key) if field.name in key), None
            ),
        }
        return {name: value for name, value in metadata.items() if value is not None}


MEASURE_FIELDS = (
    Field("aqi", ShortType(), required=False),
    *(Field(name, DecimalType(10, 4), required=False) for name in POLLUTANTS),
)
MAX_NAME_LENGTH = 100

DIM_CITY = TableRules(
    "dim_city",
    staged_as="staging_city",
    id="id_city",
    key=("name", "country"),
    fields=(
        Field("name", StringType(), max_length=MAX_NAME_LENGTH),
        Field("country", StringType(), max_length=MAX_NAME_LENGTH),
        Field("latitude", DecimalType(9, 6)),
        Field("longitude", DecimalType(9, 6)),
    ),
)
DIM_TIME = TableRules(
    "dim_time",
    staged_as="staging_time",
    id="id_time",
    key=("date", "hour"),
    fields=(
        Field("date", DateType()),
        Field("hour", ShortType(), bounds=(0, 23)),
        Field("day_of_week", StringType(), max_length=10),
        Field("is_weekend", BooleanType()),
        Field("month", ShortType(), bounds=(1, 12)),
        Field("year", ShortType()),
    ),
)
FACT_AQI = TableRules(
    "fact_aqi",
    staged_as="staging_fact",
    id="id_fact",
    key=("id_time", "id_city"),
    fields=(
        Field("id_time", LongType(), refers_to=DIM_TIME.name),
        Field("id_city", LongType(), refers_to=DIM_CITY.name),
        *MEASURE_FIELDS,
    ),
)
TABLES = (DIM_CITY, DIM_TIME, FACT_AQI)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, since the warehouse treats NaN as missing."""
    return df.withColumns(
        nan_as_null(name for name, dtype in df.dtypes if dtype == "double")
    )


def conform(
    df: DataFrame, fields: Iterable[Field], *extra_checks: tuple[str, str]
) -> DataFrame:
    """Cast `fields` to their target types and flag the rows that fail validation.

    Rejected rows get a `reason` listing every violated constraint and a `record` with the input row as JSON; both
    are null for accepted rows. `extra_checks` are additional (reason, SQL failure condition) pairs.
    """
    fields = {field.name: field for field in fields}
    checks = [
        (f"{field.name} {violation}", condition)
        for field in fields.values()
        for violation, condition in field.problems().items()
    ]
    reasons_sql = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in (*checks, *extra_checks)
    )
    column_exprs = (
        f"{fields[name].stored_value()} AS {name}" if name in fields else name
        for name in df.columns
    )
    validated = replace_nan_with_null(df).selectExpr(
        *column_exprs, "struct(*) AS given", f"concat_ws(', ', {reasons_sql}) AS found"
    )
    return validated.selectExpr(
        *df.columns,
        "IF(found = '', NULL, found) AS reason",
        "IF(found = '', NULL, to_json(given)) AS record",
    )


def conform_clean_rows(clean_df: DataFrame) -> DataFrame:
    """Rename `city` to the dimension's `name`, then `conform` the city and measure fields."""
    return conform(
        clean_df.withColumnRenamed("city", "name"), (*DIM_CITY.fields, *MEASURE_FIELDS)
    )


def filter_accepted(conformed: DataFrame) -> DataFrame:
    """Return the rows that passed validation in `conform`."""
    return conformed.filter("reason IS NULL").drop("reason", "record")
