"""The city registry, either maintained by hand as CSV or delivered by upstream systems as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlake.functions.paths import slugify
from airlake.schemas import REGISTRY


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read `city`, `country`, `latitude` and `longitude` from a `.csv` with a header or from a Parquet table.

    A missing `city_slug` is derived from the city name. Every job relies on complete rows with unique slugs, so
    null values or duplicate slugs raise `ValueError`.
    """
    raw_df = (
        spark.read.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    slug = (
        F.coalesce("city_slug", slugify("city"))
        if "city_slug" in raw_df.columns
        else slugify("city")
    )
    typed_cols = (
        F.col(field.name).try_cast(field.dataType)
        for field in StructType.fromDDL(REGISTRY)
    )
    registry_df = raw_df.withColumn("city_slug", slug).select(*typed_cols)

    validation_df = registry_df.groupBy("city_slug").agg(
        F.expr(
            f"count(*) = 1 AND count({', '.join(registry_df.columns)}) = 1 AS is_sound"
        )
    )
    invalid_row = validation_df.filter("NOT is_sound").first()
    if invalid_row:
        raise ValueError(
            f"the registry row for {invalid_row.city_slug!r} is repeated or incomplete"
        )
    return registry_df
