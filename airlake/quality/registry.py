"""Validation checks for the city registry, best run before data collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.geo import is_valid_coordinate
from airlake.functions.paths import slugify
from airlake.operators.groups import with_group_aggregates
from airlake.schemas import CITY_KEY
from airlake.warehouse.rules import MAX_NAME_LENGTH


def problems(registry: DataFrame) -> DataFrame:
    """Return one row per registry row and failed check (`problem`), with the slug derived from the city name."""
    cities = registry.withColumn("derived_slug", slugify("city"))
    for count_column, keys in (
        ("n_same_slug", ["derived_slug"]),
        ("n_same_place", CITY_KEY),
    ):
        cities = with_group_aggregates(
            cities, keys, {count_column: (F.sum, F.lit(1))}, spread_by=["city_slug"]
        )
    conditions = {
        "slug_mismatch": F.col("city_slug") != F.col("derived_slug"),
        "slug_clash": F.col("n_same_slug") > 1,
        "place_repeated": F.col("n_same_place") > 1,
        "off_map": ~is_valid_coordinate(),
        "too_long": F.greatest(*map(F.length, CITY_KEY)) > MAX_NAME_LENGTH,
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return cities.select("city_slug", problem.alias("problem"), "derived_slug").dropna(
        subset="problem"
    )
