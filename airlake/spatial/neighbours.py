"""Proximity analyses of cities and files, including matches across borders, the antimeridian and the poles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.geo import is_valid_coordinate
from airlake.functions.numbers import pearson, cast_to_portable_types
from airlake.operators.groups import repartition_for_fanout
from airlake.operators.proximity import (
    POINTS_PER_BLOCK,
    COORDINATE_COLUMNS,
    find_nearest_within,
    find_pairs_within,
)
from airlake.sources.folders import materialize
from airlake.sources.payloads import with_payload
from airlake.sources.raw_zone import select_raw_documents
from airlake.warehouse.star import Star

# Locations within this distance are assumed to share an airshed.
NEIGHBOUR_RADIUS_KM = 30.0


def get_city_coordinates(star: Star) -> DataFrame:
    """Return `id_city`, latitude and longitude for each city with valid coordinates."""
    return cast_to_portable_types(
        star.cities.select("id_city", *COORDINATE_COLUMNS).filter(is_valid_coordinate())
    )


def correlate_neighbours(
    star: Star,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    cities_per_block: int = POINTS_PER_BLOCK,
    n_hour_buckets: int = 4,
) -> DataFrame:
    """Compute PM2.5 correlation and mean absolute difference for neighbouring city pairs over their shared hours.

    Each task handles two blocks of nearby cities and one hour bucket, pairing and aggregating readings locally.
    This limits the shuffle to one copy of each fact per nearby block and one partial aggregate per pair and bucket.
    """
    pairs_df = materialize(
        find_pairs_within(
            get_city_coordinates(star), "id_city", radius_km, cities_per_block
        )
    )
    block_pair_cols = ["low", "high"]
    block_members_df = pairs_df.selectExpr(
        "least(block_a, block_b) AS low",
        "greatest(block_a, block_b) AS high",
        "stack(2, a, block_a, b, block_b) AS (id_city, block)",
    ).distinct()
    readings_df = star.facts.filter("pm2_5 >= 0").select(
        "id_city", "id_time", F.col("pm2_5").cast("double")
    )
    readings_df = readings_df.join(block_members_df, "id_city").withColumn(
        "bucket", F.pmod(F.xxhash64("id_time"), n_hour_buckets)
    )
    high_block_readings = F.collect_list(
        F.expr("IF(block = high, struct(id_city, pm2_5), NULL)")
    )
    paired_readings_df = (
        repartition_for_fanout(readings_df, *block_pair_cols, "bucket")
        .withColumn(
            "in_high",
            high_block_readings.over(
                Window.partitionBy(*block_pair_cols, "bucket", "id_time")
            ),
        )
        .filter("block = low")
        .selectExpr(
            "low <> high AS apart",
            "id_city AS one",
            "pm2_5 AS x",
            "inline(in_high) AS (other, y)",
        )
        .filter("apart OR one < other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "x", "y")
    )
    pair_stats_df = paired_readings_df.groupBy("a", "b").agg(
        F.count("*").alias("n_hours"),
        F.avg(F.abs(F.col("x") - F.col("y"))).alias("mean_abs_difference"),
        pearson("x", "y").alias("correlation"),
    )
    return pairs_df.join(pair_stats_df, ["a", "b"], "left").selectExpr(
        "a AS id_city_a",
        "b AS id_city_b",
        "distance_km",
        "coalesce(n_hours, 0) AS n_hours",
        "mean_abs_difference",
        "correlation",
    )


def match_unregistered_files(
    files_df: DataFrame, registry_df: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Match each file in an unregistered folder to the registered city nearest to its payload coordinates."""
    # There are far fewer unregistered slugs than registered ones, so the join can usually avoid shuffling documents.
    documents_df = select_raw_documents(files_df)
    unregistered_slugs_df = materialize(
        documents_df.select("city_slug")
        .distinct()
        .join(registry_df, "city_slug", "left_anti")
    )
    unmatched_df = with_payload(
        documents_df.join(unregistered_slugs_df, "city_slug", "left_semi")
    )
    unmatched_df = materialize(
        unmatched_df.select("file_path", "payload.coord.lat", "payload.coord.lon")
    )
    unmatched_df = unmatched_df.toDF("file_path", *COORDINATE_COLUMNS)
    nearest_df = find_nearest_within(
        unmatched_df.filter(is_valid_coordinate()),
        registry_df.filter(is_valid_coordinate()),
        "city_slug",
        radius_km,
    )
    return unmatched_df.join(nearest_df, list(COORDINATE_COLUMNS), "left").selectExpr(
        "file_path", "city_slug AS nearest_slug", "distance_km"
    )
