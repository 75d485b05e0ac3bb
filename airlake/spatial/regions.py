"""Airsheds and pollution episodes, computed as connected components over neighbouring cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.operators.components import connected_components
from airlake.operators.groups import with_group_aggregates
from airlake.operators.proximity import find_spanning_edges
from airlake.operators.timeline import find_runs
from airlake.sources.folders import materialize
from airlake.spatial.neighbours import NEIGHBOUR_RADIUS_KM, get_city_coordinates
from airlake.warehouse.star import Star


def group_airsheds(star: Star, radius_km: float = NEIGHBOUR_RADIUS_KM) -> DataFrame:
    """Return each city with its connected component, identified by the lowest city ID, and that group's aggregates."""
    city_totals_df = star.facts.groupBy("id_city").agg(
        F.count("*").alias("own_facts"),
        F.sum("aqi").alias("own_sum"),
        F.count("aqi").alias("own_rated"),
    )
    cities_df = (
        star.cities.select("id_city").join(city_totals_df, "id_city", "left").fillna(0)
    )
    members_df = _with_connected_component(
        cities_df,
        "id_city",
        find_spanning_edges(get_city_coordinates(star), "id_city", radius_km),
    )
    group_aggregates = {
        "group_id": (F.min, "id_city"),
        "n_cities": (F.sum, F.lit(1)),
        "n_facts": (F.sum, "own_facts"),
        "sum_aqi": (F.sum, "own_sum"),
        "n_rated": (F.sum, "own_rated"),
    }
    return with_group_aggregates(
        materialize(members_df), ["component"], group_aggregates, ["id_city"]
    ).selectExpr(
        "id_city",
        "group_id",
        "n_cities",
        "n_facts",
        "try_divide(sum_aqi, n_rated) AS avg_aqi",
    )


def find_regional_episodes(
    star: Star, radius_km: float = NEIGHBOUR_RADIUS_KM, min_daily_aqi: float = 3.0
) -> DataFrame:
    """Return one row per episode: a set of polluted city-days connected by proximity or consecutive dates.

    Each city's consecutive polluted days are first collapsed into a run. Using runs as the graph's nodes
    keeps a long pollution season from increasing its depth.
    """
    polluted_days_df = (
        star.timed_facts()
        .groupBy("id_city", F.unix_date("date").alias("day"))
        .agg(F.avg("aqi").alias("peak_aqi"), F.min("id_fact").alias("spell"))
    )
    polluted_days_df = polluted_days_df.filter(F.col("peak_aqi") >= min_daily_aqi)
    runs_df = materialize(
        find_runs(
            polluted_days_df, ["id_city"], "day", {"peak_aqi": F.max, "spell": F.min}
        )
    )

    run_days_df = runs_df.join(get_city_coordinates(star), "id_city").withColumn(
        "day", F.explode(F.sequence("first", "last"))
    )
    members_df = _with_connected_component(
        runs_df,
        "spell",
        find_spanning_edges(run_days_df, "spell", radius_km, by=["day"]),
    )
    episodes_df = members_df.groupBy("component").agg(
        F.date_from_unix_date(F.min("first")).alias("first_date"),
        F.min(F.struct("first", "id_city"))["id_city"].alias("first_city"),
        F.date_from_unix_date(F.max("last")).alias("last_date"),
        F.count_distinct("id_city").alias("n_cities"),
        F.sum("n_rows").alias("n_city_days"),
        F.max("peak_aqi").alias("peak_aqi"),
    )
    return episodes_df.drop("component")


def _with_connected_component(
    nodes_df: DataFrame, id_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add each node's `component`. An isolated node forms its own component."""
    components_df = connected_components(edges_df).withColumnRenamed("node", id_col)
    return nodes_df.join(components_df, id_col, "left").withColumn(
        "component", F.coalesce("component", id_col)
    )
