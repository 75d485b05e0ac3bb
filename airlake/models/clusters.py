"""Clustering of cities by pollutant profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.numbers import null_if_negative
from airlake.operators.groups import repartition_deterministically
from airlake.sources.folders import Staging, materialize

PROFILE_POLLUTANTS = ("pm2_5", "pm10", "no2", "o3", "so2")

_SEEDS = range(42, 52)


def cluster_cities(facts: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster cities with k-means on ln(1 + mean), excluding those missing any of the five pollutant means.

    Clusters are numbered by their minimum `id_city`; `distance` is measured to the assigned cluster's centroid.
    """
    # Decimal sums are exact, so cities with equal values get equal profiles in every run.
    means = (
        F.try_divide(F.sum(null_if_negative(name)), F.count(null_if_negative(name)))
        .cast("double")
        .alias(name)
        for name in PROFILE_POLLUTANTS
    )
    with Staging(facts.sparkSession) as staging:
        profiles_df = staging.keep(facts.groupBy("id_city").agg(*means).dropna())
        assigned_df = materialize(_assign_clusters(profiles_df, n_clusters))

    centroid = F.array(*(F.avg(F.log1p(name)) for name in PROFILE_POLLUTANTS))
    cluster_no = F.row_number().over(Window.orderBy(F.min("id_city")))
    clusters_df = assigned_df.groupBy("prediction").agg(
        centroid.alias("centre"), cluster_no.alias("cluster_no")
    )
    squared_distance = " + ".join(
        f"pow(log1p({name}) - centre[{i}], 2)"
        for i, name in enumerate(PROFILE_POLLUTANTS)
    )
    return assigned_df.join(clusters_df, "prediction").selectExpr(
        "id_city",
        *PROFILE_POLLUTANTS,
        "cluster_no",
        f"sqrt({squared_distance}) AS distance",
    )


def _assign_clusters(profiles_df: DataFrame, n_clusters: int) -> DataFrame:
    """Add a `prediction` column that identifies each city's cluster."""
    if (
        profiles_df.select(*PROFILE_POLLUTANTS).distinct().limit(n_clusters + 1).count()
        <= n_clusters
    ):
        return profiles_df.withColumn("prediction", F.struct(*PROFILE_POLLUTANTS))

    repartitioned_df = repartition_deterministically(
        profiles_df, "id_city", profiles_df.count()
    )
    features_df = repartitioned_df.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, PROFILE_POLLUTANTS)))
    )
    for seed in _SEEDS:
        model = KMeans(
            k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=300, tol=1e-6
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left one of {n_clusters} clusters empty for every seed"
    )
