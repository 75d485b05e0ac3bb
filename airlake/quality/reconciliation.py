"""Reconciliation of the warehouse against expected volumes and the clean data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.clock import utc_date, utc_hour
from airlake.operators.latest import keep_last
from airlake.schemas import MEASURES, CITY_KEY
from airlake.warehouse.rules import MEASURE_FIELDS, conform, conform_clean_rows
from airlake.warehouse.star import Star


def volume(facts: DataFrame) -> DataFrame:
    """Return one row comparing the fact count with the expected count of distinct hours times distinct cities."""
    counts = facts.selectExpr(
        "count(*) AS n_facts",
        "count(DISTINCT id_time) AS n_hours",
        "count(DISTINCT id_city) AS n_cities",
    )
    expected = F.col("n_hours") * F.col("n_cities")
    return counts.withColumns(
        {
            "expected": expected,
            "missing": expected - F.col("n_facts"),
            "coverage": F.try_divide("n_facts", expected),
        }
    )


def summarize_rejections(clean: DataFrame) -> DataFrame:
    """Return the count and time range of clean rows that a load would reject, per city and `reason`."""
    rejected = conform_clean_rows(clean).withColumn(
        "reason", F.explode(F.split("reason", ", "))
    )
    return rejected.groupBy(F.col("name").alias("city"), "country", "reason").agg(
        F.count("*").alias("n_rows"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def reconcile_clean_with_facts(clean: DataFrame, star: Star) -> DataFrame:
    """Count the hours where clean data and stored facts match, differ or exist on one side only, per city and date.

    Clean values are cast to the warehouse types before comparison. A value that cannot be stored never matches.
    """
    with_hour = clean.withColumns(
        {"date": utc_date("observed_at"), "hour": utc_hour("observed_at")}
    )
    # Join on the city ID to avoid adding names to fact rows. Only cities without an ID keep their natural key.
    cities = star.cities.selectExpr("id_city", "name AS city", "country")
    new_city = F.when(F.col("id_city").isNull(), F.struct(*CITY_KEY)).alias("new_city")
    join_keys = ["id_city", "date", "hour"]
    keyed = with_hour.join(cities, list(CITY_KEY), "left").select(
        *join_keys, new_city, "observed_at", *MEASURES
    )
    latest = conform(
        keep_last(keyed, [*join_keys, "new_city"], ["observed_at"]), MEASURE_FIELDS
    )

    incoming = latest.select(
        *join_keys, "new_city", "reason", F.struct(*MEASURES).alias("clean")
    )
    stored = star.timed_facts().select(*join_keys, F.struct(*MEASURES).alias("stored"))
    outcome = (
        F.when(F.col("stored").isNull(), "n_clean_only")
        .when(F.col("clean").isNull(), "n_stored_only")
        .when(F.expr("reason IS NULL AND clean = stored"), "n_same")
        .otherwise("n_different")
    )
    outcomes = ("n_same", "n_different", "n_clean_only", "n_stored_only")
    daily_counts = (
        incoming.join(stored, join_keys, "full")
        .withColumn("outcome", outcome)
        .groupBy("id_city", "new_city", "date")
        .agg(*(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes))
    )
    city_exprs = (f"coalesce({name}, new_city.{name}) AS {name}" for name in CITY_KEY)
    return daily_counts.join(cities, "id_city", "left").selectExpr(
        *city_exprs, "date", *outcomes
    )
