"""Models that train on facts before a cutoff date and predict on the remaining facts."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airlake.functions.clock import hour_start
from airlake.functions.numbers import all_non_negative, null_if_negative
from airlake.operators.groups import repartition_deterministically
from airlake.operators.moments import LinearModel
from airlake.operators.timeline import with_window_columns, rolling_total
from airlake.schemas import AQI_LEVELS, POLLUTANTS
from airlake.sources.folders import materialize
from airlake.warehouse.star import Star

HORIZON_HOURS = 24
_LOOKBACK_HOURS = (3, 24, 168)

# Shrinkage prior: a city's own PM10/PM2.5 ratio gets a weight of 0.5 at this many training facts.
_CITY_PRIOR_FACTS = 10
# Slightly above the logarithm of the largest concentration that the warehouse can store.
_MAX_LOG_CONCENTRATION = 14.0


def classify_aqi(star: Star, cutoff: date) -> DataFrame:
    """Predict AQI from the eight pollutants for every complete fact on or after `cutoff`.

    The provider derives AQI from thresholds on individual pollutants, so a decision tree is a natural fit.
    """
    facts = star.timed_facts().filter(all_non_negative(POLLUTANTS))
    features = array_to_vector(F.array(*POLLUTANTS).cast("array<double>")).alias(
        "features"
    )
    test_df = facts.filter(F.col("date") >= cutoff).select(
        "id_fact", F.col("aqi").cast("int"), features
    )
    train_df = facts.filter((F.col("date") < cutoff) & F.col("aqi").isin(*AQI_LEVELS))
    n_train = train_df.count()
    if not n_train:
        return test_df.select(
            "id_fact", "aqi", F.lit(None).cast("int").alias("predicted_aqi")
        )
    tree = DecisionTreeClassifier(
        labelCol="aqi", maxDepth=10, maxBins=128, minInstancesPerNode=3, seed=42
    )
    predictions_df = tree.fit(
        repartition_deterministically(train_df, "id_fact", n_train).select(
            "aqi", features
        )
    ).transform(test_df)
    return predictions_df.select(
        "id_fact", "aqi", F.col("prediction").cast("int").alias("predicted_aqi")
    )


def forecast_pm25(star: Star, cutoff: date) -> DataFrame:
    """Return the 24-hour-ahead `forecast` and `actual` value for each valid PM2.5 reading on or after `cutoff`.

    A single linear model is shared by all cities. Its features are the current value and the city's rolling
    means on a log scale, so new cities need no retraining. It trains only on targets from before the cutoff.
    """

    def build_features_and_target(window: WindowSpec) -> dict[str, Column]:
        rolling_means = {
            f"mean_{n}h": rolling_total(F.sum("level"), window, n)
            / rolling_total(F.count("*"), window, n)
            for n in _LOOKBACK_HOURS
        }
        return rolling_means | {
            "actual": F.max("pm2_5").over(
                window.rangeBetween(HORIZON_HOURS, HORIZON_HOURS)
            )
        }

    series_df = star.series("pm2_5").withColumn("level", F.log1p("pm2_5"))
    hour = F.col("epoch_hour")
    cutoff_hour = F.unix_date(F.lit(cutoff)) * 24

    def build_dataset(condition: Column) -> DataFrame:
        lookback = max(_LOOKBACK_HOURS)
        return with_window_columns(
            series_df.filter(condition),
            ["id_city"],
            "epoch_hour",
            build_features_and_target,
            lookback,
            HORIZON_HOURS,
        )

    train_df = build_dataset(hour < cutoff_hour).filter(F.col("actual").isNotNull())
    feature_columns = ["level", *(f"mean_{n}h" for n in _LOOKBACK_HOURS)]
    model = LinearModel.fit(
        train_df.withColumn("outcome", F.log1p("actual")), feature_columns, "outcome"
    )
    forecast = _log_to_concentration(model.prediction()) if model else F.col("pm2_5")
    test_df = build_dataset(hour >= cutoff_hour - max(_LOOKBACK_HOURS)).filter(
        hour >= cutoff_hour
    )
    return test_df.select(
        "id_city",
        hour_start(hour).alias("hour_start"),
        "pm2_5",
        "actual",
        forecast.alias("forecast"),
    )


def impute_pm10(star: Star, cutoff: date) -> DataFrame:
    """Estimate PM10 where it is 'missing', and for the 'held_out' facts on or after `cutoff`.

    The model is linear on a log scale. Its features are PM2.5, the city's typical PM10/PM2.5 ratio with its
    shrinkage weight, and each gas's deviation from the city mean. Missing features default to 0 (no deviation),
    so only PM2.5 is required for an estimate.
    """
    gases = [name for name in POLLUTANTS if name not in ("pm2_5", "pm10")]
    log_columns = {
        f"log_{name}": F.log1p(null_if_negative(name)) for name in POLLUTANTS
    }
    facts = (
        star.timed_facts()
        .filter("pm2_5 >= 0")
        .withColumns(log_columns | {"pm10": null_if_negative("pm10")})
    )
    is_train = F.col("pm10").isNotNull() & (F.col("date") < cutoff)

    smoothed_count = F.count("*") + _CITY_PRIOR_FACTS
    city_stats_df = (
        facts.filter(is_train)
        .groupBy("id_city")
        .agg(
            (F.sum(F.col("log_pm10") - F.col("log_pm2_5")) / smoothed_count).alias(
                "city_ratio"
            ),
            (F.count("*") / smoothed_count).alias("city_trust"),
            *(F.avg(f"log_{name}").alias(f"usual_{name}") for name in gases),
        )
    )
    city_features = {
        name: F.expr(f"coalesce({name}, 0)") for name in ("city_ratio", "city_trust")
    } | {
        f"excess_{name}": F.expr(f"coalesce(log_{name} - usual_{name}, 0)")
        for name in gases
    }
    facts = facts.join(materialize(city_stats_df), "id_city", "left").withColumns(
        city_features
    )

    model = LinearModel.fit(
        facts.filter(is_train), ["log_pm2_5", *city_features], "log_pm10"
    )
    return facts.filter(~is_train).select(
        "id_fact",
        F.when(F.col("pm10").isNull(), "missing").otherwise("held_out").alias("role"),
        F.col("pm10").cast("double"),
        (
            _log_to_concentration(model.prediction())
            if model
            else F.lit(None).cast("double")
        ).alias("estimate"),
    )


def evaluate_imputation(star: Star, cutoff: date, estimates_df: DataFrame) -> DataFrame:
    """Return one row with the held-out mean absolute error of the model and of a training-mean baseline."""
    train_df = star.timed_facts().filter(
        all_non_negative(["pm2_5", "pm10"]) & (F.col("date") < cutoff)
    )
    baseline = train_df.select(F.avg(F.col("pm10").cast("double"))).scalar()
    return (
        estimates_df.filter("role = 'held_out'")
        .withColumn("guess", baseline)
        .selectExpr(
            "count(*) AS n_held_out",
            "avg(abs(estimate - pm10)) AS model_error",
            "avg(abs(guess - pm10)) AS guess_error",
        )
    )


def _log_to_concentration(log_level: Column) -> Column:
    return F.expm1(
        F.least(F.greatest(log_level, F.lit(0.0)), F.lit(_MAX_LOG_CONCENTRATION))
    )
