"""Models computed from means and covariances.

Spark aggregates the facts into one small matrix per city, or a single global one; NumPy only processes those.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.evaluation import evaluate_once
from airlake.functions.numbers import all_non_negative
from airlake.operators.moments import (
    unpack_covariance_matrices,
    moments,
    small_moments,
    fit_standardised_ridge,
)
from airlake.schemas import AQI_LEVELS, POLLUTANTS
from airlake.sources.folders import materialize
from airlake.sources.tables import empty_dataframe

AQI_FEATURES = ("pm2_5", "pm10", "no2", "o3")

_COMPONENTS_SCHEMA = "component_no INT, pollutant STRING, loading DOUBLE, variance_share DOUBLE, n_facts BIGINT"


def fit_aqi_regressions(
    facts: DataFrame, penalty: float = 0.1, min_facts: int = 24
) -> DataFrame:
    """Fit a per-city ridge regression of AQI on four standardised pollutants, and report its `r_squared`."""
    columns = [*AQI_FEATURES, "aqi"]
    valid_df = facts.where(
        all_non_negative(AQI_FEATURES) & F.col("aqi").isin(*AQI_LEVELS)
    )
    valid_df = valid_df.selectExpr(
        "id_city", *(f"CAST({name} AS DOUBLE)" for name in columns)
    )
    output_columns = [*(f"coef_{name}" for name in AQI_FEATURES), "squared_error"]

    @F.pandas_udf(", ".join(f"{name} DOUBLE" for name in output_columns))
    def fit_ridge(packed_covariances: pd.Series) -> pd.DataFrame:
        coefficients, errors = fit_standardised_ridge(
            unpack_covariance_matrices(packed_covariances, len(columns)), penalty
        )
        return pd.DataFrame(
            np.column_stack([coefficients, errors]), columns=output_columns
        )

    city_moments_df = moments(valid_df, columns, ["id_city"]).where(
        F.col("n_rows") >= min_facts
    )
    return city_moments_df.withColumn("fit", fit_ridge("covariance")).selectExpr(
        "id_city",
        "n_rows AS n_facts",
        "element_at(mean, -1) AS intercept",
        *(f"fit.coef_{name}" for name in AQI_FEATURES),
        "1 - try_divide(fit.squared_error, element_at(covariance, -1)) AS r_squared",
    )


def compute_principal_components(facts: DataFrame, n_components: int = 3) -> DataFrame:
    """Run PCA on the log pollutants' correlation matrix, making each component's dominant loading positive.

    Returns an empty DataFrame if a pollutant is constant or there are too few facts for a full-rank matrix.
    """
    spark = facts.sparkSession
    n_features = len(POLLUTANTS)
    summary = small_moments(_log_transform_pollutants(facts), POLLUTANTS).first()
    if summary.n_rows <= n_features:
        return empty_dataframe(spark, _COMPONENTS_SCHEMA)
    covariance = unpack_covariance_matrices([summary.covariance], n_features)[0]
    stddevs = np.sqrt(np.diag(covariance))
    if not stddevs.all():
        return empty_dataframe(spark, _COMPONENTS_SCHEMA)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    eigenvalues = eigenvalues[::-1][:n_components]
    eigenvectors = eigenvectors.T[::-1][:n_components]
    dominant_loadings = np.take_along_axis(
        eigenvectors, np.abs(eigenvectors).argmax(axis=1, keepdims=True), axis=1
    )
    columns = {
        "component_no": np.repeat(np.arange(1, n_components + 1), n_features),
        "pollutant": POLLUTANTS * n_components,
        "loading": (eigenvectors * np.sign(dominant_loadings)).ravel(),
        "variance_share": np.repeat(eigenvalues / n_features, n_features),
        "n_facts": np.full(n_components * n_features, summary.n_rows),
    }
    return spark.createDataFrame(pa.table(columns), _COMPONENTS_SCHEMA)


def find_mahalanobis_outliers(
    facts: DataFrame,
    min_score: float = 30.0,
    min_facts: int = 48,
    regularisation: float = 0.001,
) -> DataFrame:
    """Return facts whose log pollutants have a squared Mahalanobis distance above `min_score` from the city mean."""
    n_features = len(POLLUTANTS)

    @F.pandas_udf("array<double>")
    def compute_whitening_matrices(packed_covariances: pd.Series) -> pd.Series:
        """Return row-major inverse Cholesky factors, which decorrelate centred values and give them unit variance."""
        factors = np.linalg.cholesky(
            unpack_covariance_matrices(packed_covariances, n_features)
            + regularisation * np.eye(n_features)
        )
        return pd.Series(list(np.linalg.inv(factors).reshape(len(factors), -1)))

    log_facts_df = _log_transform_pollutants(facts)
    city_moments_df = small_moments(log_facts_df, POLLUTANTS, ["id_city"]).where(
        F.col("n_rows") >= min_facts
    )
    models_df = materialize(
        city_moments_df.select(
            "id_city",
            "mean",
            compute_whitening_matrices("covariance").alias("whitening"),
        )
    )
    id_columns = ["id_fact", "id_city", "id_time"]
    centred_exprs = (
        f"{name} - get(mean, {i}) AS d{i}" for i, name in enumerate(POLLUTANTS)
    )
    whitened_exprs = (
        " + ".join(f"get(whitening, {i * n_features + j}) * d{j}" for j in range(i + 1))
        + f" AS z{i}"
        for i in range(n_features)
    )
    score = F.expr(" + ".join(f"z{i} * z{i}" for i in range(n_features)))
    return (
        log_facts_df.join(models_df, "id_city")
        .selectExpr(*id_columns, "whitening", *centred_exprs)
        .selectExpr(*id_columns, *whitened_exprs)
        .select(*id_columns, evaluate_once(score).alias("score"))
        .where(F.col("score") > min_score)
    )


def _log_transform_pollutants(facts: DataFrame) -> DataFrame:
    """Filter to facts with valid values for all eight pollutants and replace each value with ln(1 + value)."""
    return facts.where(all_non_negative(POLLUTANTS)).withColumns(
        {name: F.log1p(name) for name in POLLUTANTS}
    )
