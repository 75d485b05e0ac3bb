"""Per-group means and covariances: the sufficient statistics for linear models, computed in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement as pairs_of

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moments(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's `n_rows`, `mean` array and population `covariance`, packed as its upper triangle.

    The columns must be non-null doubles and may have any magnitude. A constant column has a variance of exactly 0.
    """
    return _aggregate_moments(rows, columns, keys, "covar_pop({0}, {1})")


def small_moments(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `moments` for values near 0, such as logarithms, where naive sums of products are precise enough.

    This needs a quarter of the aggregation buffers, keeping up to ten columns within whole-stage code generation.
    """
    return _aggregate_moments(
        rows,
        columns,
        keys,
        "(sum({0} * {1}) - sum({0}) * sum({1}) / count(*)) / count(*)",
    )


def _aggregate_moments(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    covariance_template: str,
) -> DataFrame:
    variance_template = (
        f"IF(min({{0}}) < max({{0}}), greatest({covariance_template}, 0), 0)"
    )
    covariance_exprs = (
        (variance_template if a == b else covariance_template).format(a, b)
        for a, b in pairs_of(columns, 2)
    )
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.expr(
            f"array({', '.join(f'sum({name}) / count(*)' for name in columns)}) AS mean"
        ),
        F.expr(f"array({', '.join(covariance_exprs)}) AS covariance"),
    )


def unpack_covariance_matrices(
    packed_covariances: Sequence[Sequence[float]], n_columns: int
) -> np.ndarray:
    """Unpack the upper-triangular `covariance` arrays of several groups into a stack of symmetric matrices."""
    row_indices, col_indices = np.triu_indices(n_columns)
    matrices = np.empty((len(packed_covariances), n_columns, n_columns))
    matrices[:, row_indices, col_indices] = matrices[:, col_indices, row_indices] = (
        np.stack(list(packed_covariances))
    )
    return matrices


def fit_standardised_ridge(
    covariances: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a ridge regression of each matrix's last variable on the others, which are scaled to unit variance.

    Returns the coefficients (0 for a constant feature) and the mean squared errors.
    """
    scale = _inverse_stddevs(covariances)[:, :-1]
    correlations = covariances[:, :-1, :-1] * scale[:, :, None] * scale[:, None, :]
    target_covariances = covariances[:, :-1, -1] * scale
    regularised = correlations + penalty * np.eye(correlations.shape[-1])
    coefficients = np.linalg.solve(regularised, target_covariances[:, :, None])[:, :, 0]
    explained_variance = (
        coefficients * (target_covariances + penalty * coefficients)
    ).sum(axis=1)
    return coefficients, covariances[:, -1, -1] - explained_variance


def _inverse_stddevs(covariances: np.ndarray) -> np.ndarray:
    stddevs = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))
    return np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        penalty: float = 1e-4,
    ) -> "LinearModel | None":
        """Fit a ridge regression in a single pass, or return None if `rows` is empty. Values should be near 0.

        The weights and intercept are rounded so that predictions do not depend on task completion order.
        """
        summary = small_moments(rows, [*features, target]).first()
        if not summary.n_rows:
            return None
        covariances = unpack_covariance_matrices(
            [summary.covariance], len(features) + 1
        )
        coefficients, _ = fit_standardised_ridge(covariances, penalty)
        weights = (coefficients * _inverse_stddevs(covariances)[:, :-1])[0].round(6)
        intercept = summary.mean[-1] - weights @ summary.mean[:-1]
        return cls(round(float(intercept), 6), dict(zip(features, weights.tolist())))

    def prediction(self) -> Column:
        """Return a column expression that computes the prediction from the feature columns."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
