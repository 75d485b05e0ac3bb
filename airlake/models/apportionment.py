"""Source apportionment: model each hour's pollutants as a non-negative combination of learned source profiles.

Uses non-negative matrix factorisation (NMF) by alternating least squares. Each task solves for the source
strengths of its facts and returns only sufficient statistics, which are used to update the profiles. Pollutants
are scaled by their typical levels first, otherwise carbon monoxide would dominate the fit. Missing values are
masked out. Norms are clipped to that of a heavily polluted hour, so a source cannot overfit to a single spike.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.numbers import null_if_negative
from airlake.schemas import CITY_KEY, POLLUTANTS
from airlake.warehouse.star import Star

# The source type that each tracer pollutant usually indicates.
SOURCE_BY_TRACER = {
    "co": "combustion",
    "no": "traffic",
    "no2": "traffic",
    "o3": "photochemistry",
    "so2": "industry",
    "pm2_5": "smoke",
    "pm10": "dust",
    "nh3": "farming",
}

_N_POLLUTANTS = len(POLLUTANTS)
# Quantising the proportions of eight pollutants to twelfths gives at most 125,970 histogram bins.
_HISTOGRAM_RESOLUTION = 12
_INIT_ITERATIONS = 300
_RIDGE = 1e-9
# Scaled pollutant vectors are clipped to this L2 norm, which is about four times the typical levels.
_MAX_NORM = 12.0
# Stop iterating once the squared error falls to this fraction of the facts' total squared norm.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SourceProfiles:
    """Fitted profiles: one row per source, summing to 1, in units of each pollutant's typical level (`scale`)."""

    profiles: np.ndarray
    scale: np.ndarray

    def kinds(self) -> list[str]:
        """Return a unique label per source based on its dominant tracer, assigned greedily by descending weight."""
        labels: dict[int, str] = {}
        for flat_index in np.argsort(-self.profiles, axis=None, kind="stable"):
            source, label = (
                flat_index // _N_POLLUTANTS,
                SOURCE_BY_TRACER[POLLUTANTS[flat_index % _N_POLLUTANTS]],
            )
            if source not in labels and label not in labels.values():
                labels[source] = label
        return [
            labels.get(source, f"other {source + 1}")
            for source in range(len(self.profiles))
        ]


def learn_sources(
    facts: DataFrame, n_sources: int = 4, max_passes: int = 200, tolerance: float = 0.01
) -> SourceProfiles:
    """Fit source profiles to all facts, until the relative decrease in squared error falls below `tolerance`.

    Raises RuntimeError if the fit does not converge within `max_passes`.
    """
    # The squared mean of the square roots approximates the mean but is robust to spikes.
    sqrt_means = facts.select(
        *(F.avg(F.sqrt(null_if_negative(name))) for name in POLLUTANTS)
    ).first()
    scale = np.array(
        [float(f"{sqrt_mean**2:.6g}") if sqrt_mean else 1.0 for sqrt_mean in sqrt_means]
    )
    scaled_df = _clip_norms(
        facts.select(_scale_pollutants(scale).alias("mix")).filter(
            F.array_max("mix") > 0
        )
    )

    profiles = _initialise_profiles(scaled_df, n_sources)
    previous_error = np.inf
    for _ in range(max_passes):
        stats = _aggregate_sufficient_stats(scaled_df, profiles)
        if stats is None:
            break
        profiles, error = _update_profiles(profiles, stats)
        if (
            error >= (1 - tolerance) * previous_error
            or error <= _TOLERANCE * stats[:, -1, -1].sum()
        ):
            break
        previous_error = error
    else:
        raise RuntimeError(
            f"the source profiles did not settle within {max_passes} passes"
        )
    return SourceProfiles(
        profiles[np.argsort(profiles.argmax(axis=1), kind="stable")].round(6), scale
    )


def apportion(star: Star, sources: SourceProfiles) -> DataFrame:
    """Return one row per source for each fact with at least one valid pollutant.

    `share` is the source's fraction of the hour's pollution, and each pollutant column holds its contribution in
    micrograms per cubic metre. `unexplained` is the residual norm divided by the norm of the scaled pollutants.
    """

    @F.arrow_udf("struct<strengths: array<double>, unexplained: double>")
    def fit_strengths(column: pa.Array) -> pa.Array:
        values, observed_mask = _to_values_and_mask(column)
        strengths = _solve_strengths(values, observed_mask, sources.profiles)
        residual_norms = np.linalg.norm(
            (values - strengths @ sources.profiles) * observed_mask, axis=1
        )
        unexplained = residual_norms / np.maximum(
            np.linalg.norm(values, axis=1), _RIDGE
        )
        offsets = np.arange(
            0, strengths.size + 1, len(sources.profiles), dtype=np.int32
        )
        strength_lists = pa.ListArray.from_arrays(offsets, strengths.ravel())
        return pa.StructArray.from_arrays(
            [strength_lists, unexplained], ["strengths", "unexplained"]
        )

    scaled_df = star.facts.select(
        "id_fact", "id_city", "id_time", _scale_pollutants(sources.scale).alias("mix")
    )
    fitted_df = scaled_df.filter(F.array_max("mix") >= 0).withColumn(
        "fit", fit_strengths("mix")
    )
    total_strength = F.expr(
        " + ".join(f"fit.strengths[{i}]" for i in range(len(sources.profiles)))
    )
    exploded_df = star.named(fitted_df).select(
        "*", F.posexplode("fit.strengths").alias("source", "strength")
    )
    unscaled_profiles = (sources.profiles * sources.scale).T.tolist()
    return exploded_df.select(
        "id_fact",
        *CITY_KEY,
        "id_time",
        (F.col("source") + 1).alias("source_no"),
        F.get(F.lit(sources.kinds()), "source").alias("source_kind"),
        F.try_divide("strength", total_strength).alias("share"),
        *(
            (F.col("strength") * F.get(F.lit(row), "source")).alias(name)
            for name, row in zip(POLLUTANTS, unscaled_profiles)
        ),
        "fit.unexplained",
    )


def _scale_pollutants(scale: np.ndarray) -> Column:
    """Return an array of the pollutants divided by their typical levels, with -1 marking missing values."""
    scaled_exprs = (
        f"IF({name} >= 0, {name} / {mean!r}D, -1D)"
        for name, mean in zip(POLLUTANTS, scale.tolist())
    )
    return F.expr(f"array({', '.join(scaled_exprs)})")


def _clip_norms(scaled_df: DataFrame) -> DataFrame:
    """Clip each vector's L2 norm to `_MAX_NORM`, preserving its proportions while limiting its weight."""
    norm_expr = "sqrt({})".format(
        " + ".join(f"pow(greatest(mix[{i}], 0), 2)" for i in range(_N_POLLUTANTS))
    )
    with_divisor_df = scaled_df.withColumn(
        "excess", F.expr(f"greatest({norm_expr} / {_MAX_NORM}D, 1)")
    )
    return with_divisor_df.select(
        F.array(
            *(F.col("mix")[i] / F.col("excess") for i in range(_N_POLLUTANTS))
        ).alias("mix")
    )


def _to_values_and_mask(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert pollutant vectors to a matrix with 0 for missing values, and a mask of the observed values."""
    values = column.flatten().to_numpy().reshape(-1, _N_POLLUTANTS)
    return np.maximum(values, 0), values >= 0


def _initialise_profiles(scaled_df: DataFrame, n_sources: int) -> np.ndarray:
    """Fit initial profiles to a histogram of pollutant proportions, to reduce the number of full passes."""
    value_exprs = [f"greatest(mix[{i}], 0)" for i in range(_N_POLLUTANTS)]
    bin_expr = " + ".join(
        f"floor({_HISTOGRAM_RESOLUTION} * {value} / total) * {16**i}"
        for i, value in enumerate(value_exprs)
    )
    histogram_df = (
        scaled_df.withColumn("total", F.expr(" + ".join(value_exprs)))
        .groupBy(F.expr(bin_expr).alias("cell"))
        .agg(*(F.expr(f"sum({value}) / sqrt(count(*))") for value in value_exprs))
    )
    # Weighting a bin's mean by sqrt(count) makes it contribute about the same squared error as its facts would.
    histogram = np.array(sorted(histogram_df.collect())).reshape(-1, _N_POLLUTANTS + 1)[
        :, 1:
    ]
    # Initial values must not depend on the number of bins, or one extra fact could lead to a different local optimum.
    strengths = np.ones((len(histogram), n_sources))
    profiles = np.random.default_rng(42).random((n_sources, _N_POLLUTANTS))
    for _ in range(_INIT_ITERATIONS):
        strengths *= (histogram @ profiles.T + _RIDGE) / (
            strengths @ (profiles @ profiles.T) + _RIDGE
        )
        profiles *= (strengths.T @ histogram + _RIDGE) / (
            strengths.T @ strengths @ profiles + _RIDGE
        )
    return profiles / profiles.sum(axis=1, keepdims=True)


def _aggregate_sufficient_stats(
    scaled_df: DataFrame, profiles: np.ndarray
) -> np.ndarray | None:
    """For each pollutant, sum the outer products of (strengths, value) over the facts where it is observed."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, observed_mask = _to_values_and_mask(batch["mix"])
            strengths = _solve_strengths(values, observed_mask, profiles)
            matrices = (
                np.column_stack([strengths, values[:, i]])[observed_mask[:, i]]
                for i in range(_N_POLLUTANTS)
            )
            partial_sums = np.ravel([matrix.T @ matrix for matrix in matrices])
            yield pa.record_batch(
                {"slot": np.arange(partial_sums.size), "amount": partial_sums}
            )

    totals = sorted(
        scaled_df.mapInArrow(compute_partial_sums, "slot BIGINT, amount DOUBLE")
        .groupBy("slot")
        .sum("amount")
        .collect()
    )
    return (
        np.array(totals)[:, 1].reshape(_N_POLLUTANTS, len(profiles) + 1, -1)
        if totals
        else None
    )


def _update_profiles(
    profiles: np.ndarray, stats: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the optimal profiles given `stats`, and their squared error. Unused sources keep their profiles."""
    coefficients = np.vstack(
        [_solve_nnls(gram[:-1, :-1], gram[None, :-1, -1]) for gram in stats]
    )
    error = stats[:, -1, -1].sum() - (coefficients * stats[:, :-1, -1]).sum()
    updated_profiles = np.where(
        coefficients.any(axis=0)[:, None], coefficients.T, profiles
    )
    return updated_profiles / updated_profiles.sum(axis=1, keepdims=True), error


def _solve_strengths(
    values: np.ndarray, observed_mask: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Solve for each row's non-negative source strengths, batching rows by missing-value pattern."""
    strengths = np.zeros((len(values), len(profiles)))
    patterns = np.packbits(observed_mask, axis=1)[:, 0]
    for pattern, first_index in zip(*np.unique(patterns, return_index=True)):
        row_mask = patterns == pattern
        strengths[row_mask] = _solve_nnls(
            (profiles * observed_mask[first_index]) @ profiles.T,
            values[row_mask] @ profiles.T,
        )
    return strengths


def _solve_nnls(gram: np.ndarray, cross_products: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares with a small number of unknowns for each row of `cross_products`.

    Subsets of the unknowns are tried from largest to smallest. Each row takes the first solution that meets
    the KKT conditions: it is non-negative, and no excluded unknown would improve it.
    """
    n_unknowns = len(gram)
    gram = gram + _RIDGE * (1 + gram.max()) * np.eye(n_unknowns)
    result = np.zeros_like(cross_products)
    unsolved_rows = np.arange(len(cross_products))
    rhs = cross_products.T
    for size in range(n_unknowns, 0, -1):
        for subset in combinations(range(n_unknowns), size):
            submatrix_index = np.ix_(subset, subset)
            inverse = np.zeros_like(gram)
            inverse[submatrix_index] = np.linalg.inv(gram[submatrix_index])
            solution = inverse @ rhs
            negative_gradient = np.delete(rhs - gram @ solution, subset, axis=0)
            is_optimal = (solution >= 0).all(axis=0) & (
                negative_gradient <= _RIDGE * rhs.sum(axis=0)
            ).all(axis=0)
            result[unsolved_rows[is_optimal]] = solution[:, is_optimal].T
            unsolved_rows = unsolved_rows[~is_optimal]
            rhs = rhs[:, ~is_optimal]
            if not len(unsolved_rows):
                return result
    return result
