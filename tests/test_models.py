"""Test the models against brute-force implementations or held-out data, using synthetic facts."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airlake.models import apportionment, clusters, covariance, effects, prediction
from airlake.schemas import POLLUTANTS
from airlake.series.trends import segment_daily_aqi
from airlake.sources.dataset import Dataset
from tests.builders import HOUR, at, rows_of, make_star_schema

CUTOFF = date(2024, 3, 1)
POLLUTANT_COLUMNS = list(POLLUTANTS)

# Three synthetic source profiles. Column order: co, no, no2, o3, so2, pm2_5, pm10, nh3.
SOURCE_PROFILES = np.array(
    [
        [300, 8, 30, 0, 0, 4, 5, 1],
        [50, 0, 2, 0, 20, 20, 25, 2],
        [20, 0, 0, 60, 0, 1, 6, 0],
    ]
)


@pytest.fixture(scope="module")
def star(spark):
    """Build 12 cities with staggered dates, nulls, sentinel values, a constant pollutant and a single-fact city."""
    rng, facts = np.random.default_rng(1), []
    for city in range(12):
        source_means = rng.uniform(0.3, 2, 3)
        for hour in range(1 if city == 11 else 240):
            levels = dict(
                zip(
                    POLLUTANTS,
                    rng.exponential(source_means)
                    @ SOURCE_PROFILES
                    * rng.lognormal(0, 0.02, 8),
                )
            )
            aqi = (
                3
                if city == 2
                else int(
                    max(
                        np.digitize(levels["pm2_5"], [10, 25, 50, 75]),
                        levels["o3"] > 100,
                    )
                )
                + 1
            )
            invalid = (
                {rng.choice(["aqi", *POLLUTANT_COLUMNS]): rng.choice([None, -9999])}
                if rng.random() < 0.1
                else {}
            )
            constant = {"o3": 0.1} if city == 3 else {}
            start = at("2024-02-14") + (24 * city + hour) * HOUR
            facts.append(
                {
                    "id_city": city,
                    "start": start,
                    "aqi": aqi,
                    **levels,
                    **constant,
                    **invalid,
                }
            )
    return make_star_schema(spark, facts)


@pytest.fixture(scope="module")
def facts(star) -> pd.DataFrame:
    return star.flat().toPandas()


def filter_complete_rows(facts: pd.DataFrame) -> pd.DataFrame:
    return facts[(facts[POLLUTANT_COLUMNS] >= 0).all(axis=1)]


def perturb_facts_from(star, start_date: date, **overrides):
    """Return a copy of the star schema with the given fact columns overridden on and after `start_date`."""
    updates = {
        name: F.when(F.col("date") >= start_date, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return replace(
        star, facts=star.timed_facts().withColumns(updates).select(star.facts.columns)
    )


def test_city_regressions_match_direct_ridge_solution(star, facts):
    features = list(covariance.AQI_FEATURES)
    expected = []
    valid_facts = facts[(facts[features] >= 0).all(axis=1) & facts.aqi.between(1, 5)]
    for city, group in valid_facts[valid_facts.id_city < 11].groupby("id_city"):
        x = (
            (group[features] - group[features].mean())
            / group[features].std(ddof=0).clip(lower=1e-3)
        ).to_numpy()
        y, n = group.aqi - group.aqi.mean(), len(group)
        weights = np.linalg.lstsq(
            np.vstack([x, np.sqrt(0.1 * n) * np.eye(4)]), np.r_[y, np.zeros(4)]
        )[0]
        r_squared = (
            1 - np.mean((y - x @ weights) ** 2) / np.mean(y**2) if y.any() else None
        )
        expected.append(
            pytest.approx((city, n, group.aqi.mean(), *weights, r_squared), abs=1e-9)
        )
    assert rows_of(covariance.fit_aqi_regressions(star.facts)) == expected


def test_principal_components_match_svd(star, facts):
    log_values = np.log1p(filter_complete_rows(facts)[POLLUTANT_COLUMNS])
    _, singular_values, axes = np.linalg.svd(
        (log_values - log_values.mean()) / log_values.std(), full_matrices=False
    )
    result = covariance.compute_principal_components(star.facts).toPandas()
    for i, axis in enumerate(axes[:3]):
        component = (
            result[result.component_no == i + 1]
            .set_index("pollutant")
            .loc[POLLUTANT_COLUMNS]
        )
        assert component.loading.to_numpy() == pytest.approx(
            axis * np.sign(max(axis, key=abs)), abs=1e-9
        )
        assert component.variance_share.to_numpy() == pytest.approx(
            singular_values[i] ** 2 / np.sum(singular_values**2)
        )
    assert covariance.compute_principal_components(
        star.facts.where("id_city = 3")
    ).isEmpty()


def test_mahalanobis_outliers_match_numpy(star, facts):
    scores = {}
    for _, group in filter_complete_rows(facts[facts.id_city < 11]).groupby("id_city"):
        x = (
            np.log1p(group[POLLUTANT_COLUMNS])
            - np.log1p(group[POLLUTANT_COLUMNS]).mean()
        )
        precision = np.linalg.inv(np.cov(x.T, bias=True) + 0.001 * np.eye(8))
        scores |= zip(group.id_fact, np.einsum("ij,jk,ik->i", x, precision, x))
    outliers = {id_fact: score for id_fact, score in scores.items() if score > 30}
    assert outliers and dict(
        rows_of(covariance.find_mahalanobis_outliers(star.facts), "id_fact", "score")
    ) == pytest.approx(outliers)


def test_day_adjusted_aqi_matches_dense_solution(star, facts):
    daily = facts.groupby(["city", "date"]).aqi.mean().dropna().reset_index()
    design = np.hstack([pd.get_dummies(daily.city), pd.get_dummies(daily.date)]).astype(
        float
    )
    coefficients = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (daily.aqi - daily.aqi.mean()),
    )
    expected = dict(zip(sorted(set(daily.city)), daily.aqi.mean() + coefficients))
    assert dict(
        rows_of(effects.compute_day_adjusted_aqi(star), "city", "adjusted_aqi")
    ) == pytest.approx(expected, abs=1e-4)


def test_cities_are_assigned_to_nearest_centroid_regardless_of_row_order(star):
    result = clusters.cluster_cities(star.facts).toPandas().sort_values("id_city")
    profiles = np.log1p(result[list(clusters.PROFILE_POLLUTANTS)])
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(result.cluster_no.unique()) == [1, 2, 3, 4]
    assert result.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    shuffled = clusters.cluster_cities(star.facts.repartition(5, "co"))
    assert rows_of(shuffled, "id_city", "cluster_no") == list(
        zip(result.id_city, result.cluster_no)
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    facts = [
        {
            "id_city": n,
            "start": at("2024-03-01"),
            **dict.fromkeys(POLLUTANT_COLUMNS, 9 - n % 2),
        }
        for n in range(6)
    ]
    result = clusters.cluster_cities(
        make_star_schema(
            spark, [*facts, {"id_city": 9, "start": at("2024-03-01")}]
        ).facts
    )
    assert rows_of(result, "id_city", "cluster_no") == [
        (n, n % 2 + 1) for n in range(6)
    ]


def test_rare_profiles_get_clusters_when_one_profile_dominates(spark):
    facts = spark.range(3000).selectExpr(
        "id AS id_city",
        *(
            f"CAST(5 + least(id, 4) / 10000 AS DECIMAL(10,4)) AS {name}"
            for name in POLLUTANT_COLUMNS
        ),
    )
    assert rows_of(clusters.cluster_cities(facts), "count(DISTINCT cluster_no)") == [
        (4,)
    ]


def test_daily_aqi_segments_match_brute_force_binary_segmentation(spark):
    def cost(values):
        return np.var(values) * len(values)

    def find_segment_lengths(values):
        gains = {
            split: cost(values) - cost(values[:split]) - cost(values[split:])
            for split in range(3, len(values) - 2)
        }
        if max(gains.values(), default=0) <= 1.5 + 1e-9:
            return [len(values)]
        split = min(
            split for split, gain in gains.items() if gain >= max(gains.values()) - 1e-9
        )
        return find_segment_lengths(values[:split]) + find_segment_lengths(
            values[split:]
        )

    rng = np.random.default_rng(2)
    step_series = (
        np.repeat(rng.integers(1, 5, 12), 7) + rng.integers(0, 2, 84)
    ).tolist()
    aqi_by_city = [step_series, [1, 1, 1, 2, 2, 2], [1, 1, 1, 3, 5, 5, 5], [4]]
    facts = [
        {
            "id_city": city,
            "start": at("2024-01-01") + 24 * (2 * day + gap) * HOUR,
            "aqi": None if gap else aqi,
        }
        for city, values in enumerate(aqi_by_city)
        for day, aqi in enumerate(values)
        for gap in (0, 1)
    ]
    result = rows_of(segment_daily_aqi(make_star_schema(spark, facts)))
    for city, values in enumerate(aqi_by_city):
        segments = np.split(values, np.cumsum(find_segment_lengths(values))[:-1])
        assert [
            ((last - first).days, n, mean)
            for c, first, last, n, mean in result
            if c == city
        ] == [
            (2 * len(segment) - 2, len(segment), pytest.approx(segment.mean()))
            for segment in segments
        ]


def test_classifier_beats_majority_baseline_without_label_leakage(star):
    result = prediction.classify_aqi(star, CUTOFF)
    labelled = result.where("aqi BETWEEN 1 AND 5").toPandas()
    assert (labelled.aqi != labelled.predicted_aqi).sum() < 0.3 * (
        labelled.aqi != labelled.aqi.mode()[0]
    ).sum()
    relabelled = prediction.classify_aqi(
        perturb_facts_from(star, CUTOFF, aqi=1), CUTOFF
    )
    assert rows_of(relabelled, "id_fact", "predicted_aqi") == rows_of(
        result, "id_fact", "predicted_aqi"
    )


def test_forecast_beats_persistence_baseline_without_lookahead(star):
    result = prediction.forecast_pm25(star, CUTOFF)
    error_exprs = (
        f"avg(pow(log1p({column}) - log1p(actual), 2))"
        for column in ("forecast", "pm2_5")
    )
    model_error, baseline_error = result.selectExpr(*error_exprs).first()
    assert model_error < 0.7 * baseline_error
    perturbed = prediction.forecast_pm25(
        perturb_facts_from(star, date(2024, 3, 2), pm2_5=500), CUTOFF
    )
    first_day = (
        rows_of(df.where("day(hour_start) = 1").drop("actual"))
        for df in (result, perturbed)
    )
    assert next(first_day) == next(first_day)


def test_imputation_beats_mean_baseline_and_ignores_held_out_values(star, facts):
    result = prediction.impute_pm10(star, CUTOFF)
    metrics = prediction.evaluate_imputation(star, CUTOFF, result).first()
    assert metrics.model_error < 0.3 * metrics.guess_error
    missing = facts[(facts.pm2_5 >= 0) & ~(facts.pm10 >= 0)]
    assert rows_of(
        result.where("role = 'missing' AND estimate >= 0"), "id_fact"
    ) == sorted(zip(missing.id_fact))
    perturbed = prediction.impute_pm10(perturb_facts_from(star, CUTOFF, pm10=1), CUTOFF)
    assert dict(rows_of(perturbed, "id_fact", "estimate")) == pytest.approx(
        dict(rows_of(result, "id_fact", "estimate"))
    )


def test_predictions_handle_empty_training_set(star):
    early_cutoff = date(2000, 1, 1)
    assert rows_of(
        prediction.classify_aqi(star, early_cutoff),
        "count(*) > 0",
        "count(predicted_aqi)",
    ) == [(True, 0)]
    assert rows_of(
        prediction.impute_pm10(star, early_cutoff), "count(*) > 0", "count(estimate)"
    ) == [(True, 0)]
    assert rows_of(
        prediction.forecast_pm25(star, early_cutoff), "every(forecast = pm2_5)"
    ) == [(True,)]


@pytest.mark.parametrize("level", [0, 7])
def test_models_handle_single_training_row_and_constant_values(spark, level):
    constant = {"id_city": 1, "aqi": 2, **dict.fromkeys(POLLUTANT_COLUMNS, level)}
    star = make_star_schema(
        spark, [{**constant, "start": at(day)} for day in ("2024-02-29", "2024-03-01")]
    )
    assert rows_of(prediction.classify_aqi(star, CUTOFF), "predicted_aqi") == [(2,)]
    assert rows_of(prediction.impute_pm10(star, CUTOFF), "round(estimate, 3)") == [
        (level,)
    ]
    shares = apportionment.apportion(star, apportionment.learn_sources(star.facts))
    assert rows_of(shares, "round(sum(pm10), 3)") == [(2 * level,)]


def test_predictions_beat_baselines_on_sample_data(spark, data_root):
    star = Dataset(spark, str(data_root / "sf0.1")).star()
    majority_class = (
        star.timed_facts()
        .where(F.col("date") < CUTOFF)
        .select(F.mode("aqi"))
        .first()[0]
    )
    labelled = prediction.classify_aqi(star, CUTOFF).where("aqi BETWEEN 1 AND 5")
    assert rows_of(
        labelled,
        f"count_if(aqi <> predicted_aqi) / count_if(aqi <> {majority_class}) < 0.5",
    ) == [(True,)]
    beats_baseline = "avg(pow(log1p(forecast) - log1p(actual), 2)) < avg(pow(log1p(pm2_5) - log1p(actual), 2))"
    assert rows_of(prediction.forecast_pm25(star, CUTOFF), beats_baseline) == [(True,)]
    metrics = prediction.evaluate_imputation(
        star, CUTOFF, prediction.impute_pm10(star, CUTOFF)
    )
    assert rows_of(metrics, "model_error < 0.8 * guess_error") == [(True,)]


def test_apportionment_recovers_synthetic_sources(star, facts):
    sources = apportionment.learn_sources(star.facts.where("id_city <> 3"), n_sources=3)
    profiles = (SOURCE_PROFILES / sources.scale, sources.profiles)
    expected, learned = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True) for matrix in profiles
    )
    assert (expected @ learned.T).max(axis=1).min() > 0.98
    assert sorted(sources.kinds()) == ["industry", "photochemistry", "traffic"]

    result = apportionment.apportion(star, sources).toPandas()
    totals = result.groupby("id_fact")[["share", *POLLUTANT_COLUMNS]].sum()
    observed = filter_complete_rows(facts).set_index("id_fact")[POLLUTANT_COLUMNS]
    assert len(result) == 3 * len(facts) and (result[POLLUTANT_COLUMNS] >= 0).all(
        axis=None
    )
    assert totals.share.to_numpy() == pytest.approx(1)
    assert (
        (totals.loc[observed.index, POLLUTANT_COLUMNS] - observed).abs().mean()
        < 0.05 * observed.mean()
    ).all()


@pytest.mark.parametrize("spike", [5000, 999_999])
def test_source_profiles_are_robust_to_single_outlier(spark, data_root, spike):
    facts = Dataset(spark, str(data_root / "sf0.1")).facts()
    first_id = facts.select(F.min("id_fact")).first()[0]
    spiked = facts.withColumn(
        "nh3", F.when(F.col("id_fact") == first_id, spike).otherwise(F.col("nh3"))
    )
    baseline, perturbed = map(apportionment.learn_sources, (facts, spiked))
    a, b = (
        fit.profiles / np.linalg.norm(fit.profiles, axis=1, keepdims=True)
        for fit in (baseline, perturbed)
    )
    assert (a * b).sum(axis=1).min() > 0.99 and baseline.kinds() == perturbed.kinds()


def test_sources_sharing_a_marker_get_distinct_labels():
    profiles = np.array([[0, 0.5, 0.1, 0, 0, 0.4, 0, 0], [0, 0.1, 0.9, 0, 0, 0, 0, 0]])
    assert apportionment.SourceProfiles(profiles, np.ones(8)).kinds() == [
        "smoke",
        "traffic",
    ]


def test_source_fit_raises_when_not_converged(star):
    with pytest.raises(RuntimeError, match="settle"):
        apportionment.learn_sources(star.facts, max_passes=1)
