"""Test the generic operators against naive implementations, using small blocks and cells to exercise boundaries."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airlake.operators import proximity, timeline
from airlake.operators.components import connected_components
from airlake.operators.groups import (
    assign_missing_ids,
    split_skewed_groups,
    with_group_aggregates,
    with_rank,
)
from airlake.operators.latest import keep_first, keep_last
from airlake.operators.moments import (
    LinearModel,
    unpack_covariance_matrices,
    moments,
    small_moments,
)
from airlake.operators.quantiles import exact_percentiles
from tests.builders import make_dataframe, rows_of

POINTS_SCHEMA = "label BIGINT, latitude DOUBLE, longitude DOUBLE"


@pytest.fixture(scope="module")
def series(spark):
    """Build two series that start at negative positions and have gaps of varying length, plus a single-row series."""
    rng = random.Random(1)
    rows = [(3, 7, 1)]
    for key in (1, 2):
        position = -40
        for _ in range(150):
            position += rng.choice([1, 1, 1, 1, 2, 3, 11, 40])
            rows.append((key, position, rng.randint(0, 99)))
    return make_dataframe(spark, "key INT, at BIGINT, value BIGINT", rows)


def make_full_series_window():
    return Window.partitionBy("key").orderBy("at")


def test_deduplication_keeps_whole_rows_and_sorts_nulls_first(spark):
    df = make_dataframe(
        spark,
        "key INT, rank INT, value STRING",
        [(1, None, "a"), (1, 2, None), (1, 1, "b"), (2, None, "c")],
    )
    assert rows_of(keep_last(df, ["key"], ["rank"])) == [(1, 2, None), (2, None, "c")]
    assert rows_of(keep_first(df, ["key"], ["rank"])) == [
        (1, None, "a"),
        (2, None, "c"),
    ]


def test_group_aggregates_and_ranks_match_window_functions(series):
    window = Window.partitionBy("key")
    totals = with_group_aggregates(series, ["key"], {"total": (F.sum, "value")}, ["at"])
    assert rows_of(totals) == rows_of(
        series.withColumn("total", F.sum("value").over(window))
    )
    expected = series.select(
        "key",
        "at",
        F.rank().over(window.orderBy(F.desc("value"))),
        F.count("*").over(window),
    )
    assert rows_of(
        with_rank(series, ["key"], "value"), "key", "at", "rank", "n_ranked"
    ) == rows_of(expected)


def test_skew_split_isolates_all_rows_of_hot_key(spark):
    df = spark.range(10_000).selectExpr(
        "id", "IF(id % 5 = 0, -1, nullif(id % 999, 7)) AS key"
    )
    regular, skewed = map(rows_of, split_skewed_groups(df, ["key"]))
    assert sorted(regular + skewed) == rows_of(df) and len(skewed) < 2500
    skewed_keys = {key for _, key in skewed}
    assert -1 in skewed_keys and skewed_keys.isdisjoint(key for _, key in regular)
    assert split_skewed_groups(df, ["id"])[1].isEmpty()


def test_new_ids_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id AS key", "IF(id < 100, id, NULL) AS id")
    first, second = (
        rows_of(assign_missing_ids(df.repartition(n), "id", ["key"], F.lit(99)))
        for n in (2, 7)
    )
    ids = [row[1] for row in first]
    assert first == second
    assert ids[:100] == list(range(100))
    assert len(set(ids)) == 20_000 and max(ids) < 24_000


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    choices = [Decimal(cents) / 100 for cents in [*range(900), *[5] * 900]]
    groups = {n: sorted(rng.choices(choices, k=n)) for n in (1, 50, 333)}
    df = make_dataframe(
        spark,
        "key INT, value DECIMAL(10,4)",
        [(n, value) for n in groups for value in groups[n]],
    )
    expected = [
        (n, n, *(values[math.ceil(n * p / 100) - 1] for p in (1, 50, 100)))
        for n, values in groups.items()
    ]
    assert (
        rows_of(
            exact_percentiles(
                df, ["key"], "value", {"low": 1, "middle": 50, "top": 100}
            )
        )
        == expected
    )


@pytest.mark.parametrize("block", [2, 16])
def test_sliding_windows_span_block_boundaries(series, block):
    def build_columns(window):
        return {"around": F.sum("value").over(window.rangeBetween(-5, 3))}

    def build_columns_with_trailing_sum(window):
        return build_columns(window) | {
            "behind": timeline.rolling_total(F.sum("value"), window, 6)
        }

    trailing_sum = F.sum("value").over(make_full_series_window().rangeBetween(-5, 0))
    expected = series.withColumns(
        build_columns(make_full_series_window()) | {"behind": trailing_sum}
    )
    assert rows_of(
        timeline.with_window_columns(
            series, ["key"], "at", build_columns_with_trailing_sum, 5, 3, block
        )
    ) == rows_of(expected)


def test_next_row_matches_lead_across_empty_blocks(series):
    result = timeline.with_next_row(series, ["key"], "at", ["value"], block=8)
    expected = series.select(
        "key",
        "at",
        *(F.lead(name).over(make_full_series_window()) for name in ("at", "value")),
    )
    assert rows_of(result, "key", "at", "next.at AS next_at", "next.value") == rows_of(
        expected
    )


@pytest.mark.parametrize(
    ("operator", "reduce"),
    [(timeline.running_max, F.max), (timeline.running_sum, F.sum)],
)
def test_running_aggregates_span_block_boundaries(series, operator, reduce):
    expected = series.withColumn(
        "value", reduce("value").over(make_full_series_window())
    )
    assert rows_of(
        operator(series, ["key"], "at", "value", block=8), *series.columns
    ) == rows_of(expected)


@pytest.mark.parametrize(
    ("max_step", "min_rows", "block"), [(1, 1, 4), (3, 4, 16), (11, 2, 5)]
)
def test_runs_are_merged_across_blocks(series, max_step, min_rows, block):
    runs = []
    for key, position, value in rows_of(series):
        if runs and runs[-1][0] == key and position - runs[-1][2] <= max_step:
            runs[-1] = (
                key,
                runs[-1][1],
                position,
                runs[-1][3] + 1,
                max(runs[-1][4], value),
            )
        else:
            runs.append((key, position, position, 1, value))
    result = timeline.find_runs(
        series, ["key"], "at", {"value": F.max}, max_step, min_rows, block
    )
    assert rows_of(result) == [run for run in runs if run[3] >= min_rows]


def test_ewma_matches_recurrence(spark):
    positions = [-300, -299, *range(250, 262), 511, 512, 1100, 1101, 9000, 9001]
    values = [999999.0, *([3.0, 0.0] * 7), 0.0, 0.0, 0.0, 5.0, 1.0]
    expected = [values[0]]
    for prev_position, position, value in zip(positions, positions[1:], values[1:]):
        weight = 0.5 ** (position - prev_position)
        expected.append(weight * expected[-1] + (1 - weight) * value)
    df = make_dataframe(
        spark,
        "key INT, at BIGINT, value DOUBLE",
        [(1, *row) for row in zip(positions, values)],
    )
    smoothed = rows_of(timeline.with_ewma(df, ["key"], "at", "value", half_life=1))
    assert [row[-1] for row in smoothed] == pytest.approx(expected, rel=1e-12, abs=0)


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a != b and (a not in component_by_node or b not in component_by_node[a]):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-500, 500), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2**40, leaf) for leaf in range(1000, 1200)),
        (7000, 7001),
        (7001, 7000),
    ]
    rng.shuffle(edges)
    result = connected_components(
        make_dataframe(spark, "a BIGINT, b BIGINT", [*edges, (9000, 9000)]),
        edges_per_chunk=40,
    )
    assert find_connected_components(rows_of(result)) == find_connected_components(
        edges
    )


def haversine_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point[1:]) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.fixture(scope="module")
def towns():
    """Build sparse points near a pole and the antimeridian, and dense clusters just under or over 30 km apart."""
    rng = random.Random(4)
    coords = [(rng.uniform(89.2, 90), rng.uniform(-180, 180)) for _ in range(25)]
    coords += [
        (rng.uniform(-1, 1), (rng.uniform(179, 181) + 180) % 360 - 180)
        for _ in range(60)
    ]
    for latitude in (10.0, 10.2885, 10.579):
        coords += [
            (latitude + rng.uniform(-0.01, 0.01), 20 + rng.uniform(-0.01, 0.01))
            for _ in range(150)
        ]
    return [(label, *coord) for label, coord in enumerate(coords + coords[-40:])]


def test_proximity_pairs_and_spanning_edges_match_brute_force(spark, towns):
    expected_pairs = [
        (a[0], b[0]) for a, b in combinations(towns, 2) if haversine_km(a, b) <= 30
    ]
    points = make_dataframe(spark, POINTS_SCHEMA, towns)
    edges = rows_of(proximity.find_spanning_edges(points, "label", 30))
    assert (
        rows_of(proximity.find_pairs_within(points, "label", 30), "a", "b")
        == expected_pairs
    )
    assert find_connected_components(edges) == find_connected_components(expected_pairs)
    assert {300, 190} <= set(map(len, find_connected_components(expected_pairs)))
    assert len(edges) < 2 * len(towns)


def test_finds_nearest_site_in_dense_cells(spark, towns):
    probes = [
        (0, lat + offset, lon)
        for _, lat, lon in towns[25::9]
        for offset in (0, 0.003, 0.275)
    ]
    nearest = {
        probe[1:]: min((haversine_km(probe, town), town[0]) for town in towns)
        for probe in probes
    }
    result = proximity.find_nearest_within(
        make_dataframe(spark, POINTS_SCHEMA, probes),
        make_dataframe(spark, POINTS_SCHEMA, towns),
        "label",
        30,
    )
    assert rows_of(result, "latitude", "longitude", "label") == sorted(
        (*coord, label) for coord, (km, label) in nearest.items() if km <= 30
    )
    assert Counter(km <= 30 for km, _ in nearest.values())[False]


@pytest.mark.parametrize(("operator", "offset"), [(moments, 1e6), (small_moments, 5.0)])
def test_moments_match_numpy_and_constant_column_has_zero_variance(
    spark, operator, offset
):
    values = np.column_stack(
        [np.random.default_rng(5).random((99, 2)) + offset, np.full(99, 0.1)]
    )
    summary = operator(
        make_dataframe(spark, "a DOUBLE, b DOUBLE, c DOUBLE", map(tuple, values)), "abc"
    ).first()
    covariance = unpack_covariance_matrices([summary.covariance], 3)[0]
    assert covariance == pytest.approx(np.cov(values.T, bias=True), abs=1e-9)
    assert covariance[2, 2] == 0


def test_linear_fit_recovers_coefficients_and_returns_none_for_empty_input(spark):
    df = (
        spark.range(50)
        .selectExpr("sin(id) AS a", "cos(id) AS b", "2D AS c")
        .selectExpr("*", "1 + 2 * a - b AS y")
    )
    model = LinearModel.fit(df, "abc", "y")
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [1, 2, -1, 0], abs=1e-3
    )
    assert LinearModel.fit(df.limit(0), "abc", "y") is None
