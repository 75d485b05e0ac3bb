"""Tests for per-source target sizes and the systematic sampling that meets them."""

import math
import random
import re

import pytest

from airlake.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.builders import make_dataframe, rows_of
from tests.llm.samples import documents

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def compute_reference_allocation(
    sizes: dict, weights: dict, volume: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        remaining_budget, uncapped = (
            volume * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "é", "", None]
    rows = [
        (n, "w\t" * int(rng.lognormvariate(3, 1)), None, rng.choice(sources))
        for n in range(1500)
    ]
    rows += [
        (1, None, None, "wordless"),
        (None, "x\xa0y z", None, "a"),
        *[(2, "same " * 9, None, "B")] * 40,
    ]
    return documents(spark, [*rows, (3, "long " * 30_000, None, "hot")])


@pytest.mark.parametrize("volume", [0.3, 1.5, 1.99, 3])
def test_redistributes_excess_from_capped_sources(spark, volume):
    rng = random.Random(volume)
    sizes = {
        source: rng.choice([0, 10, 10, 500, 90_000])
        for source in [None, *"abcdefghijk"]
    }
    weights = {source: rng.choice([1.0, 2.0, 5.0]) for source in sizes}
    input_dfs = make_dataframe(
        spark, "source STRING, source_size BIGINT", sizes.items()
    ), make_dataframe(spark, WEIGHTS_SCHEMA, weights.items())
    targets = dict(
        rows_of(compute_source_targets(*input_dfs, volume, 2), "source", "target")
    )
    assert targets == pytest.approx(
        compute_reference_allocation(sizes, weights, volume, 2)
    )


def test_allocates_full_volume_to_sources_with_positive_weight(spark):
    sizes_df = make_dataframe(
        spark, "source STRING, source_size BIGINT", [(source, 100) for source in "abcd"]
    )
    targets_df = compute_source_targets(
        sizes_df,
        make_dataframe(spark, WEIGHTS_SCHEMA, [("a", 9.0), ("b", 1.0), ("c", 0.0)]),
        0.75,
        max_epochs=2,
    )
    assert dict(rows_of(targets_df, "source", "target")) == pytest.approx(
        {"a": 200, "b": 100, "c": 0, "d": 0}
    )


def test_ignores_null_and_non_finite_weights(spark):
    sizes_df = make_dataframe(
        spark,
        "source STRING, source_size BIGINT",
        [(source, 100) for source in "abcde"],
    )
    weights = [
        ("a", 3.0),
        ("b", 1.0),
        ("b", math.nan),
        ("c", math.nan),
        ("d", math.inf),
        ("e", None),
    ]
    targets_df = compute_source_targets(
        sizes_df,
        make_dataframe(spark, WEIGHTS_SCHEMA, weights),
        volume=0.2,
        max_epochs=2,
    )
    assert dict(rows_of(targets_df, "source", "target")) == pytest.approx(
        {"a": 75, "b": 25, "c": 0, "d": 0, "e": 0}
    )


def test_assigns_cyclic_weights_in_code_point_order(docs):
    expected = {"": 5, "B": 2, "a": 1, "hot": 5, "wordless": 2, "é": 1, None: 5}
    assert dict(rows_of(assign_cyclic_weights(docs, (5, 2, 1)))) == expected


def test_cumulative_copies_by_size_match_expectation_within_rounding(docs):
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), 1.2, 2)
    plan = plan.select("row.source", *plan.columns[1:]).toPandas()
    assert len(plan) == docs.count()
    for _, rows in plan.groupby("source", dropna=False):
        target = rows.target.iloc[0]
        source_size = rows["size"].sum()
        rate = target / source_size if source_size else 0
        assert set(rows.source_size) == {source_size} and set(rows.copies) <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (rows.copies - rate).groupby(rows["size"]).sum().cumsum().abs().max() < 1
        assert abs((rows.copies * rows["size"]).sum() - target) <= rows["size"].max()


def test_mix_depends_on_seed_but_not_on_partitioning(spark, docs, settings):
    weights_df = make_dataframe(
        spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("a", 1.0), ("B", 0.0), ("absent", 9.0)]
    )
    mixed_df = mix_sources(docs, weights_df, 0.5, 2)
    baseline = rows_of(mixed_df)
    assert mixed_df.columns == docs.columns and {row[3] for row in baseline} == {
        "hot",
        "a",
    }
    settings({"spark.sql.shuffle.partitions": "3"})
    assert rows_of(mix_sources(docs.repartition(5), weights_df, 0.5, 2)) == baseline
    assert rows_of(mix_sources(docs, weights_df, 0.5, 2, seed=1)) != baseline


def test_plan_has_no_python_udfs_and_partitions_window_by_cell(docs, capsys):
    mix_sources(docs, assign_cyclic_weights(docs, (1,)), 1, 2).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Pandas|SinglePartition", plan)
        and "windowspecdefinition(cell" in plan
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert mix_sources(
        empty_df, assign_cyclic_weights(empty_df, (1,)), 1.5, 2
    ).isEmpty()
