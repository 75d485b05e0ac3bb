"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from airlake.llm.jaccard import JaccardJoin
from airlake.llm.prefix_filter import Threshold, Tile
from airlake.llm.shingles import ShingleConfig
from tests.builders import rows_of
from tests.llm.samples import TextGenerator, documents


def shingles(text: str | None, n: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs_brute_force(
    sets: list[set], similarity: float
) -> set[tuple[int, int]]:
    threshold = Fraction(str(similarity))
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if (n := len(a & b)) and n >= threshold * (len(a) + len(b) - n)
    }


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 0.85, 1.0])
def test_tile_filters_preserve_all_similar_pairs(similarity):
    rng = random.Random(similarity)
    base_sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(12)]
    sets = sorted(
        (rng.choice(base_sets) ^ set(rng.sample(range(60), n % 5)) for n in range(250)),
        key=len,
    )
    sizes = np.array(list(map(len, sets)))
    all_rows_mask = np.ones(len(sets), bool)
    tile = Tile(
        np.array([token for tokens in sets for token in sorted(tokens)]),
        sizes,
        sizes,
        Threshold.of(similarity),
    )
    larger, smaller, _ = tile.links(all_rows_mask, all_rows_mask)
    assert sorted(zip(smaller, larger)) == sorted(
        find_similar_pairs_brute_force(sets, similarity)
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    generator = TextGenerator()
    passage = generator.text(40)
    cluster_base = generator.text(120)
    long_text = generator.text(30_000)
    edit_chain = [generator.text(100)]
    while len(edit_chain) < 25:
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    numbered_words = [f"w{n}" for n in range(23)]
    template = generator.text(40)
    return [
        *(
            None,
            "",
            " \n",
            "",
            "one",
            "ONE ",
            "one two",
            "one\ttwo",
            "É",
            "é",
            "a a a a a a",
            "a a a a a a a a",
        ),
        *(" ".join(numbered_words[:n]) for n in (19, 20, 23)),
        *(generator.edited(cluster_base, n % 6) for n in range(120)),
        *(f"{passage} {generator.text(n % 12)}" for n in range(60)),
        *(generator.text(30) for _ in range(40)),
        # Texts that differ only in a unique suffix. They link directly, only via the base passage, or not at all.
        *(
            passage + "".join(f" own{n}_{word}" for word in range(n % 3 * 3 + 1))
            for n in range(15)
        ),
        *(
            template + "".join(f" mine{n}_{word}" for word in range(n % 2 + 5))
            for n in range(6)
        ),
        *edit_chain,
        long_text,
        generator.edited(long_text, 200),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(ShingleConfig(4), 0.85),
        JaccardJoin(
            ShingleConfig(5, shingles_per_bucket=3000, hot_count=5),
            0.8,
            tokens_per_block=1500,
        ),
    ],
    ids=["production", "tiny tasks with hot keys"],
)
def test_components_and_link_counts_match_brute_force(spark, texts, join):
    sets = [shingles(text, join.shingling.n_words) for text in texts]
    links, component_ids = find_similar_pairs_brute_force(sets, join.similarity), list(
        range(len(texts))
    )
    for i, j in links:
        low, high = sorted((component_ids[i], component_ids[j]))
        component_ids = (
            [low if label == high else label for label in component_ids]
            if low < high
            else component_ids
        )
    n_links = np.bincount(np.ravel(list(links)), minlength=len(texts))
    expected = list(zip(range(len(texts)), map(len, sets), component_ids, n_links))
    assert rows_of(join.components(documents(spark, enumerate(texts)))) == expected


def test_pairs_are_listed_once_between_representatives(spark, texts):
    sets = [shingles(text, 3) for text in texts]
    representative_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    links, membership = JaccardJoin(ShingleConfig(3), 0.7, tokens_per_block=4000).pairs(
        documents(spark, enumerate(texts))
    )
    assert rows_of(membership) == list(enumerate(representative_ids))
    assert rows_of(links, "least(a, b)", "greatest(a, b)", "overlap") == sorted(
        (i, j, len(sets[i] & sets[j]))
        for i, j in find_similar_pairs_brute_force(sets, 0.7)
        if {i, j} <= set(representative_ids)
    )


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    generator = TextGenerator()
    a, b, c = (generator.text(200) for _ in range(3))
    rows = [
        (5, a),
        (5, a),
        (5, a + " more"),
        (None, a),
        (6, a),
        (5, b),
        (None, c),
        (None, c),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = JaccardJoin().drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = rows_of(deduplicated_df, "doc_id", "left(text, 50)")
    assert len(actual) == 5 and set(actual) == {
        (5, a[:50]),
        (5, b[:50]),
        (8, None),
        (9, ""),
        (None, c[:50]),
    }


def test_clusters_100k_templated_pages_without_enumerating_pairs(spark):
    pages = spark.range(100_000).selectExpr(
        "id AS doc_id", f"concat('{TextGenerator().text(30)} page', id) AS text"
    )
    assert rows_of(
        JaccardJoin().components(pages).select("component_id", "n_links").distinct()
    ) == [(0, 99_999)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert rows_of(JaccardJoin().components(documents(spark, rows))) == [
        (1, 0, 1, 0)
    ] * len(rows)
