"""Tests for sequence alignment and benchmark contamination detection."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airlake.llm.alignment import GAP, MATCH, MISMATCH, align, score_bounds
from airlake.llm.decontamination import Decontaminator, plain_words
from tests.builders import make_dataframe, rows_of
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    TextGenerator,
    documents,
    add_conflicting_columns,
)

WORDS = st.lists(st.integers(0, 3), max_size=14)


def compute_reference_score(passage: list[int], item: list[int]) -> int:
    scores = np.zeros((len(passage) + 1, len(item) + 1), int)
    for i, a in enumerate(passage, 1):
        for j, b in enumerate(item, 1):
            diagonal = scores[i - 1, j - 1] + (MATCH if a == b else MISMATCH)
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP
            )
    return scores.max()


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(WORDS, WORDS), min_size=1, max_size=6))
def test_batched_alignment_matches_reference(pairs):
    batches = [
        (np.array(sum(seqs, []), np.int64), np.array(list(map(len, seqs))))
        for seqs in zip(*pairs)
    ]
    for (passage, item), score, start, end in zip(
        pairs, *align(*batches[0], *batches[1])
    ):
        assert (
            score
            == compute_reference_score(passage, item)
            == compute_reference_score(passage[start:end], item)
        )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(WORDS, WORDS), min_size=1, max_size=6))
def test_alignment_score_does_not_exceed_upper_bound(pairs):
    batches = [
        (np.array(sum(seqs, []), np.int64), np.array(list(map(len, seqs))))
        for seqs in zip(*pairs)
    ]
    for (passage, item), bound in zip(
        pairs, score_bounds(*batches[0], *batches[1]), strict=True
    ):
        assert compute_reference_score(passage, item) <= bound <= MATCH * len(passage)


def test_tokenization_ignores_case_and_punctuation():
    assert [word.decode() for word in plain_words("“Élan”—it's\xa02B: 東京。")] == [
        "élan",
        "it",
        "s",
        "2b",
        "東",
        "京",
    ]


@pytest.fixture(scope="module")
def case(spark):
    """Return a benchmark, documents, and a mapping from document ID to the injected item ID (None if clean)."""
    generator = TextGenerator()
    template = "which one of the following statements about the passage above is the most accurate of all"
    items = [generator.text(40) for _ in range(6)] + [
        generator.text(300),
        "alpha beta gamma delta",
        "the",
        "",
        None,
    ]
    items += [f"{template} {generator.text(25)}" for _ in range(30)] + [items[0]]
    edited_item = " ".join(
        "changed" if n % 4 == 3 else word for n, word in enumerate(items[2].split())
    )
    leaks = [
        (0, items[0]),
        (1, items[1].upper().replace(" ", ",\n")),
        (2, edited_item),
        (3, generator.edited(items[3], 8)),
        (6, " ".join(items[6].split()[100:115])),
        (7, items[7]),
        (12, items[12]),
        *[(4, generator.edited(items[4], 6))] * 60,
        (None, " ".join(items[5].split()[:7])),
        (None, " ".join(generator.random.sample(items[5].split(), 40))),
        (None, "alpha beta gamma"),
        (None, template),
        *[(None, "")] * 200,
    ]
    rows = [
        (n, f"{generator.text(50)} {leak} {generator.text(50)}")
        for n, (_, leak) in enumerate(leaks)
    ]
    rows += [
        (900, f"{generator.text(100_000)} {items[5]}"),
        (901, None),
        (902, ""),
        (None, items[1]),
        rows[0],
    ]
    expected_matches = {n: item_id for n, (item_id, _) in enumerate(leaks)} | {
        900: 5,
        901: None,
        902: None,
        None: 1,
    }
    return (
        add_conflicting_columns(
            make_dataframe(spark, BENCHMARK_SCHEMA, enumerate(items))
        ),
        documents(spark, rows),
        expected_matches,
    )


def test_detects_exact_edited_and_partial_copies_without_false_positives(case):
    benchmark, docs, expected_matches = case
    report = rows_of(Decontaminator().report(docs, benchmark))
    assert {row[0]: row[3] for row in report} == expected_matches and len(
        report
    ) == docs.count()
    assert report[0] == (0, True, 1, 0, 80, 1.0, 50, 90)


def test_drop_contaminated_preserves_clean_rows_even_with_shared_doc_id(spark, case):
    benchmark, docs, expected_matches = case
    clean_df = Decontaminator().drop_contaminated(
        docs.union(documents(spark, [(0, "clean")])), benchmark
    )
    assert clean_df.columns == docs.columns
    assert rows_of(clean_df, "doc_id") == [
        (0,),
        *((n,) for n, item_id in expected_matches.items() if item_id is None),
    ]


def test_empty_tables(case):
    benchmark, docs, _ = case
    assert (
        Decontaminator()
        .report(docs, benchmark.limit(0))
        .filter("contaminated")
        .isEmpty()
    )
    assert Decontaminator().report(docs.limit(0), benchmark).isEmpty()


def make_numbered_words(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}x{n}" for n in range(n_words))


def get_contamination_results(spark, items: list[str], texts: list[str]) -> list[tuple]:
    """Return the matched item count, best-matching item ID and its alignment score for each text."""
    docs = documents(spark, list(enumerate(texts)))
    benchmark = make_dataframe(spark, BENCHMARK_SCHEMA, enumerate(items))
    report = Decontaminator().report(docs, benchmark)
    return [
        row[1:]
        for row in rows_of(report, "doc_id", "n_items", "item_id", "alignment_score")
    ]


def test_detects_all_copies_of_items_differing_only_in_last_word(spark):
    items = [f"what is the capital of land{n}" for n in range(25)]
    texts = [items[3]] * 25 + [
        " ".join([items[4]] * 25),
        "what is the capital of nowhere",
    ]
    assert get_contamination_results(spark, items, texts) == [(1, 3, 12)] * 25 + [
        (1, 4, 12),
        (0, None, 0),
    ]


def test_shared_passage_matches_all_items_containing_it(spark):
    items = [
        f"{make_numbered_words('story', 60)} {make_numbered_words(f'question{n}', 50)}"
        for n in range(25)
    ]
    texts = [make_numbered_words("story", n_words) for n_words in (60, 13, 12)] + [
        items[7]
    ]
    assert get_contamination_results(spark, items, texts) == [
        (25, 0, 120),
        (25, 0, 26),
        (0, None, 0),
        (25, 7, 220),
    ]


def test_detects_copy_when_only_template_is_intact(spark):
    template = make_numbered_words("ask", 16)
    items = [f"{template} {make_numbered_words(f'own{n}', 24)}" for n in range(25)]
    # The corrupted copy is synthetic test data.
    edited_suffix = " ".join(
        word if n % 3 else "changed"
        for n, word in enumerate(make_numbered_words("own5", 24).split())
    )
    assert get_contamination_results(
        spark, items, [f"{template} {edited_suffix}", template]
    ) == [(1, 5, 56), (0, None, 0)]


@pytest.mark.parametrize("n_copies", [1, 25])
def test_detects_edited_copies_regardless_of_copy_count(spark, n_copies):
    items = [make_numbered_words("first", 15), make_numbered_words("second", 15)]
    # Synthetic corrupted copies: the first retains one seed match, the second retains two with an insertion in between.
    one_seed = " ".join(
        "changed" if n in (3, 6, 9, 12) else word
        for n, word in enumerate(items[0].split())
    )
    edits = {3: "changed added", 7: "changed", 10: "changed", 13: "added secondx13"}
    two_seeds = " ".join(edits.get(n, word) for n, word in enumerate(items[1].split()))
    texts = [
        f"{make_numbered_words('lead', 14 + n)} {copy}"
        for copy in (one_seed, two_seeds)
        for n in range(n_copies)
    ]
    assert (
        get_contamination_results(spark, items, texts)
        == [(1, 0, 18)] * n_copies + [(1, 1, 19)] * n_copies
    )
