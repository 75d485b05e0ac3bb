"""Tests for language identification, evaluated on held-out texts in synthetic languages."""

import string

import numpy as np
import pyarrow as pa
import pytest

from airlake.llm.language import (
    LanguageModel,
    build_codewords,
    identify_languages,
    filter_identified_docs,
)
from tests.builders import rows_of
from tests.llm.samples import TextGenerator, documents

ALPHABETS = [string.ascii_lowercase] * 6 + [
    "abcdeéèñöü",
    "абвгдежзик",
    "あいうえおかきくけこ",
]


@pytest.fixture(scope="module")
def languages() -> dict[str, TextGenerator]:
    return {
        f"l{i}": TextGenerator(i, alphabet, n_words=300)
        for i, alphabet in enumerate(ALPHABETS)
    }


@pytest.fixture(scope="module")
def labelled(spark, languages):
    rows = [
        (n, generator.text(60), lang)
        for lang, generator in languages.items()
        for n in range(300 if lang == "l0" else 60)
    ]
    return documents(
        spark,
        [*rows, (1, None, "null text"), (2, "123", "digits"), (3, "no label", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled)


@pytest.mark.parametrize("n_languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(n_languages):
    codewords = build_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    n_bit_errors = (distances.min() - 1) // 2
    noisy_scores = (
        3 * codewords * np.where(np.arange(codewords.shape[1]) < n_bit_errors, -1, 1)
    )
    probabilities = LanguageModel([], codewords, None, np.ones_like(codewords)).decode(
        noisy_scores
    )
    assert n_bit_errors >= 1 and probabilities.argmax(axis=1).tolist() == list(
        range(n_languages)
    )


def test_held_out_texts_are_identified(spark, model, languages):
    labels = list(languages) * 30
    docs = documents(
        spark,
        [
            (n, languages[lang].text(15).upper(), "misleading")
            for n, lang in enumerate(labels)
        ],
    )
    predictions = rows_of(
        identify_languages(docs, model), "doc_id", "lang_pred", "ambiguous"
    )
    assert model.languages == list(languages)
    assert (
        np.mean([(lang, False) == row[1:] for lang, row in zip(labels, predictions)])
        > 0.97
    )


def test_prediction_uses_full_text_and_flags_even_mixtures_as_ambiguous(
    model, languages
):
    l1_generator = languages["l1"]
    l2_generator = languages["l2"]
    assert (
        model.predict(
            pa.array([f"{l1_generator.text(30_000)} {l2_generator.text(150_000)}"])
        )[0]["lang_pred"].as_py()
        == "l2"
    )
    mixed_texts = [
        f"{l1_generator.text(n)} {l2_generator.text(1000 - n)}"
        for n in range(0, 1001, 20)
    ]
    ambiguous = model.predict(pa.array(mixed_texts)).field("ambiguous").to_pylist()
    assert any(ambiguous[15:-15]) and not any(ambiguous[:10] + ambiguous[-10:])


def test_batch_predictions_match_individual_predictions(model):
    texts = ["ab", "", "cd ", "?!", " é", None, "a1b"]
    assert model.predict(pa.array(texts)).to_pylist() == [
        model.predict(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]


def test_texts_without_letters_are_undetermined_and_dropped(spark, model, languages):
    text = languages["l7"].text(30)
    docs = documents(
        spark, [(1, None), (2, ""), (3, "12 + ½ — 😀"), (None, text), (None, text)]
    )
    assert rows_of(identify_languages(docs, model))[:3] == [
        (n, "und", 0.0, True) for n in (1, 2, 3)
    ]
    assert rows_of(filter_identified_docs(docs, model)) == rows_of(
        docs.filter("doc_id IS NULL")
    )


def test_fit_is_invariant_to_duplicates_and_partitioning(labelled, model):
    assert np.array_equal(
        LanguageModel.fit(labelled.union(labelled).repartition(3)).weights,
        model.weights,
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([(1, "abc", "xx")], ("xx", 1.0, False))],
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = LanguageModel.fit(documents(spark, rows))
    assert rows_of(identify_languages(documents(spark, [(1, "text")]), model)) == [
        (1, *expected)
    ]
    assert rows_of(
        filter_identified_docs(
            documents(spark, [(1, "text"), (2, "42"), (3, None)]), model
        ),
        "doc_id",
    ) == [(1,)]
    assert identify_languages(documents(spark, []), model).isEmpty()
