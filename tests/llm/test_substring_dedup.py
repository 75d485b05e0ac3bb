"""Tests for content-defined chunking and passage deduplication."""

import numpy as np
import pytest

from airlake.llm.substring_dedup import (
    GEAR,
    PassageDeduplicator,
    find_chunk_ends,
    gear_hashes,
)
from tests.llm.samples import TextGenerator, documents


def split_into_chunks(*texts: bytes) -> list[bytes]:
    data = b"".join(texts)
    ends = find_chunk_ends(
        np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)]), radius=16
    )
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def test_gear_hashes_match_reference_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    state = 0
    expected = []
    for byte in data:
        state = ((state << 1) + int(GEAR[byte])) & 0xFFFF
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = TextGenerator().text(3000).encode()
    before = split_into_chunks(text)
    after = split_into_chunks(b"new start " + text[:9000] + b"X" + text[9000:])
    assert b"".join(before) == text and 25 < len(text) / len(before) < 45
    assert len(set(before) - set(after)) <= 6


def test_chunks_do_not_depend_on_neighbouring_texts():
    generator = TextGenerator()
    texts = [generator.text(n % 50).encode() for n in range(300)]
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


@pytest.fixture(scope="module")
def outcome(spark):
    """Return input texts and deduplicated rows by doc_id. Documents 100-199 repeat a passage from doc_id - 100."""
    generator = TextGenerator()
    unspaced_text = TextGenerator(1, "あいうえおかきくけこ").text(100).replace(" ", "")
    passages = [generator.text(52) for _ in range(100)]
    phrase = generator.text(12)
    long_text = generator.text(100_000)
    texts = {
        n: f"{generator.text(n % 37)} {passages[n % 100]} {generator.text(n % 23)}"
        for n in range(200)
    }
    texts |= {
        n: f"{generator.text(40)} {phrase} {generator.text(40)}"
        for n in range(200, 260)
    }
    texts |= {
        300: None,
        301: "",
        302: long_text,
        303: long_text,
        304: unspaced_text,
        305: "さ" + unspaced_text[9:] + "し",
        306: "ha " * 2000,
    }
    texts |= {307: f"{generator.text(80)}\n" * 3, None: texts[0]}
    result = (
        PassageDeduplicator()
        .apply(documents(spark, [*texts.items(), (100, texts[100])]))
        .collect()
    )
    assert len(result) == len(texts) + 1
    return texts, {row.doc_id: row for row in result}


def test_removes_duplicate_passages_and_keeps_first_occurrence(outcome):
    texts, result = outcome
    assert all(result[n].text == texts[n] and result[n].has_repeat for n in range(100))
    assert all(result[n].removed_bytes > 120 for n in range(100, 200))


def test_removes_only_duplicate_spans_on_word_boundaries(outcome):
    texts, result = outcome
    for n in range(100, 200):
        ((start, end),) = result[n].removed_spans
        assert (
            texts[n][start:end] in texts[n - 100]
            and result[n].text == texts[n][:start] + texts[n][end:]
        )
        assert set(result[n].text.split()) <= set(texts[n].split())


def test_preserves_short_common_phrases(outcome):
    texts, result = outcome
    assert all(
        result[n].text == texts[n] and not result[n].has_repeat for n in range(200, 260)
    )


def test_handles_edge_case_documents(outcome):
    texts, result = outcome
    assert [result[n].text for n in (300, 301, 302, 303, 304, None)] == [
        None,
        "",
        texts[302],
        "",
        texts[304],
        "",
    ]
    assert (
        result[305].text[0] + result[305].text[-1] == "さし"
        and len(result[305].text) < 80
    )
    assert len(result[306].text) < 600
    assert len(result[307].text) < len(texts[307]) / 2 and result[307].text.startswith(
        texts[307].split("\n")[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert PassageDeduplicator().apply(documents(spark, [])).isEmpty()
