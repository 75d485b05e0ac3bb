"""Tests for text encoding, the token shard format, and lookup by key."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airlake.llm.encoding import TextEncoder
from airlake.llm.queries import TRAINING_TOKENIZER, resolve_tokenizer_path
from airlake.llm.token_store import TokenStore, write_token_store
from tests.builders import make_dataframe, rows_of
from tests.llm.samples import TextGenerator, documents

# Text fragments that exercise context-dependent token boundaries in a byte-level tokenizer.
FRAGMENTS = [
    *" \n\t\r.,!?'1aZé語😀\x00\x1c\x85\xa0",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "...",
    "<|endoftext|>",
]
FRAGMENTS += [
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{MULTIPLICATION SIGN}",
]


@pytest.fixture(scope="module", params=[TRAINING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, reference_tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Return a store with many small shards and index partitions, and the expected token IDs per key, in key order."""
    generator = TextGenerator()
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(TRAINING_TOKENIZER)
    )
    texts = {n * 7 - 300: generator.text(n % 40) for n in range(200)}
    texts |= {
        0: "zero",
        2**62: None,
        5: generator.text(60_000),
        9: "thrice",
        None: "no id",
    }
    keys = sorted(
        [(doc_id, 0) for doc_id in texts] + [(9, 1), (9, 2)],
        key=lambda key: (key[0] is None, key),
    )
    rows = generator.random.sample(
        [(doc_id, texts[doc_id]) for doc_id, _ in keys], len(keys)
    )
    path = tmp_path_factory.mktemp("tokens") / "a store"
    write_token_store(
        documents(spark, rows),
        str(path),
        resolve_tokenizer_path(TRAINING_TOKENIZER),
        0,
        500,
        keys_per_part=3,
    )
    return TokenStore.open(str(path)), {
        key: [*reference_tokenizer.encode(texts[key[0]] or "").ids, 0] for key in keys
    }


def test_shards_contain_raw_token_ids_in_key_order(written):
    store, expected = written
    shards = sorted(Path(store.path).glob("shards/*"))
    assert len(shards) > 20
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(expected.values(), [])


def test_get_returns_tokens_for_existing_keys_and_none_for_missing_keys(written):
    store, expected = written
    assert {key: store.get(*key).tolist() for key in expected} == expected
    assert all(
        store.get(*key) is None
        for key in [(9, 3), (None, 1), *((n, 0) for n in range(5000, 5300))]
    )


def test_fetch_returns_tokens_and_offsets_for_existing_keys(spark, written):
    store, expected = written
    keys_df = store.keys(spark).union(
        make_dataframe(spark, "doc_id BIGINT, copy BIGINT", [(123456, 0), (9, None)])
    )
    offsets = np.cumsum([0, *map(len, expected.values())])
    assert rows_of(
        store.fetch(keys_df), "doc_id", "copy", "start", "n_tokens", "crc32(ids)"
    ) == [
        (*key, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (key, token_ids), start in zip(expected.items(), offsets)
    ]


def test_existing_store_is_not_overwritten(spark, written):
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, [(1, "a")]),
            written[0].path,
            resolve_tokenizer_path(TRAINING_TOKENIZER),
        )


def test_supports_token_ids_above_uint16_range(spark, tmp_path):
    store = write_token_store(
        documents(spark, [(1, None)]),
        str(tmp_path),
        resolve_tokenizer_path(TRAINING_TOKENIZER),
        70_000,
    )
    assert store.get(1).tolist() == [70_000]


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(TRAINING_TOKENIZER)
    )
    assert store.fetch(store.keys(spark)).isEmpty() and store.get(1) is None
