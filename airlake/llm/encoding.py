"""Batch-encode texts to token ids with a `tokenizers` tokenizer, encoding each distinct word only once.

A byte-level BPE tokenizer never merges across certain boundaries, such as the space before a word. Texts are split
at those boundaries, and only uncached segments are sent to the tokenizer. The ids match those of the unsplit text.
"""

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airlake.llm.ragged import (
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
)

_PIECES_REMEMBERED = 600_000
_LONGEST_REMEMBERED = 32
_PIECES_PER_TEXT = 256
_BYTES_PER_CALL = 1 << 16


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = _build_byte_mask(b".,;:!?")
# UTF-8 lead bytes that never start whitespace. C2 and E1 to E3 are excluded because they can start a Unicode space.
_IS_WORD_START = _IS_LETTER | _build_byte_mask(
    string.digits.encode() + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces that precede a word. These are token boundaries regardless of prior text."""
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    return space_positions[_IS_WORD_START[data[space_positions + 1]]]


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries, with one entry per byte plus one for the end offset."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[_find_word_starts(data)] = True
    candidates = np.flatnonzero((data[1:] < ord("@")) & (data[1:] != ord(" "))) + 1
    previous = data[candidates - 1]
    current = data[candidates]
    is_boundary[candidates] = _IS_LETTER[previous] & _IS_PUNCTUATION[current] | (
        _IS_LETTER | _IS_PUNCTUATION
    )[previous] & (current == ord("\n"))
    return is_boundary


def _supports_splitting(definition: dict) -> bool:
    """Return whether the boundaries from `_token_boundary_mask` are valid for this tokenizer."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,;:!?")
            for token in definition.get("added_tokens", ())
        )
    )


class TextEncoder:
    """Encodes whole texts without adding special tokens. `definition` is a tokenizer serialised as JSON."""

    def __init__(self, definition: str):
        # Spark already runs one task per core, and each `tokenizers` thread keeps its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._piecewise = _supports_splitting(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        if not self._piecewise:
            return self._encode_each(data, text_offsets)
        is_boundary = _token_boundary_mask(data)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        ids, byte_offsets = flatten_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(np.uint32),
            byte_offsets[np.searchsorted(segment_offsets, text_offsets)] // 4,
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each distinct segment as bytes, using the cache where possible."""
        cached_ids = pa.array(
            list(map(self._known.get, segments.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )
        uncached = segments.filter(cached_ids.is_null())
        new_ids = self._encode_pieces(uncached)
        # Frequent words are cached early, so evict the newest entries first.
        for _ in range(len(self._known) - _PIECES_REMEMBERED):
            self._known.popitem()
        is_cacheable = pc.less_equal(pc.binary_length(uncached), _LONGEST_REMEMBERED)
        self._known.update(
            zip(
                *(
                    array.filter(is_cacheable).to_numpy(zero_copy_only=False)
                    for array in (uncached, new_ids)
                )
            )
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        """Encode segments. One that starts with a word's leading space is appended to the previous tokenizer input."""
        data, offsets = flatten_bytes(segments)
        joins_previous = np.isin(
            offsets[:-1], _find_word_starts(data), kind="table"
        ) & (np.diff(offsets) > 1)
        joins_previous[::_PIECES_PER_TEXT] = False
        ids, _ = self._encode_each(
            data, np.append(offsets[:-1][~joins_previous], offsets[-1])
        )
        return to_binary_array(
            ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
        )

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = to_binary_array(data, offsets).cast(pa.string())
        ids, lengths = [np.zeros(0, np.uint32)], []
        for batch_slice in bounded_slices(np.diff(offsets), _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths += map(len, batch_ids)
        return np.concatenate(ids), lengths_to_offsets(lengths)
