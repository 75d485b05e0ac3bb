"""Deterministic, platform-independent 64-bit hashes of integers, words and word n-grams."""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

from airlake.llm.ragged import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(texts: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes and per-text word counts for texts given as lists of words."""
    hashes_per_text = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        for words in texts
    ]
    return np.concatenate([np.zeros(0, np.uint64), *hashes_per_text]), np.array(
        [len(hashes) for hashes in hashes_per_text], np.int64
    )


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes, in order, and per-text n-gram counts from the output of `hash_words`."""
    n_windows = max(len(word_hashes) - n + 1, 0)
    window_hashes = word_hashes[:n_windows].copy()
    for offset in range(1, n):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += word_hashes[offset : offset + n_windows]
    ngram_counts = np.maximum(word_counts - n + 1, 0)
    return (
        mix(
            window_hashes[
                concat_ranges(lengths_to_offsets(word_counts)[:-1], ngram_counts)
            ]
        ),
        ngram_counts,
    )
