"""Tests for the binary fuse filter and the minimal perfect hash."""

import numpy as np
import pytest

from airlake.llm.peeling import FuseFilter, PerfectHash

SIZES = [0, 1, 2, 3, 4, 7, 33, 1000, 11_500, 200_000]


def make_sequential_keys(start: int, n: int) -> np.ndarray:
    return np.arange(start, start + n)[:, None]


@pytest.mark.parametrize("n", SIZES)
def test_filter_has_no_false_negatives_and_few_false_positives(n):
    fuse_filter = FuseFilter.of(make_sequential_keys(-5, n))
    assert fuse_filter.may_contain(make_sequential_keys(-5, n)).all()
    assert fuse_filter.may_contain(make_sequential_keys(n, 500_000)).sum() < 25


@pytest.mark.parametrize("n", SIZES)
def test_perfect_hash_maps_keys_to_contiguous_indices(n):
    keys = (
        np.stack([np.arange(n) // 3 - 2**62, np.arange(n) % 3], axis=1)
        if n > 2
        else make_sequential_keys(0, n)
    )
    assert sorted(PerfectHash.of(keys).locate(keys)[0]) == list(range(n))


def test_filter_and_hash_use_near_minimal_bits_per_key():
    keys = make_sequential_keys(0, 200_000)
    assert FuseFilter.of(keys).cells.nbytes * 8 / len(keys) < 19
    assert PerfectHash.of(keys).blocks.nbytes * 8 / len(keys) < 3.6


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([[1], [1]]))
