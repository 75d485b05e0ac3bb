"""Two static data structures over a set of keys: a binary fuse filter and a minimal perfect hash.

Both hash each key to three slots in adjacent segments of an array and are built by hypergraph peeling: keys that
occupy a degree-1 slot are removed until none remain. Assigning keys in reverse order guarantees each a free slot
(Graf and Lemire, "Binary Fuse Filters", 2022; Botelho, Pagh and Ziviani, "Simple and Space-Efficient Minimal
Perfect Hash Functions", 2007).

Keys are the distinct rows of a two-dimensional array of 64-bit integers.
"""

import math
from dataclasses import dataclass

import numpy as np

from airlake.llm.hashing import GOLDEN_GAMMA, mix
from airlake.llm.ragged import lengths_to_offsets

_MAX_SEEDS = 200
_SLOTS_PER_WORD = 32
_UNUSED = 3
_LOW_BITS = 0x5555555555555555

# Each block stores 32 two-bit slots and the number of used slots in all preceding blocks.
HASH_BLOCK = np.dtype([("choices", "<u8"), ("rank", "<u4")])


@dataclass(frozen=True)
class FuseLayout:
    """Mapping from keys to slots, fully determined by the key count and seed."""

    n_keys: int
    seed: int

    @property
    def segment(self) -> int:
        """The segment length in slots, using the paper's formula for three slots per key."""
        return 1 << min(int(math.log(max(self.n_keys, 2), 3.33) + 2.25), 16)

    @property
    def n_slots(self) -> int:
        """The array length: 1.125 slots per key for a million keys or more, with a higher ratio for smaller sets."""
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6, max(self.n_keys, 2)))
        return (
            max(math.ceil(self.n_keys * slots_per_key / self.segment), 3) * self.segment
        )

    def place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's three slot indices and an additional 64-bit hash for its fingerprint."""
        hashes = np.full(len(keys), self.seed + 1, np.uint64) * GOLDEN_GAMMA
        for column in keys.astype(np.uint64).T:
            hashes = mix(hashes + column)
        first = (hashes >> 32) * (self.n_slots - 2 * self.segment) >> 32
        second = (first + self.segment) ^ (hashes >> 16 & self.segment - 1)
        third = (first + 2 * self.segment) ^ (hashes & self.segment - 1)
        return np.stack([first, second, third], axis=1).astype(np.int64), mix(
            hashes + GOLDEN_GAMMA
        )


def _peel(slots: np.ndarray, n_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Peel the keys in rounds, returning each round's key indices and their degree-1 slots."""
    degrees = np.bincount(slots.ravel(), minlength=n_slots)
    key_idx_sums = np.zeros(n_slots, np.int64)
    np.add.at(key_idx_sums, slots.ravel(), np.repeat(np.arange(len(slots)), 3))
    rounds = []
    singleton_slots = np.flatnonzero(degrees == 1)
    while len(singleton_slots):
        key_idx, first_idx = np.unique(key_idx_sums[singleton_slots], return_index=True)
        rounds.append((key_idx, singleton_slots[first_idx]))
        affected_slots = slots[key_idx].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(key_idx_sums, affected_slots, np.repeat(key_idx, 3))
        singleton_slots = affected_slots[degrees[affected_slots] == 1]
    return rounds


def _find_peelable_layout(
    keys: np.ndarray,
) -> tuple[FuseLayout, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the first fully peelable layout and its peeling rounds, reversed into assignment order."""
    for seed in range(_MAX_SEEDS):
        layout = FuseLayout(len(keys), seed)
        rounds = _peel(layout.place(keys)[0], layout.n_slots)
        if sum(len(key_idx) for key_idx, _ in rounds) == len(keys):
            return layout, rounds[::-1]
    raise ValueError("the keys are not distinct")


@dataclass(frozen=True)
class FuseFilter:
    """Membership filter with no false negatives and a 1/65,536 false positive rate, at about 18 bits per key."""

    layout: FuseLayout
    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter in which each key's three cells XOR to its fingerprint."""
        layout, rounds = _find_peelable_layout(keys)
        slots, fingerprints = layout.place(keys)
        cells = np.zeros(layout.n_slots, "<u2")
        for key_idx, free_slots in rounds:
            cells[free_slots] = fingerprints[key_idx].astype(
                np.uint16
            ) ^ np.bitwise_xor.reduce(cells[slots[key_idx]], axis=1)
        return cls(layout, cells)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for keys that are definitely not in the set."""
        slots, fingerprints = self.layout.place(keys)
        return np.bitwise_xor.reduce(self.cells[slots], axis=1) == fingerprints.astype(
            np.uint16
        )


@dataclass(frozen=True)
class PerfectHash:
    """Minimal perfect hash that maps n keys to indices 0 to n - 1 without storing them, at about 3.5 bits per key.

    `blocks` is an array of `HASH_BLOCK`, or any object that supports the same indexing. A lookup reads three blocks.
    """

    layout: FuseLayout
    blocks: np.ndarray

    @staticmethod
    def n_blocks(layout: FuseLayout) -> int:
        """Return the number of blocks needed for `layout`."""
        return math.ceil(layout.n_slots / _SLOTS_PER_WORD)

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash in which the sum of a key's three slot values, modulo 3, selects its assigned slot."""
        layout, rounds = _find_peelable_layout(keys)
        slots, _ = layout.place(keys)
        choices = np.full(cls.n_blocks(layout) * _SLOTS_PER_WORD, _UNUSED, np.int64)
        for key_idx, free_slots in rounds:
            assigned_idx = (slots[key_idx] == free_slots[:, None]).argmax(axis=1)
            choices[free_slots] = (
                assigned_idx - choices[slots[key_idx]].sum(axis=1)
            ) % 3
        choices = choices.reshape(-1, _SLOTS_PER_WORD).astype(np.uint64)
        blocks = np.zeros(len(choices), HASH_BLOCK)
        blocks["choices"] = (
            choices << 2 * np.arange(_SLOTS_PER_WORD, dtype=np.uint64)
        ).sum(axis=1)
        blocks["rank"] = lengths_to_offsets((choices != _UNUSED).sum(axis=1))[:-1]
        return cls(layout, blocks)

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's index and 32-bit fingerprint. An unknown key maps to an arbitrary valid index."""
        slots, fingerprints = self.layout.place(keys)
        blocks = self.blocks[slots // _SLOTS_PER_WORD]
        shifts = (slots % _SLOTS_PER_WORD * 2).astype(np.uint64)
        assigned_idx = (
            np.arange(len(keys)),
            (blocks["choices"] >> shifts & 3).sum(axis=1).astype(np.int64) % 3,
        )
        block = blocks[assigned_idx]
        shift = shifts[assigned_idx]
        used_bits = ~(block["choices"] & block["choices"] >> 1) & _LOW_BITS
        ranks = block["rank"].astype(np.int64) + np.bitwise_count(
            used_bits & (np.uint64(1) << shift) - 1
        )
        return np.minimum(ranks, self.layout.n_keys - 1), fingerprints.astype(np.uint32)
