"""Vectorized Smith-Waterman alignment for batches of word sequence pairs."""

import numpy as np

from airlake.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score in the high bits and its alignment's start in the low bits, so one max propagates both.
_START_BITS = 28
_N_SLOTS = 1 << 20


def align(
    passages: np.ndarray,
    passage_lengths: np.ndarray,
    items: np.ndarray,
    item_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best local alignment score of each passage-item pair, with its start and end in the passage.

    Words are encoded as integers in flat arrays. The current rows of all score matrices are concatenated, longest
    items first, each preceded by a boundary cell. The gap penalty is linear, so gaps within a row can be resolved
    with a cumulative maximum.
    """
    order = np.argsort(-item_lengths, kind="stable")
    item_starts = lengths_to_offsets(item_lengths)[order]
    heights = item_lengths[order]
    widths = passage_lengths[order] + 1
    offsets = lengths_to_offsets(widths)
    pair_ids = segment_ids(widths)
    col_indices = np.arange(offsets[-1]) - offsets[pair_ids]
    words = np.insert(passages, 0, 0)[
        concat_ranges(lengths_to_offsets(passage_lengths)[order], widths)
    ]
    # Bias each pair above the previous pair's highest possible score, so the cumulative maximum resets between pairs.
    bias = (
        lengths_to_offsets(heights * MATCH + 1)[pair_ids] - GAP * np.arange(offsets[-1])
    ) << _START_BITS

    row = col_indices.copy()
    col_max = col_indices.copy()
    for item_pos in range(heights.max(initial=0)):
        n_pairs = np.searchsorted(-heights, -item_pos)
        n_cells = offsets[n_pairs]
        is_match = words[:n_cells] == np.repeat(
            items[item_starts[:n_pairs] + item_pos], widths[:n_pairs]
        )
        diagonal = row[: n_cells - 1] + np.where(
            is_match[1:], MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        row = np.maximum(col_indices[:n_cells], row[:n_cells] + (GAP << _START_BITS))
        np.maximum(row[1:], diagonal, out=row[1:])
        row[offsets[:n_pairs]] = 0
        row = np.maximum.accumulate(row + bias[:n_cells]) - bias[:n_cells]
        np.maximum(col_max[:n_cells], row, out=col_max[:n_cells])

    pair_max = np.maximum.reduceat(col_max, offsets[:-1])
    ends = np.minimum.reduceat(
        np.where(col_max == pair_max[pair_ids], col_indices, offsets[-1]), offsets[:-1]
    )
    inverse_order = np.argsort(order)
    return (
        pair_max[inverse_order] >> _START_BITS,
        pair_max[inverse_order] & (1 << _START_BITS) - 1,
        ends[inverse_order],
    )


def score_bounds(
    passages: np.ndarray,
    passage_lengths: np.ndarray,
    items: np.ndarray,
    item_lengths: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on the `align` score of each passage-item pair in linear time.

    The bound is the passage's maximum subarray score when every word found anywhere in the item counts as a match.
    Hash collisions can only raise it.
    """

    def hash_to_slots(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (words + segment_ids(lengths)) & _N_SLOTS - 1

    occupied = np.zeros(_N_SLOTS, bool)
    occupied[hash_to_slots(items, item_lengths)] = True
    word_scores = np.where(
        occupied[hash_to_slots(passages, passage_lengths)], MATCH, max(MISMATCH, GAP)
    )
    # Insert a penalty before each passage that outweighs any earlier score, so scores never carry across passages.
    prefix_sums = np.cumsum(
        np.insert(
            word_scores,
            lengths_to_offsets(passage_lengths)[:-1],
            -MATCH * len(passages),
        )
    )
    return np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums),
        lengths_to_offsets(passage_lengths + 1)[:-1],
    )
