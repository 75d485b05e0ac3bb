"""Find similar pairs within a bounded tile of sets using prefix, length, positional and suffix filters.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008. They are expressed
in terms of the number of tokens *remaining* in a set from a given token onward, inclusive. At the first common
token of two sets, this count is an upper bound on their overlap.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from airlake.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

_SUFFIX_PARTS = 4
_ELEMENTS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Threshold:
    """Minimum Jaccard similarity for a match. Checks use integer arithmetic on NumPy arrays or Spark columns."""

    share: Fraction

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a similarity in the range (0, 1]."""
        if not 0 < similarity <= 1:
            raise ValueError(
                f"a similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(Fraction(similarity).limit_denominator(1_000_000))

    def covers(self, overlap, size):
        """Check whether sharing `overlap` elements can be enough for a set of `size` to meet the threshold."""
        return overlap * self.share.denominator >= size * self.share.numerator

    def links(self, overlap, size, other_size):
        """Check whether two sets of the given sizes meet the threshold with `overlap` elements in common."""
        return self.covers(overlap, size + other_size - overlap)


class Tile:
    """A batch of sets in ascending size order, each stored as the sorted tokens it may share with other sets."""

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        threshold: Threshold,
    ):
        vocabulary, self._rank = np.unique(tokens, return_inverse=True)
        self._n_tokens = len(vocabulary)
        self._sizes = sizes
        self._threshold = threshold
        self._set_of = segment_ids(lengths)
        self._left = lengths_to_offsets(lengths)[1:][self._set_of] - np.arange(
            len(tokens)
        )

    def links(
        self, is_probe: np.ndarray, is_indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe set, earlier indexed set and overlap of each pair that meets the threshold."""
        x, y = self._first_matches(is_probe, is_indexed)
        size_x = self._sizes[self._set_of[x]]
        size_y = self._sizes[self._set_of[y]]
        length_mask = self._threshold.covers(size_y, size_x)
        position_mask = self._threshold.links(
            np.minimum(self._left[x], self._left[y]), size_x, size_y
        )
        candidates = np.flatnonzero(length_mask & position_mask)
        suffix_mask = self._threshold.links(
            self._suffix_bound(x[candidates], y[candidates]),
            size_x[candidates],
            size_y[candidates],
        )
        larger = self._set_of[x[candidates[suffix_mask]]]
        smaller = self._set_of[y[candidates[suffix_mask]]]
        overlap = self._overlap(larger, smaller)
        is_match = self._threshold.links(
            overlap, self._sizes[larger], self._sizes[smaller]
        )
        return larger[is_match], smaller[is_match], overlap[is_match]

    def _first_matches(
        self, is_probe: np.ndarray, is_indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Join on prefix tokens and return the positions of the first common token, once per candidate pair."""
        n_sets = len(self._sizes)
        n_positions = len(self._rank)
        size = self._sizes[self._set_of]
        probe = np.flatnonzero(
            is_probe[self._set_of] & self._threshold.covers(self._left, size)
        )
        index = np.flatnonzero(
            is_indexed[self._set_of] & self._threshold.links(self._left, size, size)
        )
        postings = self._rank * n_sets + self._set_of
        index = index[np.argsort(postings[index])]
        starts = np.searchsorted(postings[index], self._rank[probe] * n_sets)
        n_matches = np.searchsorted(postings[index], postings[probe]) - starts

        sentinel = n_positions * n_positions
        first_match = np.full(n_sets * n_sets, sentinel)
        for batch in bounded_slices(n_matches, _ELEMENTS_PER_BATCH):
            x = np.repeat(probe[batch], n_matches[batch])
            y = index[concat_ranges(starts[batch], n_matches[batch])]
            np.minimum.at(
                first_match,
                self._set_of[x] * n_sets + self._set_of[y],
                x * n_positions + y,
            )
        return np.divmod(first_match[first_match < sentinel], n_positions)

    def _suffix_bound(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap of the suffixes at `x` and `y` by splitting both at pivot tokens."""
        sorted_keys = self._set_of * self._n_tokens + self._rank
        bound, start_x, start_y = 0, x, y
        for part in range(1, _SUFFIX_PARTS):
            end_y = y + self._left[y] * part // _SUFFIX_PARTS
            end_x = np.searchsorted(
                sorted_keys, self._set_of[x] * self._n_tokens + self._rank[end_y]
            )
            bound = bound + np.minimum(end_x - start_x, end_y - start_y)
            start_x = end_x
            start_y = end_y
        return bound + np.minimum(
            x + self._left[x] - start_x, y + self._left[y] - start_y
        )

    def _overlap(self, larger: np.ndarray, smaller: np.ndarray) -> np.ndarray:
        """Compute exact intersection sizes using bitmaps over the tile's vocabulary."""
        bitmaps = np.zeros((len(self._sizes), self._n_tokens // 64 + 1), np.uint64)
        bits = np.uint64(1) << (self._rank % 64).astype(np.uint64)
        np.add.at(
            bitmaps.ravel(), self._set_of * bitmaps.shape[1] + self._rank // 64, bits
        )
        overlap = np.zeros(len(larger), np.int64)
        for batch in bounded_slices(
            np.full(len(larger), bitmaps.shape[1]), _ELEMENTS_PER_BATCH
        ):
            overlap[batch] = np.bitwise_count(
                bitmaps[larger[batch]] & bitmaps[smaller[batch]]
            ).sum(axis=1)
        return overlap
