"""Build word shingle sets and compute their exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placeknit.functions.arrays import expand_ranges, batch_by_size
from placeknit.llm.words import TokenizedTexts

# Cost of counting one pair through the inverted index, measured in matrix multiplication steps.
_PRODUCT_STEPS_PER_PAIR = 256
_CELLS_PER_BATCH = 2**20


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct lowercase shingle hashes, and the per-text offsets into it.

    A text with fewer than ``width`` words, including an empty one, produces a single shingle of all its words.
    """
    words = TokenizedTexts(pc.utf8_lower(texts))
    text_starts = words.bounds[:-1]
    text_ends = words.bounds[1:]
    text_indices, starts = expand_ranges(
        text_starts, np.maximum(text_ends - width, text_starts) + 1
    )
    hashes = words.span_hashes(
        starts, np.minimum(starts + width, text_ends[text_indices])
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1]] = True
    distinct_indices = np.flatnonzero(is_first)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    Members that occur in many sets, as in a cluster of near-duplicates, are counted by matrix multiplication.
    The rest are counted through their posting lists.
    """
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    left_index, right_index = (
        _InvertedIndex(sets, members, len(encoded.dictionary))
        for sets, members in zip((left, right), codes)
    )
    pair_counts = left_index.counts * right_index.counts
    sizes = np.zeros((len(left), len(right)), np.int64)
    is_frequent = pair_counts * _PRODUCT_STEPS_PER_PAIR > sizes.size
    for members in batch_by_size(
        np.flatnonzero(is_frequent), sum(sizes.shape), _CELLS_PER_BATCH
    ):
        sizes += (left_index.matrix(members) @ right_index.matrix(members).T).astype(
            np.int64
        )
    rare_members = np.flatnonzero((pair_counts > 0) & ~is_frequent)
    for members in batch_by_size(
        rare_members, pair_counts[rare_members], _CELLS_PER_BATCH
    ):
        member_indices, left_sets = left_index.of(members)
        posting_indices, right_sets = right_index.of(members[member_indices])
        sizes += np.bincount(
            left_sets[posting_indices] * len(right) + right_sets, minlength=sizes.size
        ).reshape(sizes.shape)
    return sizes


class _InvertedIndex:
    """Map each dictionary-encoded member to the sets that contain it."""

    def __init__(self, sets: pa.ListArray, members: np.ndarray, n_members: int):
        self.counts = np.bincount(members, minlength=n_members)
        self._stops = np.cumsum(self.counts)
        self._n_sets = len(sets)
        self._sets = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[
            np.argsort(members)
        ]

    def of(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every ``(k, set)`` pair where the set contains ``members[k]``, as two parallel arrays."""
        member_indices, positions = expand_ranges(
            self._stops[members] - self.counts[members], self._stops[members]
        )
        return member_indices, self._sets[positions]

    def matrix(self, members: np.ndarray) -> np.ndarray:
        member_indices, set_indices = self.of(members)
        incidence = np.zeros((self._n_sets, len(members)), np.float32)
        incidence[set_indices, member_indices] = 1
        return incidence
