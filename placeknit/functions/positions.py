"""Lossless positional filter for many-to-many text comparisons.

Two lengths and a threshold bound how many characters each text can omit from the longest common subsequence (LCS), and
therefore how far any other character can shift. In any set of disjoint character pairs from a text, all but that many
must occur near the same positions in a match. The shorter text can omit fewer, so its rarest characters are used to
probe an index of the longer. Hits are counted with one bit per indexed text, so 64 text pairs share a machine word.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from placeknit.functions.arrays import group_by_key
from placeknit.functions.similarity import TextBatch

# A bucket's index stores one bit per text, position and symbol class, so longer texts are not indexed.
MAX_INDEXED_LENGTH = 160

_NUM_SYMBOL_CLASSES = 40
_LEAST_SHELF_TEXTS, _MOST_SHELF_TEXTS = 768, 4_096
_WORDS_PER_BATCH = 16_384
_MOST_HELD_PAIRS = 2**20

Pairs = tuple[np.ndarray, np.ndarray]


def find_positional_candidates(
    texts: TextBatch,
    bitmaps: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    threshold: float,
) -> Iterator[Pairs]:
    """Yield indices into ``a`` and ``b`` of the pairs that may reach the threshold. Texts must be non-empty.

    The Hamming distance between two ``bitmaps`` must be a lower bound on the edit distance. All pairs for one text in
    ``a`` are contiguous within a single batch.
    """
    classes = (
        np.argsort(np.argsort(-texts.frequency))
        .clip(max=_NUM_SYMBOL_CLASSES - 1)
        .astype(np.uint16)
    )
    right_buckets = [
        (rows, _LengthBucket(texts, b[rows], classes, bitmaps))
        for rows in _bucket_by_length(texts.lengths[b])
    ]
    pending = list(_bucket_by_length(texts.lengths[a]))[::-1]
    while pending:
        rows = pending.pop()
        left, candidates, num_pairs = (
            _LengthBucket(texts, a[rows], classes, bitmaps),
            [],
            0,
        )
        for i, j in (
            (i, right_rows[j])
            for right_rows, right in right_buckets
            for i, j in _find_bucket_candidates(left, right, threshold)
        ):
            candidates.append((i, j))
            if (num_pairs := num_pairs + len(i)) > _MOST_HELD_PAIRS and len(rows) > 1:
                pending += np.array_split(rows, min(len(rows), 8))
                break
        else:
            if num_pairs:
                i, j = map(np.concatenate, zip(*candidates))
                order = np.argsort(i.astype(np.uint16), kind="stable")
                yield rows[i[order]], j[order]


def _bucket_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each bucket, shortest first. Lengths share a bucket only if they are rare and close."""
    buckets = []
    for rows in group_by_key(np.arange(len(lengths)), lengths):
        if (
            buckets
            and len(buckets[-1]) < _LEAST_SHELF_TEXTS
            and lengths[rows[0]] <= 1.1 * lengths[buckets[-1][0]]
        ):
            rows = np.append(buckets.pop(), rows)
        buckets.append(rows)
    for rows in buckets:
        yield from np.array_split(rows, -(-len(rows) // _MOST_SHELF_TEXTS))


class _LengthBucket:
    """Texts of similar length, with a bitmap index keyed by cell: a (position, symbol class) pair."""

    def __init__(
        self,
        texts: TextBatch,
        own: np.ndarray,
        classes: np.ndarray,
        bitmaps: np.ndarray,
    ):
        self._texts = texts
        self._own = own
        self._classes = classes
        self.lengths = np.unique(texts.lengths[own])
        self.bitmaps = bitmaps[own]
        self.release()

    def release(self) -> None:
        self._holders, self._reach = None, 0

    def holders(self, before: int, after: int) -> np.ndarray:
        """Return the bitmap index, with one row per cell and one bit per text.

        A bit is set if the text has the cell's symbol class at most ``before`` positions earlier or ``after`` positions
        later. The last row is empty and serves as a sentinel for all later cells. The window only grows between calls,
        which cannot cause false negatives.
        """
        words = -(-len(self._own) // 64)
        if self._holders is None:
            cells, in_bounds = self._cells()
            text_idx = np.nonzero(in_bounds)[0]
            self._holders = np.zeros(
                ((cells.shape[1] + 1) * _NUM_SYMBOL_CLASSES, words), np.uint64
            )
            word_idx = cells[in_bounds].astype(np.int64) * words + (text_idx >> 6)
            np.add.at(
                self._holders.reshape(-1),
                word_idx,
                (1 << (text_idx & 63)).view(np.uint64),
            )
        while self._reach < before + after:
            step = min(before + after - self._reach, self._reach + 1)
            expanded = np.vstack(
                [
                    self._holders,
                    np.zeros((step * _NUM_SYMBOL_CLASSES, words), np.uint64),
                ]
            )
            expanded[step * _NUM_SYMBOL_CLASSES :] |= self._holders
            self._holders, self._reach = expanded, self._reach + step
        return self._holders[after * _NUM_SYMBOL_CLASSES :]

    @cached_property
    def rarest(self) -> np.ndarray:
        """One column of cells per text, by ascending frequency at nearby positions, cut to the shortest text length."""
        cells, in_bounds = self._cells()
        counts = np.bincount(
            cells[in_bounds], minlength=cells.shape[1] * _NUM_SYMBOL_CLASSES
        ).reshape(-1, _NUM_SYMBOL_CLASSES)
        radius = 1 + len(counts) // 8
        prefix_sums = np.cumsum(np.pad(counts, ((radius + 1, radius), (0, 0))), axis=0)
        window_counts = (
            (prefix_sums[2 * radius + 1 :] - prefix_sums[: len(counts)])
            .clip(max=2**15)
            .astype(np.uint32)
            .take(cells)
        )
        window_counts[~in_bounds] = 2**16 - 1
        return np.sort(window_counts << 16 | cells, axis=1)[
            :, : self.lengths[0]
        ].T.astype(np.uint16, order="C")

    def _cells(self) -> tuple[np.ndarray, np.ndarray]:
        positions = np.arange(self.lengths[-1], dtype=np.uint16)
        symbols = self._texts.symbols.take(
            self._texts.starts[self._own, None] + positions, mode="clip"
        )
        return (
            positions * _NUM_SYMBOL_CLASSES + self._classes.take(symbols),
            positions < self._texts.lengths[self._own, None],
        )


def _find_bucket_candidates(
    left: _LengthBucket, right: _LengthBucket, threshold: float
) -> Iterator[Pairs]:
    if left.lengths[-1] <= right.lengths[-1]:
        return _probe_index(left, right, threshold)
    # Left buckets are processed shortest first, so no later one will probe this bucket's index.
    right.release()
    return ((i, j) for j, i in _probe_index(right, left, threshold))


def _probe_index(
    probes: _LengthBucket, indexed: _LengthBucket, threshold: float
) -> Iterator[Pairs]:
    a, b = probes.lengths[:, None], indexed.lengths
    common = np.ceil((a + b) * threshold / 200 - 1e-6).astype(np.int64)
    if not (is_feasible := common <= np.minimum(a, b)).any():
        return
    max_deletions, max_insertions = (
        int((lengths - common)[is_feasible].max()) for lengths in (a, b)
    )
    # Any number of character pairs gives correct results. Adding more breaks even at about twice the allowed deletions.
    num_char_pairs = min(
        max_deletions + 1 + max(max_deletions, 2 + max_deletions * 3 // 4),
        len(probes.rarest) // 2,
    )
    index = indexed.holders(max_deletions, max_insertions)
    num_probes = len(probes.bitmaps)
    width = index.shape[1]
    batch_size = min(_WORDS_PER_BATCH // width, num_probes)
    planes = np.empty((num_char_pairs + 1, batch_size, width), np.uint64)
    bits = np.empty((num_probes, width), np.uint64)
    for start in range(0, num_probes, batch_size):
        cells = probes.rarest[: 2 * num_char_pairs, start : start + batch_size].astype(
            np.intp
        )
        *pair_planes, scratch = planes[:, : cells.shape[1]]
        for plane, rare, common in zip(pair_planes, cells, cells[::-1]):
            index.take(rare, axis=0, out=plane, mode="clip")
            plane &= index.take(common, axis=0, out=scratch, mode="clip")
        bits[start : start + batch_size] = _bits_set_at_least(
            pair_planes, num_char_pairs - max_deletions, scratch
        )

    nonzero_words = np.flatnonzero(bits != 0)
    for start in range(0, len(nonzero_words), _WORDS_PER_BATCH):
        word_idx = nonzero_words[start : start + _WORDS_PER_BATCH]
        j = _set_bits(word_idx, bits.take(word_idx))
        i = j // (64 * width)
        j -= i * (64 * width)
        hamming_dist = np.bitwise_count(
            probes.bitmaps.take(i) ^ indexed.bitmaps.take(j, mode="clip")
        )
        valid_idx = np.flatnonzero(
            (hamming_dist <= min(max_deletions + max_insertions, 64))
            & (j < len(indexed.bitmaps))
        )
        yield i[valid_idx], j[valid_idx]


def _bits_set_at_least(
    planes: list[np.ndarray], min_count: int, scratch: np.ndarray
) -> np.ndarray:
    """Return the bits that are set in at least ``min_count`` of the bit planes, overwriting the planes.

    Each pass halves both the number of planes and ``min_count``.
    """
    if min_count <= 0:
        return np.full_like(scratch, 2**64 - 1)
    while min_count > 1:
        total, carries = planes.pop(), []
        if min_count % 2:
            # Make an odd count even by adding an implicit all-ones plane, whose sum with two others takes fewer steps.
            other = planes.pop()
            np.bitwise_xor(total, other, out=scratch)
            carries.append(np.bitwise_or(total, other, out=other))
            np.invert(scratch, out=total)
        for a, b in zip(planes[::2], planes[1::2]):
            np.bitwise_xor(a, b, out=scratch)
            a &= b
            a |= np.bitwise_and(total, scratch, out=b)
            if b is not planes[-1]:
                total ^= scratch
            carries.append(a)
        if len(planes) % 2:
            carries.append(np.bitwise_and(total, planes[-1], out=total))
        planes, min_count = carries, (min_count + 1) // 2
    for plane in planes[1:]:
        planes[0] |= plane
    return planes[0]


def _set_bits(numbers: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the global indices of the set bits in non-zero ``words``, whose word indices are ``numbers``."""
    bit_indices = []
    while len(words):
        decremented = words - np.uint64(1)
        bit_indices.append(numbers * 64 + np.bitwise_count(decremented & ~words))
        words = words & decremented
        remaining = np.flatnonzero(words != 0)
        numbers = numbers[remaining]
        words = words[remaining]
    return np.concatenate(bit_indices)
