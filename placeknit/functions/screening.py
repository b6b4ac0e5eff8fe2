"""Lossless candidate filtering for the texts in one tile, so that only likely matches are materialized and scored.

A pair can reach a threshold only if the two lengths are close and the texts contain nearly the
same characters. The second test is a bitmap filter, after Sandes, Teodoro and Melo (2020): each bit means
"contains this character more than k times", so every differing bit implies an insertion or a deletion. Large blocks
are first pruned by :mod:`placeknit.functions.positions`, which is much cheaper per pair.

Bitmaps prune little at low thresholds. There, the alphabet is partitioned and each text is projected onto each subset,
giving subsequences called strands. A common subsequence splits the same way, so the strands' longest common subsequence
(LCS) lengths sum to an order-aware upper bound, and short strands are cheap to compare.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from placeknit.functions.arrays import (
    expand_ranges,
    batch_by_size,
    group_by_key,
    sparse_nonzero,
)
from placeknit.functions.positions import (
    MAX_INDEXED_LENGTH,
    Pairs,
    find_positional_candidates,
)
from placeknit.functions.similarity import MAX_GRID_LENGTH, WORD_BITS, TextBatch

# At or above this threshold, the bitmap filter rejects most pairs.
SELECTIVE_THRESHOLD = 70

_NUM_SYMBOL_CLASSES = 64
_MAX_SYMBOL_COUNT = 16
_BITMAP_BITS = 192
_PAIRS_PER_BATCH = 262_144
_CELLS_PER_BATCH = 262_144
_ROWS_PER_GRID = 128
# Left texts with more candidates than this are compared against their whole window at once.
_WIDE_WINDOW = 128
# Minimum threshold, number of left texts and candidates per text at which the positional filter pays off.
POSITION_THRESHOLD = 80
_INDEXED_ROWS = 4_096
_INDEXED_WINDOW = 4_096
# Cost of scoring a pair in an all-pairs grid, relative to scoring it from a list of pairs.
_GRID_COST = 0.2
_TRIALS_PER_RANK = 4
_NUM_STRIPES = 4


class SimilarityFilter:
    """Finds the pairs in a batch of texts whose similarity reaches a threshold.

    If ``best`` is set, a pair may be pruned when its left text has better matches with that many distinct owner ids.
    """

    def __init__(self, texts: TextBatch, threshold: float, best: int | None = None):
        self.texts = texts
        self.threshold = threshold
        self.best = best
        self.bitmaps = _build_bitmaps(texts)
        self.unmapped = texts.lengths - np.bitwise_count(self.bitmaps).sum(
            axis=0, dtype=np.int64
        )

    def accepted(
        self,
        left: np.ndarray,
        left_block: np.ndarray,
        right: np.ndarray,
        right_block: np.ndarray,
        owner_ids: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield indices into ``left`` and ``right``, and scores, of the same-block pairs that reach the threshold.

        Batches are bounded in size. All pairs for one left text are contiguous within a single batch.
        If ``owner_ids`` is omitted, each right text gets a distinct owner id.
        """
        owner_ids = np.arange(len(right)) if owner_ids is None else owner_ids
        for i, j in _coalesce_batches(
            self._candidates(left, left_block, right, right_block, owner_ids)
        ):
            is_candidate = self._upper_bounds(left[i], right[j]) >= self.threshold
            i, j = i[is_candidate], j[is_candidate]
            scores = self.texts.scores(left[i], right[j])
            is_match = scores >= self.threshold
            if is_match.any():
                yield i[is_match], j[is_match], scores[is_match]

    def _candidates(
        self,
        left: np.ndarray,
        left_block: np.ndarray,
        right: np.ndarray,
        right_block: np.ndarray,
        owner_ids: np.ndarray,
    ) -> Iterator[Pairs]:
        """Look up each left text's window of right texts by block and length, and prune the wide windows."""
        lengths = self.texts.lengths[left]
        stride = int(self.texts.lengths.max()) + 1
        sort_keys = right_block * stride + self.texts.lengths[right]
        order = np.argsort(sort_keys)
        ratio = max(self.threshold / (200 - self.threshold) - 1e-9, 1e-12)
        min_length = np.ceil(lengths * ratio - 1e-3).astype(np.int64)
        max_length = np.minimum((lengths + 1e-3) / ratio, stride - 1).astype(np.int64)
        start = np.searchsorted(
            sort_keys[order], left_block * stride + min_length, "left"
        )
        stop = np.searchsorted(
            sort_keys[order], left_block * stride + max_length, "right"
        )

        is_wide = stop - start > _WIDE_WINDOW
        for rows in batch_by_size(
            np.flatnonzero(~is_wide), (stop - start)[~is_wide], _PAIRS_PER_BATCH
        ):
            i, j = expand_ranges(start[rows], stop[rows])
            yield rows[i], order[j]

        is_dense = is_wide & (self.threshold < SELECTIVE_THRESHOLD)
        for block_rows in group_by_key(np.flatnonzero(is_dense), left_block):
            window = order[start[block_rows].min() : stop[block_rows].max()]
            for i, j in self._close_by_strands(
                left[block_rows], right[window], owner_ids[window]
            ):
                yield block_rows[i], window[j]

        is_indexed = (
            (stop - start > _INDEXED_WINDOW)
            & (lengths > 0)
            & (max_length <= MAX_INDEXED_LENGTH)
        )
        is_indexed &= is_wide & (self.threshold >= POSITION_THRESHOLD)
        is_indexed &= np.bincount(left_block, is_indexed)[left_block] >= _INDEXED_ROWS
        for block_rows in group_by_key(np.flatnonzero(is_indexed), left_block):
            window = order[start[block_rows].min() : stop[block_rows].max()]
            sides = left[block_rows], right[window]
            for i, j in find_positional_candidates(
                self.texts, self.bitmaps[0], *sides, self.threshold
            ):
                yield block_rows[i], window[j]

        for window_rows in group_by_key(
            np.flatnonzero(is_wide & ~is_dense & ~is_indexed),
            left_block * stride + lengths,
        ):
            window = order[start[window_rows[0]] : stop[window_rows[0]]]
            for i, j in self._close_by_bitmap(left[window_rows], right[window]):
                yield window_rows[i], window[j]

    def _close_by_bitmap(self, a: np.ndarray, b: np.ndarray) -> Iterator[Pairs]:
        """Filter pairs by the Hamming distance of their first bitmap words. Texts in ``a`` must have equal length."""
        max_edits = (
            (self.texts.lengths[a[0]] + self.texts.lengths[b])
            * (100 - self.threshold)
            / 100
        )
        max_distance = (max_edits + 1e-6).clip(max=64).astype(np.uint8)
        right_bitmaps = self.bitmaps[0, b]
        for rows in batch_by_size(np.arange(len(a)), len(b), _PAIRS_PER_BATCH):
            i, j = sparse_nonzero(
                np.bitwise_count(self.bitmaps[0, a[rows], None] ^ right_bitmaps)
                <= max_distance
            )
            yield rows[i], j

    def _close_by_strands(
        self, a: np.ndarray, b: np.ndarray, owner_ids: np.ndarray
    ) -> Iterator[Pairs]:
        """Filter pairs by their strand bounds. Texts are batched by longest strand, which determines the word width."""
        max_strand_length = np.maximum.reduce(
            [strand.lengths[a] for strand in self._strands]
        )
        for rows in batch_by_size(
            np.argsort(max_strand_length),
            1,
            max(_ROWS_PER_GRID, _PAIRS_PER_BATCH // (2 * len(b))),
        ):
            # The grid takes one byte per pair. Bounds and scores take dozens, so compute them in smaller chunks.
            lcs_lengths = self._strand_grid(a[rows], b)
            for chunk in batch_by_size(
                np.arange(len(rows)), len(b), 2 * _CELLS_PER_BATCH
            ):
                i, j = self._close_by_score(
                    a[rows[chunk]], b, owner_ids, lcs_lengths[chunk]
                )
                yield rows[chunk[i]], j

    @cached_property
    def _strands(self) -> list[TextBatch]:
        return self.texts.strands(_NUM_STRIPES)

    @cached_property
    def _unread(self) -> list[np.ndarray]:
        """The number of strand characters per text that a grid truncates, on the ``a`` side and on the ``b`` side."""
        limits = WORD_BITS, MAX_GRID_LENGTH
        return [
            sum((strand.lengths - limit).clip(min=0) for strand in self._strands)
            for limit in limits
        ]

    def _strand_grid(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCS lengths summed over all strands, with one row per ``a`` and one column per ``b``."""
        lcs_lengths = np.zeros((len(b), len(a)), np.uint8)
        for strand in self._strands:
            lcs_lengths += strand.common_grid(a, b)
        return np.ascontiguousarray(lcs_lengths.T)

    def _strand_bounds(
        self, a: np.ndarray, b: np.ndarray, lcs_lengths: np.ndarray | None = None
    ) -> np.ndarray:
        """Return an upper bound on each pair's score, assuming all strand LCSs and truncated characters align."""
        left_truncated = self._unread[0][a]
        right_truncated = self._unread[1][b]
        # The small margins absorb any floating-point rounding error.
        bounds = np.add.outer(
            np.float32(left_truncated + 1e-3), np.float32(right_truncated)
        )
        bounds += self._strand_grid(a, b) if lcs_lengths is None else lcs_lengths
        bounds /= np.add.outer(
            *(
                np.float32(self.texts.lengths[text_ids] / 200.001 + 1e-9)
                for text_ids in (a, b)
            )
        )
        return bounds

    def _close_by_score(
        self,
        a: np.ndarray,
        b: np.ndarray,
        owner_ids: np.ndarray,
        lcs_lengths: np.ndarray,
    ) -> Pairs:
        """Return the pairs whose upper bound reaches the left text's score cutoff. Used for unselective thresholds.

        A text that still has many candidates is scored against all of ``b`` as a grid, which is cheaper per pair.
        """
        bounds = self._strand_bounds(a, b, lcs_lengths)
        cutoffs = np.full((len(a), 1), self.threshold)
        if self.best and len(b) >= 2 * _TRIALS_PER_RANK * self.best:
            cutoffs = self._floors(a, b, owner_ids, bounds)
        is_candidate = bounds >= cutoffs
        lengths = self.texts.lengths[a]
        dense_rows = np.flatnonzero(
            (is_candidate.mean(axis=1) > _GRID_COST)
            & (lengths > 0)
            & (lengths <= WORD_BITS)
        )
        if len(dense_rows):
            num_grid_cols = np.searchsorted(self.texts.lengths[b], MAX_GRID_LENGTH)
            scores = self.texts.score_grid(a[dense_rows], b[:num_grid_cols])
            max_scores = (
                scores.max(axis=1, keepdims=True, initial=0) if self.best == 1 else 0
            )
            is_candidate[dense_rows, :num_grid_cols] = scores >= np.maximum(
                cutoffs[dense_rows], max_scores
            )
        return sparse_nonzero(is_candidate)

    def _floors(
        self, a: np.ndarray, b: np.ndarray, owner_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return each text's top-k score cutoff, found by scoring the candidates with the highest upper bounds."""
        num_trials = _TRIALS_PER_RANK * self.best
        top_candidates = np.argpartition(bounds, -num_trials, axis=1)[:, -num_trials:]
        scores = self.texts.scores(
            a.repeat(top_candidates.shape[1]), b[top_candidates].ravel()
        ).reshape(top_candidates.shape)
        for _ in range(self.best - 1):
            top_owner = np.take_along_axis(
                owner_ids[top_candidates], scores.argmax(axis=1, keepdims=True), axis=1
            )
            scores[owner_ids[top_candidates] == top_owner] = 0
        return scores.max(axis=1, keepdims=True, initial=self.threshold)

    def _upper_bounds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's score, assuming all characters the texts could share are in order."""
        max_overlap = np.minimum(self.unmapped[a], self.unmapped[b])
        max_overlap += sum(np.bitwise_count(word[a] & word[b]) for word in self.bitmaps)
        return (200 * max_overlap + 1e-6) / (
            self.texts.lengths[a] + 1e-9 + self.texts.lengths[b]
        )


def _build_bitmaps(texts: TextBatch) -> np.ndarray:
    """Build the bitmap words for all texts. Bits set in about half the texts are the most selective and come first."""
    text_ids = np.arange(len(texts.lengths))

    def count_symbols(rows: np.ndarray) -> np.ndarray:
        text_idx, positions = expand_ranges(
            texts.starts[rows], texts.starts[rows] + texts.lengths[rows]
        )
        bins = (
            text_idx * _NUM_SYMBOL_CLASSES
            + texts.symbols[positions] % _NUM_SYMBOL_CLASSES
        )
        counts = np.bincount(bins, minlength=len(rows) * _NUM_SYMBOL_CLASSES).reshape(
            len(rows), -1
        )
        return counts.clip(max=_MAX_SYMBOL_COUNT, out=counts).astype(np.uint8)

    sample = count_symbols(text_ids[:: 1 + len(text_ids) // 512])
    bit_frequency = (
        sample[:, :, None] > np.arange(_MAX_SYMBOL_COUNT, dtype=np.uint8)
    ).mean(axis=0)
    symbol, count_cutoff = np.divmod(
        np.argsort(abs(bit_frequency - 0.5), axis=None)[:_BITMAP_BITS],
        _MAX_SYMBOL_COUNT,
    )
    bitmaps = np.empty((_BITMAP_BITS // 64, len(text_ids)), np.uint64)
    for rows in batch_by_size(
        text_ids, texts.lengths + _NUM_SYMBOL_CLASSES, _CELLS_PER_BATCH
    ):
        bits = count_symbols(rows).take(symbol, axis=1) > count_cutoff.astype(np.uint8)
        bitmaps[:, rows] = np.packbits(bits, axis=1).view(np.uint64).T
    return bitmaps


def _coalesce_batches(batches: Iterator[Pairs]) -> Iterator[Pairs]:
    """Merge small batches into larger ones to amortize the overhead of each scoring pass."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch[0])
        if size >= _PAIRS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*buffer)))
