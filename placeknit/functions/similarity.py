"""Indel similarity: 200 x the length of the longest common subsequence (LCS) / the sum of both string lengths.

Spark's ``levenshtein`` is a different metric and would match different pairs, so LCS
lengths are computed on Arrow batches, using the bit-parallel algorithm of Hyyrö (2004).
"""

from collections import Counter
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from placeknit.functions.arrays import expand_ranges, batch_by_size

# One bit of each 64-bit word is reserved for the carry.
WORD_BITS = 63
MAX_GRID_LENGTH = 4 * WORD_BITS
_GRID_BYTES = 2**17
_WORD_MASK = np.uint64(2**WORD_BITS - 1)
_WORDS_PER_BATCH = 8_192
_MASKS_PER_BATCH = 2_000_000
_SYMBOLS_AT_ONCE = 262_144


class TextBatch:
    """Distinct strings encoded as one flat array of symbol ids. Strings are referenced by index."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Decode the strings in chunks, and store them in the smallest dtype that fits the alphabet.
        symbol_ids = {}
        frequency = Counter()
        chunks = [np.empty(0, np.uint8)]
        for rows in batch_by_size(
            np.arange(len(texts)), self.lengths + 1, _SYMBOLS_AT_ONCE
        ):
            strings = texts.slice(rows[0], len(rows)).to_numpy(zero_copy_only=False)
            code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
            counts = np.bincount(code_points)
            used_points = np.flatnonzero(counts)
            symbols = [
                symbol_ids.setdefault(point, len(symbol_ids) + 1)
                for point in used_points.tolist()
            ]
            frequency.update(dict(zip(symbols, counts[used_points].tolist())))
            symbol_lookup = np.zeros(len(counts), np.min_scalar_type(len(symbol_ids)))
            symbol_lookup[used_points] = symbols
            chunks.append(symbol_lookup[code_points])
        self.alphabet = len(symbol_ids) + 1
        self.symbols = np.concatenate(chunks)
        self.frequency = np.array(
            [frequency[symbol] for symbol in range(self.alphabet)]
        )

    def scores(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the similarity of each pair of strings ``a[k]`` and ``b[k]``, from 0 to 100."""
        # The shorter length is already the LCS length for identical or empty strings.
        lcs_lengths = np.minimum(self.lengths[a], self.lengths[b])
        fits_in_word = self.lengths[a] <= WORD_BITS
        pattern = np.where(fits_in_word, a, b)
        target = np.where(fits_in_word, b, a)
        pending = np.flatnonzero((a != b) & (lcs_lengths > 0))
        longest_first = pending[
            np.argsort(-self.lengths[target[pending]], kind="stable")
        ]
        words = -(-self.lengths[pattern] // WORD_BITS)
        words_per_batch = min(_WORDS_PER_BATCH, 1 + _MASKS_PER_BATCH // self.alphabet)
        for group in (
            longest_first[words[longest_first] == 1],
            longest_first[words[longest_first] > 1],
        ):
            for pairs in batch_by_size(group, words[group], words_per_batch):
                lcs_lengths[pairs] = self._common_lengths(
                    pattern[pairs], target[pairs], words[pairs]
                )

        total_lengths = self.lengths[a] + self.lengths[b]
        return np.divide(
            200.0 * lcs_lengths,
            total_lengths,
            out=np.full(len(a), 100.0),
            where=total_lengths > 0,
        )

    def score_grid(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the similarity matrix of ``a`` (1 to ``WORD_BITS`` characters) by ``b`` (up to ``MAX_GRID_LENGTH``)."""
        return (
            200.0 * self.common_grid(a, b).T / (self.lengths[a, None] + self.lengths[b])
        )

    def common_grid(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the matrix of LCS lengths, with one row per ``b`` and one column per ``a``.

        Strings are truncated to the limits of :meth:`score_grid`. If all ``a`` are short, a narrower, faster dtype is used.
        """
        pattern_lengths = self.lengths[a].clip(max=WORD_BITS)
        lengths = self.lengths[b].clip(max=MAX_GRID_LENGTH)
        word_dtype = np.min_scalar_type(2 ** int(pattern_lengths.max()) - 1)
        pattern, position = expand_ranges(np.zeros_like(a), pattern_lengths)
        used_symbols, symbol_index = np.unique(
            self.symbols[self.starts[a][pattern] + position], return_inverse=True
        )
        masks = np.zeros((len(used_symbols) + 1, len(a)), word_dtype)
        mask_index = np.full(self.alphabet, len(used_symbols))
        np.add.at(
            masks.reshape(-1),
            symbol_index * len(a) + pattern,
            (1 << position).astype(word_dtype),
        )
        mask_index[used_symbols] = np.arange(len(used_symbols))

        lcs_lengths = np.empty((len(b), len(a)), np.uint8)
        for rows in batch_by_size(
            np.argsort(lengths.astype(np.uint8), kind="stable"),
            masks[0].nbytes,
            _GRID_BYTES,
        ):
            starts = self.starts[b[rows]]
            states = np.full((len(rows), len(a)), np.iinfo(word_dtype).max, word_dtype)
            for step, n_done in enumerate(
                np.searchsorted(lengths[rows], np.arange(lengths[rows[-1]]), "right")
            ):
                _advance_lcs_states(
                    states[n_done:],
                    masks.take(
                        mask_index.take(self.symbols[starts[n_done:] + step]), axis=0
                    ),
                )
            lcs_lengths[rows] = np.bitwise_count(~states)
        return lcs_lengths

    def strands(self, n_groups: int) -> list["TextBatch"]:
        """Split the alphabet into groups of similar total frequency, and project all strings onto each group."""
        frequency = self.frequency
        group_totals = [0] * n_groups
        symbol_groups = np.zeros(self.alphabet, np.uint8)
        for symbol in np.argsort(-frequency):
            symbol_groups[symbol] = group_totals.index(min(group_totals))
            group_totals[symbol_groups[symbol]] += frequency[symbol]
        char_groups = symbol_groups[self.symbols]
        projections = [copy(self) for _ in range(n_groups)]
        for group, projection in enumerate(projections):
            positions = np.flatnonzero(char_groups == group)
            projection.symbols, projection.starts = self.symbols[
                positions
            ], np.searchsorted(positions, self.starts)
            projection.lengths = np.diff(projection.starts, append=len(positions))
        return projections

    def _common_lengths(
        self, pattern: np.ndarray, target: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Compute LCS lengths by scanning all targets (sorted longest first) in lockstep, one state word per pattern block.

        In a multi-word pattern, each word lags one step behind the previous word and consumes its carry.
        """
        pair, lag = expand_ranges(np.zeros_like(words), words)
        block_starts = self.starts[pattern][pair] + lag * WORD_BITS
        block_lengths = np.minimum(
            self.lengths[pattern][pair] - lag * WORD_BITS, WORD_BITS
        )
        masks, mask_offsets = self._masks(block_starts, block_lengths)

        lengths = self.lengths[target][pair]
        cursor = self.starts[target][pair] - lag
        max_lag = lag.max()
        states = np.full(len(pair), _WORD_MASK)
        carries = np.zeros(len(pair) + 1, np.uint64)
        active_counts = np.searchsorted(
            -lengths, max_lag - np.arange(lengths[0] + max_lag)
        )
        for step, n in enumerate(active_counts):
            match_masks = masks.take(
                mask_offsets[:n] + self.symbols.take(cursor[:n] + step, mode="clip")
            )
            if max_lag:
                in_bounds = (lag[:n] <= step) & (step < lag[:n] + lengths[:n])
                matches = states[:n] & (match_masks * in_bounds)
                sums = states[:n] + matches + carries[:n] * (lag[:n] > 0)
                carries[1 : n + 1] = sums >> WORD_BITS
                states[:n] = (sums & _WORD_MASK) | (states[:n] - matches)
            else:
                _advance_lcs_states(states[:n], match_masks)
        return np.bincount(pair, _lcs_lengths(states))

    def _masks(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a position bitmask for each distinct block and symbol, and the offset of each block's masks."""
        unique_starts, first_index, inverse = np.unique(
            starts, return_index=True, return_inverse=True
        )
        block, position = expand_ranges(
            np.zeros_like(unique_starts), lengths[first_index]
        )
        masks = np.zeros(len(unique_starts) * self.alphabet, np.uint64)
        np.add.at(
            masks,
            block * self.alphabet + self.symbols[unique_starts[block] + position],
            (1 << position).view(np.uint64),
        )
        return masks, inverse * self.alphabet


def _advance_lcs_states(states: np.ndarray, match_masks: np.ndarray) -> None:
    """Advance the states by one character, given its position bitmask in each pattern. Modifies both arrays in place."""
    matches = np.bitwise_and(states, match_masks, out=match_masks)
    unmatched = states - matches
    states += matches
    states |= unmatched


def _lcs_lengths(states: np.ndarray) -> np.ndarray:
    """Count the zero bits in each state. Each one represents a character of the LCS."""
    return np.bitwise_count(~states & _WORD_MASK)


@F.arrow_udf(DoubleType())
def _indel_score(a: pa.Array, b: pa.Array) -> pa.Array:
    encoded = pa.concat_arrays([a, b]).fill_null("").dictionary_encode()
    scores = TextBatch(encoded.dictionary).scores(
        *np.split(encoded.indices.to_numpy(), 2)
    )
    return pa.array(scores, mask=np.asarray(a.is_null()) | np.asarray(b.is_null()))


def indel_score(a: Column, b: Column) -> Column:
    """Score two strings by code point, from 0 to 100, or null if either is null. Two empty strings score 100."""
    return _indel_score(F.make_valid_utf8(a), F.make_valid_utf8(b))
